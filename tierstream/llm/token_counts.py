"""Token counts of whole texts."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierstream.llm.pieces import PieceEncoder, cut_texts, load_tokenizer
from tierstream.llm.textbytes import blocks, text_bytes

_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: A word of Latin letters with at most one space before it.
_WORD = re.compile(f" ?[{_LETTERS}]+")
_NOT_IN_WORDS = re.compile(f"[^{_LETTERS} ]")

_counters: dict[int, TokenCounter] = {}


def _byte_characters() -> np.ndarray:
    """The character that stands for each byte in a byte-level vocabulary; a line feed stays one, as it parts words here."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    characters = np.arange(256, dtype="<u2")
    others = [b for b in range(256) if b not in printed]
    characters[others] = 256 + np.arange(len(others))
    characters[0x0A] = 0x0A
    return characters


class TokenCounter:
    """Counts the tokens of texts and remembers those of their pieces.

    Byte-level tokenizers part letters from the punctuation behind them and
    leave words of letters whole. So their texts are cut there too, and words go
    straight to the tokenizer's model, without a search for special tokens.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = load_tokenizer(vocabulary)
        settings = json.loads(vocabulary)
        split = settings.get("pre_tokenizer") or {}
        special = [token["content"] for token in settings.get("added_tokens") or []]
        by_bytes = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
        by_word = by_bytes and settings.get("normalizer") is None and all(map(_NOT_IN_WORDS.search, special))
        # An apostrophe may begin a contraction, and special tokens must not be cut.
        self.endings = "".join(c for c in string.punctuation if c not in "'" + "".join(special)) if by_word else ""
        self.characters = _byte_characters()
        self.encoder = PieceEncoder(self._by_word if by_word else self._whole)

    def _whole(self, pieces: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _by_word(self, pieces: list[str]) -> list[int]:
        plain = [_WORD.fullmatch(p) is not None for p in pieces]
        joined = np.frombuffer("\n".join(compress(pieces, plain)).encode(), np.uint8)
        words = self.characters[joined].tobytes().decode("utf-16-le").split("\n")
        sizes = map(len, map(self.tokenizer.model.tokenize, words))
        others = iter(self._whole([p for p, word in zip(pieces, plain) if not word]))
        return [next(sizes if word else others) for word in plain]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of each text of a block."""
        pieces, at = cut_texts(data, offsets, self.endings)
        sizes = np.array(self.encoder.values(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), np.int64)
        total = np.zeros(len(pieces) + 1, np.int64)
        np.cumsum(sizes[pieces.indices.to_numpy()], out=total[1:])
        return np.diff(total[at])


def token_counter(vocabulary: str) -> TokenCounter:
    """The counter of a vocabulary text, which a worker keeps from one task to the next."""
    key = hash(vocabulary)
    if key not in _counters:
        _counters[key] = TokenCounter(vocabulary)
    return _counters[key]


def token_counts(text: Column | str, vocabulary: str) -> Column:
    """Number of tokens of each whole text, as the ``tokenizers`` library gives it without added special tokens.

    ``vocabulary`` is the content of a tokenizer file whose pre-tokenizer
    separates words at white space. Texts are handled in blocks of equal bytes;
    long ones are cut where white space follows a visible character, which no
    token crosses, and only lengths leave the encoder. A special token written
    inside a text counts as that one token. A null or empty text has 0 tokens.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(vocabulary)
        for texts in batches:
            data, offsets = text_bytes(texts)
            for first, last in blocks(offsets):
                low = offsets[first]
                yield pa.array(counter.count(data[low : offsets[last]], offsets[first : last + 1] - low))

    return count(text)
