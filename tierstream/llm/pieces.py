"""Encoding whole texts through their distinct pieces.

A corpus repeats its words, so a block of texts is cut at safe positions, each
distinct piece is encoded once, and the results are put back together by
position. The outcome equals encoding every text whole.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tierstream.llm.textbytes import safe_cuts, strings

#: Distinct pieces whose encodings a worker remembers between blocks, and the longest piece it remembers.
REMEMBERED, REMEMBERED_CHARS = 400_000, 64
#: Text handed to the tokenizer at once.
ENCODE_CHARS = 1 << 20

_loaded: dict[int, Tokenizer] = {}


def read_vocabulary(path: str) -> str:
    """The tokenizer file as text. It travels to the executors with the job, which need not see ``path``."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(vocabulary: str) -> Tokenizer:
    """The tokenizer of a vocabulary text, built once per worker, without truncation or padding."""
    key = hash(vocabulary)
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        _loaded[key] = Tokenizer.from_str(vocabulary)
        _loaded[key].no_truncation()
        _loaded[key].no_padding()
    return _loaded[key]


def balanced(texts: list[str], limit: int = ENCODE_CHARS) -> Iterator[list[str]]:
    """``texts`` in order, in batches of about ``limit`` characters."""
    batch, held = [], 0
    for text in texts:
        if batch and held + len(text) > limit:
            yield batch
            batch, held = [], 0
        batch.append(text)
        held += len(text)
    if batch:
        yield batch


class PieceEncoder:
    """Maps pieces to values through ``encode`` (a batch of pieces to one value each), remembering short ones."""

    def __init__(self, encode: Callable[[list[str]], list]):
        self.encode = encode
        self.known: dict[str, object] = {}

    def values(self, pieces: list[str]) -> list:
        """One value per piece."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {p: self.known[p] for p in pieces if p in self.known}
        for batch in balanced(new):
            self.known.update(zip(batch, self.encode(batch)))
        found = [self.known[p] for p in pieces]
        for piece in new:
            if len(piece) > REMEMBERED_CHARS:
                self.known.pop(piece, None)
        return found


def cut_texts(data: np.ndarray, offsets: np.ndarray, endings: str = "") -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of a block of texts, dictionary-encoded, and the number of each text's first piece.

    Texts are also cut between an ASCII letter and a character of ``endings``.
    """
    mark = np.zeros(len(data) + 1, bool)
    mark[safe_cuts(data)] = True
    if endings:
        kinds = bytes(1 if chr(b) in string.ascii_letters else 2 if chr(b) in endings else 0 for b in range(256))
        found = np.frombuffer(data.tobytes().translate(kinds), np.uint8)
        mark[1:-1] |= (found[1:] == 2) & (found[:-1] == 1)
    mark[offsets] = True
    starts = np.flatnonzero(mark)
    return strings(data, starts).dictionary_encode(), np.searchsorted(starts, offsets)
