"""Exact byte-pair encoding and decoding of whole texts, however long."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierstream.llm.pieces import PieceEncoder, cut_texts, load_tokenizer
from tierstream.llm.textbytes import blocks, text_bytes

#: Text without a safe cut that is longer than this many characters is halved.
LEAF_CHARS = 32
#: Tokens on each side of a join that are first encoded again, and how many in a row must then agree.
WINDOW, AGREE = 8, 3

Token = tuple[int, int, int]  # id, first character, end


def _tokens(encoding, shift: int) -> list[Token]:
    return [(i, a + shift, b + shift) for i, (a, b) in zip(encoding.ids, encoding.offsets)]


def _meet(old: list[Token], new: list[Token]) -> tuple[int, int] | None:
    """First places in ``old`` and ``new`` from which ``AGREE`` tokens in a row are equal in id and position."""
    places = {tuple(old[i : i + AGREE]): i for i in range(len(old) - AGREE, -1, -1)}
    for j in range(len(new) - AGREE + 1):
        if (i := places.get(tuple(new[j : j + AGREE]))) is not None:
            return i, j
    return None


def _join(tokenizer: Tokenizer, text: str, low: int, high: int, left: list[Token], right: list[Token]) -> list[Token]:
    """Tokens of ``text[low:high]`` from those of its two halves.

    A window around the join is encoded again. Where its tokens agree with the
    left half's and, further on, with the right half's, it replaces what lies
    between; otherwise it doubles, at most until it is the whole stretch.
    """
    if not left or not right:
        return _tokens(tokenizer.encode(text[low:high], add_special_tokens=False), low)
    width = WINDOW
    while True:
        start = low if width >= len(left) else left[-width][1]
        end = high if width >= len(right) else right[width - 1][2]
        window = _tokens(tokenizer.encode(text[start:end], add_special_tokens=False), start)
        head = (0, 0) if start == low else _meet(left[-width:], window)
        tail = (0, 0) if end == high else _meet(right[:width][::-1], window[::-1])
        if head and tail and head[1] + tail[1] <= len(window):
            before = [] if start == low else left[: len(left) - width + head[0]]
            after = [] if end == high else right[width - tail[0] :]
            return before + window[head[1] : len(window) - tail[1]] + after
        width *= 2


def encode_by_halves(tokenizer: Tokenizer, text: str, leaf: int = LEAF_CHARS) -> list[int]:
    """Ids of ``text``, encoded in halves of halves in parallel and joined pair by pair up the tree."""
    bounds = [0, len(text)]
    while bounds[1] - bounds[0] > leaf:
        bounds = sorted({*bounds, *((a + b) // 2 for a, b in zip(bounds, bounds[1:]))})
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    leaves = tokenizer.encode_batch([text[a:b] for a, b in zip(bounds, bounds[1:])], add_special_tokens=False)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    parts = [(a, b, _tokens(e, a)) for a, b, e in zip(bounds, bounds[1:], leaves)]
    while len(parts) > 1:
        joined = [
            (a, d, _join(tokenizer, text, a, d, left, right))
            for (a, _, left), (_, d, right) in zip(parts[::2], parts[1::2])
        ]
        parts = joined + parts[len(joined) * 2 :]
    return [i for i, _, _ in parts[0][2]]


def encode_decode(text: Column | str, vocabulary: str) -> Column:
    """Struct of ``ids`` and ``decoded``: each whole text's token ids and what they decode to.

    Both equal the ``tokenizers`` library's results without added special
    tokens and with special tokens kept in the decoded text. ``vocabulary`` is
    the content of a tokenizer file that separates words at white space. Texts
    are cut there, where both sides always agree; stretches without white space
    longer than ``LEAF_CHARS`` are encoded by halves. A null or empty text has
    no ids and decodes to the empty string.
    """

    def encode(texts: list[str]) -> list[np.ndarray]:
        tokenizer = load_tokenizer(vocabulary)
        short = iter(tokenizer.encode_batch_fast([t for t in texts if len(t) <= LEAF_CHARS], add_special_tokens=False))
        return [next(short).ids if len(t) <= LEAF_CHARS else encode_by_halves(tokenizer, t) for t in texts]

    @F.arrow_udf("ids array<int>, decoded string")
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(encode)
        for texts in batches:
            data, offsets = text_bytes(texts)
            for first, last in blocks(offsets):
                low = offsets[first]
                pieces, at = cut_texts(data[low : offsets[last]], offsets[first : last + 1] - low)
                ids, ends = _assemble(encoder.values(pieces.dictionary.to_pylist()), pieces.indices.to_numpy(), at)
                decode = load_tokenizer(vocabulary).decode
                decoded = [decode(ids[a:b].tolist(), skip_special_tokens=False) for a, b in zip(ends, ends[1:])]
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], names=["ids", "decoded"])

    return convert(text)


def _assemble(values: list[list[int]], order: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end and where each text's begin, from the ids of the distinct pieces."""
    sizes = np.fromiter(map(len, values), np.int64, len(values))
    held = np.fromiter(chain.from_iterable(values), np.int32, int(sizes.sum()))
    begin = np.cumsum(sizes) - sizes
    taken = sizes[order]
    total = np.concatenate([[0], np.cumsum(taken)]).astype(np.int64)
    source = np.repeat(begin[order] - total[:-1], taken) + np.arange(total[-1])
    return held[source], total[at]
