"""Marks that near copies of a text have in common, by MinHash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tierstream.llm.ngrams import word_hashes
from tierstream.llm.textbytes import blocks

#: Marks of a text, and the smallest hashes that each is made of. Texts that share 80 % of their
#: word triples have a common mark in 99.97 % of cases, texts that share 10 % in 0.02 %.
MARKS, HASHES = 20, 5

_BLOCK = 1 << 20
_LOWER = bytes(range(256)).lower()
_MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(42)
_FACTORS = _random.integers(0, 1 << 31, (MARKS, HASHES), np.uint32) * np.uint32(2) + np.uint32(1)
_FLIPS = _random.integers(0, 1 << 32, (MARKS, HASHES), np.uint32)


def _triples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit hash of each word with the two that follow it in its text, and the number of each text's first one."""
    hashes, first = word_hashes(np.frombuffer(data.tobytes().translate(_LOWER), np.uint8), offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    mixed = hashes.copy()
    for ahead in (1, 2):
        mixed *= _MIX
        mixed[:-ahead] += np.where(text[ahead:] == text[:-ahead], hashes[ahead:], np.uint64(0))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
    return (mixed >> np.uint64(32)).astype(np.uint32), first


def near_copy_marks(data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """``MARKS`` numbers for each whole text, of which near copies share at least one.

    ``data`` and ``offsets`` are texts as bytes. The more word triples two texts
    have in common, the likelier they share a mark. ASCII letters are
    lower-cased, and white space doesn't count. A text without words has no marks.
    """
    found = [np.zeros((0, MARKS), np.uint64)]
    sizes = [np.zeros(1, np.int64)]
    for first, last in blocks(offsets, _BLOCK):
        low = offsets[first]
        triples, starts = _triples(data[low : offsets[last]], offsets[first : last + 1] - low)
        some = np.diff(starts) > 0
        sizes.append(some * MARKS)
        if some.any():
            found.append(_marks(triples, starts[:-1][some]))
    ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).ravel().view(np.int64)))


def _marks(triples: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of marks for each text, whose triples begin at ``starts``."""
    made = np.empty((len(starts), MARKS), np.uint64)
    for i in range(MARKS):
        mark = np.full(len(starts), i, np.uint64)
        for factor, flip in zip(_FACTORS[i], _FLIPS[i]):
            mark = (mark ^ np.minimum.reduceat((triples ^ flip) * factor, starts)) * _MIX
            mark ^= mark >> np.uint64(32)
        made[:, i] = mark
    return made
