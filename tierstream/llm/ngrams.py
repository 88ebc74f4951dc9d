"""Hashed word n-grams of many texts at once."""

from __future__ import annotations

import numpy as np

_SPACE, _PUNCTUATION, _WORD = 0, 1, 2


def _byte_kinds() -> bytes:
    """Per byte: white space or control, punctuation, or part of a word (letters, digits, all non-ASCII)."""
    return bytes(
        _SPACE if b <= 0x20 or b == 0x7F else _WORD if b >= 0x80 or chr(b).isalnum() or b == 0x5F else _PUNCTUATION
        for b in range(256)
    )


_KINDS = _byte_kinds()
_FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_FACTOR, -1, 1 << 64)
#: Words are hashed in stretches of about this many bytes, which stay in a core's cache.
_STRETCH = 1 << 15
#: Stands for a word that repeats one of the two before it.
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_FACTOR_POWERS, _INVERSE_POWERS = _powers(_FACTOR, 2 * _STRETCH), _powers(_INVERSE, 2 * _STRETCH)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word and punctuation run, and the number of each text's first one.

    ``data`` and ``offsets`` are texts as bytes. A word that repeats one of the
    two before it, as in spam, gets one common hash whatever the word is.
    """
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    change = np.ones(len(data) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
    change[offsets] = True
    bounds = np.flatnonzero(change)
    keep = kinds[bounds[:-1]] != _SPACE
    starts, ends = bounds[:-1][keep], bounds[1:][keep]
    hashes = np.empty(len(starts), np.uint64)
    # A word's hash doesn't depend on where it stands, so long texts are hashed in stretches of whole words.
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), _STRETCH)), len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low, size = starts[a], int(ends[b - 1] - starts[a])
        short = size < 2 * _STRETCH
        up, down = (_FACTOR_POWERS[:size], _INVERSE_POWERS) if short else (_powers(_FACTOR, size), _powers(_INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[low : low + size].astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
        hashes[a:b] = _mixed((sums[ends[a:b] - low] - sums[starts[a:b] - low]) * down[starts[a:b] - low])
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    repeat = np.zeros(len(hashes), bool)
    for back in (1, 2):
        repeat[back:] |= (hashes[back:] == hashes[:-back]) & (text[back:] == text[:-back])
    return np.where(repeat, _REPEAT, hashes), first


def hashed_ngrams(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single words and of all pairs of neighbours, and the number of the text each belongs to."""
    hashes, first = word_hashes(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    pairs = _mixed(hashes[:-1] * np.uint64(3) + hashes[1:])[text[1:] == text[:-1]]
    owner = text[1:][text[1:] == text[:-1]]
    grams = np.concatenate([hashes, pairs]) % np.uint64(buckets)
    return grams.astype(np.int64), np.concatenate([text, owner])
