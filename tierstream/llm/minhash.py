"""Document fingerprints by one-permutation MinHash, in native expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bins of a fingerprint (a power of two) and words of a shingle.
BINS, WORDS = 128, 5
#: A bin keeps the low 8 bits of its smallest hash, so unlike texts agree in one of 256 bins by chance.
CHANCE = 1 / 256

_BIN_SHIFT = 64 - (BINS - 1).bit_length()


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _bin(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, _BIN_SHIFT)


def _shingles(words: Column) -> Column:
    last = F.greatest(F.size(words) - WORDS, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(WORDS))))


def _smallest_by_bin(hashes: Column) -> Column:
    """Of hashes in ascending order, the first of each bin, as bin * 256 + low 8 bits."""
    first = F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))
    return F.transform(first, lambda h: F.shiftleft(_bin(h), 8).bitwiseOR(h.bitwiseAND(F.lit(255))))


def _densified(bins: Column) -> Column:
    """``bins`` with every empty bin filled from a full one.

    Each empty bin goes through the others in a random order of its own, the
    same for every text, and copies the first full one.
    """
    empty = F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), F.transform(bins, lambda b: F.shiftright(b, 8)))

    def filled(number: Column) -> Column:
        order = F.transform(
            bins, lambda b: F.xxhash64(number, F.shiftright(b, 8)).bitwiseAND(F.lit(-256)).bitwiseOR(b.bitwiseAND(F.lit(255)))
        )
        return F.shiftleft(number, 8).bitwiseOR(F.array_min(order).bitwiseAND(F.lit(255)))

    return F.array_sort(F.concat(bins, F.transform(empty, filled)))


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of each whole text: two hex digits for each of ``BINS`` bins.

    Shingles are ``WORDS`` lower-cased words in a row (all words of a shorter
    text). Each is hashed once and falls into one bin. Equal texts have equal
    fingerprints. A text without words, or null, has the empty fingerprint.
    """
    column = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.lower(F.coalesce(column, F.lit(""))), r"\s+"), lambda w: w != "")
    digits = _with(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashed: F.when(
            F.size(hashed) > 0,
            _with(
                F.array_sort(_shingles(hashed)),
                lambda hashes: _with(
                    _smallest_by_bin(hashes),
                    lambda bins: F.array_join(
                        F.transform(_densified(bins), lambda b: F.lpad(F.hex(b.bitwiseAND(F.lit(255))), 2, "0")), ""
                    ),
                ),
            ),
        ),
    )
    return F.lower(F.coalesce(digits, F.lit("")))


def likeness(one: Column | str, other: Column | str) -> Column:
    """Estimated share of shingles that two texts have in common (0 to 1), from their fingerprints.

    The share of equal bins, corrected for bins that agree by chance. Two empty
    fingerprints are alike, an empty and a full one are not.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    places = F.sequence(F.lit(1), F.lit(2 * BINS - 1), F.lit(2))
    equal = F.size(F.filter(places, lambda i: F.substr(a, i, F.lit(2)) == F.substr(b, i, F.lit(2))))
    share = (equal / F.lit(BINS) - CHANCE) / (1 - CHANCE)
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(F.greatest(share, F.lit(0.0)))
