"""Exact numeric helpers.

``py_round`` rounds a double to ``digits`` decimals the way the exact stored
binary value dictates: to nearest, with ties to even only when the double is
exactly halfway (0.265 -> 0.27 because the stored value is slightly above the
tie, 0.295 -> 0.29 because it is slightly below). Spark's ``round`` (half up on
the decimal rendering) and ``bround`` (half even on the rendering) both differ
from that on a few values in every thousand.

The product ``x * 10^digits`` is computed together with its exact rounding
error (Dekker's two-product: split ``x`` into two 26-bit halves so that each
partial product is exact). Only when the rounded product lands exactly on a
half does the error decide the direction; otherwise ``rint`` is already right.
Everything stays a native Catalyst expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^27 + 1, Veltkamp's splitting constant for IEEE doubles.
_SPLITTER = 134217729.0

# Sums of measures run in this decimal type: exact for values with up to ten
# decimals and order-independent, so results do not depend on partitioning.
SUM_DECIMAL = "decimal(38,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values are unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def py_round(c, digits: int) -> Column:
    """Round to nearest on the exact double, exact ties to even; NULL stays NULL."""
    x = _col(c).cast("double")
    scale = F.lit(float(10 ** digits))
    p = x * scale
    split = x * F.lit(_SPLITTER)
    hi = split - (split - x)
    err = (hi * scale - p) + (x - hi) * scale
    nearest = F.rint(p)
    tie = F.abs(p - nearest) == F.lit(0.5)
    settled = F.when(tie & (err != 0), p + F.lit(0.5) * F.signum(err)).otherwise(nearest)
    # Non-finite values (and products too large to carry a fraction) pass through.
    finite = F.abs(p) < F.lit(2.0 ** 52)
    return F.when(finite, settled / scale).otherwise(x)


def decimal_to_double(c) -> Column:
    """The double nearest to an exact decimal, via its decimal text.

    Parsing the text is correctly rounded in every engine, so the result is
    bit-identical wherever it is computed.
    """
    return _col(c).cast("string").cast("double")


# Values from this size on have no fraction and are summed as doubles, beside the exact decimal sum of all others.
LARGE = 1e18


def exact_part(c) -> Column:
    """A value below ``LARGE`` as a decimal; NULL for NaN and larger ones."""
    v = nan_to_null(_col(c))
    return F.when(F.abs(v) < F.lit(LARGE), v).cast(SUM_DECIMAL)


def large_part(c) -> Column:
    """A value that ``exact_part`` leaves out, as it is, else NULL."""
    v = nan_to_null(_col(c))
    return F.when(F.abs(v) >= F.lit(LARGE), v)


def exact_sum(c) -> Column:
    """Order-independent sum of the values below ``LARGE`` (NULL and NaN skipped), as a decimal."""
    return F.sum(exact_part(c))


def large_sum(c) -> Column:
    """Sum of the values that ``exact_sum`` leaves out, 0.0 when there is none."""
    return F.coalesce(F.sum(large_part(c)), F.lit(0.0))


def joined_sum(exact, large) -> Column:
    """The double that the two partial sums make together, 0.0 without any value."""
    return F.coalesce(decimal_to_double(exact), F.lit(0.0)) + _col(large)


def money_total(c) -> Column:
    """Sum of non-null amounts rounded to 2 digits, 0.0 when there is none."""
    return joined_sum(F.round(exact_sum(c), 2), large_sum(c))


def exact_mean(c) -> Column:
    """Mean of the non-null, non-NaN values: exact decimal sum over the count, NULL if none."""
    v = nan_to_null(_col(c))
    return F.when(F.count(v) > 0, joined_sum(exact_sum(v), large_sum(v)) / F.count(v))


def weight_of(avg_temp, avg_vib, strict: bool = False) -> Column:
    """Local model weight ``(avg_temp + 100 * avg_vib) / 2`` rounded to 4 digits.

    A missing mean counts as 0, unless ``strict`` (then the weight is NULL and
    the caller decides what a missing mean means).
    """
    t, v = _col(avg_temp), _col(avg_vib)
    if not strict:
        t, v = F.coalesce(t, F.lit(0.0)), F.coalesce(v, F.lit(0.0))
    return py_round((t + F.lit(100.0) * v) / F.lit(2.0), 4)
