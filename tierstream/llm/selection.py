"""Exact order statistics without a global sort."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BINS = 4096


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest non-null value of a double ``column``, counting ties.

    Each pass counts values in equal bins and goes on in the bin that holds the
    wanted one, so only bin counts reach the driver. Infinity for ``k`` below 1,
    minus infinity for ``k`` above the number of values.
    """
    if k < 1:
        return math.inf
    low, high, count = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if k > count:
        return -math.inf
    value = F.col(column)
    while low < high:
        width = (high - low) / _BINS
        inside = rows.where(value.between(low, high))
        place = F.least(F.floor((value - F.lit(low)) / F.lit(width)), F.lit(_BINS - 1)) if width > 0 else (value > low).cast("long")
        bins = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low
