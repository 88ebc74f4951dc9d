"""Running totals along a log order that stay parallel inside one large log.

``sum(...) over (partition by log order by offset)`` sorts a whole log in one
task; a single topic partition can hold a large share of all messages. The
classic two-level prefix sum avoids that: offsets are cut into blocks, each
block is totalled, running totals over the (small) block table give every
block its starting prefix, and a window partitioned by block adds the running
totals inside the block. Sums are taken in decimal so the result does not
depend on the order in which partial sums are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    totals: dict[str, object],
    block_size: int = 65536,
) -> DataFrame:
    """Add one column per ``totals`` entry: the sum of that column over rows up to and including this one.

    ``order_col`` must be integral and unique within ``partition_cols``
    (an offset within a log). The summed columns should be exact types
    (integers or decimals).
    """
    names = list(totals)
    block = F.floor(F.col(order_col) / F.lit(block_size))
    base = df.withColumn("_block", block).withColumns({f"_v_{n}": c if not isinstance(c, str) else F.col(c) for n, c in totals.items()})
    # Both the block totals and the rows read this input: materialise it once
    # (a reliable checkpoint in the shared folder) instead of computing it twice.
    base = base.checkpoint()
    keys = [*partition_cols, "_block"]
    blocks = base.groupBy(*keys).agg(*[F.sum(f"_v_{n}").alias(f"_bt_{n}") for n in names])
    before = Window.partitionBy(*partition_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefixes = blocks.select(
        *keys, *[F.coalesce(F.sum(f"_bt_{n}").over(before), F.lit(0)).alias(f"_bp_{n}") for n in names]
    )
    inside = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    rows = base.withColumns({f"_in_{n}": F.sum(f"_v_{n}").over(inside) for n in names})
    # Blocks and rows both grow with the input, and a checkpoint's size is easily underestimated: merged, never broadcast.
    joined = rows.join(prefixes.hint("merge"), keys)
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_bp_{n}") + F.coalesce(F.col(f"_in_{n}"), F.lit(0))).alias(n) for n in names],
    )
