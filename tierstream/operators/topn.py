"""Per-group latest-n that stays parallel when one group holds most rows.

A plain ``row_number() over (partition by group order by ...)`` sorts a whole
group in one task; with a hot group (one agency may hold a third of all rows)
that task becomes the job. Here each group is first split into ``salts``
sub-groups by a hash of the row key; every sub-group keeps its own latest
``n`` (a candidate set), and only those ``salts * n`` candidates per group are
ranked in the final window. The result is exact: a row among a group's latest
``n`` is also among the latest ``n`` of its sub-group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    n: int,
    salts: int = 64,
    pos_col: str = "pos",
) -> DataFrame:
    """Rows among the ``n`` latest of their group by ``order``, numbered 1 (oldest) .. n (newest)."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(salts))
    desc = [F.col(c).desc() for c in order]
    sub = Window.partitionBy(*[F.col(g) for g in group], F.col("_salt")).orderBy(*desc)
    candidates = (
        df.withColumn("_salt", salt)
        .withColumn("_rank", F.row_number().over(sub))
        .filter(F.col("_rank") <= n)
        .drop("_rank", "_salt")
    )
    final = Window.partitionBy(*[F.col(g) for g in group]).orderBy(*desc)
    latest = candidates.withColumn("_rank", F.row_number().over(final)).filter(F.col("_rank") <= n)
    count_w = Window.partitionBy(*[F.col(g) for g in group])
    return latest.withColumn(
        pos_col, (F.count(F.lit(1)).over(count_w) - F.col("_rank") + F.lit(1)).cast("int")
    ).drop("_rank")
