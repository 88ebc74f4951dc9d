"""Gap-based sessions per key that do not funnel a hot key through one task.

A session starts at a key's first event and wherever an event time exceeds the
previous one by more than ``gap``. The usual ``lag`` window sorts every event of
a key in a single task. Instead events are cut into fixed time buckets:

1. inside each (key, bucket) the events are sessionised with a window that is
   partitioned by bucket as well, giving local sessions (bounded task size);
2. a small table with one row per non-empty (key, bucket) decides whether a
   bucket's first local session continues the previous bucket's last one
   (the gap between them is at most ``gap``);
3. running sums over that small table turn (bucket, local index) into a global
   session number, and the local sessions are aggregated by it.

Only a bucket's first local session can join an earlier bucket, so the result
equals the single-pass definition exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(
    df: DataFrame,
    key: str,
    time_col: str,
    gap: float,
    bucket_seconds: float = 300.0,
    sums: dict[str, object] | None = None,
) -> DataFrame:
    """One row per (key, session): ``session_start``, ``session_end``, ``events`` and extra sums.

    ``sums`` maps output names to columns summed per session (for example
    ``{"frauds": F.when(F.col("fraud") > 0, 1).otherwise(0)}``).
    """
    sums = sums or {}
    t = F.col(time_col)
    base = df.select(
        F.col(key).alias("_k"),
        t.alias("_t"),
        (t - F.pmod(t, F.lit(float(bucket_seconds)))).alias("_b"),
        *[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in sums.items()],
    )

    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t")
    flagged = base.withColumn(
        "_new",
        F.when(
            F.lag("_t").over(in_bucket).isNull() | ((F.col("_t") - F.lag("_t").over(in_bucket)) > F.lit(gap)), 1
        ).otherwise(0),
    ).withColumn("_local", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)) - 1)

    local = flagged.groupBy("_k", "_b", "_local").agg(
        F.min("_t").alias("_start"),
        F.max("_t").alias("_end"),
        F.count(F.lit(1)).alias("_events"),
        *[F.sum(c).alias(c) for c in sums],
    )

    # The local sessions feed both the bucket table and the final join: materialise them once.
    local = local.checkpoint()
    buckets = local.groupBy("_k", "_b").agg(
        F.count(F.lit(1)).alias("_n_local"),
        F.min("_start").alias("_first_start"),
        F.max("_end").alias("_last_end"),
    )
    by_bucket = Window.partitionBy("_k").orderBy("_b")
    running = by_bucket.rowsBetween(Window.unboundedPreceding, 0)
    buckets = (
        buckets.withColumn(
            "_joins",
            F.when((F.col("_first_start") - F.lag("_last_end").over(by_bucket)) <= F.lit(gap), 1).otherwise(0),
        )
        .withColumn("_before", F.sum("_n_local").over(running) - F.col("_n_local"))
        .withColumn("_joined", F.sum("_joins").over(running))
        .select("_k", "_b", (F.col("_before") - F.col("_joined")).alias("_offset"))
    )

    # Both sides grow with the input and a checkpoint's size is easily underestimated: merged, never broadcast.
    sessions = local.join(buckets.hint("merge"), ["_k", "_b"]).withColumn("_sid", F.col("_offset") + F.col("_local"))
    return sessions.groupBy("_k", "_sid").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_events").alias("events"),
        *[F.sum(c).alias(c) for c in sums],
    ).withColumnRenamed("_k", key).drop("_sid")
