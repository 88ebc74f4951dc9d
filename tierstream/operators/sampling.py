"""Reproducible shuffles, exact balanced splits and sampling with replacement.

Randomness comes from ``md5`` of the seed and the row content, never from
``rand()`` or partition ids, so a seed gives the same result on any cluster
size and partitioning.

Global positions are computed without funnelling rows through one task:
identical records are first collapsed into (record, copies) — a record repeated
a million times becomes one row — and ordered by their hash. The hash's first
hex digits cut the order into buckets, as many digits as keep a bucket small; a
running sum over the bucket table gives each bucket its first position, and a window inside each bucket gives
each record its run ``[start, start + copies)``. Runs are expanded back into
rows in chunks of bounded length, so even a record holding a third of the table
is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct records that a position bucket holds at most, on average.
_BUCKET_RECORDS = 1 << 16
# Longest run of copies expanded by one generator row.
_CHUNK = 1 << 16


def row_hash(seed: int, columns: Sequence[str]) -> Column:
    """Hex md5 of ``seed:`` followed by the row's JSON rendering (NULLs written out)."""
    row = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return F.md5(F.concat(F.lit(f"{seed}:"), row))


def hash_to_unit(h: Column) -> Column:
    """Map a hex md5 to a uniform double in [0, 1) using its first 52 bits."""
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(float(1 << 52))


def seeded_shuffle(df: DataFrame, seed: int = 42, pos_col: str = "pos") -> DataFrame:
    """Permute all rows reproducibly and number them 0..n-1 in ``pos_col``.

    Repeated records stay separate rows (they are adjacent in the order, which
    is indistinguishable from any other order of identical rows).
    """
    cols = df.columns
    records = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    # Records feed both the bucket sizes and the numbering: materialise them once.
    records = records.withColumn("_h", row_hash(seed, cols)).checkpoint()
    digits = math.ceil(math.log(max(records.count() / _BUCKET_RECORDS, 16), 16))
    records = records.withColumn("_bucket", F.substring("_h", 1, digits))
    # Ties in the hash (practically never) are broken by the record itself.
    order = [F.col("_h"), *[F.col(c) for c in cols]]
    buckets = records.groupBy("_bucket").agg(F.sum("_copies").alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_bucket_start"))
    in_bucket = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    runs = records.join(buckets, "_bucket").withColumn(
        "_start", F.col("_bucket_start") + F.coalesce(F.sum("_copies").over(in_bucket), F.lit(0))
    )
    chunks = runs.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), ((F.col("_copies") - 1) / _CHUNK).cast("bigint")))
    ).repartition("_h", "_chunk")
    lo = F.col("_chunk") * _CHUNK
    hi = F.least(F.col("_copies"), lo + _CHUNK) - 1
    rows = chunks.withColumn("_i", F.explode(F.sequence(lo, hi)))
    return rows.select(*cols, (F.col("_start") + F.col("_i")).alias(pos_col))


def split_even(shuffled: DataFrame, names: Sequence[str], n: int, pos_col: str = "pos") -> DataFrame:
    """Assign each position 0..n-1 to one of ``len(names)`` contiguous shards in ``edge_node``.

    Shard ``floor(((pos + 1) * k - 1) / n)``: sizes differ by at most one and the
    cuts fall at ``n // 3`` and ``2 * n // 3`` for three shards (3/3/4 rows for
    n = 10, 3/4/4 for n = 11). Integer arithmetic only.
    """
    k = len(names)
    if n <= 0:
        return shuffled.withColumn("edge_node", F.lit(None).cast("string"))
    shard = F.floor(((F.col(pos_col) + 1) * F.lit(k) - 1) / F.lit(n)).cast("int")
    label = F.element_at(F.array(*[F.lit(x) for x in names]), shard + 1)
    return shuffled.withColumn("edge_node", label)


def sample_with_replacement(
    shards: DataFrame,
    agencies: Sequence[str],
    size: int = 40,
    bursts: int = 1,
    seed: int = 42,
    by: str = "edge_node",
    pos_col: str = "pos",
) -> DataFrame:
    """Draw exactly ``size`` rows per agency and burst, uniformly with replacement.

    ``shards`` holds contiguous positions per agency (as ``split_even`` makes).
    Draw ``d`` of burst ``b`` at agency ``i`` takes the row at offset
    ``md5(seed:b:i:d) mod shard size`` of its shard; a one-row shard gives that
    row ``size`` times. Adds ``burst``, ``agency_index`` and ``draw``.
    """
    spark = shards.sparkSession
    names = F.array(*[F.lit(a) for a in agencies])
    sizes = shards.groupBy(by).agg(F.count(F.lit(1)).alias("_n"), F.min(pos_col).alias("_base"))
    draws = spark.range(bursts * len(agencies) * size).select(
        (F.col("id") / (len(agencies) * size)).cast("int").alias("burst"),
        ((F.col("id") / size).cast("bigint") % len(agencies)).cast("int").alias("agency_index"),
        (F.col("id") % size).cast("int").alias("draw"),
    ).withColumn(by, F.element_at(names, F.col("agency_index") + 1))
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("burst"), F.col("agency_index"), F.col("draw")))
    picked = draws.join(sizes, by).withColumn(
        pos_col, F.col("_base") + F.pmod(F.conv(F.substring(h, 1, 15), 16, 10).cast("bigint"), F.col("_n"))
    )
    return picked.drop("_n", "_base").join(shards, [by, pos_col])


def stamp_transactions(draws: DataFrame, n_agencies: int, size: int, start: int = 0) -> Column:
    """Gap-free transaction id ``start + (burst * n_agencies + agency_index) * size + draw``."""
    return (
        F.lit(start)
        + (F.col("burst").cast("bigint") * n_agencies + F.col("agency_index")) * size
        + F.col("draw")
    ).cast("bigint")
