"""Idempotent micro-batch sinks that never delete files.

``land_once`` gives exactly-once landing on plain Parquet: rows are
deduplicated within the batch, rows whose key is already in the target are
removed with an anti-join, and the rest is appended under
``<partition columns>/batch_id=<n>``. A replayed batch finds its own rows
already landed and adds nothing.

``write_batch`` writes a batch's output once, into a folder of its own. Both
look at single rows, so a replay completes a batch of which only some files
were committed. Both open only the folders that the batch can touch, so a
micro-batch costs the same however long its stream has been running.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Folder name that Spark gives to a null partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None, base: str | None = None) -> DataFrame | None:
    """The Parquet rows at ``path``, which may be a glob below ``base``; None if nothing is there."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    reader = reader if base is None else reader.option("basePath", base)
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


def or_empty(spark: SparkSession, rows: DataFrame | None, schema: str) -> DataFrame:
    """The columns of ``schema`` of a job's output; an empty table if the job had nothing to write."""
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.select(*T.StructType.fromDDL(schema).names)


def without_present(rows: DataFrame, present: DataFrame, key: Sequence[str]) -> DataFrame:
    """``rows`` whose ``key`` is not in ``present``; nulls count as equal."""
    other = present.select(*[F.col(c).cast(rows.schema[c].dataType).alias(f"_present_{c}") for c in key])
    return rows.join(other, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_present_{c}")) for c in key]), "left_anti")


def land_once(
    batch: DataFrame,
    batch_id: int,
    target: str,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    distinct: bool = False,
) -> None:
    """Append the batch's rows whose ``key`` is not yet in ``target`` (exactly once per key).

    The batch is evaluated once: its rows are kept while their folders and
    ranges are computed and what has landed there is compared. A caller whose
    rows are persisted and already one per ``key`` says so with ``distinct``. One
    landing job writes to a target at a time.
    """
    rows = batch if distinct else batch.dropDuplicates(list(key)).persist()
    cols = list(dict.fromkeys([*partition_by, *key]))
    landed = landed_near(rows, target, cols, partition_by)
    new = rows if landed is None else without_present(rows, landed, cols)
    # Rebalance on the folder columns: each output folder gets few files, and AQE
    # splits a folder too large for one task (a hot topic or day) over several.
    new = (new.hint("rebalance", *partition_by) if partition_by else new).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    new.write.mode("append").partitionBy(*partition_by, "batch_id").parquet(target)
    if not distinct:
        rows.unpersist()


def landed_near(rows: DataFrame, target: str, columns: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame | None:
    """Landed rows that can collide with ``rows``: in the same folders, and between the smallest and largest value of every column.

    One row with the folders' values and the bounds reaches the driver. Only
    the folders named by these values are listed; the bounds select Parquet row
    groups by their statistics.
    """
    spark, schema = rows.sparkSession, T.StructType([*rows.schema.fields, T.StructField("batch_id", T.LongType())])
    ranges = [c for c in columns if c not in partition_by]
    found = rows.agg(
        *[F.collect_set(F.coalesce(F.col(c).cast("string"), F.lit(NULL_FOLDER))).alias(c) for c in partition_by],
        *[F.min(c).alias(f"low_{c}") for c in ranges], *[F.max(c).alias(f"high_{c}") for c in ranges],
    ).first()
    # Characters that folder names may escape match anything: more folders than needed are harmless.
    folders = [f"{c}={{{','.join(sorted({re.sub(r'[^A-Za-z0-9_.-]+', '*', v) for v in found[c]}))}}}" for c in partition_by]
    landed = read_if_exists(spark, "/".join([target, *folders]), schema, target)
    for c in ranges if landed is not None else []:
        landed = landed.filter(F.col(c).between(F.lit(found[f"low_{c}"]), F.lit(found[f"high_{c}"])) | F.col(c).isNull())
    return landed


def writer_of(checkpoint: str) -> str:
    """Short name of the query that keeps its progress in ``checkpoint``, fit for a folder name."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:16]


def batch_folder(target: str, writer: str, batch_id: int) -> str:
    return f"{target}/writer={writer}/batch_id={batch_id}"


def write_batch(batch: DataFrame, batch_id: int, target: str, writer: str, key: Sequence[str] = ()) -> None:
    """Write a batch's rows into the folder of its ``writer`` and number, each ``key`` once; a replay adds only what is missing.

    Without a ``key`` the batch is a single row. Queries that write to one
    target have names of their own, so none takes another's batch for a replay.
    """
    folder = batch_folder(target, writer, batch_id)
    written = read_if_exists(batch.sparkSession, folder, batch.schema)
    if written is not None:
        if key:
            batch = without_present(batch, written, key)
        elif not written.isEmpty():
            return
    batch.withColumn("written", F.current_timestamp()).write.mode("append").parquet(folder)


# Batches of several writers follow one another by the time at which they were written.
_AGE = ("written", "batch_id", "writer")


def latest_per_key(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame | None:
    """Every ``key``'s row in the batch that wrote it last."""
    df = read_if_exists(spark, path)
    if df is None:
        return None
    columns = [c for c in df.columns if c not in (*key, "written", "writer")]
    return df.groupBy(*key).agg(F.max_by(F.struct(*columns), F.struct(*_AGE)).alias("_row")).select(*key, "_row.*")


def last_batch(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the latest batch written to a batch-keyed table."""
    df = read_if_exists(spark, path)
    if df is None:
        return None
    top = df.agg(F.max_by(F.struct("writer", "batch_id"), F.struct(*_AGE)).alias("_top")).select("_top.*")
    return df.join(top, ["writer", "batch_id"]).drop("writer", "written")


def sink_append(stream: DataFrame, checkpoint: str, fmt: str = "console", path: str | None = None, available_now: bool = False):
    """Emit each new row once (append mode); the console shows cells untruncated."""
    w = stream.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    if fmt == "console":
        w = w.option("truncate", "false")
    if path is not None:
        w = w.option("path", path)
    return (w.trigger(availableNow=True) if available_now else w).start()


def sink_complete(aggregate: DataFrame, checkpoint: str, fmt: str = "console", query_name: str | None = None, available_now: bool = False):
    """Emit the whole aggregate after every micro-batch (complete mode)."""
    w = aggregate.writeStream.outputMode("complete").format(fmt).option("checkpointLocation", checkpoint)
    if fmt == "console":
        w = w.option("truncate", "false")
    if query_name is not None:
        w = w.queryName(query_name)
    return (w.trigger(availableNow=True) if available_now else w).start()
