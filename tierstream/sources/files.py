"""CSV datasets and their per-agency shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV with a header; types are inferred unless a schema is given."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV dataset with a header into a new folder (an existing path is an error, never replaced)."""
    df.write.mode("errorifexists").option("header", "true").csv(path)


def write_shards(df: DataFrame, path: str, by: str = "edge_node") -> None:
    """One CSV folder per shard (``<path>/<by>=<shard>``) with a header, in a new folder.

    Each run writes its own folder, so a rerun with the same seed writes the
    same rows to each shard without removing anything.
    """
    df.write.mode("errorifexists").option("header", "true").partitionBy(by).csv(path)


def scan_shards(spark: SparkSession, path: str, by: str = "edge_node", schema: T.StructType | None = None) -> DataFrame:
    """Read every shard folder under ``path``; the folder name gives ``by``."""
    df = scan_csv(spark, path, schema)
    return df.select(F.col(by).cast("string").alias(by), *[c for c in df.columns if c != by])


def scan_agencies(spark: SparkSession, paths: Mapping[str, str], schema: T.StructType | None = None) -> DataFrame:
    """Read one CSV per agency into one table, tagging rows with ``edge_node``; repeats stay."""
    frames = [scan_csv(spark, p, schema).select(F.lit(a).alias("edge_node"), "*") for a, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
