"""Topic logs landed from a message broker.

A feed table has one row per landed message: ``value`` (binary payload),
``topic``, ``partition``, ``offset``, ``timestamp`` (broker create time) and
``timestampType``. Landing is at-least-once, so a message (its
``(topic, partition, offset)``) may appear several times, always as identical
copies.

Readers rename the broker ``timestamp`` to ``ts`` so that it never clashes
with the event ``timestamp`` carried inside transaction payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierstream.session import table_path

MESSAGE_KEY = ["topic", "partition", "offset"]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def _as_messages(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("timestamp", "ts")


#: Session setting, off by default: "true" spreads raw messages over the cluster before they are decoded.
SPREAD_SETTING = "spark.tierstream.spreadFeeds"


def spread_by_message(df: DataFrame) -> DataFrame:
    """Hash-partition raw messages by their key if the session sets ``SPREAD_SETTING``.

    Decoding payloads is CPU-bound, and a feed stored as a few large row groups
    scans in a handful of tasks. Spreading its rows lets every core decode, and
    the per-message dedupe that follows reuses the partitioning. It costs a
    shuffle of the payloads, so leave it off for feeds of many files.
    """
    spark = df.sparkSession
    if spark.conf.get(SPREAD_SETTING, "false").lower() != "true":
        return df
    return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *MESSAGE_KEY)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed feed (Parquet file or folder), broker time as ``ts``."""
    return spread_by_message(_as_messages(spark.read.schema(FEED_SCHEMA).parquet(path)))


def read_feed_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Batch read of ``<data_dir>/<table>.parquet``."""
    return read_feed(spark, table_path(data_dir, table))


def _stream_path(spark: SparkSession, path: str) -> str:
    # The file stream source lists a folder; a single file is addressed by a
    # one-name glob so that nothing else in its folder is picked up. The store
    # that holds the path tells which it is.
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(place) or store.getFileStatus(place).isDirectory():
        return path
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/{{{name}}}"


def stream_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed feed with the declared schema, broker time as ``ts``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _as_messages(reader.parquet(_stream_path(spark, path)))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message ``(topic, partition, offset)``.

    Copies are identical, so any one is kept. Project to the columns a job needs
    before calling this: the shuffle then carries only those, not the payloads.
    """
    return df.dropDuplicates(MESSAGE_KEY)


def node_of_topic(topic, prefix: str = "sensor-data-"):
    """Text of the topic after ``prefix`` (``sensor-data-node-7`` -> ``node-7``); NULL otherwise."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.when(t.startswith(prefix), F.substring(t, len(prefix) + 1, 1 << 30))
