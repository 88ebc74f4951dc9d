"""Session helpers: where jobs keep their outputs and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

APP_FOLDER = "tierstream"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, written tables and lineage cuts all live under it, so
    every executor and a restarted driver see the same files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/{APP_FOLDER}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of ``table`` stored as ``<table>.parquet`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
