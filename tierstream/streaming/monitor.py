"""The fraud monitor on the live transactions stream.

* KPIs: the input is the exactly-once landed feed; messages are filtered and
  counted per agency, so the aggregate state has one row per listed agency,
  however many transactions arrive. Each micro-batch rolls those rows up into
  the KPI row, keyed by batch id.
* Latest rows: each micro-batch merges the previous snapshot (n rows) with the
  batch's own top n and keeps the newest n, so state never exceeds n rows; the
  snapshot is written per batch and a replay recomputes the same one.
* Window counts: five-minute event-time windows with a lateness watermark over
  the landed stream, emitted once final (append mode); events later than the
  watermark are dropped.
* Upsert: usable messages are landed exactly once; the current row of every
  ``transaction_id`` is one aggregation over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierstream.functions.numeric import exact_sum, joined_sum, large_sum, money_total
from tierstream.functions.timeparts import epoch_instant, utc_date
from tierstream.operators import monitor as M
from tierstream.operators.decode import decode_transactions, ensure_decoded, usable_transaction
from tierstream.sources.feeds import MESSAGE_KEY, spread_by_message
from tierstream.streaming.models import dedupe_stream
from tierstream.streaming.landing import DAY
from tierstream.streaming.sinks import batch_folder, land_once, last_batch, read_if_exists, write_batch, writer_of

ARRIVAL = ("ts", "partition", "offset")
LATEST_COLUMNS = ["topic", "partition", "offset", "ts", "transaction_id", "amount", "edge_node", "fraud", "risk_score", "status"]


def _start(query_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = query_writer.option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_fraud_kpis(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    classes: Sequence[int] = M.DEFAULT_CLASSES,
    agencies: Sequence[str] = M.DEFAULT_AGENCIES,
    lateness: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the four monitor KPIs current; one KPI row is written per micro-batch."""
    passing = M.filter_transactions(ensure_decoded(dedupe_stream(stream, lateness), decode_transactions), classes, agencies)
    per_agency = passing.groupBy("edge_node").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("fraud") > 0).alias("f"),
        exact_sum("amount").alias("s"),
        large_sum("amount").alias("large"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        kpis = batch.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_transactions"),
            F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("n_frauds"),
            joined_sum(F.round(F.sum("s"), 2), F.coalesce(F.sum("large"), F.lit(0.0))).alias("total_amount"),
            F.count_if(F.col("n") > 0).alias("active_agencies"),
        )
        write_batch(kpis, batch_id, target, writer_of(checkpoint))

    return _start(per_agency.writeStream.outputMode("complete").foreachBatch(handle), checkpoint, available_now)


def stream_latest_rows(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    classes: Sequence[int] = M.DEFAULT_CLASSES,
    agencies: Sequence[str] = M.DEFAULT_AGENCIES,
    n: int = 40,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the ``n`` latest passing transactions as a snapshot per micro-batch (``pos`` 1 oldest)."""
    passing = M.filter_transactions(decode_transactions(stream), classes, agencies)
    rows = M.enrich(passing).select(*LATEST_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, writer = batch.sparkSession, writer_of(checkpoint)
        candidates = batch.dropDuplicates(MESSAGE_KEY).orderBy(*[F.col(c).desc() for c in ARRIVAL]).limit(n)
        # A query with a new checkpoint goes on from the newest snapshot of any other.
        snapshot = read_if_exists(spark, batch_folder(target, writer, batch_id - 1)) if batch_id else last_batch(spark, target)
        if snapshot is not None:
            candidates = candidates.unionByName(snapshot.select(*LATEST_COLUMNS))
        latest = M.latest_rows(candidates.dropDuplicates(MESSAGE_KEY), n, ARRIVAL)
        write_batch(latest.select("pos", *LATEST_COLUMNS), batch_id, target, writer, ["pos"])

    return _start(rows.writeStream.foreachBatch(handle), checkpoint, available_now)


def stream_window_counts(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    width: str = "5 minutes",
    watermark: str = "10 minutes",
    available_now: bool = False,
) -> StreamingQuery:
    """Five-minute event-time fraud counts, finalised once the watermark passes; later events dropped.

    An event is late if it reaches the broker more than ``watermark`` after its
    own time. That rule is tested per message, so the counts do not depend on
    how the stream is cut into micro-batches. An event stamped ahead of its
    arrival counts at its arrival, and so can't close windows that are still
    being filled.
    """
    t = ensure_decoded(stream, decode_transactions).withColumn("event_time", epoch_instant("timestamp")).filter(F.col("event_time").isNotNull())
    late = F.col("event_time") < F.col("ts") - F.expr(f"INTERVAL '{watermark}'")
    t = t.filter(~F.coalesce(late, F.lit(False))).withColumn("event_time", F.least("event_time", "ts"))
    t = t.withWatermark("event_time", watermark)
    counts = t.groupBy(F.window("event_time", width)).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("fraud") > 0).alias("frauds"),
        money_total("amount").alias("total_amount"),
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "transactions", "frauds", "total_amount",
    )
    w = counts.writeStream.outputMode("append").format("parquet").option("path", target)
    return _start(w, checkpoint, available_now)


UPSERT_COLUMNS = ["transaction_id", "amount", "edge_node", "fraud", "score", "timestamp", "ts", "partition", "offset"]


def fold_versions(rows: DataFrame) -> DataFrame:
    """One row per transaction id: the fields of its latest message by arrival, and how many messages it had."""
    latest = F.max_by(F.struct(*UPSERT_COLUMNS), F.struct(*ARRIVAL))
    return rows.groupBy("transaction_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("versions")).select(
        *[F.col(f"_l.{c}").alias(c) for c in UPSERT_COLUMNS], "versions"
    )


def current_table(spark: SparkSession, log: str) -> DataFrame | None:
    """The table keyed by ``transaction_id`` as the messages landed in ``log`` leave it."""
    landed = read_if_exists(spark, log)
    return None if landed is None else fold_versions(landed)


def upsert_by_id(stream: DataFrame, log: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Land usable transactions exactly once in ``log``, from which ``current_table`` takes the latest message of every id.

    Landing the same messages again changes nothing, and incremental runs give
    the same table as one full run.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        usable = decode_transactions(spread_by_message(batch)).filter(F.col("is_object") & usable_transaction())
        land_once(usable.select("topic", *UPSERT_COLUMNS).withColumn(DAY, utc_date("ts")), batch_id, log, MESSAGE_KEY, [DAY])

    return _start(stream.writeStream.foreachBatch(handle), checkpoint, available_now)
