"""Streaming jobs run over a landed feed table.

Each function starts the job on ``<data_dir>/<feed>.parquet`` as a file stream
(``availableNow``: every file present, then stop), with its checkpoint and
outputs in a new folder under the shared checkpoint folder, waits for it, and
returns the job's output table as it stands at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierstream.operators import monitor as M
from tierstream.operators.decode import decode_sensors, decode_transactions, decode_weights
from tierstream.plans import sqltext as sql
from tierstream.session import table_path, work_dir
from tierstream.sources.feeds import MESSAGE_KEY, stream_feed
from tierstream.sources.transport import FileTopics, read_topic
from tierstream.streaming import alerts, landing, models, monitor
from tierstream.streaming.sinks import last_batch, latest_per_key, or_empty, read_if_exists, sink_append

_DECODERS = {"txn_feed": decode_transactions, "sensor_feed": decode_sensors, "weight_feed": decode_weights}
_KEY = "topic string, partition int, offset bigint"
_TRANSACTION = "transaction_id bigint, amount double, edge_node string, fraud int, score double, timestamp double"
_ENRICHED = (
    f"{_TRANSACTION}, risk_score double, currency string, channel string, country string, status string, "
    "device string, operator string, hour int, day int, month int, latency_ms int"
)


def _feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_feed(spark, table_path(data_dir, table))


def _run(query) -> None:
    query.awaitTermination()


def _output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return or_empty(spark, read_if_exists(spark, path), schema)


def _landed(spark: SparkSession, data_dir: str, table: str, run: str) -> DataFrame:
    """Land the feed exactly once as typed columns (first stage), then stream the landed files (second stage)."""
    decode = _DECODERS[table]
    _run(landing.dedupe_messages(_feed(spark, data_dir, table), f"{run}/landed", f"{run}/checkpoint-landing", True, decode))
    return landing.read_landed_stream(spark, f"{run}/landed", decode=decode)


def land_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions table (unknown keys in ``extra``); unusable messages go to quarantine."""
    run = work_dir(spark, "land_transactions")
    _run(landing.land_transactions(_feed(spark, data_dir, "txn_feed"), f"{run}/transactions", f"{run}/quarantine", f"{run}/checkpoint", True))
    return _output(spark, f"{run}/transactions", f"{_KEY}, ts timestamp, {_TRANSACTION}, extra string")


def recover_quarantined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions brought back from quarantine into the typed table, older card schema included.

    Lands the feed, runs the recovery job over what was quarantined, and returns
    the rows of the transactions table that came from there.
    """
    run = work_dir(spark, "recover_quarantined_transactions")
    target, quarantine = f"{run}/transactions", f"{run}/quarantine"
    _run(landing.land_transactions(_feed(spark, data_dir, "txn_feed"), target, quarantine, f"{run}/checkpoint", True))
    schema = f"{_KEY}, {_TRANSACTION}, card_schema boolean"
    if read_if_exists(spark, quarantine) is None:
        return or_empty(spark, None, schema)
    _run(landing.recover_transactions(landing.read_quarantine_stream(spark, quarantine), target, f"{run}/unreadable", f"{run}/checkpoint-recovery", True))
    landed = read_if_exists(spark, target)
    if landed is not None:
        # A file holds what one job landed, so its statistics tell whether it has to be read. Rows without a whole key are left out.
        landed = landed.filter("recovered").dropna(subset=MESSAGE_KEY)
    return or_empty(spark, landed, schema)


def land_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sensor readings table; unusable messages go to quarantine."""
    run = work_dir(spark, "land_sensor_readings")
    _run(landing.land_sensor_readings(_feed(spark, data_dir, "sensor_feed"), f"{run}/readings", f"{run}/quarantine", f"{run}/checkpoint", True))
    schema = f"{_KEY}, ts timestamp, node string, sensor_id string, temperature double, vibration double, label int"
    return _output(spark, f"{run}/readings", schema)


def land_weight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weight messages table; unusable messages go to quarantine."""
    run = work_dir(spark, "land_weight_messages")
    _run(landing.land_weight_messages(_feed(spark, data_dir, "weight_feed"), f"{run}/weights", f"{run}/quarantine", f"{run}/checkpoint", True))
    return _output(spark, f"{run}/weights", f"{_KEY}, ts timestamp, node_id string, weight double, samples bigint")


def dedupe_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions topic landed exactly once per message, payload bytes unchanged."""
    run = work_dir(spark, "dedupe_transaction_messages")
    _run(landing.dedupe_messages(_feed(spark, data_dir, "txn_feed"), f"{run}/messages", f"{run}/checkpoint", True))
    messages = _output(spark, f"{run}/messages", f"{_KEY}, value binary, ts timestamp, timestampType int")
    return messages.withColumnRenamed("ts", "timestamp")


def archive_feeds_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all three topics per topic and UTC day; return a summary per folder."""
    run = work_dir(spark, "archive_feeds_by_day")
    feeds = [_feed(spark, data_dir, t) for t in ("sensor_feed", "weight_feed", "txn_feed")]
    stream = feeds[0].unionByName(feeds[1]).unionByName(feeds[2])
    _run(landing.archive_by_day(stream, f"{run}/archive", f"{run}/checkpoint", True))
    archive = _output(spark, f"{run}/archive", f"{_KEY}, value binary, day date")
    return archive.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def enriched_transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor's durable history: every arriving transaction, enriched, before any filter."""
    run = work_dir(spark, "enriched_transaction_history")
    _run(landing.enriched_history(_feed(spark, data_dir, "txn_feed"), f"{run}/history", f"{run}/checkpoint", True))
    return _output(spark, f"{run}/history", f"{_KEY}, {_ENRICHED}")


def card_transaction_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transactions message decoded with the card schema, each once."""
    run = work_dir(spark, "card_transaction_consumer")
    _run(landing.card_consumer(_feed(spark, data_dir, "txn_feed"), f"{run}/cards", f"{run}/checkpoint", True))
    return _output(spark, f"{run}/cards", f"{_KEY}, Time double, Amount double, Class int, edge_node string")


def _topics(spark: SparkSession, run: str) -> FileTopics:
    """Topics of one run. Publishing nothing makes their folder, so that they can be read before the first message."""
    topics = FileTopics(f"{run}/topics")
    topics.write(spark.createDataFrame([], "topic string, value string"))
    return topics


def _fog(spark: SparkSession, data_dir: str, name: str, strict: bool) -> DataFrame:
    run = work_dir(spark, name)
    topics = _topics(spark, run)
    _run(models.fog_local_model(_landed(spark, data_dir, "sensor_feed", run), topics, f"{run}/model", f"{run}/checkpoint", strict=strict, available_now=True))
    schema = "node_id string, readings bigint, anomalies bigint, avg_temp double, avg_vib double, weight double"
    return or_empty(spark, latest_per_key(spark, f"{run}/model", ["node_id"]), schema)


def node_weight_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weight message the fog job published, per node and micro-batch, read back from the topic.

    Audits what reached the cloud: one row per published message with the
    node, the weight, the samples field and the micro-batch that published it.
    """
    run = work_dir(spark, "node_weight_publications")
    topics = _topics(spark, run)
    _run(models.fog_local_model(_landed(spark, data_dir, "sensor_feed", run), topics, f"{run}/model", f"{run}/checkpoint", available_now=True))
    published = topics.read(spark, [models.WEIGHTS_TOPIC])
    return published.select(
        F.get_json_object("value", "$.node_id").alias("node_id"),
        "batch_id",
        F.get_json_object("value", "$.weight").cast("double").alias("weight"),
        F.get_json_object("value", "$.samples").cast("bigint").alias("samples"),
        "value",
    )


def subscribed_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weights as a subscriber of their topic stores them: each published message decoded and appended once."""
    run = work_dir(spark, "subscribed_weights")
    topics = _topics(spark, run)
    _run(models.fog_local_model(_landed(spark, data_dir, "sensor_feed", run), topics, f"{run}/model", f"{run}/checkpoint", available_now=True))
    messages = read_topic(spark, topics, [models.WEIGHTS_TOPIC]).withColumn("value", F.col("value").cast("binary"))
    received = decode_weights(messages).select("node_id", "weight", "samples")
    _run(sink_append(received, f"{run}/checkpoint-subscriber", "parquet", f"{run}/received", available_now=True))
    return _output(spark, f"{run}/received", "node_id string, weight double, samples bigint")


def fog_local_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fog job over every node topic: final local model per node; weights published per micro-batch."""
    return _fog(spark, data_dir, "fog_local_model", strict=False)


def fog_local_model_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fog job that fails instead of publishing a weight from a missing mean."""
    return _fog(spark, data_dir, "fog_local_model_strict", strict=True)


def cloud_global_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud job: the global weight after the last micro-batch."""
    run = work_dir(spark, "cloud_global_model")
    _run(models.cloud_global_model(_landed(spark, data_dir, "weight_feed", run), f"{run}/global", f"{run}/checkpoint", available_now=True))
    result = or_empty(spark, last_batch(spark, f"{run}/global"), "messages bigint, global_weight double")
    return result.agg(F.coalesce(F.max("messages"), F.lit(0)).alias("messages"), F.max("global_weight").alias("global_weight"))


def fog_jobs_to_cloud(spark: SparkSession, data_dir: str, jobs: int = 2) -> DataFrame:
    """The sensor side end to end: independent fog jobs publish to one topic, which the cloud job averages.

    Per node: how many weights it published, their mean, the last one, and the
    cloud's global weight after its last micro-batch.
    """
    run = work_dir(spark, "fog_jobs_to_cloud")
    topics = _topics(spark, run)
    for query in models.fog_jobs(_landed(spark, data_dir, "sensor_feed", run), topics, run, jobs, available_now=True):
        _run(query)
    _run(models.cloud_from_topics(spark, topics, f"{run}/global", f"{run}/checkpoint-cloud", available_now=True))
    cloud = or_empty(spark, last_batch(spark, f"{run}/global"), "messages bigint, global_weight double").first()
    published = models.published_weights(topics.read(spark, [models.WEIGHTS_TOPIC]))
    return published.withColumn("global_weight", F.lit(cloud.global_weight if cloud else None).cast("double"))


def silent_fog_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a fog node received readings but published no weight until six hours later."""
    run = work_dir(spark, "silent_fog_nodes")
    sensors = _landed(spark, data_dir, "sensor_feed", f"{run}/sensors")
    weights = _landed(spark, data_dir, "weight_feed", f"{run}/weights")
    _run(alerts.silent_nodes(sensors, weights, f"{run}/alerts", f"{run}/checkpoint", available_now=True))
    return _output(spark, f"{run}/alerts", "node_id string, hour_start timestamp, readings bigint")


def stream_local_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running means per node; the final state after the whole feed."""
    run = work_dir(spark, "stream_local_means")
    _run(models.stream_local_means(_landed(spark, data_dir, "sensor_feed", run), f"{run}/means", f"{run}/checkpoint", available_now=True))
    schema = "node string, readings bigint, avg_temp double, avg_vib double"
    return or_empty(spark, latest_per_key(spark, f"{run}/means", ["node"]), schema)


def stream_fraud_kpis(
    spark: SparkSession, data_dir: str, classes: Sequence[int] = M.DEFAULT_CLASSES, agencies: Sequence[str] = M.DEFAULT_AGENCIES
) -> DataFrame:
    """The monitor's KPI row after the last micro-batch of the live stream."""
    run = work_dir(spark, "stream_fraud_kpis")
    _run(monitor.stream_fraud_kpis(_landed(spark, data_dir, "txn_feed", run), f"{run}/kpis", f"{run}/checkpoint", classes, agencies, available_now=True))
    schema = "n_transactions bigint, n_frauds bigint, total_amount double, active_agencies bigint"
    kpis = or_empty(spark, last_batch(spark, f"{run}/kpis"), schema)
    return kpis.agg(*[F.coalesce(F.max(c), F.lit(0).cast(kpis.schema[c].dataType)).alias(c) for c in kpis.columns])


def stream_latest_rows(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    """The monitor's latest passing rows, as the snapshot of the last micro-batch."""
    run = work_dir(spark, "stream_latest_rows")
    _run(monitor.stream_latest_rows(_feed(spark, data_dir, "txn_feed"), f"{run}/latest", f"{run}/checkpoint", n=n, available_now=True))
    schema = (
        f"pos int, {_KEY}, ts timestamp, transaction_id bigint, amount double, edge_node string, fraud int, "
        "risk_score double, status string"
    )
    return or_empty(spark, last_batch(spark, f"{run}/latest"), schema)


def stream_window_counts_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute event-time fraud counts finalised by a ten-minute watermark (late events dropped)."""
    run = work_dir(spark, "stream_window_counts_with_watermark")
    _run(monitor.stream_window_counts(_landed(spark, data_dir, "txn_feed", run), f"{run}/windows", f"{run}/checkpoint", available_now=True))
    schema = "window_start timestamp, window_end timestamp, transactions bigint, frauds bigint, total_amount double"
    return _output(spark, f"{run}/windows", schema)


def upsert_transactions_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions keyed by id (latest message by arrival wins) with their version counts."""
    run = work_dir(spark, "upsert_transactions_by_id")
    _run(monitor.upsert_by_id(_feed(spark, data_dir, "txn_feed"), f"{run}/log", f"{run}/checkpoint", True))
    schema = f"{_TRANSACTION}, ts timestamp, partition int, offset bigint, versions bigint"
    return or_empty(spark, monitor.current_table(spark, f"{run}/log"), schema)


# DuckDB SQL (views named after the tables) stating independently what each job returns.
_TXN = sql.decoded("txn_feed", sql.TRANSACTION_FIELDS, keep_value=True)
_CARD = sql.decoded("txn_feed", {"Time": "double_nan", "Amount": "double_nan", "Class": "int", "edge_node": "string"})
_RISK = sql.py_round("(fraud * 25.0 + amount / 200.0)", 2)
_STATUS = "CASE WHEN fraud > 0 THEN 'BLOCKED' WHEN fraud <= 0 THEN 'APPROVED' END"

DEDUPE_TRANSACTION_MESSAGES_SQL = """SELECT topic, "partition", "offset", min(value) AS value, min("timestamp") AS "timestamp",
       min(timestampType) AS timestampType
FROM txn_feed GROUP BY topic, "partition", "offset"
"""

CARD_TRANSACTION_CONSUMER_SQL = f"""WITH {_CARD}
SELECT topic, "partition", "offset", "Time", "Amount", "Class", edge_node FROM dec"""

ENRICHED_TRANSACTION_HISTORY_SQL = f"""WITH {_TXN}
SELECT topic, "partition", "offset", transaction_id, amount, edge_node, fraud, score, "timestamp",
       {_RISK} AS risk_score, 'MRU' AS currency, 'Mobile' AS channel, 'Mauritania' AS country, {_STATUS} AS status,
       'Android' AS device, 'Mobile Money' AS operator, {sql.epoch_hour('"timestamp"')} AS hour,
       CAST(day({sql.epoch_date('"timestamp"')}) AS INTEGER) AS day, CAST(month({sql.epoch_date('"timestamp"')}) AS INTEGER) AS month,
       CAST(50 + 20 * fraud AS INTEGER) AS latency_ms
FROM dec"""

STREAM_LATEST_ROWS_SQL = f"""WITH {_TXN},
latest AS (
  SELECT * FROM dec WHERE fraud IN (0, 1, 2, 3) AND edge_node IN ('nouakchott', 'rosso', 'kaedi')
  ORDER BY ts DESC, "partition" DESC, "offset" DESC LIMIT 40
)
SELECT CAST(row_number() OVER (ORDER BY ts, "partition", "offset") AS INTEGER) AS pos, topic, "partition", "offset", ts,
       transaction_id, amount, edge_node, fraud, {_RISK} AS risk_score, {_STATUS} AS status
FROM latest"""

UPSERT_TRANSACTIONS_BY_ID_SQL = f"""WITH {_TXN},
usable AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY transaction_id) AS versions
  FROM dec WHERE is_object AND transaction_id IS NOT NULL AND amount IS NOT NULL AND fraud IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT transaction_id, amount, edge_node, fraud, score, "timestamp", ts, "partition", "offset", versions
FROM usable WHERE rn = 1"""

ARCHIVE_FEEDS_BY_DAY_SQL = """WITH feeds AS (
  SELECT topic, "partition", "offset", min(value) AS value, min("timestamp") AS ts FROM (
    SELECT * FROM txn_feed UNION ALL SELECT * FROM sensor_feed UNION ALL SELECT * FROM weight_feed
  ) GROUP BY 1, 2, 3
)
SELECT topic, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes, min("offset") AS min_offset, max("offset") AS max_offset
FROM feeds GROUP BY 1, 2"""

_SENS = sql.decoded("sensor_feed", sql.SENSOR_FIELDS)

LAND_SENSOR_READINGS_SQL = f"""WITH {_SENS}
SELECT topic, "partition", "offset", ts, CASE WHEN starts_with(topic, 'sensor-data-') THEN substr(topic, 13) END AS node,
       sensor_id, temperature, vibration, label
FROM dec WHERE is_object AND sensor_id IS NOT NULL AND (temperature IS NOT NULL OR vibration IS NOT NULL)"""
