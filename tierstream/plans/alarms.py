"""Watching the sensor side: late or wrong weights and sensors that drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierstream.functions.numeric import decimal_to_double, exact_mean, exact_part, joined_sum, large_part, py_round
from tierstream.operators.blocks import running_values
from tierstream.operators.decode import decode_sensors, decode_weights
from tierstream.operators.sensors import fog_node_of_topic
from tierstream.plans.weights import WEIGHT_TABLE, weights as weight_messages, with_republished
from tierstream.sources.feeds import MESSAGE_KEY, distinct_messages, read_feed_table

LOG = ["topic", "partition"]
BLOCK_OFFSETS = 65_536
_SECOND = 1_000_000
_HOUR = 3600 * _SECOND


def arrival_times(messages: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Add ``arrived``, the greatest broker time (µs) along the log up to each message.

    Producers set the broker time and their clocks may lag; a message can't have
    arrived before those logged ahead of it.
    """
    return running_values(messages, LOG, "offset", {"arrived": ("max", F.unix_micros("ts"))}, block_offsets)


def first_weight_after(readings: DataFrame, weights: DataFrame, block_us: int = _HOUR) -> DataFrame:
    """Add ``included``, the time of the node's first weight at or after a reading's arrival; null if there is none.

    ``readings`` have ``node_id`` and ``arrived``, ``weights`` have ``node_id``
    and ``ts``. Both are laid on one time axis and the nearest later weight is
    carried backwards along it, so no reading is paired with several weights.
    """
    sent = weights.select("node_id", F.unix_micros("ts").alias("arrived"), F.unix_micros("ts").alias("_sent"))
    axis = readings.withColumn("_sent", F.lit(None).cast("bigint")).unionByName(sent, allowMissingColumns=True)
    axis = running_values(axis, ["node_id"], "arrived", {"included": ("min", F.col("_sent"))}, block_us, backwards=True)
    return axis.where("_sent IS NULL").drop("_sent")


def weight_latency_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fog node: readings, how many no weight includes yet, and the delay of the others until a weight included them.

    Weights of 0 and republished ones are left out, as they include nothing new.
    """
    measured = F.col("temperature").isNotNull() | F.col("vibration").isNotNull()
    feed = decode_sensors(read_feed_table(spark, data_dir, "sensor_feed")).select(*MESSAGE_KEY, "ts", measured.alias("measured"))
    messages = distinct_messages(feed.withColumn("node_id", fog_node_of_topic()).where("node_id IS NOT NULL"))
    readings = arrival_times(messages).where("measured").select("node_id", "arrived", F.unix_micros("ts").alias("taken"))

    raw = distinct_messages(read_feed_table(spark, data_dir, WEIGHT_TABLE).select(*MESSAGE_KEY, "ts", "value"))
    # Each message is compared with the one before it by a self-join: decode once.
    weights = with_republished(decode_weights(raw, keep_value=True).checkpoint())
    weights = weights.where("node_id IS NOT NULL AND weight != 0 AND NOT republished")

    delay = F.col("included") - F.col("taken")
    return first_weight_after(readings, weights).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("included").isNull()).alias("waiting"),
        (decimal_to_double(F.sum(delay.cast("decimal(38,0)"))) / F.count(delay) / F.lit(float(_SECOND))).alias("mean_delay"),
        (F.max(delay) / F.lit(float(_SECOND))).alias("max_delay"),
    )


def audited_weights(readings: DataFrame, weights: DataFrame, block_us: int = _HOUR, tolerance: float = 0.0001) -> DataFrame:
    """Add to each published weight how many messages its node had received by then and the weight they give.

    ``readings`` have ``node_id``, ``arrived`` (µs), ``temperature`` and
    ``vibration``; ``weights`` have ``node_id``, ``ts`` and ``weight``. Both are
    laid on one time axis with running totals of the readings, so no weight sums
    its node's readings again. Without any message, the expected weight is null.
    """
    sent = weights.withColumns({"arrived": F.unix_micros("ts"), "_sent": F.lit(True)})
    axis = readings.select("node_id", "arrived", "temperature", "vibration").unionByName(sent, allowMissingColumns=True)
    measures = ("temperature", "vibration")
    totals = {"received": ("sum", F.when(F.col("_sent"), 0).otherwise(1).cast("bigint"))}
    for m in measures:
        totals |= {
            f"_n_{m}": ("sum", F.col(m).isNotNull().cast("bigint")),
            f"_sum_{m}": ("sum", exact_part(m)),
            f"_large_{m}": ("sum", large_part(m)),
        }
    audited = running_values(axis, ["node_id"], "arrived", totals, block_us).where("_sent")
    means = [F.when(F.col(f"_n_{m}") > 0, joined_sum(f"_sum_{m}", f"_large_{m}") / F.col(f"_n_{m}")).otherwise(0.0) for m in measures]
    expected = F.when(F.col("received") > 0, (means[0] + F.lit(100.0) * means[1]) / F.lit(2.0))
    audited = audited.withColumn("expected_weight", expected)
    agrees = F.abs(F.col("weight") - F.col("expected_weight")) < F.lit(tolerance)
    return audited.select(*weights.columns, "received", "expected_weight", agrees.alias("agrees"))


def published_weight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published weight against the one that its node's messages up to then give.

    A node that lost its state or sends wrong weights disagrees. Weights of 0
    and republished ones are checked too. Later messages change no row.
    """
    feed = decode_sensors(read_feed_table(spark, data_dir, "sensor_feed")).withColumn("node_id", fog_node_of_topic())
    messages = feed.where("node_id IS NOT NULL").select(*MESSAGE_KEY, "ts", "node_id", "temperature", "vibration")
    published = weight_messages(spark, data_dir).where("node_id IS NOT NULL AND weight IS NOT NULL")
    audited = audited_weights(arrival_times(distinct_messages(messages)), published.select(*MESSAGE_KEY, "ts", "node_id", "weight"))
    return audited.drop("ts")


#: Per measure: digits of a reading, what it may lie above the usual level for free, and the sum that raises an alarm.
DRIFT_RULES = {"temperature": (2, "2", "20"), "vibration": (3, "0.01", "0.1")}
_EXACT = "decimal(38,3)"
# Readings beyond this size count as this size, which exact sums can hold.
_LARGEST = 1e28


def _exact(value: Column) -> Column:
    return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(-_LARGEST)), F.lit(_LARGEST))).cast(_EXACT)


def drift_alarms(readings: DataFrame, rules: dict[str, tuple[int, str, str]] = DRIFT_RULES, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Alarms of a cumulative sum (CUSUM) per log and measure: one row from the rise of the sum above 0 to its return.

    The sum adds what a reading exceeds the measure's mean plus a slack by, and
    never falls below 0. That is the running sum of these excesses minus its
    lowest value so far, and both are found for all parts of a log at once.
    ``readings`` have ``topic``, ``partition``, ``offset`` and the measures;
    null readings are skipped. All measures of a reading stay in one row until
    the alarms are gathered.
    """
    rows = readings.select(*MESSAGE_KEY, *[_exact(py_round(m, digits)).alias(m) for m, (digits, _, _) in rules.items()])
    means = rows.groupBy(*LOG).agg(*[exact_mean(F.col(m).cast("double")).alias(f"_mean_{m}") for m in rules])
    levels = means.select(*LOG, *[_exact(py_round(f"_mean_{m}", digits)).alias(f"_level_{m}") for m, (digits, _, _) in rules.items()])
    # One row per log, so that no log's readings meet in one task.
    rows = rows.join(F.broadcast(levels), LOG)
    excess = {m: (F.col(m) - F.col(f"_level_{m}") - F.lit(slack).cast(_EXACT)).cast(_EXACT) for m, (_, slack, _) in rules.items()}
    rows = rows.select(*MESSAGE_KEY, *[e.alias(m) for m, e in excess.items()])
    rows = running_values(rows, LOG, "offset", {f"total_{m}": ("sum", m) for m in rules}, block_offsets)
    rows = rows.select(*MESSAGE_KEY, *[F.when(F.col(m).isNotNull(), F.col(f"total_{m}")).alias(m) for m in rules])
    rows = running_values(rows, LOG, "offset", {f"lowest_{m}": ("min", m) for m in rules}, block_offsets)
    rows = rows.select(*MESSAGE_KEY, *[(F.col(m) - F.least(f"lowest_{m}", F.lit(0).cast(_EXACT))).alias(m) for m in rules])
    at_zero = {f"rose_after_{m}": ("max", F.when(F.col(m) == 0, F.col("offset"))) for m in rules}
    rows = running_values(rows, LOG, "offset", at_zero, block_offsets, strict=True)
    measures = [
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("height"), F.col(f"rose_after_{m}").alias("rose_after"), F.lit(limit).cast(_EXACT).alias("limit"))
        for m, (_, _, limit) in rules.items()
    ]
    log = [*LOG, "measure"]
    return (
        rows.select(*MESSAGE_KEY, F.explode(F.array(*measures)).alias("_m"))
        .select(*MESSAGE_KEY, "_m.*")
        .where("height IS NOT NULL")
        .groupBy(*log, "rose_after")
        .agg(
            F.min("offset").alias("onset"),
            F.min(F.when(F.col("height") > F.col("limit"), F.col("offset"))).alias("raised"),
            F.min(F.when(F.col("height") == 0, F.col("offset"))).alias("ended"),
            decimal_to_double(F.max("height")).alias("peak"),
        )
        .where("raised IS NOT NULL")
        .select(*log, "onset", "raised", "ended", "peak")
    )


def sensor_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose temperature or vibration stayed above its usual level, even if no single reading was out of bounds."""
    readings = decode_sensors(read_feed_table(spark, data_dir, "sensor_feed"))
    return drift_alarms(distinct_messages(readings.select(*MESSAGE_KEY, "temperature", "vibration")))
