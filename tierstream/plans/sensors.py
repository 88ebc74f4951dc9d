"""Jobs over the per-node sensor topics (``sensor_feed``).

Readings are decoded before they are reduced to one row per message, so the
dedupe shuffle carries a handful of typed columns, not payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierstream.functions.numeric import exact_part, exact_sum, joined_sum, large_part, large_sum, nan_to_null, weight_of
from tierstream.functions.timeparts import utc_date, utc_hour_start
from tierstream.operators import sensors as S
from tierstream.operators.decode import SENSOR_KINDS, decode_sensors, encode_messages
from tierstream.operators.running import running_totals
from tierstream.plans import sqltext as sql
from tierstream.session import work_dir
from tierstream.sources.feeds import distinct_messages, read_feed_table
from tierstream.sources.transport import FileTopics

SENSOR_TABLE = "sensor_feed"


def readings(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Decoded readings that pass ``where``, one row per distinct message (junk kept with NULL fields).

    The filter runs before the dedupe, so only readings that pass are shuffled.
    """
    rows = decode_sensors(read_feed_table(spark, data_dir, SENSOR_TABLE))
    return distinct_messages(rows if where is None else rows.filter(where))


def route_sensor_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Producer stage: round, relabel and route each reading to its own node's topic.

    The routed messages are published to file topics under ``out_dir`` (a new
    folder under the shared checkpoint folder by default); the returned table
    lists every routed message with its source key.
    """
    r = readings(spark, data_dir, F.col("is_object") & F.col("sensor_id").isNotNull())
    r = S.round_measures(r).withColumn("label", S.rule_label())
    routed = r.select(
        "topic", "partition", "offset",
        S.route_by_node(r).alias("out_topic"),
        "sensor_id", "temperature", "vibration", F.col("label").cast("int").alias("label"),
    ).withColumn("value", encode_messages(r, ["sensor_id", "temperature", "vibration", "label"]))
    # Computed once (lineage cut in the shared checkpoint folder), then published and returned.
    routed = routed.checkpoint()
    out = out_dir or work_dir(spark, "route_sensor_readings")
    FileTopics(f"{out}/topics").write(routed.select(F.col("out_topic").alias("topic"), "value"))
    return routed


def misrouted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrived on another topic than the one their sensor id names (exact comparison)."""
    misrouted = F.col("is_object") & (F.concat(F.lit(S.TOPIC_PREFIX), F.col("sensor_id")) != F.col("topic"))
    r = readings(spark, data_dir, misrouted)
    return r.select("topic", "partition", "offset", "ts", "sensor_id")


def sensor_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose producer label is missing or disagrees with the anomaly rule."""
    bad = F.col("is_object") & (F.col("label").isNull() | (F.col("label") != S.rule_label()))
    r = readings(spark, data_dir, bad).withColumn("rule_label", S.rule_label())
    return r.select(
        "topic", "partition", "offset", "sensor_id", "temperature", "vibration",
        F.col("label").alias("given_label"), F.col("rule_label").cast("int").alias("rule_label"),
    )


def sensor_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node: readings, and those with temperature or vibration outside the producer's ranges."""
    r = readings(spark, data_dir).withColumn("node", S.node_of("topic")).filter(F.col("node").isNotNull())
    (t_lo, t_hi), (v_lo, v_hi) = S.TEMPERATURE_RANGE, S.VIBRATION_RANGE
    t, v = F.col("temperature"), F.col("vibration")
    return r.groupBy("node").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if((t < t_lo) | (t > t_hi)).alias("temp_out"),
        F.count_if((v < v_lo) | (v > v_hi)).alias("vib_out"),
    )


def anomaly_rate_by_node_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node and UTC hour of the broker time: readings, anomalies (rounded measures) and the rate."""
    r = readings(spark, data_dir).withColumn("node", S.node_of("topic")).filter(F.col("node").isNotNull())
    agg = r.groupBy("node", utc_hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(S.rule_label()).cast("bigint").alias("anomalies")
    )
    return agg.withColumn("rate", F.col("anomalies") / F.col("readings"))


def sensor_means_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local means and weight grouped by the payload's sensor id (NULL is its own group)."""
    r = readings(spark, data_dir, F.col("is_object"))
    means = S.local_means(r, by="sensor_id")
    return S.local_weight(means).select("sensor_id", "readings", "avg_temp", "avg_vib", "weight")


def approx_sensor_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per node: approximate median and 95th percentile of temperature and vibration."""
    r = readings(spark, data_dir).withColumn("node", S.node_of("topic")).filter(F.col("node").isNotNull())
    qt = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    qv = F.percentile_approx("vibration", [0.5, 0.95], accuracy)
    agg = r.groupBy("node").agg(F.count("temperature").alias("n_values"), qt.alias("_t"), qv.alias("_v"))
    return agg.select(
        "node", "n_values",
        F.col("_t")[0].alias("temp_p50"), F.col("_t")[1].alias("temp_p95"),
        F.col("_v")[0].alias("vib_p50"), F.col("_v")[1].alias("vib_p95"),
    )


def _node_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(spark, data_dir).withColumn("node_id", S.fog_node_of_topic("topic")).filter(F.col("node_id").isNotNull())


def fog_local_model_result(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Final per-node local model over the whole feed (the batch form of the fog job)."""
    means = S.local_means(_node_readings(spark, data_dir), by="node_id")
    weighted = S.local_weight_strict(means) if strict else S.local_weight(means)
    return weighted.select("node_id", "readings", "anomalies", "avg_temp", "avg_vib", "weight")


def _round_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node and UTC day of the broker time: counts and exact sums (a small table)."""
    r = _node_readings(spark, data_dir).withColumn("round_date", utc_date("ts"))
    t, v = nan_to_null(F.col("temperature")), nan_to_null(F.col("vibration"))
    return r.groupBy("node_id", "round_date").agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(t).alias("st"), large_sum(t).alias("lt"), F.count(t).alias("ct"),
        exact_sum(v).alias("sv"), large_sum(v).alias("lv"), F.count(v).alias("cv"),
    )


def node_weight_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node and daily round: cumulative readings, means and the weight the node would publish."""
    p = _round_partials(spark, data_dir)
    upto = Window.partitionBy("node_id").orderBy("round_date").rowsBetween(Window.unboundedPreceding, 0)

    def mean(exact: str, large: str, count: str) -> Column:
        n = F.sum(count).over(upto)
        return F.when(n > 0, joined_sum(F.sum(exact).over(upto), F.sum(large).over(upto)) / n)

    cum = p.select(
        "node_id", "round_date",
        F.sum("n").over(upto).alias("readings"),
        mean("st", "lt", "ct").alias("avg_temp"),
        mean("sv", "lv", "cv").alias("avg_vib"),
    )
    return cum.withColumn("weight", weight_of("avg_temp", "avg_vib"))


def federated_model_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rounds: every node with messages publishes its cumulative weight; the global weight
    averages every weight published so far."""
    w = node_weight_trajectory(spark, data_dir)
    per_round = w.groupBy("round_date").agg(
        F.count(F.lit(1)).alias("nodes_published"), exact_sum("weight").alias("_sum"), large_sum("weight").alias("_large")
    )
    upto = Window.orderBy("round_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_round.select(
        "round_date", "nodes_published",
        F.sum("nodes_published").over(upto).alias("messages_total"),
        (joined_sum(F.sum("_sum").over(upto), F.sum("_large").over(upto)) / F.sum("nodes_published").over(upto)).alias("global_weight"),
    )


def sensor_running_means(spark: SparkSession, data_dir: str, block_size: int = 65536) -> DataFrame:
    """For every reading, its log's running count, means and weight up to it in offset order."""
    r = readings(spark, data_dir)
    t, v = nan_to_null(F.col("temperature")), nan_to_null(F.col("vibration"))
    run = running_totals(
        r.select("topic", "partition", "offset", "temperature", "vibration"),
        ["topic", "partition"],
        "offset",
        {
            "run_readings": F.lit(1).cast("bigint"),
            "_st": exact_part(t), "_lt": large_part(t), "_ct": t.isNotNull().cast("bigint"),
            "_sv": exact_part(v), "_lv": large_part(v), "_cv": v.isNotNull().cast("bigint"),
        },
        block_size,
    )
    run = run.withColumns(
        {
            "run_avg_temp": F.when(F.col("_ct") > 0, joined_sum("_st", "_lt") / F.col("_ct")),
            "run_avg_vib": F.when(F.col("_cv") > 0, joined_sum("_sv", "_lv") / F.col("_cv")),
        }
    )
    return run.select(
        "topic", "partition", "offset", "run_readings", "run_avg_temp", "run_avg_vib",
        weight_of("run_avg_temp", "run_avg_vib").alias("run_weight"),
    )


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor topic: messages, landed copies and counts of each kind of defective message."""
    from tierstream.functions import json as J

    raw = read_feed_table(spark, data_dir, SENSOR_TABLE)
    d = J.decode_object("value", SENSOR_KINDS)
    flags = raw.withColumn("_d", d).select(
        "topic", "partition", "offset",
        F.col("_d._object").alias("ok"),
        F.col("_d.sensor_id").alias("sensor_id"),
        F.col("_d.temperature").isNull().alias("bad_t"),
        F.col("_d.vibration").isNull().alias("bad_v"),
        F.coalesce(~F.col("_d.label").isin(0, 1), F.lit(True)).alias("bad_l"),
    )
    per_message = flags.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("ok").alias("ok"), F.first("sensor_id").alias("sensor_id"),
        F.first("bad_t").alias("bad_t"), F.first("bad_v").alias("bad_v"), F.first("bad_l").alias("bad_l"),
    )
    ok = F.col("ok")
    misrouted = ok & F.col("sensor_id").isNotNull() & (F.concat(F.lit(S.TOPIC_PREFIX), F.col("sensor_id")) != F.col("topic"))
    return per_message.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("landed_copies"),
        F.count_if(~ok).alias("undecodable"),
        F.count_if(ok & F.col("sensor_id").isNull()).alias("no_sensor_id"),
        F.count_if(misrouted).alias("misrouted"),
        F.count_if(ok & F.col("bad_t")).alias("bad_temperature"),
        F.count_if(ok & F.col("bad_v")).alias("bad_vibration"),
        F.count_if(ok & F.col("bad_l")).alias("bad_label"),
    )


# DuckDB SQL (views named after the tables) stating independently what each job returns.
_SENS = sql.decoded("sensor_feed", sql.SENSOR_FIELDS)
_NODE = "CASE WHEN starts_with(topic, 'sensor-data-') THEN substr(topic, 13) END"
_FOG = "CASE WHEN starts_with(topic, 'sensor-data-node-') THEN 'fog-' || substr(topic, 18) END"
_RULE = (
    f"CASE WHEN coalesce({sql.py_round('temperature', 2)} > 85, false) "
    f"OR coalesce({sql.py_round('vibration', 3)} > 0.08, false) THEN 1 ELSE 0 END"
)
_RAW_ANOMALY = "CASE WHEN coalesce(temperature > 85, false) OR coalesce(vibration > 0.08, false) THEN 1 ELSE 0 END"

MISROUTED_READINGS_SQL = f"""WITH {_SENS}
SELECT topic, "partition", "offset", ts, sensor_id FROM dec
WHERE is_object AND sensor_id IS NOT NULL AND 'sensor-data-' || sensor_id <> topic"""

SENSOR_LABEL_AUDIT_SQL = f"""WITH {_SENS},
ruled AS (SELECT *, {_RULE} AS rule_label FROM dec WHERE is_object)
SELECT topic, "partition", "offset", sensor_id, temperature, vibration, label AS given_label,
       CAST(rule_label AS INTEGER) AS rule_label
FROM ruled WHERE label IS NULL OR label <> rule_label"""

SENSOR_RANGE_VIOLATIONS_SQL = f"""WITH {_SENS}
SELECT {_NODE} AS node, count(*) AS readings,
       count(*) FILTER (WHERE temperature < 60 OR temperature > 90) AS temp_out,
       count(*) FILTER (WHERE vibration < 0.01 OR vibration > 0.1) AS vib_out
FROM dec WHERE {_NODE} IS NOT NULL GROUP BY 1"""

ANOMALY_RATE_BY_NODE_HOUR_SQL = f"""WITH {_SENS}
SELECT {_NODE} AS node, make_timestamptz(epoch_us(ts) - {sql.pmod('epoch_us(ts)', '3600000000')}) AS hour_start,
       count(*) AS readings,
       CAST(sum({_RULE}) AS BIGINT) AS anomalies, sum({_RULE}) / count(*) AS rate
FROM dec WHERE {_NODE} IS NOT NULL GROUP BY 1, 2"""

SENSOR_MEANS_BY_SENSOR_SQL = f"""WITH {_SENS},
means AS (
  SELECT sensor_id, count(*) AS readings, {sql.exact_mean('temperature')} AS avg_temp,
         {sql.exact_mean('vibration')} AS avg_vib
  FROM dec WHERE is_object GROUP BY sensor_id
)
SELECT sensor_id, readings, avg_temp, avg_vib, {sql.weight('avg_temp', 'avg_vib')} AS weight FROM means"""

FOG_LOCAL_MODEL_SQL = f"""WITH {_SENS},
means AS (
  SELECT {_FOG} AS node_id, count(*) AS readings, CAST(sum({_RAW_ANOMALY}) AS BIGINT) AS anomalies,
         {sql.exact_mean('temperature')} AS avg_temp, {sql.exact_mean('vibration')} AS avg_vib
  FROM dec WHERE {_FOG} IS NOT NULL GROUP BY 1
)
SELECT node_id, readings, anomalies, avg_temp, avg_vib, {sql.weight('avg_temp', 'avg_vib')} AS weight FROM means"""

STREAM_LOCAL_MEANS_SQL = f"""WITH {_SENS}
SELECT {_NODE} AS node, count(*) AS readings, {sql.exact_mean('temperature')} AS avg_temp,
       {sql.exact_mean('vibration')} AS avg_vib
FROM dec WHERE {_NODE} IS NOT NULL GROUP BY 1"""

_PARTIALS = f"""partials AS (
  SELECT {_FOG} AS node_id, {sql.utc_date('ts')} AS round_date, count(*) AS n,
         sum(CAST(temperature AS {sql.SUM_DECIMAL})) AS st, count(temperature) AS ct,
         sum(CAST(vibration AS {sql.SUM_DECIMAL})) AS sv, count(vibration) AS cv
  FROM dec WHERE {_FOG} IS NOT NULL GROUP BY 1, 2
),
trajectory AS (
  SELECT node_id, round_date, sum(n) OVER w AS readings,
         CAST(CAST(sum(st) OVER w AS VARCHAR) AS DOUBLE) / sum(ct) OVER w AS avg_temp,
         CAST(CAST(sum(sv) OVER w AS VARCHAR) AS DOUBLE) / sum(cv) OVER w AS avg_vib
  FROM partials WINDOW w AS (PARTITION BY node_id ORDER BY round_date ROWS UNBOUNDED PRECEDING)
)"""

NODE_WEIGHT_TRAJECTORY_SQL = f"""WITH {_SENS},
{_PARTIALS}
SELECT node_id, round_date, CAST(readings AS BIGINT) AS readings, avg_temp, avg_vib,
       {sql.weight('avg_temp', 'avg_vib')} AS weight
FROM trajectory"""

FEDERATED_MODEL_ROUNDS_SQL = f"""WITH {_SENS},
{_PARTIALS},
per_round AS (
  SELECT round_date, count(*) AS nodes_published,
         sum(CAST({sql.weight('avg_temp', 'avg_vib')} AS {sql.SUM_DECIMAL})) AS s
  FROM trajectory GROUP BY round_date
)
SELECT round_date, nodes_published, CAST(sum(nodes_published) OVER w AS BIGINT) AS messages_total,
       CAST(CAST(sum(s) OVER w AS VARCHAR) AS DOUBLE) / sum(nodes_published) OVER w AS global_weight
FROM per_round WINDOW w AS (ORDER BY round_date ROWS UNBOUNDED PRECEDING)"""

SENSOR_RUNNING_MEANS_SQL = f"""WITH {_SENS},
run AS (
  SELECT topic, "partition", "offset", count(*) OVER w AS run_readings,
         CASE WHEN count(temperature) OVER w > 0
              THEN CAST(CAST(sum(CAST(temperature AS {sql.SUM_DECIMAL})) OVER w AS VARCHAR) AS DOUBLE) / count(temperature) OVER w END AS run_avg_temp,
         CASE WHEN count(vibration) OVER w > 0
              THEN CAST(CAST(sum(CAST(vibration AS {sql.SUM_DECIMAL})) OVER w AS VARCHAR) AS DOUBLE) / count(vibration) OVER w END AS run_avg_vib
  FROM dec WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING)
)
SELECT topic, "partition", "offset", run_readings, run_avg_temp, run_avg_vib,
       {sql.weight('run_avg_temp', 'run_avg_vib')} AS run_weight
FROM run"""

SENSOR_QUALITY_REPORT_SQL = f"""WITH {_SENS},
copies AS (SELECT topic, "partition", "offset", count(*) AS c FROM sensor_feed GROUP BY 1, 2, 3)
SELECT d.topic, count(*) AS messages, CAST(sum(c.c) - count(*) AS BIGINT) AS landed_copies,
       count(*) FILTER (WHERE NOT is_object) AS undecodable,
       count(*) FILTER (WHERE is_object AND sensor_id IS NULL) AS no_sensor_id,
       count(*) FILTER (WHERE is_object AND sensor_id IS NOT NULL AND 'sensor-data-' || sensor_id <> d.topic) AS misrouted,
       count(*) FILTER (WHERE is_object AND temperature IS NULL) AS bad_temperature,
       count(*) FILTER (WHERE is_object AND vibration IS NULL) AS bad_vibration,
       count(*) FILTER (WHERE is_object AND (label IS NULL OR label NOT IN (0, 1))) AS bad_label
FROM dec d JOIN copies c USING (topic, "partition", "offset") GROUP BY d.topic"""
