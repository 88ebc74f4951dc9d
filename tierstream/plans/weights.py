"""Jobs over the model-weights topic (``weight_feed``): the cloud side of the federated model.

The cloud's global weight is the unweighted mean of every weight message, so
replayed micro-batches (a payload republished under the next offset) move it;
the replay jobs find those by an equi-join of each message with the one at
``offset - 1`` of the same log, which spreads evenly over the cluster instead of
sorting each log in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierstream.functions.numeric import exact_mean, exact_sum, joined_sum, large_sum
from tierstream.functions.timeparts import utc_date
from tierstream.operators.decode import decode_weights
from tierstream.plans import sqltext as sql
from tierstream.sources.feeds import distinct_messages, read_feed_table

WEIGHT_TABLE = "weight_feed"


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded weight messages, one row per distinct message."""
    return distinct_messages(decode_weights(read_feed_table(spark, data_dir, WEIGHT_TABLE)))


def global_weight(messages: DataFrame) -> DataFrame:
    """One row: weights counted and their unweighted, unrounded mean (NULL if none)."""
    return messages.agg(F.count("weight").alias("messages"), exact_mean("weight").alias("global_weight"))


def cloud_global_model_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global weight over every weight message (the batch form of the cloud job)."""
    return global_weight(weights(spark, data_dir))


def with_republished(msgs: DataFrame) -> DataFrame:
    """Add ``republished``: the message at ``offset - 1`` of the same log has byte-identical value."""
    prev = msgs.select(
        "topic", "partition", (F.col("offset") + 1).alias("offset"), "value", F.lit(True).alias("republished")
    ).filter(F.col("value").isNotNull())
    return msgs.join(prev, ["topic", "partition", "offset", "value"], "left").withColumn(
        "republished", F.coalesce(F.col("republished"), F.lit(False))
    )


def global_weight_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global weight that skips payloads republished verbatim under the next offset."""
    feed = read_feed_table(spark, data_dir, WEIGHT_TABLE)
    msgs = distinct_messages(feed.select("topic", "partition", "offset", "ts", "value"))
    # Each message is compared with its predecessor by a self-join: decode once.
    decoded = decode_weights(msgs, keep_value=True).checkpoint()
    return global_weight(with_republished(decoded).filter(~F.col("republished")))


def weight_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node id: weight messages and how many repeat the previous message verbatim."""
    feed = read_feed_table(spark, data_dir, WEIGHT_TABLE)
    msgs = distinct_messages(feed.select("topic", "partition", "offset", "ts", "value"))
    # Each message is compared with its predecessor by a self-join: decode once.
    decoded = decode_weights(msgs, keep_value=True).checkpoint()
    flagged = with_republished(decoded).filter(F.col("is_object") & F.col("node_id").isNotNull())
    return flagged.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("republished").alias("republished")
    )


def weights_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node: usable weights sent, their mean, zero weights, latest weight and first/last broker time."""
    w = weights(spark, data_dir).filter(F.col("node_id").isNotNull() & F.col("weight").isNotNull())
    return w.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("messages"),
        exact_mean("weight").alias("mean_weight"),
        F.count_if(F.col("weight") == 0).alias("zero_weights"),
        F.max_by("weight", F.struct("ts", "partition", "offset")).alias("latest_weight"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def global_weight_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cloud's global weight as it stood after each daily round of weight messages."""
    w = weights(spark, data_dir).withColumn("round_date", utc_date("ts"))
    per_round = w.groupBy("round_date").agg(
        F.count("weight").alias("_n"), exact_sum("weight").alias("_s"), large_sum("weight").alias("_l")
    )
    upto = Window.orderBy("round_date").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_n").over(upto)
    return per_round.select(
        "round_date",
        total.alias("messages_total"),
        F.when(total > 0, joined_sum(F.sum("_s").over(upto), F.sum("_l").over(upto)) / total).alias("global_weight"),
    )


# DuckDB SQL (views named after the tables) stating independently what each job returns.
_WEIGHT_FIELDS = {"node_id": "string", "fog_id": "string", "weight": "double", "samples": "long"}
_W = sql.decoded("weight_feed", _WEIGHT_FIELDS, keep_value=True)
_NODE_ID = "coalesce(node_id, fog_id)"
_REPUBLISHED = """EXISTS (SELECT 1 FROM dec p WHERE p.topic = d.topic AND p."partition" = d."partition"
                          AND p."offset" = d."offset" - 1 AND p.value = d.value)"""

CLOUD_GLOBAL_MODEL_SQL = f"""WITH {_W}
SELECT count(weight) AS messages, {sql.exact_mean('weight')} AS global_weight FROM dec"""

GLOBAL_WEIGHT_DEDUPLICATED_SQL = f"""WITH {_W}
SELECT count(weight) AS messages, {sql.exact_mean('weight')} AS global_weight
FROM dec d WHERE NOT {_REPUBLISHED}"""

WEIGHT_REPLAY_AUDIT_SQL = f"""WITH {_W}
SELECT {_NODE_ID} AS node_id, count(*) AS messages, count(*) FILTER (WHERE {_REPUBLISHED}) AS republished
FROM dec d WHERE is_object AND {_NODE_ID} IS NOT NULL GROUP BY 1"""

WEIGHTS_BY_NODE_SQL = f"""WITH {_W},
usable AS (SELECT *, {_NODE_ID} AS nid FROM dec WHERE {_NODE_ID} IS NOT NULL AND weight IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY nid ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn FROM usable)
SELECT nid AS node_id, count(*) AS messages, {sql.exact_mean('weight')} AS mean_weight,
       count(*) FILTER (WHERE weight = 0) AS zero_weights, max(CASE WHEN rn = 1 THEN weight END) AS latest_weight,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ranked GROUP BY nid"""

GLOBAL_WEIGHT_BY_ROUND_SQL = f"""WITH {_W},
per_round AS (
  SELECT {sql.utc_date('ts')} AS round_date, count(weight) AS n, sum(CAST(weight AS {sql.SUM_DECIMAL})) AS s
  FROM dec GROUP BY 1
)
SELECT round_date, CAST(sum(n) OVER w AS BIGINT) AS messages_total,
       CASE WHEN sum(n) OVER w > 0 THEN CAST(CAST(sum(s) OVER w AS VARCHAR) AS DOUBLE) / sum(n) OVER w END AS global_weight
FROM per_round WINDOW w AS (ORDER BY round_date ROWS UNBOUNDED PRECEDING)"""

LAND_WEIGHT_MESSAGES_SQL = f"""WITH {_W}
SELECT topic, "partition", "offset", ts, {_NODE_ID} AS node_id, weight, samples
FROM dec WHERE is_object AND {_NODE_ID} IS NOT NULL AND weight IS NOT NULL"""
