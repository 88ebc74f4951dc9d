"""Landing and producer health reports over the topic logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierstream.functions import json as J
from tierstream.functions.text import canonical_agency_col
from tierstream.operators.decode import TRANSACTION_FIELDS
from tierstream.operators.keys import CARD_ONLY_KEYS, CURRENT_ONLY_KEYS, extra_keys, is_card_schema, present
from tierstream.plans import sqltext as sql
from tierstream.sources.feeds import MESSAGE_KEY, read_feed_table

FEEDS = ("txn_feed", "sensor_feed", "weight_feed")


def _per_message(df: DataFrame, flags: list[str]) -> DataFrame:
    """Collapse landed copies: one row per message with its copies and flags."""
    return df.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(f).alias(f) for f in flags]
    )


def transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, landed copies and counts of each defect in transaction payloads."""
    raw = read_feed_table(spark, data_dir, "txn_feed")
    m = F.col("_m")
    card = is_card_schema(m)
    missing = F.lit(False)
    for k in TRANSACTION_FIELDS:
        missing = missing | ~present(m, k)
    checks = {
        "transaction_id": J.is_integer, "fraud": J.is_integer, "amount": J.is_number,
        "score": J.is_number, "timestamp": J.is_number, "edge_node": J.is_string,
    }
    wrong = F.lit(False)
    for k, ok in checks.items():
        wrong = wrong | (present(m, k) & ~ok(m[k]))
    fraud = F.when(J.is_integer(m["fraud"]), F.try_variant_get(m["fraud"], "$", "decimal(38,0)"))
    flags = raw.withColumn("_m", J.parse_map("value")).select(
        *MESSAGE_KEY,
        m.isNull().alias("undecodable"),
        F.coalesce(card, F.lit(False)).alias("card_schema"),
        F.coalesce(~card & missing, F.lit(False)).alias("missing_field"),
        F.coalesce(wrong, F.lit(False)).alias("wrong_type"),
        J.is_nan(m["amount"]).alias("nan_amount"),
        F.coalesce(~fraud.between(0, 3), F.lit(False)).alias("unlisted_fraud"),
        F.coalesce(F.size(extra_keys(m, TRANSACTION_FIELDS)) > 0, F.lit(False)).alias("extra_keys"),
    )
    names = ["undecodable", "card_schema", "missing_field", "wrong_type", "nan_amount", "unlisted_fraud", "extra_keys"]
    per = _per_message(flags, names)
    ok = ~F.col("undecodable")
    return per.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("landed_copies"),
        F.count_if("undecodable").alias("undecodable"),
        *[F.count_if(ok & F.col(n)).alias(n) for n in names[1:]],
    )


def unknown_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload keys outside the declared transaction schema: messages having each, longest string, first seen."""
    raw = read_feed_table(spark, data_dir, "txn_feed")
    msgs = raw.withColumn("_m", J.parse_map("value")).filter(F.col("_m").isNotNull())
    names = F.array(*[F.lit(k) for k in TRANSACTION_FIELDS])
    entries = msgs.select(*MESSAGE_KEY, "ts", F.explode(F.map_entries(F.map_filter("_m", lambda k, v: ~F.array_contains(names, k)))).alias("e"))
    entries = entries.select(
        *MESSAGE_KEY, "ts", F.col("e.key").alias("key_name"),
        F.when(J.is_string(F.col("e.value")), F.length(F.col("e.value").cast("string"))).alias("chars"),
    )
    # One row per (message, key) first: landed copies and repeated keys count once.
    per_message = entries.groupBy(*MESSAGE_KEY, "key_name").agg(F.max("chars").alias("chars"), F.min("ts").alias("ts"))
    return per_message.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("chars").cast("int").alias("max_chars"),
        F.min("ts").alias("first_ts"),
    )


def card_schema_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency: messages and how many still use the old card schema."""
    raw = read_feed_table(spark, data_dir, "txn_feed")
    m = F.col("_m")
    flags = raw.withColumn("_m", J.parse_map("value")).select(
        *MESSAGE_KEY,
        J.as_string(m["edge_node"]).alias("edge_node"),
        is_card_schema(m).alias("card"),
    ).filter(F.col("edge_node").isNotNull())
    per = flags.dropDuplicates(MESSAGE_KEY)
    agg = per.groupBy("edge_node").agg(F.count(F.lit(1)).alias("messages"), F.count_if("card").alias("card_messages"))
    return agg.withColumn("share", F.col("card_messages") / F.col("messages"))


def agency_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw agency spellings whose canonical form is shared with another spelling.

    Messages are counted per raw spelling first; only the distinct spellings
    (a small table) go through the Unicode normalisation, in Arrow batches.
    """
    raw = read_feed_table(spark, data_dir, "txn_feed")
    d = J.decode_object("value", {"edge_node": "string"})
    per_message = raw.withColumn("_d", d).select(*MESSAGE_KEY, F.col("_d.edge_node").alias("raw_value"))
    per_message = per_message.filter(F.col("raw_value").isNotNull()).dropDuplicates(MESSAGE_KEY)
    spellings = per_message.groupBy("raw_value").agg(F.count(F.lit(1)).alias("messages"))
    spellings = spellings.withColumn("canonical", canonical_agency_col("raw_value"))
    shared = Window.partitionBy("canonical")
    return (
        spellings.withColumn("_variants", F.count(F.lit(1)).over(shared))
        .filter(F.col("_variants") >= 2)
        .select("raw_value", "canonical", "messages")
    )


def agency_daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transactions, frauds and fraud rate per canonical agency, merging spelling variants.

    Messages are counted per (raw spelling, UTC event date) first; only the
    distinct spellings are normalised (compatibility decomposition, marks
    removed, outer space stripped, lower case), then the counts are summed per
    canonical name and day. ``spellings`` tells how many raw forms were merged.
    """
    from tierstream.functions.timeparts import epoch_utc_date
    from tierstream.plans.transactions import transactions

    t = transactions(spark, data_dir, F.col("edge_node").isNotNull() & epoch_utc_date("timestamp").isNotNull())
    per_raw = t.groupBy("edge_node", epoch_utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("fraud") > 0).alias("f")
    )
    names = per_raw.select("edge_node").distinct().withColumn("canonical", canonical_agency_col("edge_node"))
    merged = per_raw.join(names, "edge_node").groupBy("canonical", "day").agg(
        F.sum("n").alias("transactions"), F.sum("f").alias("frauds"), F.count_distinct("edge_node").alias("spellings")
    )
    return merged.withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition of all three feeds: offset range, missing offsets, repeated and conflicting landings."""
    feeds = None
    for name in FEEDS:
        f = read_feed_table(spark, data_dir, name).select(
            *MESSAGE_KEY, F.sha2(F.col("value"), 256).alias("_h"), F.col("value").isNull().alias("_null"), "ts"
        )
        feeds = f if feeds is None else feeds.unionByName(f)
    per_offset = feeds.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("_h").alias("_hmin"), F.max("_h").alias("_hmax"),
        F.count_if("_null").alias("_nulls"),
        F.min("ts").alias("_tmin"), F.max("ts").alias("_tmax"),
    )
    conflict = (
        (F.col("_hmin") != F.col("_hmax"))
        | ((F.col("_nulls") > 0) & (F.col("_nulls") < F.col("_rows")))
        | (F.col("_tmin") != F.col("_tmax"))
    )
    agg = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.sum("_rows").alias("_rows"),
        F.count_if(F.coalesce(conflict, F.lit(False))).alias("conflicting"),
    )
    return agg.select(
        "topic", "partition", "min_offset", "max_offset", "distinct_offsets",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        (F.col("_rows") - F.col("distinct_offsets")).alias("repeated_rows"),
        "conflicting",
    )


# DuckDB SQL (views named after the tables) stating independently what each job returns.
_OBJ = sql.decoded("txn_feed", {"edge_node": "string"})
_HAS = "json_type(_j, '$.\"{k}\"') IS NOT NULL"
_CARD = (
    "(NOT (" + " OR ".join(_HAS.format(k=k) for k in CURRENT_ONLY_KEYS) + ")"
    " AND (" + " OR ".join(_HAS.format(k=k) for k in CARD_ONLY_KEYS) + "))"
)

OFFSET_GAPS_SQL = """WITH feeds AS (
  SELECT topic, "partition", "offset", value, "timestamp" FROM txn_feed
  UNION ALL SELECT topic, "partition", "offset", value, "timestamp" FROM sensor_feed
  UNION ALL SELECT topic, "partition", "offset", value, "timestamp" FROM weight_feed
),
per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS rows,
         count(DISTINCT struct_pack(v := value, t := "timestamp")) > 1 AS conflict
  FROM feeds GROUP BY 1, 2, 3
)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(*) AS missing, CAST(sum(rows) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE conflict) AS conflicting
FROM per_offset GROUP BY 1, 2"""

CARD_SCHEMA_SHARE_SQL = f"""WITH {_OBJ}
SELECT edge_node, count(*) AS messages, count(*) FILTER (WHERE {_CARD}) AS card_messages,
       count(*) FILTER (WHERE {_CARD}) / count(*) AS share
FROM obj JOIN dec USING (topic, "partition", "offset") WHERE is_object AND edge_node IS NOT NULL GROUP BY edge_node"""

UNKNOWN_KEY_INVENTORY_SQL = f"""WITH {_OBJ},
keys AS (SELECT DISTINCT topic, "partition", "offset", ts, _j, unnest(json_keys(_j)) AS key_name FROM obj WHERE _j IS NOT NULL)
SELECT key_name, count(*) AS messages,
       CAST(max(CASE WHEN json_type(_j, '$."' || key_name || '"') = 'VARCHAR'
                     THEN length(json_extract_string(_j, '$."' || key_name || '"')) END) AS INTEGER) AS max_chars,
       min(ts) AS first_ts
FROM keys WHERE key_name NOT IN ('transaction_id', 'amount', 'edge_node', 'fraud', 'score', 'timestamp')
GROUP BY key_name"""

_TYPE_OK = {
    "transaction_id": "('BIGINT', 'UBIGINT')", "fraud": "('BIGINT', 'UBIGINT')", "amount": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    "score": "('BIGINT', 'UBIGINT', 'DOUBLE')", "timestamp": "('BIGINT', 'UBIGINT', 'DOUBLE')", "edge_node": "('VARCHAR')",
}
_PRESENT = "coalesce(json_type(_j, '$.\"{k}\"'), 'NULL') <> 'NULL'"
_MISSING = " OR ".join(f"NOT {_PRESENT.format(k=k)}" for k in TRANSACTION_FIELDS)
_WRONG = " OR ".join(f"({_PRESENT.format(k=k)} AND json_type(_j, '$.\"{k}\"') NOT IN {t})" for k, t in _TYPE_OK.items())
_FRAUD_INT = "CASE WHEN json_type(_j, '$.\"fraud\"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(_j, '$.\"fraud\"') AS HUGEINT) END"

TRANSACTION_QUALITY_REPORT_SQL = f"""WITH {_OBJ},
copies AS (SELECT topic, "partition", "offset", count(*) AS c FROM txn_feed GROUP BY 1, 2, 3),
flags AS (
  SELECT o.topic, o."partition", c.c, _j IS NULL AS undecodable,
         coalesce({_CARD}, false) AS card, coalesce({_MISSING}, false) AS missing, coalesce({_WRONG}, false) AS wrong,
         coalesce(json_type(_j, '$."amount"') = 'DOUBLE' AND isnan(TRY_CAST(json_extract(_j, '$."amount"') AS DOUBLE)), false) AS nan_amount,
         coalesce({_FRAUD_INT} NOT BETWEEN 0 AND 3, false) AS unlisted,
         coalesce(len(list_filter(json_keys(_j), lambda k: k NOT IN ('transaction_id', 'amount', 'edge_node', 'fraud', 'score', 'timestamp'))) > 0, false) AS extra
  FROM obj o JOIN copies c USING (topic, "partition", "offset")
)
SELECT topic, "partition", count(*) AS messages, CAST(sum(c) - count(*) AS BIGINT) AS landed_copies,
       count(*) FILTER (WHERE undecodable) AS undecodable,
       count(*) FILTER (WHERE NOT undecodable AND card) AS card_schema,
       count(*) FILTER (WHERE NOT undecodable AND NOT card AND missing) AS missing_field,
       count(*) FILTER (WHERE NOT undecodable AND wrong) AS wrong_type,
       count(*) FILTER (WHERE NOT undecodable AND nan_amount) AS nan_amount,
       count(*) FILTER (WHERE NOT undecodable AND unlisted) AS unlisted_fraud,
       count(*) FILTER (WHERE NOT undecodable AND extra) AS extra_keys
FROM flags GROUP BY 1, 2"""
