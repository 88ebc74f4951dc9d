"""Monitoring jobs over the ``txn_feed`` topic log.

Every job starts from :func:`transactions`: the feed is decoded first (so the
payload bytes never cross a shuffle), then reduced to one row per message
``(topic, partition, offset)``. Aggregations run as partial + final hash
aggregates, so a hot agency is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierstream.functions.numeric import exact_sum, joined_sum, large_sum, money_total
from tierstream.functions.timeparts import epoch_seconds, epoch_utc_date, epoch_utc_hour, epoch_window_start, utc_date
from tierstream.operators import monitor as M
from tierstream.plans import sqltext as sql
from tierstream.operators.decode import decode_transactions
from tierstream.operators.sessions import gap_sessions
from tierstream.operators.topn import latest_n_per_group
from tierstream.sources.feeds import distinct_messages, read_feed_table

TXN_TABLE = "txn_feed"

TXN_COLUMNS = ["topic", "partition", "offset", "ts", "transaction_id", "amount", "edge_node", "fraud", "score", "timestamp"]



def _is_fraud():
    return F.col("fraud") > 0


def _frauds():
    return F.count_if(_is_fraud()).alias("frauds")


def transactions(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Decoded transactions that pass ``where``, one row per distinct message (junk kept with NULL fields).

    Copies of a message are identical, so the filter runs before the dedupe and
    only the messages that pass are shuffled.
    """
    rows = decode_transactions(read_feed_table(spark, data_dir, TXN_TABLE))
    return distinct_messages(rows if where is None else rows.filter(where))


def fraud_monitor_kpis(
    spark: SparkSession, data_dir: str, classes: Sequence[int] = M.DEFAULT_CLASSES, agencies: Sequence[str] = M.DEFAULT_AGENCIES
) -> DataFrame:
    """Headline figures for the chosen fraud classes and agencies: transactions, frauds, total amount, agencies."""
    return M.monitor_kpis(transactions(spark, data_dir, M.passes_filter(classes, agencies)))


def fraud_monitor_latest_rows(
    spark: SparkSession,
    data_dir: str,
    classes: Sequence[int] = M.DEFAULT_CLASSES,
    agencies: Sequence[str] = M.DEFAULT_AGENCIES,
    n: int = 40,
) -> DataFrame:
    """The ``n`` latest enriched transactions passing the filters, oldest first (``pos`` 1..n)."""
    passing = transactions(spark, data_dir, M.passes_filter(classes, agencies))
    latest = M.latest_rows(M.enrich(passing), n)
    return latest.select(
        "pos", "topic", "partition", "offset", "ts", "transaction_id", "amount", "edge_node", "fraud", "score",
        "timestamp", "risk_score", "status", "hour", "day", "month", "latency_ms",
    )


def fraud_only_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions the monitor blocks (fraud class above 0, any agency)."""
    return transactions(spark, data_dir, _is_fraud()).select(*TXN_COLUMNS)


def kpis_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency: transactions, frauds, total and blocked amounts, blocked share of the amount."""
    t = transactions(spark, data_dir, F.col("edge_node").isNotNull())
    blocked_amount = F.when(_is_fraud(), F.col("amount"))
    agg = t.groupBy("edge_node").agg(
        F.count(F.lit(1)).alias("transactions"),
        _frauds(),
        money_total("amount").alias("total_amount"),
        money_total(blocked_amount).alias("blocked_amount"),
        joined_sum(exact_sum("amount"), large_sum("amount")).alias("_total"),
        joined_sum(exact_sum(blocked_amount), large_sum(blocked_amount)).alias("_blocked"),
    )
    share = F.when(F.col("_total") != 0, F.coalesce(F.col("_blocked"), F.lit(0.0)) / F.col("_total"))
    return agg.withColumn("blocked_share", share).drop("_total", "_blocked")


def kpis_by_agency_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-agency transactions, frauds and total amount by UTC event date."""
    t = transactions(spark, data_dir, F.col("edge_node").isNotNull() & epoch_utc_date("timestamp").isNotNull())
    t = t.withColumn("day", epoch_utc_date("timestamp"))
    return t.groupBy("edge_node", "day").agg(
        F.count(F.lit(1)).alias("transactions"), _frauds(), money_total("amount").alias("total_amount")
    )


def hourly_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, frauds, amount and fraud rate by UTC hour of day of the event time."""
    t = transactions(spark, data_dir, epoch_utc_hour("timestamp").isNotNull()).withColumn("hour", epoch_utc_hour("timestamp"))
    agg = t.groupBy("hour").agg(F.count(F.lit(1)).alias("transactions"), _frauds(), money_total("amount").alias("total_amount"))
    return agg.withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))


def fraud_class_mix_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency and fraud class: messages, total amount and the class's share of the agency."""
    t = transactions(spark, data_dir, F.col("edge_node").isNotNull() & F.col("fraud").isNotNull())
    agg = t.groupBy("edge_node", "fraud").agg(F.count(F.lit(1)).alias("messages"), money_total("amount").alias("total_amount"))
    # The window runs over the aggregate (agencies x classes rows), not over messages.
    per_agency = Window.partitionBy("edge_node")
    return agg.withColumn("share", F.col("messages") / F.sum("messages").over(per_agency))


def risk_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the monitor's risk score in bins of width 5 (negative bins for refunds)."""
    t = transactions(spark, data_dir, M.risk_score().isNotNull()).withColumn("risk_score", M.risk_score())
    bin_start = (F.col("risk_score") - F.pmod(F.col("risk_score"), F.lit(5.0))) + F.lit(0.0)
    return t.groupBy(bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(_is_fraud()).alias("blocked")
    )


def top_agencies_by_blocked_amount(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` agencies with the largest blocked amount (ties by name), ranked 1..k."""
    t = transactions(spark, data_dir, _is_fraud() & F.col("edge_node").isNotNull())
    agg = t.groupBy("edge_node").agg(
        F.coalesce(exact_sum("amount"), F.lit(0).cast("decimal(38,10)")).alias("_sum"),
        large_sum("amount").alias("_large"),
        F.count(F.lit(1)).alias("blocked"),
    )
    # The exact sum settles what is equal as a double.
    agg = agg.withColumn("blocked_amount", joined_sum(F.round("_sum", 2), "_large"))
    order = [F.desc("blocked_amount"), F.desc("_sum"), F.asc("edge_node")]
    top = agg.orderBy(*order).limit(k)
    rank = Window.orderBy(*order)
    return top.select(F.row_number().over(rank).cast("int").alias("rank_no"), "edge_node", "blocked_amount", "blocked")


def fraud_counts_by_window(spark: SparkSession, data_dir: str, width_seconds: int = 300) -> DataFrame:
    """Transactions, frauds and amount per tumbling event-time window (late events in their own window)."""
    t = transactions(spark, data_dir, epoch_window_start("timestamp", width_seconds).isNotNull())
    t = t.withColumn("window_start", epoch_window_start("timestamp", width_seconds))
    return t.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("transactions"), _frauds(), money_total("amount").alias("total_amount")
    )


def fraud_rate_sliding_windows(
    spark: SparkSession, data_dir: str, width_seconds: int = 3600, slide_seconds: int = 900
) -> DataFrame:
    """Fraud rate per agency over sliding event-time windows (default one hour every fifteen minutes).

    Messages are first counted per (agency, slide step); only those counts are
    fanned out to the ``width / slide`` windows covering each step.
    """
    if width_seconds % slide_seconds:
        raise ValueError("window width must be a multiple of the slide")
    per_window = width_seconds // slide_seconds
    t = transactions(
        spark, data_dir, F.col("timestamp").isNotNull() & F.col("edge_node").isNotNull() & F.col("fraud").isNotNull()
    )
    steps = t.withColumn("_step", epoch_window_start("timestamp", slide_seconds)).filter(F.col("_step").isNotNull())
    steps = steps.groupBy("edge_node", "_step").agg(F.count(F.lit(1)).alias("_n"), F.count_if(_is_fraud()).alias("_f"))
    fanned = steps.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(per_window - 1)))).withColumn(
        "window_start", F.timestamp_micros(F.unix_micros("_step") - F.col("_k").cast("bigint") * F.lit(slide_seconds * 1_000_000))
    )
    agg = fanned.groupBy("edge_node", "window_start").agg(
        F.sum("_n").alias("transactions"), F.sum("_f").alias("frauds")
    )
    return agg.withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))


def agency_burst_sessions(spark: SparkSession, data_dir: str, gap: float = 2.0) -> DataFrame:
    """Per agency, bursts of transactions separated by more than ``gap`` seconds of event-time silence."""
    t = transactions(spark, data_dir, F.col("edge_node").isNotNull() & F.col("timestamp").isNotNull())
    s = gap_sessions(t, "edge_node", "timestamp", gap, sums={"frauds": F.when(_is_fraud(), 1).otherwise(0)})
    return s.select(
        "edge_node", "session_start", "session_end",
        F.col("events").alias("transactions"), F.col("frauds").cast("bigint").alias("frauds"),
    )


def latest_rows_per_agency(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    """For every agency, its ``n`` latest transactions in arrival order, ``pos`` 1 (oldest) .. n."""
    t = transactions(spark, data_dir, F.col("edge_node").isNotNull())
    latest = latest_n_per_group(t, ["edge_node"], ["ts", "partition", "offset"], n)
    return latest.select("edge_node", "pos", "topic", "partition", "offset", "ts", "transaction_id", "amount", "fraud")


def approx_distinct_agencies_by_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC broker date: exact message count, estimated distinct agencies and transaction ids (HyperLogLog++).

    ``rsd`` 0.01 (2^14 registers) keeps the standard error below 1 %, so an
    estimate strays beyond 5 % of the exact count less than once in a million days.
    """
    t = transactions(spark, data_dir).withColumn("day", utc_date("ts"))
    return t.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("edge_node", rsd).alias("agencies"),
        F.approx_count_distinct("transaction_id", rsd).alias("ids"),
    )


def approx_amount_quantiles_by_agency(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per agency: amount count and approximate 50th, 90th and 99th percentiles (values present in the data)."""
    t = transactions(spark, data_dir, F.col("edge_node").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = t.groupBy("edge_node").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("edge_node", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["p50", "p90", "p99"])])


def _with_lag(df: DataFrame) -> DataFrame:
    return df.withColumn("lag_seconds", epoch_seconds("ts") - F.col("timestamp"))


def late_transactions(spark: SparkSession, data_dir: str, max_lag: float = 60.0) -> DataFrame:
    """Transactions whose broker time trails the event time by more than ``max_lag`` seconds."""
    late = (epoch_seconds("ts") - F.col("timestamp")) > F.lit(max_lag)
    t = _with_lag(transactions(spark, data_dir, F.col("timestamp").isNotNull() & late))
    return t.select(
        "topic", "partition", "offset", "transaction_id", "edge_node", "timestamp", "ts", "lag_seconds"
    )


def ingest_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per agency: message count and approximate median and 99th percentile of the ingest delay."""
    t = _with_lag(transactions(spark, data_dir, F.col("edge_node").isNotNull() & F.col("timestamp").isNotNull()))
    q = F.percentile_approx("lag_seconds", [0.5, 0.99], accuracy)
    agg = t.groupBy("edge_node").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("edge_node", "n", F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p99"))


def transaction_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids carried by several messages, with how many distinct contents they carry."""
    t = transactions(spark, data_dir, F.col("is_object") & F.col("transaction_id").isNotNull())
    content = F.struct("amount", "edge_node", "fraud", "score", "timestamp")
    agg = t.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(content).alias("variants"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return agg.filter(F.col("messages") >= 2)


def amount_range_violations(spark: SparkSession, data_dir: str, low: float = 50.0, high: float = 5000.0) -> DataFrame:
    """Transactions whose amount lies outside ``[low, high]``: negative, low or high."""
    outside = (F.col("amount") < F.lit(low)) | (F.col("amount") > F.lit(high))
    t = transactions(spark, data_dir, F.col("amount").isNotNull() & outside)
    reason = (
        F.when(F.col("amount") < 0, F.lit("negative"))
        .when(F.col("amount") < F.lit(low), F.lit("low"))
        .when(F.col("amount") > F.lit(high), F.lit("high"))
    )
    return t.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "ts", "transaction_id", "edge_node", "amount", "reason"
    )


# DuckDB SQL (views named after the tables) stating independently what each job returns.
_TXN = sql.decoded("txn_feed", sql.TRANSACTION_FIELDS)
_FRAUDS = "count(*) FILTER (WHERE fraud > 0)"
_RISK = sql.py_round("(fraud * 25.0 + amount / 200.0)", 2)
_ARRIVAL_DESC = 'ts DESC, "partition" DESC, "offset" DESC'

FRAUD_MONITOR_KPIS_SQL = f"""WITH {_TXN}
SELECT count(*) AS n_transactions, {_FRAUDS} AS n_frauds, {sql.money('amount')} AS total_amount,
       count(DISTINCT edge_node) AS active_agencies
FROM dec WHERE fraud IN (0, 1, 2, 3) AND edge_node IN ('nouakchott', 'rosso', 'kaedi')"""

FRAUD_ONLY_TRANSACTIONS_SQL = f"""WITH {_TXN}
SELECT topic, "partition", "offset", ts, transaction_id, amount, edge_node, fraud, score, "timestamp"
FROM dec WHERE fraud > 0"""

KPIS_BY_AGENCY_SQL = f"""WITH {_TXN}
SELECT edge_node, count(*) AS transactions, {_FRAUDS} AS frauds, {sql.money('amount')} AS total_amount,
       {sql.money('CASE WHEN fraud > 0 THEN amount END')} AS blocked_amount,
       CASE WHEN CAST(CAST(sum(CAST(amount AS {sql.SUM_DECIMAL})) AS VARCHAR) AS DOUBLE) <> 0
            THEN coalesce(CAST(CAST(sum(CAST(CASE WHEN fraud > 0 THEN amount END AS {sql.SUM_DECIMAL})) AS VARCHAR) AS DOUBLE), 0.0)
                 / CAST(CAST(sum(CAST(amount AS {sql.SUM_DECIMAL})) AS VARCHAR) AS DOUBLE) END AS blocked_share
FROM dec WHERE edge_node IS NOT NULL GROUP BY edge_node"""

KPIS_BY_AGENCY_DAY_SQL = f"""WITH {_TXN}
SELECT edge_node, {sql.epoch_date('"timestamp"')} AS day, count(*) AS transactions, {_FRAUDS} AS frauds,
       {sql.money('amount')} AS total_amount
FROM dec WHERE edge_node IS NOT NULL AND {sql.epoch_date('"timestamp"')} IS NOT NULL
GROUP BY 1, 2"""

HOURLY_FRAUD_PROFILE_SQL = f"""WITH {_TXN}
SELECT {sql.epoch_hour('"timestamp"')} AS hour, count(*) AS transactions, {_FRAUDS} AS frauds,
       {sql.money('amount')} AS total_amount, {_FRAUDS} / count(*) AS fraud_rate
FROM dec WHERE {sql.epoch_hour('"timestamp"')} IS NOT NULL GROUP BY 1"""

FRAUD_CLASS_MIX_BY_AGENCY_SQL = f"""WITH {_TXN}
SELECT edge_node, fraud, count(*) AS messages, {sql.money('amount')} AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY edge_node) AS share
FROM dec WHERE edge_node IS NOT NULL AND fraud IS NOT NULL GROUP BY edge_node, fraud"""

RISK_SCORE_HISTOGRAM_SQL = f"""WITH {_TXN},
scored AS (SELECT fraud, {_RISK} AS r FROM dec)
SELECT (r - {sql.pmod('r', '5.0')}) + 0.0 AS bin_start, count(*) AS messages, {_FRAUDS} AS blocked
FROM scored WHERE r IS NOT NULL GROUP BY 1"""

TOP_AGENCIES_BY_BLOCKED_AMOUNT_SQL = f"""WITH {_TXN},
per AS (
  SELECT edge_node, coalesce(sum(CAST(amount AS {sql.SUM_DECIMAL})), 0) AS s, count(*) AS blocked
  FROM dec WHERE fraud > 0 AND edge_node IS NOT NULL GROUP BY edge_node
)
SELECT CAST(row_number() OVER (ORDER BY s DESC, edge_node) AS INTEGER) AS rank_no, edge_node,
       CAST(CAST(round(s, 2) AS VARCHAR) AS DOUBLE) AS blocked_amount, blocked
FROM per ORDER BY s DESC, edge_node LIMIT 10"""

FRAUD_COUNTS_BY_WINDOW_SQL = f"""WITH {_TXN}
SELECT {sql.epoch_window('"timestamp"', 300)} AS window_start, count(*) AS transactions, {_FRAUDS} AS frauds,
       {sql.money('amount')} AS total_amount
FROM dec WHERE {sql.epoch_window('"timestamp"', 300)} IS NOT NULL GROUP BY 1"""

FRAUD_RATE_SLIDING_WINDOWS_SQL = f"""WITH {_TXN},
steps AS (
  SELECT edge_node, fraud, epoch_us({sql.epoch_window('"timestamp"', 900)}) AS step_us
  FROM dec WHERE "timestamp" IS NOT NULL AND edge_node IS NOT NULL AND fraud IS NOT NULL
),
fanned AS (SELECT edge_node, fraud, step_us, unnest(range(4)) AS k FROM steps WHERE step_us IS NOT NULL)
SELECT edge_node, make_timestamptz(step_us - k * 900000000) AS window_start, count(*) AS transactions,
       {_FRAUDS} AS frauds, {_FRAUDS} / count(*) AS fraud_rate
FROM fanned GROUP BY 1, 2"""

AGENCY_BURST_SESSIONS_SQL = f"""WITH {_TXN},
flagged AS (
  SELECT edge_node, "timestamp" AS t, fraud,
         CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w > 2.0 THEN 1 ELSE 0 END AS new
  FROM dec WHERE edge_node IS NOT NULL AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY edge_node ORDER BY "timestamp")
),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY edge_node ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM flagged
)
SELECT edge_node, min(t) AS session_start, max(t) AS session_end, count(*) AS transactions, {_FRAUDS} AS frauds
FROM numbered GROUP BY edge_node, sid"""

LATEST_ROWS_PER_AGENCY_SQL = f"""WITH {_TXN},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY edge_node ORDER BY {_ARRIVAL_DESC}) AS rn,
         count(*) OVER (PARTITION BY edge_node) AS n
  FROM dec WHERE edge_node IS NOT NULL
)
SELECT edge_node, CAST(least(n, 40) - rn + 1 AS INTEGER) AS pos, topic, "partition", "offset", ts, transaction_id, amount, fraud
FROM ranked WHERE rn <= 40"""

FRAUD_MONITOR_LATEST_ROWS_SQL = f"""WITH {_TXN},
latest AS (
  SELECT * FROM dec WHERE fraud IN (0, 1, 2, 3) AND edge_node IN ('nouakchott', 'rosso', 'kaedi')
  ORDER BY {_ARRIVAL_DESC} LIMIT 40
)
SELECT CAST(row_number() OVER (ORDER BY ts, "partition", "offset") AS INTEGER) AS pos,
       topic, "partition", "offset", ts, transaction_id, amount, edge_node, fraud, score, "timestamp",
       {_RISK} AS risk_score,
       CASE WHEN fraud > 0 THEN 'BLOCKED' WHEN fraud <= 0 THEN 'APPROVED' END AS status,
       {sql.epoch_hour('"timestamp"')} AS hour,
       CAST(day({sql.epoch_date('"timestamp"')}) AS INTEGER) AS day,
       CAST(month({sql.epoch_date('"timestamp"')}) AS INTEGER) AS month,
       CAST(50 + 20 * fraud AS INTEGER) AS latency_ms
FROM latest"""

LATE_TRANSACTIONS_SQL = f"""WITH {_TXN}
SELECT topic, "partition", "offset", transaction_id, edge_node, "timestamp", ts,
       CAST(epoch_us(ts) AS DOUBLE) / 1e6 - "timestamp" AS lag_seconds
FROM dec WHERE "timestamp" IS NOT NULL AND CAST(epoch_us(ts) AS DOUBLE) / 1e6 - "timestamp" > 60.0"""

TRANSACTION_ID_COLLISIONS_SQL = f"""WITH {_TXN}
SELECT transaction_id, count(*) AS messages,
       count(DISTINCT struct_pack(a := amount, e := edge_node, f := fraud, s := score, t := "timestamp")) AS variants,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM dec WHERE is_object AND transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2"""

AMOUNT_RANGE_VIOLATIONS_SQL = f"""WITH {_TXN}
SELECT topic, "partition", "offset", ts, transaction_id, edge_node, amount,
       CASE WHEN amount < 0 THEN 'negative' WHEN amount < 50 THEN 'low' ELSE 'high' END AS reason
FROM dec WHERE amount < 50 OR amount > 5000"""
