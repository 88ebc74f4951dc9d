"""What a fraud model needs from the transactions topic: features, thresholds and ids that last."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierstream.functions.numeric import decimal_to_double, exact_part, exact_sum, joined_sum, large_part, large_sum
from tierstream.functions.text import canonical_agency_col
from tierstream.operators.blocks import ranked_totals, running_values
from tierstream.operators.decode import usable_transaction
from tierstream.plans import sqltext as sql
from tierstream.plans.transactions import transactions
from tierstream.sources.feeds import MESSAGE_KEY

_SECOND = 1_000_000
# Rows of one key are shared between tasks in blocks of this many seconds of broker time, or offsets of a log.
BLOCK_SECONDS = 300
BLOCK_OFFSETS = 65_536


def _signed(sign: Column, value: Column) -> Column:
    return F.when(sign > 0, value).otherwise(-value)


def past_activity(rows: DataFrame, window_seconds: int = 3600, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Add to each transaction what its agency did in the ``window_seconds`` before it.

    ``rows`` have ``agency``, ``ts``, ``amount`` and ``fraud``. Every row enters
    the running totals at its own time and leaves them when the window has
    passed it, so a total is a sum along the agency's time and no window is
    summed twice. Rows of the same time are not each other's past.
    """
    time, leaves = F.unix_micros("ts"), F.unix_micros("ts") + F.lit(window_seconds * _SECOND)
    nothing = {c: F.lit(None).cast(rows.schema[c].dataType) for c in rows.columns if c not in ("agency", "amount", "fraud")}
    entry = F.struct(time.alias("_time"), F.lit(1).alias("_sign"), *rows.columns)
    exit_ = F.struct(leaves.alias("_time"), F.lit(-1).alias("_sign"), *[nothing[c].alias(c) if c in nothing else F.col(c) for c in rows.columns])
    events = rows.select(F.explode(F.array(entry, exit_)).alias("_e")).select("_e.*")
    sign = F.col("_sign")
    large = large_part("amount")
    past = running_values(
        events, ["agency"], "_time",
        {
            "transactions_1h": ("sum", sign.cast("bigint")),
            "frauds_1h": ("sum", F.when(F.col("fraud") > 0, sign).otherwise(0).cast("bigint")),
            "_sum": ("sum", _signed(sign, exact_part("amount"))),
            "_large": ("sum", _signed(sign, large)),
            "_n_large": ("sum", F.when(large.isNotNull(), sign).otherwise(0)),
            "_last": ("max", F.when(sign > 0, F.col("_time"))),
        },
        block_seconds * _SECOND, strict=True,
    ).where("_sign > 0")
    # Doubles that entered and left may leave a rounding error behind; without any large amount there is none.
    total = decimal_to_double("_sum") + F.when(F.col("_n_large") > 0, F.col("_large")).otherwise(0.0)
    return past.withColumns(
        {
            "mean_amount_1h": F.when(F.col("transactions_1h") > 0, total / F.col("transactions_1h")),
            "idle_seconds": (F.col("_time") - F.col("_last")) / F.lit(float(_SECOND)),
        }
    ).select(*rows.columns, "transactions_1h", "frauds_1h", "mean_amount_1h", "idle_seconds")


def transaction_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable transaction beside its agency's activity in the hour before it reached the broker.

    Spellings of one agency are merged. Later messages change no row, so the
    features are those that a model would have seen at the time.
    """
    rows = transactions(spark, data_dir, usable_transaction() & F.col("edge_node").isNotNull())
    rows = rows.select(*MESSAGE_KEY, "ts", canonical_agency_col("edge_node").alias("agency"), "amount", "fraud")
    return past_activity(rows).select(
        *MESSAGE_KEY, "agency", "amount", "fraud", "transactions_1h", "frauds_1h", "mean_amount_1h",
        F.when(F.col("mean_amount_1h") != 0, F.col("amount") / F.col("mean_amount_1h")).alias("amount_ratio"),
        "idle_seconds",
    )


def threshold_tradeoff(scored: DataFrame) -> DataFrame:
    """For every distinct ``score``: what blocking from that score on catches, blocks in error and misses.

    ``scored`` has ``score``, ``fraud`` and ``amount``.
    """
    fraud = F.col("fraud") > 0
    per_score = scored.groupBy(F.col("score").alias("threshold")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(fraud).alias("f"),
        exact_sum(F.when(fraud, F.col("amount"))).alias("s"),
        large_sum(F.when(fraud, F.col("amount"))).alias("l"),
        F.count_if(fraud & large_part("amount").isNotNull()).alias("c"),
    ).fillna({"s": 0})
    ranked = ranked_totals(per_score, [F.desc("threshold")], ["n", "f", "s", "l", "c"])
    missed_large = F.when(F.col("c_all") > F.col("c_upto"), F.col("l_all") - F.col("l_upto")).otherwise(0.0)
    return ranked.select(
        "threshold",
        F.col("n_upto").alias("blocked"),
        F.col("f_upto").alias("frauds_caught"),
        (F.col("n_upto") - F.col("f_upto")).alias("legitimate_blocked"),
        (F.col("f_upto") / F.col("n_upto")).alias("precision"),
        F.when(F.col("f_all") > 0, F.col("f_upto") / F.col("f_all")).alias("recall"),
        joined_sum(F.round(F.col("s_all") - F.col("s_upto"), 2), missed_large).alias("missed_amount"),
    )


def score_threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds caught, legitimate transactions blocked and fraud amount missed at every possible threshold of the score."""
    return threshold_tradeoff(transactions(spark, data_dir, F.col("score").isNotNull() & F.col("fraud").isNotNull()))


# Isotonic regression interpolates between scores, which takes finite ones.
_LARGEST_SCORE = 1.7976931348623157e308


def fraud_probability(scored: DataFrame) -> DataFrame:
    """For every distinct ``score``: messages, frauds, and a probability of fraud that never falls as the score rises.

    The probability is the isotonic least-squares fit to the messages of
    ``scored``, which has ``score`` and ``fraud``. Messages are counted per score
    first. Neighbouring scores are then pooled within each range of scores, and
    only the pools, far fewer than the scores, meet on the driver.
    """
    per_score = scored.groupBy("score").agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("fraud") > 0).alias("frauds"))
    # Read by the fit and by the result.
    levels = per_score.withColumns(
        {
            "_at": F.least(F.greatest("score", F.lit(-_LARGEST_SCORE)), F.lit(_LARGEST_SCORE)),
            "_rate": F.col("frauds") / F.col("messages"),
            "_weight": F.col("messages").cast("double"),
        }
    ).checkpoint()
    fit = IsotonicRegression(featuresCol="_at", labelCol="_rate", weightCol="_weight", predictionCol="fraud_probability").fit(levels)
    return fit.transform(levels).select("score", "messages", "frauds", "fraud_probability")


def fraud_probability_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction score as a probability of fraud, so that alerts can be weighed by expected loss."""
    return fraud_probability(transactions(spark, data_dir, F.col("score").isNotNull() & F.col("fraud").isNotNull()))


def numbered_runs(messages: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Add ``run`` and ``reissued`` to messages with ``topic``, ``partition``, ``offset`` and ``transaction_id``.

    A producer numbers upwards, so a run ends where the id doesn't rise along
    the log. ``reissued`` tells that an earlier run used the same id.
    """
    log = ["topic", "partition"]
    last = F.struct("offset", "transaction_id")
    rows = running_values(messages, log, "offset", {"_before": ("max", last)}, block_offsets, strict=True)
    restart = F.when(F.col("transaction_id") <= F.col("_before.transaction_id"), 1).otherwise(0).cast("bigint")
    rows = running_values(rows, log, "offset", {"_restarts": ("sum", restart)}, block_offsets)
    rows = rows.withColumn("run", F.col("_restarts") + 1)
    first = F.min("run").over(Window.partitionBy(*log, "transaction_id"))
    return rows.select(*messages.columns, "run", (first < F.col("run")).alias("reissued"))


def producer_run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's run of every message, so that run and id together stay unique after restarts."""
    rows = transactions(spark, data_dir, F.col("transaction_id").isNotNull()).select(*MESSAGE_KEY, "transaction_id")
    return numbered_runs(rows).select(*MESSAGE_KEY, "run", "transaction_id", "reissued")


# DuckDB SQL (views named after the tables) stating independently what each job returns.
_TXN = sql.decoded("txn_feed", sql.TRANSACTION_FIELDS)

SCORE_THRESHOLD_TRADEOFF_SQL = f"""WITH {_TXN},
scored AS (SELECT * FROM dec WHERE score IS NOT NULL AND fraud IS NOT NULL),
levels AS (SELECT DISTINCT score AS threshold FROM scored)
SELECT threshold, count(*) FILTER (WHERE score >= threshold) AS blocked,
       count(*) FILTER (WHERE score >= threshold AND fraud > 0) AS frauds_caught,
       count(*) FILTER (WHERE score >= threshold AND fraud <= 0) AS legitimate_blocked,
       count(*) FILTER (WHERE score >= threshold AND fraud > 0) / count(*) FILTER (WHERE score >= threshold) AS precision,
       count(*) FILTER (WHERE score >= threshold AND fraud > 0) / nullif(count(*) FILTER (WHERE fraud > 0), 0) AS recall,
       {sql.money('CASE WHEN score < threshold AND fraud > 0 THEN amount END')} AS missed_amount
FROM levels, scored GROUP BY threshold"""

PRODUCER_RUN_IDS_SQL = f"""WITH {_TXN},
ids AS (
  SELECT topic, "partition", "offset", transaction_id,
         transaction_id <= lag(transaction_id) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS restart
  FROM dec WHERE transaction_id IS NOT NULL
),
runs AS (
  SELECT *, CAST(1 + coalesce(sum(CASE WHEN restart THEN 1 ELSE 0 END) OVER (PARTITION BY topic, "partition" ORDER BY "offset"), 0) AS BIGINT) AS run
  FROM ids
)
SELECT topic, "partition", "offset", run, transaction_id,
       run > min(run) OVER (PARTITION BY topic, "partition", transaction_id) AS reissued
FROM runs"""
