"""Daily books of the transactions topic: tables to which each new day only adds rows.

A day is booked when it is complete. Booking it again adds nothing, and reports
over many days read the stored rows instead of the old messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierstream.functions.numeric import exact_sum, joined_sum, large_sum
from tierstream.functions.text import canonical_agency_col
from tierstream.functions.timeparts import epoch_utc_date, utc_date
from tierstream.operators.decode import usable_transaction
from tierstream.plans.transactions import transactions
from tierstream.session import work_dir
from tierstream.streaming.sinks import land_once, landed_near, read_if_exists, without_present

ENTRY = ["agency", "event_day", "booked_day"]


def book_transactions(rows: DataFrame, ledger: str) -> None:
    """Book transactions into the ``ledger`` (a Parquet folder), one entry per agency, event day and broker day.

    ``rows`` have ``edge_node``, ``ts``, ``timestamp`` and ``amount``, and hold
    whole broker days, one or many. Totals to date start from the ledger's
    entries of earlier days; only the event days in ``rows`` are read.
    """
    days = rows.groupBy("edge_node", epoch_utc_date("timestamp").alias("event_day"), utc_date("ts").alias("booked_day")).agg(
        F.count(F.lit(1)).alias("n"), exact_sum("amount").alias("s"), large_sum("amount").alias("l")
    )
    # Spellings are merged after counting, so only the distinct ones are normalised.
    entries = days.groupBy(canonical_agency_col("edge_node").alias("agency"), "event_day", "booked_day").agg(
        F.sum("n").alias("n"), F.sum("s").cast("decimal(38,10)").alias("s"), F.sum("l").alias("l")
    ).fillna({"s": 0}).checkpoint()
    earlier = landed_near(entries, ledger, ["event_day"], ["event_day"])
    if earlier is not None:
        earlier = earlier.select(*entries.columns)
        new = without_present(entries, earlier, ENTRY)
        entries = new.withColumn("_new", F.lit(True)).unionByName(earlier.withColumn("_new", F.lit(False)))
    else:
        entries = entries.withColumn("_new", F.lit(True))
    to_date = Window.partitionBy("agency", "event_day").orderBy("booked_day").rowsBetween(Window.unboundedPreceding, 0)
    totals = entries.withColumns({f"{c}_to_date": F.sum(c).over(to_date).cast(entries.schema[c].dataType) for c in ("n", "s", "l")})
    land_once(totals.where("_new").drop("_new"), 0, ledger, ENTRY, ["event_day"])


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The entries with amounts to 2 digits; ``correction`` marks those for a day that was already over."""
    return spark.read.parquet(ledger).select(
        *ENTRY,
        F.col("n").alias("transactions"),
        joined_sum(F.round("s", 2), "l").alias("amount"),
        F.col("n_to_date").alias("transactions_to_date"),
        joined_sum(F.round("s_to_date", 2), "l_to_date").alias("amount_to_date"),
        F.coalesce(F.col("booked_day") > F.col("event_day"), F.lit(False)).alias("correction"),
    )


_LEDGER_SCHEMA = (
    "agency string, event_day date, booked_day date, transactions bigint, amount double, transactions_to_date bigint, "
    "amount_to_date double, correction boolean"
)


def agency_booking_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day booked per agency and event day; late transactions appear as corrections to closed days."""
    ledger = f"{work_dir(spark, 'agency_booking_ledger')}/ledger"
    book_transactions(transactions(spark, data_dir, usable_transaction()), ledger)
    return read_ledger(spark, ledger) if read_if_exists(spark, ledger) is not None else spark.createDataFrame([], _LEDGER_SCHEMA)


# Size of the stored sketches: a quantile's rank is off by well below 0.5 % of the values with near certainty.
SKETCH_SIZE = 1000


def summarise_days(rows: DataFrame, summaries: str) -> None:
    """Store a quantile sketch of the amounts per agency and broker day; days already stored stay as they are.

    ``rows`` have ``edge_node``, ``ts`` and ``amount``, without nulls, and hold
    whole broker days.
    """
    per_spelling = rows.groupBy("edge_node", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("amount", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    days = per_spelling.groupBy(canonical_agency_col("edge_node").alias("agency"), "day").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    land_once(days, 0, summaries, ["agency", "day"], ["day"])


def trailing_quantiles(summaries: DataFrame, days: int, quantiles: dict[str, float]) -> DataFrame:
    """Per agency and day with an amount: count and quantiles over that day and the ``days`` - 1 before it.

    Each stored summary is merged into the ranges that it lies in. No message is read.
    """
    own = summaries.select("agency", "day", F.lit(True).alias("_own"))
    spread = summaries.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1)))).join(own, ["agency", "day"], "left_semi")
    merged = spread.groupBy("agency", "day").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("_sketch"))
    return merged.select(
        "agency", "day", "n", *[F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias(name) for name, q in quantiles.items()]
    )


def weekly_amount_quantiles(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Median, 90th and 99th percentile of each agency's amounts over the week up to each day, from stored daily summaries."""
    summaries = f"{work_dir(spark, 'weekly_amount_quantiles')}/summaries"
    summarise_days(transactions(spark, data_dir, F.col("amount").isNotNull() & F.col("edge_node").isNotNull()), summaries)
    stored = read_if_exists(spark, summaries)
    if stored is None:
        return spark.createDataFrame([], "agency string, day date, n bigint, p50 double, p90 double, p99 double")
    return trailing_quantiles(stored, days, {"p50": 0.5, "p90": 0.9, "p99": 0.99})
