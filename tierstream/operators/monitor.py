"""The fraud monitor: enrichment, filters and headline figures over decoded transactions.

Enrichment is a fixed set of column expressions (no lookup, no Python), so it
fuses with the decode into one whole-stage-codegen projection, and filters on
``fraud`` / ``edge_node`` stay pushed as far down as Catalyst can take them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierstream.functions.numeric import money_total, py_round
from tierstream.functions.timeparts import epoch_utc_day, epoch_utc_hour, epoch_utc_month

DEFAULT_CLASSES = (0, 1, 2, 3)
DEFAULT_AGENCIES = ("nouakchott", "rosso", "kaedi")

# Fixed attributes the monitor stamps on every transaction, replacing payload keys of the same name.
STATIC_ATTRIBUTES = {
    "currency": "MRU",
    "channel": "Mobile",
    "country": "Mauritania",
    "device": "Android",
    "operator": "Mobile Money",
}

ENRICHED_COLUMNS = [
    "transaction_id", "amount", "edge_node", "fraud", "score", "timestamp",
    "risk_score", "currency", "channel", "country", "status", "device", "operator",
    "hour", "day", "month", "latency_ms",
]


def risk_score() -> Column:
    """``fraud * 25 + amount / 200`` rounded to 2 digits, not capped."""
    return py_round(F.col("fraud") * F.lit(25.0) + F.col("amount") / F.lit(200.0), 2)


def decision_status() -> Column:
    """``BLOCKED`` when the fraud class is positive, ``APPROVED`` otherwise."""
    return F.when(F.col("fraud") > 0, F.lit("BLOCKED")).when(F.col("fraud") <= 0, F.lit("APPROVED"))


def latency_estimate() -> Column:
    """The monitor's latency figure ``50 + 20 * fraud`` (a formula, not a timing); NULL beyond the int range."""
    return (F.lit(50) + F.lit(20) * F.col("fraud").cast("bigint")).try_cast("int")


def fraud_score(df: DataFrame, base: str = "noise") -> DataFrame:
    """``score = round(base + 0.8 * fraud, 2)``: the producer's score from a uniform ``base`` column."""
    return df.withColumn("score", py_round(F.col(base) + F.lit(0.8) * F.col("fraud"), 2))


def static_attributes(df: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Stamp the fixed attributes (currency, channel, country, device, operator), replacing same-named columns."""
    values = {**STATIC_ATTRIBUTES, **(overrides or {})}
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def time_parts(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """UTC ``hour`` (0-23), ``day`` of month and ``month`` of an epoch-seconds column, in any session time zone."""
    return df.withColumns(
        {"hour": epoch_utc_hour(column), "day": epoch_utc_day(column), "month": epoch_utc_month(column)}
    )


def enrich(df: DataFrame) -> DataFrame:
    """Add risk score, status, fixed attributes, UTC time parts and latency estimate."""
    out = df.withColumn("risk_score", risk_score())
    out = static_attributes(out).withColumn("status", decision_status())
    return time_parts(out).withColumn("latency_ms", latency_estimate())


def passes_filter(classes: Sequence[int] = DEFAULT_CLASSES, agencies: Sequence[str] = DEFAULT_AGENCIES) -> Column:
    """Fraud class and agency both listed (exact strings); NULL or an empty list fails."""
    if not classes or not agencies:
        return F.lit(False)
    return F.coalesce(
        F.col("fraud").isin(*[int(c) for c in classes]) & F.col("edge_node").isin(*list(agencies)),
        F.lit(False),
    )


def filter_transactions(df: DataFrame, classes=DEFAULT_CLASSES, agencies=DEFAULT_AGENCIES) -> DataFrame:
    return df.filter(passes_filter(classes, agencies))


def fraud_only(df: DataFrame) -> DataFrame:
    """Transactions the monitor blocks: fraud class above 0 (NULL excluded)."""
    return df.filter(F.col("fraud") > 0)


def transaction_count() -> Column:
    """Number of transactions (rows)."""
    return F.count(F.lit(1)).alias("n_transactions")


def fraud_count() -> Column:
    """Number of transactions with a positive fraud class."""
    return F.count_if(F.col("fraud") > 0).alias("n_frauds")


def total_amount() -> Column:
    """Sum of amounts to 2 digits, blocked ones included; 0.0 when there is none."""
    return money_total("amount").alias("total_amount")


def active_agencies() -> Column:
    """Exact number of distinct non-NULL agencies."""
    return F.count_distinct(F.col("edge_node")).alias("active_agencies")


def kpi_columns() -> list[Column]:
    """The four headline figures as one aggregate."""
    return [transaction_count(), fraud_count(), total_amount(), active_agencies()]


def monitor_kpis(df: DataFrame) -> DataFrame:
    """One row: transactions, frauds, total amount (2 digits, 0.0 if none) and active agencies."""
    return df.agg(*kpi_columns())


def latest_rows(df: DataFrame, n: int = 40, order: Sequence[str] = ("ts", "partition", "offset")) -> DataFrame:
    """The ``n`` latest rows in arrival order with ``pos`` 1 (oldest) .. n (newest).

    ``orderBy(desc).limit(n)`` plans as a distributed top-n (each task keeps n
    rows), so only ``n`` rows per task ever reach the final merge.
    """
    newest = df.orderBy(*[F.col(c).desc() for c in order]).limit(n)
    w = Window.orderBy(*[F.col(c) for c in order])
    return newest.withColumn("pos", F.row_number().over(w).cast("int"))
