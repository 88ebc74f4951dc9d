"""Jobs over the labelled card dataset (``card_history``): summaries, shards, replay and a classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierstream.functions.numeric import SUM_DECIMAL, decimal_to_double, py_round
from tierstream.operators.decode import TRANSACTION_FIELDS, decode_card_transactions, encode_messages
from tierstream.operators.sampling import hash_to_unit, sample_with_replacement, seeded_shuffle, split_even, stamp_transactions
from tierstream.session import table_path
from tierstream.sources.feeds import distinct_messages, read_feed_table
from tierstream.sources.files import scan_csv, scan_shards, write_shards
from tierstream.sources.transport import FileTopics

CARD_TABLE = "card_history"
CARD_COLUMNS = ["Time", *[f"V{i}" for i in range(1, 11)], "Amount", "Class"]
AGENCIES = ("nouakchott", "rosso", "kaedi")


def card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, CARD_TABLE))


def card_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records (all 13 columns, NULL equal to NULL) that occur more than once, with their copies."""
    df = card_history(spark, data_dir)
    counts = df.groupBy(*CARD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


def card_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: rows, distinct records, total / mean / largest amount and zero amounts."""
    df = card_history(spark, data_dir)
    # Records first (copies collapsed), then classes: both steps aggregate map-side.
    records = df.groupBy(*CARD_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count_if(F.col("Amount") == 0).alias("_zero"),
    )
    amount = F.col("Amount")
    weighted = (amount.cast(SUM_DECIMAL) * F.col("_copies"))
    agg = records.groupBy("Class").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum(weighted).alias("_sum"),
        F.sum(F.when(amount.isNotNull(), F.col("_copies"))).alias("_n"),
        F.max(amount).alias("max_amount"),
        F.sum("_zero").alias("zero_amounts"),
    )
    return agg.select(
        "Class", "rows", "distinct_records",
        F.coalesce(decimal_to_double(F.round("_sum", 2)), F.lit(0.0)).alias("total_amount"),
        (decimal_to_double("_sum") / F.col("_n")).alias("mean_amount"),
        "max_amount",
        F.col("zero_amounts").cast("bigint").alias("zero_amounts"),
    )


def shard_dataset(
    spark: SparkSession, source_csv: str, target: str, names: Sequence[str] = AGENCIES, seed: int = 42
) -> DataFrame:
    """Shuffle a CSV dataset reproducibly and write ``len(names)`` balanced shards as CSV folders.

    Returns every row with its position ``pos`` in the shuffled order and its
    shard ``edge_node``. The same seed writes the same rows to each shard on any
    cluster.
    """
    source = scan_csv(spark, source_csv)
    cols = source.columns
    n = source.count()
    shuffled = seeded_shuffle(source, seed)
    # Computed once (lineage cut in the shared checkpoint folder), then written and returned.
    sharded = split_even(shuffled, list(names), n).select("pos", "edge_node", *cols).checkpoint()
    write_shards(sharded.drop("pos"), target, "edge_node")
    return sharded


def scan_agency_shards(spark: SparkSession, shards_root: str) -> DataFrame:
    """Read the per-agency shard folders back into one table tagged with ``edge_node``."""
    return scan_shards(spark, shards_root, "edge_node")


def resampled_cards(shards: DataFrame, agencies: Sequence[str] = AGENCIES, size: int = 40, bursts: int = 1, seed: int = 42) -> DataFrame:
    """Bursts of ``size`` card rows per agency, drawn with replacement from the agency's own shard.

    ``shards`` are the rows of :func:`shard_dataset`. Every drawn row comes with
    all its columns, its ``burst`` and its ``draw`` in the burst; the same seed
    draws the same rows.
    """
    return sample_with_replacement(shards, agencies, size, bursts, seed).drop("agency_index")


def replay_agency_transactions(
    spark: SparkSession,
    shards: DataFrame,
    topics_root: str,
    agencies: Sequence[str] = AGENCIES,
    size: int = 40,
    bursts: int = 1,
    start: int = 0,
    seed: int = 42,
    at: float | None = None,
) -> DataFrame:
    """Edge producer: draw ``size`` rows per agency and burst, number, score and publish them.

    ``shards`` are the rows of :func:`shard_dataset` (with ``pos``). Amount,
    fraud class and score are drawn from the seed (amount uniform in
    [50, 5000] to the cent, class 0 half of the time and 1-3 otherwise,
    ``score = u + 0.8 * fraud`` to 2 digits); the drawn row's content does not
    enter them. Messages go to the ``transactions`` topic under
    ``topics_root`` in ``transaction_id`` order.
    """
    draws = sample_with_replacement(shards.select("pos", "edge_node"), agencies, size, bursts, seed)
    key = F.concat_ws(":", F.lit(str(seed)), F.col("burst"), F.col("agency_index"), F.col("draw"))
    u_amount = hash_to_unit(F.md5(F.concat(key, F.lit(":amount"))))
    u_fraud = hash_to_unit(F.md5(F.concat(key, F.lit(":fraud"))))
    u_score = hash_to_unit(F.md5(F.concat(key, F.lit(":score"))))
    fraud = F.when(u_fraud < 0.5, F.lit(0)).otherwise(F.least(F.lit(3), F.floor((u_fraud - 0.5) * 6).cast("int") + 1))
    published = F.lit(at).cast("double") if at is not None else F.unix_micros(F.current_timestamp()).cast("double") / 1e6
    tx = draws.select(
        stamp_transactions(draws, len(agencies), size, start).alias("transaction_id"),
        F.col("burst").cast("int"), F.col("draw").cast("int"), "edge_node",
        ((F.lit(5000) + F.floor(u_amount * 495001)).cast("double") / F.lit(100.0)).alias("amount"),
        fraud.cast("int").alias("fraud"),
        u_score.alias("_u"),
        published.alias("timestamp"),
    )
    tx = tx.withColumn("score", py_round(F.col("_u") + F.lit(0.8) * F.col("fraud"), 2)).drop("_u")
    # One evaluation fixes the publish time; the same rows are published and returned.
    tx = tx.select("transaction_id", "burst", "draw", "edge_node", "amount", "fraud", "score", "timestamp").checkpoint()
    messages = tx.orderBy("transaction_id").select(encode_messages(tx, TRANSACTION_FIELDS))
    FileTopics(topics_root).write(messages, topic="transactions")
    return tx


def _weighted_cards(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """Labelled cards with a hash-based held-out fifth and inverse-frequency class weights."""
    cards = card_history(spark, data_dir).filter(F.col("Class").isNotNull() & F.col("Amount").isNotNull())
    holdout = hash_to_unit(F.md5(F.concat(F.lit(f"{seed}:"), F.to_json(F.struct(*CARD_COLUMNS))))) < 0.2
    rate = cards.agg(F.avg(F.col("Class").cast("double")).alias("p")).first()["p"] or 0.0
    w_pos = 0.5 / rate if rate > 0 else 1.0
    w_neg = 0.5 / (1 - rate) if rate < 1 else 1.0
    return cards.withColumns(
        {
            "_holdout": holdout,
            "_w": F.when(F.col("Class") == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)),
            "label": F.col("Class").cast("double"),
            "log_amount": F.log1p(F.greatest(F.col("Amount"), F.lit(0.0))),
            # The anonymised features are centred and rarely missing: a missing one counts as 0.
            **{f"V{i}": F.coalesce(F.col(f"V{i}"), F.lit(0.0)) for i in range(1, 11)},
        }
    )


def _fit(train: DataFrame, features: list[str]):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    # Logistic regression standardises the features internally.
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip"),
            LogisticRegression(weightCol="_w", maxIter=20, regParam=0.001),
        ]
    ).fit(train)


def card_fraud_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Learn fraud classifiers from the labelled cards and score incoming card-schema messages.

    Two logistic regressions are trained on the cluster with Spark ML, with
    classes weighted by inverse frequency (frauds are about 1 %): one on every
    card feature (V1..V10 and the log amount), and one on the log amount only,
    the one feature incoming card messages share with the dataset (they carry
    no V columns). Each distinct card-schema message of ``txn_feed`` is scored
    with the amount model. Every row carries both models' areas under ROC on a
    held-out fifth of the cards, and the amount model's area on the incoming
    messages' own labels.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    cards = _weighted_cards(spark, data_dir, seed)
    train, held = cards.filter(~F.col("_holdout")), cards.filter(F.col("_holdout"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC")
    full_features = [f"V{i}" for i in range(1, 11)] + ["log_amount"]
    full_auc = auc.evaluate(_fit(train, full_features).transform(held))
    amount_model = _fit(train, ["log_amount"])
    amount_auc = auc.evaluate(amount_model.transform(held))

    incoming = distinct_messages(decode_card_transactions(read_feed_table(spark, data_dir, "txn_feed")))
    incoming = incoming.filter(F.col("Amount").isNotNull() & ~F.isnan("Amount")).withColumns(
        {"log_amount": F.log1p(F.greatest(F.col("Amount"), F.lit(0.0))), "_w": F.lit(1.0)}
    )
    scored = amount_model.transform(incoming).checkpoint()
    labelled = scored.filter(F.col("Class").isin(0, 1)).withColumn("label", F.col("Class").cast("double"))
    classes = labelled.select("Class").distinct().count()
    incoming_auc = auc.evaluate(labelled) if classes == 2 else None
    return scored.select(
        "topic", "partition", "offset", "edge_node", "Time", "Amount", "Class",
        vector_to_array("probability")[1].alias("fraud_probability"),
        F.col("prediction").cast("int").alias("predicted_class"),
        F.lit(amount_auc).alias("amount_model_holdout_auc"),
        F.lit(full_auc).alias("full_model_holdout_auc"),
        F.lit(incoming_auc).cast("double").alias("incoming_auc"),
    )


# DuckDB SQL (views named after the tables) stating independently what each job returns.
_CARD_COLS = ", ".join(f'"{c}"' for c in CARD_COLUMNS)

CARD_DUPLICATE_RECORDS_SQL = f"""SELECT {_CARD_COLS}, count(*) AS copies
FROM card_history GROUP BY {_CARD_COLS} HAVING count(*) > 1"""

CARD_CLASS_SUMMARY_SQL = f"""WITH records AS (SELECT DISTINCT {_CARD_COLS} FROM card_history),
per AS (SELECT "Class", count(*) AS distinct_records FROM records GROUP BY "Class")
SELECT c."Class", count(*) AS rows, any_value(p.distinct_records) AS distinct_records,
       coalesce(CAST(CAST(round(sum(CAST("Amount" AS DECIMAL(38,10))), 2) AS VARCHAR) AS DOUBLE), 0.0) AS total_amount,
       CAST(CAST(sum(CAST("Amount" AS DECIMAL(38,10))) AS VARCHAR) AS DOUBLE) / count("Amount") AS mean_amount,
       max("Amount") AS max_amount, count(*) FILTER (WHERE "Amount" = 0) AS zero_amounts
FROM card_history c JOIN per p ON c."Class" IS NOT DISTINCT FROM p."Class" GROUP BY c."Class"
"""
