"""Card transactions ranked by how unusual they are, without labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierstream.operators.blocks import ranked_totals
from tierstream.operators.isolation import bounded_sample, grow_forest, isolation_score
from tierstream.plans.cards import CARD_COLUMNS, card_history

FEATURES = [*[f"V{i}" for i in range(1, 11)], "Amount"]
_log = logging.getLogger(__name__)


def separation(scored: DataFrame, score: str, positive: str) -> float | None:
    """Probability that a random positive row scores higher than a random other one, ties counting half.

    None if one of the two is missing. Rows are counted per distinct score, and
    only the result reaches the driver.
    """
    levels = scored.groupBy(score).agg(F.count_if(F.expr(positive)).alias("p"), F.count_if(~F.expr(positive)).alias("n"))
    ranked = ranked_totals(levels, [F.asc(score)], ["p", "n"])
    won = F.col("p").cast("double") * (F.col("n_upto") - F.col("n") / 2)
    return ranked.agg(F.sum(won) / F.nullif(F.first("p_all").cast("double") * F.first("n_all"), F.lit(0.0))).first()[0]


def card_outlier_scores(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every card record with its ``outlier_score``; the labels only serve to log how well the score finds frauds."""
    cards = card_history(spark, data_dir)
    forest = grow_forest(bounded_sample(cards, FEATURES, seed=seed), seed=seed)
    scored = cards.select(*CARD_COLUMNS, isolation_score(FEATURES, forest).alias("outlier_score"))
    quality = separation(scored.select("outlier_score", "Class"), "outlier_score", "Class = 1")
    _log.warning("A fraud scores higher than a legitimate record with probability %s", quality)
    return scored
