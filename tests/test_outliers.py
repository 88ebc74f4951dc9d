import numpy as np
import pytest

from tierstream.plans import outliers as O
from tierstream.plans.cards import CARD_COLUMNS


def test_scores_find_frauds_without_labels(spark, odd_dir):
    scored = O.card_outlier_scores(spark, odd_dir)
    assert scored.columns == [*CARD_COLUMNS, "outlier_score"]
    rows = scored.collect()
    score, fraud = np.array([r.outlier_score for r in rows]), np.array([r.Class == 1 for r in rows])
    assert np.isfinite(score).all()
    # Every fraud against every legitimate record, ties counting half.
    won = (score[fraud][:, None] > score[~fraud]).mean() + (score[fraud][:, None] == score[~fraud]).mean() / 2
    assert won > 0.9
    assert O.separation(scored, "outlier_score", "Class = 1") == pytest.approx(won)
    again = O.card_outlier_scores(spark, odd_dir).repartition(5).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_separation_needs_both_kinds(spark):
    rows = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.7, 1)], "s double, c int")
    assert O.separation(rows, "s", "c = 1") == 0.75
    assert O.separation(rows.where("c = 1"), "s", "c = 1") is None
