"""Features, thresholds and producer runs against plain-Python versions."""

import collections
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests import brute as B
from tests.sql_check import assert_same
from tierstream.functions.text import canonical_agency
from tierstream.operators.blocks import running_values
from tierstream.operators.running import running_totals
from tierstream.plans import scoring as S

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
HOUR = 3600 * 1_000_000


def _past(rows):
    """Per row (agency, µs, amount, fraud): transactions, frauds and mean amount in the hour before, and seconds since the last one."""
    by = collections.defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    out = []
    for agency, us, _, _ in rows:
        earlier = [r for r in by[agency] if r[1] < us]
        recent = [r for r in earlier if r[1] >= us - HOUR]
        idle = (us - max(r[1] for r in earlier)) / 1e6 if earlier else None
        out.append((len(recent), sum(r[3] > 0 for r in recent), B.mean(r[2] for r in recent), idle))
    return out


def test_past_activity_with_a_hot_agency_and_equal_times(spark):
    rng = random.Random(5)
    # Made-up transactions: one agency has most of them, many share a time, and some lie exactly an hour apart.
    rows = [
        (i, "hot" if rng.random() < 0.8 else rng.choice("abc"), rng.randrange(0, 400) * 60_000_000 + rng.choice([0, 1]),
         rng.choice([0.0, -5.25, 10.1, 1e19, 250.0]), rng.choice([0, 0, 1, 3]))
        for i in range(700)
    ]
    df = spark.createDataFrame(
        [(i, a, START + dt.timedelta(microseconds=us), amount, fraud) for i, a, us, amount, fraud in rows],
        "offset long, agency string, ts timestamp, amount double, fraud int",
    )
    want = _past([r[1:] for r in rows])
    got = {r.offset: r for r in S.past_activity(df, block_seconds=900).collect()}
    assert len(got) == len(rows)
    for (i, *_), (n, frauds, mean, idle) in zip(rows, want):
        assert (got[i].transactions_1h, got[i].frauds_1h, got[i].idle_seconds) == (n, frauds, idle)
        assert B.close(got[i].mean_amount_1h, mean)


def test_running_values_shuffle_the_given_columns_alone(spark):
    df = spark.createDataFrame([("a", 1, 2), ("a", 1, None), ("a", 250, 5), ("b", 3, 1), ("b", 3, 1)], "k string, x bigint, v bigint")
    rows = running_values(df, ["k"], "x", {"s": ("sum", F.col("v") * 7), "m": ("max", "v")}, 100, strict=True)
    assert sorted((r.k, r.x, r.s, r.m) for r in rows.collect()) == [("a", 1, 0, None), ("a", 1, 0, None), ("a", 250, 14, 2), ("b", 3, 0, None), ("b", 3, 0, None)]
    before, moved = rows._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "* 7" in before and "* 7" not in moved.split("LogicalRDD")[0]


def test_running_values_broadcast_neither_rows_nor_blocks(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("x"))
    for rows in (running_values(df, ["k"], "x", {"n": ("sum", F.lit(1).cast("bigint"))}, 100), running_totals(df, ["k"], "x", {"n": F.lit(1)}, 100)):
        assert all(r.n == r.x // 3 + 1 for r in rows.collect())
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()


def test_features_of_every_message(spark, small_dir):
    messages, _ = B.load_feed(os.path.join(small_dir, "txn_feed.parquet"))
    rows = [B.transaction(m) for m in messages.values()]
    rows = [r for r in rows if None not in (r["transaction_id"], r["amount"], r["fraud"], r["timestamp"], r["edge_node"])]
    want = _past([(canonical_agency(r["edge_node"]), r["us"], r["amount"], r["fraud"]) for r in rows])
    got = {(r.topic, r.partition, r.offset): r for r in S.transaction_risk_features(spark, small_dir).collect()}
    assert len(got) == len(rows)
    for r, (n, frauds, mean, idle) in zip(rows, want):
        g = got[r["topic"], r["partition"], r["offset"]]
        assert (g.agency, g.transactions_1h, g.frauds_1h, g.idle_seconds) == (canonical_agency(r["edge_node"]), n, frauds, idle)
        assert B.close(g.mean_amount_1h, mean) and B.close(g.amount_ratio, r["amount"] / mean if mean else None)


@pytest.mark.parametrize("job,text", [
    (S.score_threshold_tradeoff, S.SCORE_THRESHOLD_TRADEOFF_SQL), (S.producer_run_ids, S.PRODUCER_RUN_IDS_SQL),
])
def test_jobs_match_sql(spark, odd_dir, job, text):
    assert_same(job(spark, odd_dir), odd_dir, text)


def test_thresholds_with_ties_and_without_frauds(spark):
    columns = "score double, fraud int, amount double"
    rows = [(0.5, 1, 10.0), (0.5, 0, 99.0), (0.9, 0, None), (0.1, 2, None), (0.2, 3, 2.555), (0.2, 1, 2e18)]
    got = {r.threshold: tuple(r)[1:] for r in S.threshold_tradeoff(spark.createDataFrame(rows, columns)).collect()}
    assert got == {
        0.9: (1, 0, 1, 0.0, 0.0, 2e18), 0.5: (3, 1, 2, 1 / 3, 0.25, 2e18), 0.2: (5, 3, 2, 0.6, 0.75, 0.0), 0.1: (6, 4, 2, 4 / 6, 1.0, 0.0),
    }
    none = S.threshold_tradeoff(spark.createDataFrame([(0.5, 0, 1.0)], columns)).collect()
    assert [tuple(r) for r in none] == [(0.5, 1, 0, 1, 0.0, None, 0.0)]
    assert S.threshold_tradeoff(spark.createDataFrame([], columns)).collect() == []


def test_runs_cross_block_borders(spark):
    rng = random.Random(1)
    rows, offset = [], 0
    for _ in range(40):  # made-up runs, some of one id, with skipped offsets
        first = rng.randrange(0, 50)
        for i in sorted(rng.sample(range(first, first + 20), rng.randrange(1, 12))):
            offset += rng.randrange(1, 4)
            rows.append(("t", 0, offset, i))
    run, previous, seen, want = 1, None, collections.defaultdict(set), {}
    for _, _, at, i in rows:
        run += previous is not None and i <= previous
        want[at] = (run, any(r < run for r in seen[i]))
        seen[i].add(run)
        previous = i
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, transaction_id long").repartition(5)
    for block in (3, 1000):
        assert {r.offset: (r.run, r.reissued) for r in S.numbered_runs(df, block).collect()} == want
