import collections
import os
import random

from pyspark.sql import functions as F

from tests import brute
from tierstream.operators.sampling import sample_with_replacement, seeded_shuffle, split_even, stamp_transactions
from tierstream.operators.sessions import gap_sessions
from tierstream.operators.topn import latest_n_per_group
from tierstream.plans import cards as C
from tierstream.plans import quality as Q
from tierstream.sources.files import scan_agencies, write_csv


def test_split_sizes(spark):
    for n, want in [(0, (0, 0, 0)), (1, (0, 0, 1)), (2, (0, 1, 1)), (10, (3, 3, 4)), (11, (3, 4, 4)), (10000, (3333, 3333, 3334))]:
        df = spark.range(n).withColumnRenamed("id", "pos")
        names = ["nouakchott", "rosso", "kaedi"]
        counts = collections.Counter(r[0] for r in split_even(df, names, n).select("edge_node").collect())
        assert tuple(counts.get(a, 0) for a in names) == want


def test_shuffle_is_a_reproducible_permutation(spark):
    rows = [(i % 7, float(i % 5)) for i in range(300)] + [(99, 1.0)] * 200  # one record holds 40 % of the rows
    df = spark.createDataFrame(rows, "a int, b double")
    one = seeded_shuffle(df.repartition(1), 42).collect()
    many = seeded_shuffle(df.repartition(7), 42).collect()
    assert sorted(r["pos"] for r in one) == list(range(len(rows)))
    assert sorted((r["pos"], r["a"], r["b"]) for r in one) == sorted((r["pos"], r["a"], r["b"]) for r in many)
    assert collections.Counter((r["a"], r["b"]) for r in one) == collections.Counter(rows)
    other = seeded_shuffle(df, 7).collect()
    assert sorted((r["pos"], r["a"]) for r in other) != sorted((r["pos"], r["a"]) for r in one)


def test_sampling_exact_sizes_and_ids(spark):
    shards = spark.createDataFrame([(0, "nouakchott"), (1, "rosso"), (2, "rosso"), (3, "kaedi")], "pos long, edge_node string")
    draws = sample_with_replacement(shards, ["nouakchott", "rosso", "kaedi"], size=40, bursts=2)
    rows = draws.withColumn("transaction_id", stamp_transactions(draws, 3, 40)).collect()
    assert sorted(r["transaction_id"] for r in rows) == list(range(240))
    per = collections.Counter((r["burst"], r["edge_node"]) for r in rows)
    assert set(per.values()) == {40}
    assert {r["pos"] for r in rows if r["edge_node"] == "nouakchott"} == {0}
    rosso = sorted(r["transaction_id"] for r in rows if r["edge_node"] == "rosso")
    assert rosso == list(range(40, 80)) + list(range(160, 200))


def test_gap_sessions_across_buckets(spark):
    rng = random.Random(3)
    rows = []
    for key in ("a", "b", "hot"):
        t = 0.0
        for _ in range(600 if key == "hot" else 80):
            t += rng.choice([0.0, 0.5, 1.9, 2.0, 2.1, 7.0])
            rows.append((key, t))
    df = spark.createDataFrame(rows, "k string, t double")
    got = {(r["k"], r["session_start"], r["session_end"], r["events"]) for r in gap_sessions(df, "k", "t", 2.0, bucket_seconds=5.0).collect()}
    want = set()
    by = collections.defaultdict(list)
    for k, t in rows:
        by[k].append(t)
    for k, ts in by.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > 2.0:
                want.add((k, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.add((k, start, prev, n))
    assert got == want


def test_latest_n_with_hot_group(spark):
    rows = [("hot", i) for i in range(5000)] + [("cold", i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, o long")
    got = {(r["g"], r["pos"], r["o"]) for r in latest_n_per_group(df, ["g"], ["o"], 40, salts=16).collect()}
    want = {("hot", i + 1, 4960 + i) for i in range(40)} | {("cold", i + 1, i) for i in range(7)}
    assert got == want


def test_card_summaries(spark, odd_dir):
    import duckdb

    path = os.path.join(odd_dir, "card_history.parquet")
    cols = ", ".join(C.CARD_COLUMNS)
    dup = duckdb.sql(f"select count(*) from (select {cols} from read_parquet('{path}') group by {cols} having count(*) > 1)").fetchall()[0][0]
    assert C.card_duplicate_records(spark, odd_dir).count() == dup
    want = dict(duckdb.sql(f"select Class, count(*) from read_parquet('{path}') group by Class").fetchall())
    got = {r["Class"]: r["rows"] for r in C.card_class_summary(spark, odd_dir).collect()}
    assert got == want


def test_transaction_quality_report(spark, odd_dir):
    msgs, rows = brute.load_feed(os.path.join(odd_dir, "txn_feed.parquet"))
    six = ["transaction_id", "amount", "edge_node", "fraud", "score", "timestamp"]
    counts = collections.Counter()
    for m in msgs.values():
        o = brute.decode(m["value"])
        if o is None:
            counts["undecodable"] += 1
            continue
        card = not any(k in o for k in ("transaction_id", "amount", "fraud", "timestamp")) and any(k in o for k in ("Time", "Amount", "Class"))
        counts["card_schema"] += card
        counts["missing_field"] += (not card) and any(o.get(k) is None for k in six)
        wrong = False
        for k in six:
            if o.get(k) is None:
                continue
            v = o[k]
            if k in ("transaction_id", "fraud"):
                wrong |= not (isinstance(v, int) and not isinstance(v, bool))
            elif k == "edge_node":
                wrong |= not isinstance(v, str)
            else:
                wrong |= isinstance(v, bool) or not isinstance(v, (int, float))
        counts["wrong_type"] += wrong
        counts["nan_amount"] += isinstance(o.get("amount"), float) and o["amount"] != o["amount"]
        f = o.get("fraud")
        counts["unlisted_fraud"] += isinstance(f, int) and not isinstance(f, bool) and not 0 <= f <= 3
        counts["extra_keys"] += any(k not in six for k in o)
    got = Q.transaction_quality_report(spark, odd_dir).collect()
    assert sum(r["messages"] for r in got) == len(msgs)
    assert sum(r["landed_copies"] for r in got) == rows - len(msgs)
    for k in ("undecodable", "card_schema", "missing_field", "wrong_type", "nan_amount", "unlisted_fraud", "extra_keys"):
        assert sum(r[k] for r in got) == counts[k], k


def test_agency_name_variants(spark, odd_dir):
    from tierstream.functions.text import canonical_agency

    assert canonical_agency(" Kaédi ") == "kaedi" and canonical_agency("KAÉDI") == "kaedi"
    rows = Q.agency_name_variants(spark, odd_dir).collect()
    canon = collections.Counter(r["canonical"] for r in rows)
    assert rows and all(c >= 2 for c in canon.values())
    assert all(canonical_agency(r["raw_value"]) == r["canonical"] for r in rows)


def test_offset_gaps(spark, odd_dir):
    import duckdb

    path = os.path.join(odd_dir, "sensor_feed.parquet")
    want = {
        (t, p): (lo, hi, d)
        for t, p, lo, hi, d in duckdb.sql(
            f"select topic, \"partition\", min(\"offset\"), max(\"offset\"), count(distinct \"offset\") from read_parquet('{path}') group by 1, 2"
        ).fetchall()
    }
    got = {(r["topic"], r["partition"]): (r["min_offset"], r["max_offset"], r["distinct_offsets"]) for r in Q.offset_gaps(spark, odd_dir).collect()}
    for k, v in want.items():
        assert got[k] == v


def test_card_classifier_held_out_accuracy(spark):
    from tests.conftest import data_root

    # sf0.01 holds enough frauds (about 30) for a stable held-out score.
    rows = C.card_fraud_classifier(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert rows
    r = rows[0]
    assert r["full_model_holdout_auc"] > 0.9
    assert 0.0 <= r["amount_model_holdout_auc"] <= 1.0
    assert all(0.0 <= x["fraud_probability"] <= 1.0 for x in rows)


def test_agency_daily_fraud_trend(spark, odd_dir):
    import datetime as dt

    from tierstream.functions.text import canonical_agency

    msgs, _ = brute.load_feed(os.path.join(odd_dir, "txn_feed.parquet"))
    want = collections.defaultdict(lambda: [0, 0, set()])
    for m in msgs.values():
        t = brute.transaction(m)
        if t["edge_node"] is None or t["timestamp"] is None:
            continue
        day = dt.datetime.fromtimestamp(t["timestamp"], dt.timezone.utc).date()
        w = want[(canonical_agency(t["edge_node"]), day)]
        w[0] += 1
        w[1] += (t["fraud"] or 0) > 0
        w[2].add(t["edge_node"])
    got = {(r["canonical"], r["day"]): (r["transactions"], r["frauds"], r["spellings"]) for r in Q.agency_daily_fraud_trend(spark, odd_dir).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in want.items()}


def test_feeds_are_spread_only_on_request(spark):
    from tierstream.sources.feeds import SPREAD_SETTING, spread_by_message

    feed = spark.range(2000).coalesce(1).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    assert spread_by_message(feed) is feed
    spark.conf.set(SPREAD_SETTING, "true")
    try:
        spread = spread_by_message(feed)
    finally:
        spark.conf.unset(SPREAD_SETTING)
    assert spread.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(r["offset"] for r in spread.collect()) == list(range(2000))


def test_resampled_cards_are_rows_of_their_own_agency(spark):
    from tierstream.plans.cards import resampled_cards

    shards = spark.range(10).select(F.col("id").alias("pos"), F.when(F.col("id") < 1, "x").otherwise("y").alias("edge_node"), (F.col("id") * 7).alias("amount"))
    drawn = resampled_cards(shards, ["x", "y"], size=30, bursts=2).collect()
    assert len({(r.edge_node, r.burst, r.draw) for r in drawn}) == len(drawn) == 120
    assert all(r.amount == 7 * r.pos and (r.edge_node == "x") == (r.pos == 0) for r in drawn)
    assert len({r.pos for r in drawn}) > 5


def test_agency_files_become_one_table(spark, scratch):
    paths = {name: f"{scratch}/{name}" for name in ("rosso", "kaedi")}
    for i, path in enumerate(paths.values()):
        write_csv(spark.createDataFrame([(i, 1.5), (i, 1.5)], "Time int, Amount double"), path)
    rows = scan_agencies(spark, paths).collect()
    assert sorted(map(tuple, rows)) == [("kaedi", 1, 1.5)] * 2 + [("rosso", 0, 1.5)] * 2
