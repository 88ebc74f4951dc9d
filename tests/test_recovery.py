"""Recovered transactions, audited weights and calibrated scores against plain-Python versions."""

import datetime as dt
import json
import math
import os
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests import brute as B
from tierstream.operators.recovery import decode_recoverable
from tierstream.plans import alarms, scoring, streams
from tierstream.sources.feeds import FEED_SCHEMA, MESSAGE_KEY
from tierstream.streaming import landing

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _unquoted(obj, key):
    """The payload with the number in a string under ``key`` taken out of its quotes."""
    v = obj.get(key)
    return {key: json.loads(v.strip()) if isinstance(v, str) and NUMBER.fullmatch(v.strip()) else v}


def _recovered(message):
    """(id, amount, agency, fraud, score, time, card schema) of a message that can be read, else None."""
    obj = B.decode(message["value"])
    if obj is None:
        return None
    card = not {"transaction_id", "amount", "fraud", "timestamp"} & set(obj) and bool({"Time", "Amount", "Class"} & set(obj))
    amount, fraud, when = ("Amount", "Class", "Time") if card else ("amount", "fraud", "timestamp")
    seconds = B.number(_unquoted(obj, when), when)
    if card and seconds is not None:
        seconds += EPOCH
    elif not card and seconds is None and isinstance(obj.get(when), str):
        try:
            seconds = dt.datetime.strptime(obj[when], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc).timestamp()
        except ValueError:
            pass
    out = (
        B.integer(_unquoted(obj, "transaction_id"), "transaction_id"), B.number(_unquoted(obj, amount), amount), B.string(obj, "edge_node"),
        B.integer(_unquoted(obj, fraud), fraud), B.number(_unquoted(obj, "score"), "score"), seconds, card,
    )
    return None if None in (out[1], out[3], out[5]) else out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_recovered_transactions(spark, request, folder):
    folder = request.getfixturevalue(folder)
    messages, _ = B.load_feed(os.path.join(folder, "txn_feed.parquet"))
    want = {}
    for key, message in messages.items():
        t = B.transaction(message)
        if None in (t["transaction_id"], t["amount"], t["fraud"], t["timestamp"]):
            want[key] = _recovered(message)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in streams.recover_quarantined_transactions(spark, folder).collect()}
    assert got == {k: v for k, v in want.items() if v is not None} and any(r[-1] for r in got.values())


def test_values_in_quotes(spark):
    base = {"transaction_id": 1, "amount": 2.5, "fraud": 0, "score": 0.1, "timestamp": 5.0}
    cases = [  # made-up payloads with quoted or unreadable values
        ({"amount": " 12.50\n", "transaction_id": "7"}, (7, 12.5, 0, 5.0)),
        ({"amount": "1e2", "fraud": "2.0"}, (1, 100.0, None, 5.0)),
        ({"amount": "012", "transaction_id": "99999999999999999999"}, (None, None, 0, 5.0)),
        ({"amount": "NaN", "fraud": "3"}, (1, None, 3, 5.0)),
        ({"amount": "", "timestamp": "2026-03-02T00:00:01Z"}, (1, None, 0, EPOCH + 1)),
        ({"timestamp": "2026-02-30T00:00:00Z"}, (1, 2.5, 0, None)),
        ({"timestamp": "2026-03-02T00:00:00Z "}, (1, 2.5, 0, None)),
        ({"timestamp": "2026-03-02"}, (1, 2.5, 0, None)),
    ]
    rows = [("t", 0, i, None, bytearray(json.dumps(base | c).encode())) for i, (c, _) in enumerate(cases)]
    out = decode_recoverable(spark.createDataFrame(rows, landing.QUARANTINE_SCHEMA)).orderBy("offset")
    assert [tuple(r) for r in out.select("transaction_id", "amount", "fraud", "timestamp").collect()] == [w for _, w in cases]


def test_recovered_rows_are_found_without_the_other_transactions(spark, scratch):
    usable = {"transaction_id": 1, "amount": 2.5, "fraud": 0, "timestamp": 5.0}
    # Made-up messages: usable, readable on a second look, unreadable, and a readable one without an offset.
    feeds = {"some": [(usable, 0), (usable | {"amount": "7"}, 1), ({"amount": 1}, 2), (usable | {"amount": "8"}, None)], "none": [({"amount": 1}, 0)]}
    found = {}
    for name, messages in feeds.items():
        rows = [(bytearray(json.dumps(m).encode()), "t", 0, o, dt.datetime(2026, 3, 2), 0) for m, o in messages] * 2
        spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{scratch}/{name}/txn_feed.parquet")
        found[name] = streams.recover_quarantined_transactions(spark, f"{scratch}/{name}")
    assert [(r.offset, r.amount) for r in found["some"].collect()] == [(1, 7.0)] and found["none"].collect() == []
    assert "Join" not in found["some"]._jdf.queryExecution().optimizedPlan().toString()


def test_every_message_is_in_one_table_after_repeated_recovery(spark, small_dir, scratch):
    target, quarantine, rest = (f"{scratch}/{n}" for n in ("transactions", "quarantine", "unreadable"))
    landing.land_transactions(streams._feed(spark, small_dir, "txn_feed"), target, quarantine, f"{scratch}/ck", True).awaitTermination()
    for run in range(2):  # the second run starts from nothing and finds everything recovered
        held = landing.read_quarantine_stream(spark, quarantine)
        landing.recover_transactions(held, target, rest, f"{scratch}/ck-{run}", True).awaitTermination()
    tables = [spark.read.parquet(p).select(*MESSAGE_KEY) for p in (target, rest)]
    messages, _ = B.load_feed(os.path.join(small_dir, "txn_feed.parquet"))
    assert sorted(map(tuple, tables[0].unionAll(tables[1]).collect())) == sorted(messages)
    assert spark.read.parquet(rest).where("reason IS NULL").isEmpty()


def _check_audit(got, readings, weights):
    """``readings``: (node, arrival, temperature, vibration); ``weights``: key -> (node, time, weight)."""
    assert set(got) == set(weights)
    for key, (node, us, weight) in weights.items():
        known = [r for r in readings if r[0] == node and r[1] <= us]
        expected = ((B.mean(r[2] for r in known) or 0) + 100 * (B.mean(r[3] for r in known) or 0)) / 2 if known else None
        assert got[key].received == len(known) and B.close(got[key].expected_weight, expected)
        assert got[key].agrees == (None if expected is None else abs(weight - got[key].expected_weight) < 0.0001)


def test_published_weights_are_audited(spark, small_dir):
    sensors, _ = B.load_feed(os.path.join(small_dir, "sensor_feed.parquet"))
    readings, latest = [], {}
    for (topic, part, _), m in sorted(sensors.items()):
        latest[topic, part] = max(latest.get((topic, part), -math.inf), m["us"])
        r = B.sensor(m)
        readings.append((topic.replace("sensor-data-node-", "fog-"), latest[topic, part], r["temperature"], r["vibration"]))
    raw, _ = B.load_feed(os.path.join(small_dir, "weight_feed.parquet"))
    weights = {k: (w["node_id"], w["us"], w["weight"]) for k, w in ((k, B.weight(m)) for k, m in raw.items())}
    got = {tuple(r)[:3]: r for r in alarms.published_weight_audit(spark, small_dir).collect()}
    _check_audit(got, readings, {k: w for k, w in weights.items() if w[0] is not None and w[2] is not None})


def test_audit_with_equal_times_and_a_hot_node(spark):
    rng = random.Random(2)
    # Made-up readings and weights: most belong to one node, and many share a time.
    readings = [(rng.choice(["fog-1"] * 8 + ["fog-2"]), rng.randrange(60), rng.choice([None, 70.25, 81.5]), rng.choice([None, 0.031])) for _ in range(400)]
    weights = {i: (rng.choice(["fog-1", "fog-2", "fog-3"]), rng.randrange(-5, 65), rng.choice([0.0, 39.0])) for i in range(60)}
    left = spark.createDataFrame(readings, "node_id string, arrived long, temperature double, vibration double").repartition(5)
    right = spark.createDataFrame([(i, *w) for i, w in weights.items()], "id long, node_id string, us long, weight double")
    right = right.withColumn("ts", F.timestamp_micros("us")).drop("us")
    for block in (7, 1 << 20):
        _check_audit({r.id: r for r in alarms.audited_weights(left, right, block).collect()}, readings, weights)


def _isotonic(levels):
    """Pooled shares of ``levels`` (score, messages, frauds), pooled one after another."""
    pools = []
    for score, n, f in sorted(levels):
        pools.append([[score], n, f])
        while len(pools) > 1 and Fraction(pools[-2][2], pools[-2][1]) >= Fraction(pools[-1][2], pools[-1][1]):
            last = pools.pop()
            pools[-1] = [pools[-1][0] + last[0], pools[-1][1] + last[1], pools[-1][2] + last[2]]
    return {s: f / n for scores, n, f in pools for s in scores}


def _check_probabilities(rows):
    want = _isotonic([(r.score, r.messages, r.frauds) for r in rows])
    assert all(abs(r.fraud_probability - want[r.score]) < 1e-12 and 0 <= r.fraud_probability <= 1 for r in rows)


def test_fraud_probability(spark, odd_dir):
    messages, _ = B.load_feed(os.path.join(odd_dir, "txn_feed.parquet"))
    scored = [t for t in map(B.transaction, messages.values()) if t["score"] is not None and t["fraud"] is not None]
    rows = scoring.fraud_probability_by_score(spark, odd_dir).collect()
    assert sum(r.messages for r in rows) == len(scored) and len(rows) == len({t["score"] for t in scored})
    assert sum(r.frauds for r in rows) == sum(t["fraud"] > 0 for t in scored)
    _check_probabilities(rows)


def test_fraud_probability_of_few_scores(spark):
    columns = "score double, fraud int"
    # Made-up scores: ties, a fall to be evened out, and the ends of the number line.
    rows = [(-math.inf, 1), (-3.0, 0), (0.2, 0), (0.2, 1), (0.5, 0), (0.7, 2), (0.7, 0), (0.9, 3), (math.inf, 1)]
    _check_probabilities(scoring.fraud_probability(spark.createDataFrame(rows, columns)).collect())
    rising = scoring.fraud_probability(spark.createDataFrame([(0.1, 0), (0.2, 0), (0.2, 1), (0.3, 1)], columns)).collect()
    assert {r.score: r.fraud_probability for r in rising} == {0.1: 0.0, 0.2: 0.5, 0.3: 1.0}
    assert scoring.fraud_probability(spark.createDataFrame([], columns)).collect() == []
