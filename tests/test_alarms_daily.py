"""Late weights, drifting sensors and daily books against plain-Python versions."""

import collections
import datetime as dt
import math
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tests import brute as B
from tierstream.functions.text import canonical_agency
from tierstream.operators.blocks import running_values
from tierstream.operators.decode import usable_transaction
from tierstream.plans import alarms as A
from tierstream.plans import daily as D
from tierstream.plans import streams
from tierstream.plans.transactions import transactions
from tierstream.sources.feeds import MESSAGE_KEY, read_feed, stream_feed
from tierstream.streaming.alerts import silent_nodes


def _by_log(messages):
    logs = collections.defaultdict(list)
    for m in sorted(messages, key=lambda m: m["offset"]):
        logs[m["topic"], m["partition"]].append(m)
    return logs


def test_weight_latency(spark, small_dir):
    sensors, _ = B.load_feed(os.path.join(small_dir, "sensor_feed.parquet"))
    raw, _ = B.load_feed(os.path.join(small_dir, "weight_feed.parquet"))
    sent = collections.defaultdict(list)
    for (topic, part, offset), m in raw.items():
        w = B.weight(m)
        before = raw.get((topic, part, offset - 1))
        again = before is not None and before["value"] is not None and before["value"] == m["value"]
        if w["node_id"] is not None and w["weight"] and not again:
            sent[w["node_id"]].append(m["us"])
    delays = collections.defaultdict(list)
    for (topic, _), log in _by_log(B.sensor(m) for m in sensors.values()).items():
        node, latest = topic.replace("sensor-data-node-", "fog-"), -math.inf
        for m in log:
            latest = max(latest, m["us"])
            if m["temperature"] is not None or m["vibration"] is not None:
                included = min((t for t in sent[node] if t >= latest), default=None)
                delays[node].append(None if included is None else included - m["us"])
    got = {r.node_id: r for r in A.weight_latency_by_node(spark, small_dir).collect()}
    assert set(got) == set(delays)
    for node, found in delays.items():
        known = [d for d in found if d is not None]
        assert (got[node].readings, got[node].waiting) == (len(found), len(found) - len(known))
        assert got[node].max_delay == (max(known) / 1e6 if known else None)
        assert B.close(got[node].mean_delay, sum(known) / len(known) / 1e6 if known else None)


def _alarms(values, digits, slack, limit):
    """Alarms of one log read from start to end; ``values`` are (offset, reading)."""
    values = [(at, Decimal(repr(round(v, digits)))) for at, v in values if v is not None]
    if not values:
        return []
    level = Decimal(repr(round(float(sum(v for _, v in values)) / len(values), digits)))
    height, onset, alarm, out = Decimal(0), None, None, []
    for at, v in values:
        onset = at if height == 0 else onset
        height = max(Decimal(0), height + v - level - Decimal(slack))
        if alarm is None and height > Decimal(limit):
            alarm = [onset, at, None, height]
        if alarm is not None:
            alarm[3] = max(alarm[3], height)
            if height == 0:
                alarm[2] = at
                out.append(alarm)
                alarm = None
    return [(a, b, c, float(d)) for a, b, c, d in out + ([alarm] if alarm else [])]


def test_drift_alarms_equal_a_sequential_sum(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):  # made-up readings: a shift of the level from 200 to 260 and again from 500 on
        shift = 6.0 if 200 <= i < 260 or i >= 500 else 0.0
        rows.append(("s", 0, 2 * i, rng.gauss(70 + shift, 2), None if rng.random() < 0.1 else abs(rng.gauss(0.05, 0.02))))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, temperature double, vibration double").repartition(7)
    want = [("temperature", *a) for a in _alarms([(r[2], r[3]) for r in rows], 2, "2", "20")]
    assert any(400 <= a[1] < 520 for a in want) and want[-1][3] is None
    want += [("vibration", *a) for a in _alarms([(r[2], r[4]) for r in rows], 3, "0.01", "0.1")]
    for block in (16, 1 << 16):
        assert sorted((r.measure, r.onset, r.raised, r.ended, r.peak) for r in A.drift_alarms(df, block_offsets=block).collect()) == sorted(want)


def test_drift_alarms_sort_each_reading_once_for_all_measures(spark, monkeypatch):
    sorted_rows = []

    def counted(df, *args, **more):
        sorted_rows.append(df.count())
        return running_values(df, *args, **more)

    monkeypatch.setattr(A, "running_values", counted)
    df = spark.range(50).selectExpr("'s' AS topic", "0 AS partition", "id AS offset", "70.0D AS temperature", "0.05D AS vibration")
    assert A.drift_alarms(df).count() == 0
    assert sorted_rows == [50, 50, 50]


def test_drift_alarms_of_the_feed(spark, small_dir):
    sensors, _ = B.load_feed(os.path.join(small_dir, "sensor_feed.parquet"))
    want = []
    for (topic, part), log in _by_log(B.sensor(m) for m in sensors.values()).items():
        for measure, (digits, slack, limit) in A.DRIFT_RULES.items():
            want += [(topic, part, measure, *a) for a in _alarms([(m["offset"], m[measure]) for m in log], digits, slack, limit)]
    assert sorted(map(tuple, A.sensor_drift_alarms(spark, small_dir).collect()), key=str) == sorted(want, key=str)


def test_ledger_grows_by_days_only(spark, small_dir, scratch):
    rows = transactions(spark, small_dir, usable_transaction()).checkpoint()
    whole = D.agency_booking_ledger(spark, small_dir)
    days = sorted(r[0] for r in rows.select(F.to_date("ts")).distinct().collect())
    cuts = [dt.date(2026, 1, 1), days[3], days[4], dt.date(2027, 1, 1)]
    before = []
    for low, high in zip(cuts, cuts[1:]):
        part = rows.where((F.to_date("ts") >= F.lit(low)) & (F.to_date("ts") < F.lit(high)))
        for _ in range(2):  # the second time adds nothing
            D.book_transactions(part, f"{scratch}/ledger")
        entries = sorted(map(tuple, D.read_ledger(spark, f"{scratch}/ledger").collect()), key=str)
        assert set(before) <= set(entries) and len(entries) > len(before)
        before = entries
    assert before == sorted(map(tuple, whole.collect()), key=str)

    want = collections.defaultdict(list)
    for r in rows.collect():
        event = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r.timestamp)).date()
        want[canonical_agency(r.edge_node), event, r.ts.date()].append(r.amount)
    assert len(before) == len(want)
    for agency, event, booked, n, amount, n_to_date, to_date, correction in before:
        upto = [a for (g, e, b), amounts in want.items() if (g, e) == (agency, event) and b <= booked for a in amounts]
        assert (n, amount) == (len(want[agency, event, booked]), B.money(want[agency, event, booked]))
        assert (n_to_date, to_date, correction) == (len(upto), B.money(upto), booked > event)


def test_weekly_quantiles_are_close_in_rank(spark, odd_dir):
    amounts = collections.defaultdict(list)
    for r in transactions(spark, odd_dir, F.col("amount").isNotNull() & F.col("edge_node").isNotNull()).collect():
        amounts[canonical_agency(r.edge_node), r.ts.date()].append(r.amount)
    got = D.weekly_amount_quantiles(spark, odd_dir).collect()
    assert {(r.agency, r.day) for r in got} == set(amounts)
    for r in got:
        week = sorted(a for back in range(7) for a in amounts.get((r.agency, r.day - dt.timedelta(days=back)), []))
        assert r.n == len(week)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, a in enumerate(week) if a == value]
            assert ranks and min(abs(i - math.ceil(q * len(week))) for i in ranks) <= 0.01 * len(week), (r, q)


def test_stored_summaries_stay_when_days_are_added(spark, small_dir, scratch):
    rows = transactions(spark, small_dir, F.col("amount").isNotNull() & F.col("edge_node").isNotNull())
    first = F.to_date("ts") < F.lit(dt.date(2026, 3, 10))
    D.summarise_days(rows.where(first), f"{scratch}/days")
    before = {(r.agency, r.day): bytes(r.sketch) for r in spark.read.parquet(f"{scratch}/days").collect()}
    D.summarise_days(rows, f"{scratch}/days")
    after = {(r.agency, r.day): bytes(r.sketch) for r in spark.read.parquet(f"{scratch}/days").collect()}
    assert len(after) > len(before) and before.items() <= after.items()


def _silent(sensors, weights, patience=6):
    """Silent hours of all messages, read at once: (node, µs of the hour's start) -> readings."""
    hour = 3_600_000_000
    readings, sent = collections.Counter(), collections.defaultdict(list)
    for m in map(B.sensor, sensors):
        if m["temperature"] is not None or m["vibration"] is not None:
            readings[m["topic"].replace("sensor-data-node-", "fog-"), m["us"] // hour * hour] += 1
    for w in map(B.weight, weights):
        if w["node_id"] is not None and w["weight"] is not None:
            sent[w["node_id"]].append(w["us"])
    newest = min(max((m["us"] for m in feed), default=0) for feed in (sensors, weights))
    return {
        (node, start): n for (node, start), n in readings.items()
        if start + (1 + patience + 24) * hour < newest and not any(start <= t < start + (1 + patience) * hour for t in sent[node])
    }


def _alerts(rows):
    return {(r.node_id, int(r.us)): r.readings for r in rows.select("node_id", F.unix_micros("hour_start").alias("us"), "readings").collect()}


def test_silent_nodes(spark, small_dir):
    sensors, weights = (B.load_feed(os.path.join(small_dir, f"{t}_feed.parquet"))[0].values() for t in ("sensor", "weight"))
    want = _silent(list(sensors), list(weights))
    rows = streams.silent_fog_nodes(spark, small_dir)
    assert want and _alerts(rows) == want and rows.count() == len(want)


def test_alerts_come_once_over_days_and_restarts(spark, small_dir, scratch):
    """Days arrive one after another, each in a run of its own that goes on from the checkpoint."""
    feeds = {t: read_feed(spark, os.path.join(small_dir, f"{t}_feed.parquet")).dropDuplicates(MESSAGE_KEY).where("ts < '2026-03-08'") for t in ("sensor", "weight")}
    want = _silent(*[[{**r.asDict(), "us": int(r.us)} for r in f.withColumn("us", F.unix_micros("ts")).collect()] for f in feeds.values()])
    seen = {}
    for day in range(2, 8):
        for name, feed in feeds.items():
            feed.where(F.to_date("ts") == F.lit(dt.date(2026, 3, day))).withColumnRenamed("ts", "timestamp").coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        silent_nodes(
            stream_feed(spark, f"{scratch}/sensor"), stream_feed(spark, f"{scratch}/weight"), f"{scratch}/alerts", f"{scratch}/ck", available_now=True
        ).awaitTermination()
        rows = spark.read.parquet(f"{scratch}/alerts")
        found = _alerts(rows)
        assert seen.items() <= found.items() and rows.count() == len(found)
        seen = found
    assert want and seen == want
