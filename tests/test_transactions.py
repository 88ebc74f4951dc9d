import collections
import datetime as dt
import math
import os

import pytest

from tests import brute
from tierstream.plans import transactions as T


@pytest.fixture(scope="module")
def txn(odd_dir):
    msgs, rows = brute.load_feed(os.path.join(odd_dir, "txn_feed.parquet"))
    return [brute.transaction(m) for m in msgs.values()], rows


def _ts(us):
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)


def test_monitor_kpis(spark, odd_dir, txn):
    msgs, _ = txn
    for classes, agencies in [((0, 1, 2, 3), ("nouakchott", "rosso", "kaedi")), ((0, 2), ("rosso", "kaedi")), ((), ("rosso",))]:
        passing = [m for m in msgs if m["fraud"] in classes and m["edge_node"] in agencies]
        want = (
            len(passing),
            sum(1 for m in passing if m["fraud"] > 0),
            brute.money(m["amount"] for m in passing),
            len({m["edge_node"] for m in passing}),
        )
        got = tuple(T.fraud_monitor_kpis(spark, odd_dir, classes, agencies).first())
        assert got == want


def test_kpis_by_agency(spark, odd_dir, txn):
    msgs, _ = txn
    groups = collections.defaultdict(list)
    for m in msgs:
        if m["edge_node"] is not None:
            groups[m["edge_node"]].append(m)
    got = {r["edge_node"]: r for r in T.kpis_by_agency(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for a, ms in groups.items():
        r = got[a]
        assert r["transactions"] == len(ms)
        assert r["frauds"] == sum(1 for m in ms if (m["fraud"] or 0) > 0)
        assert r["total_amount"] == brute.money(m["amount"] for m in ms)
        assert r["blocked_amount"] == brute.money(m["amount"] for m in ms if (m["fraud"] or 0) > 0)


def test_latest_rows_and_fraud_only(spark, odd_dir, txn):
    msgs, _ = txn
    passing = [m for m in msgs if m["fraud"] in (0, 1, 2, 3) and m["edge_node"] in ("nouakchott", "rosso", "kaedi")]
    order = sorted(passing, key=lambda m: (m["us"], m["partition"], m["offset"]))[-40:]
    got = T.fraud_monitor_latest_rows(spark, odd_dir).orderBy("pos").collect()
    assert [r["offset"] for r in got] == [m["offset"] for m in order]
    assert [r["pos"] for r in got] == list(range(1, 41))
    for r, m in zip(got, order):
        assert r["risk_score"] == round(m["fraud"] * 25 + m["amount"] / 200, 2)
        assert r["hour"] == dt.datetime.fromtimestamp(m["timestamp"], dt.timezone.utc).hour
    assert T.fraud_only_transactions(spark, odd_dir).count() == sum(1 for m in msgs if (m["fraud"] or 0) > 0)


def test_calendar_and_windows(spark, odd_dir, txn):
    msgs, _ = txn
    timed = [m for m in msgs if m["timestamp"] is not None]
    hours = collections.Counter(dt.datetime.fromtimestamp(m["timestamp"], dt.timezone.utc).hour for m in timed)
    got = {r["hour"]: r["transactions"] for r in T.hourly_fraud_profile(spark, odd_dir).collect()}
    assert got == dict(hours)
    windows = collections.Counter(int(m["timestamp"] - math.fmod(m["timestamp"], 300)) for m in timed)
    got = {int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp()): r["transactions"]
           for r in T.fraud_counts_by_window(spark, odd_dir).collect()}
    assert got == dict(windows)


def test_sliding_windows(spark, odd_dir, txn):
    msgs, _ = txn
    want = collections.Counter()
    for m in msgs:
        if m["timestamp"] is None or m["edge_node"] is None or m["fraud"] is None:
            continue
        step = m["timestamp"] - math.fmod(m["timestamp"], 900)
        for k in range(4):
            want[(m["edge_node"], int(step - 900 * k))] += 1
    got = {(r["edge_node"], int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp())): r["transactions"]
           for r in T.fraud_rate_sliding_windows(spark, odd_dir).collect()}
    assert got == dict(want)


def test_burst_sessions(spark, odd_dir, txn):
    msgs, _ = txn
    by_agency = collections.defaultdict(list)
    for m in msgs:
        if m["edge_node"] is not None and m["timestamp"] is not None:
            by_agency[m["edge_node"]].append(m["timestamp"])
    want = set()
    for a, times in by_agency.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > 2.0:
                want.add((a, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.add((a, start, prev, n))
    got = {(r["edge_node"], r["session_start"], r["session_end"], r["transactions"]) for r in T.agency_burst_sessions(spark, odd_dir).collect()}
    assert got == want


def test_latest_rows_per_agency(spark, odd_dir, txn):
    msgs, _ = txn
    by_agency = collections.defaultdict(list)
    for m in msgs:
        if m["edge_node"] is not None:
            by_agency[m["edge_node"]].append(m)
    want = set()
    for a, ms in by_agency.items():
        ms.sort(key=lambda m: (m["us"], m["partition"], m["offset"]))
        for i, m in enumerate(ms[-40:]):
            want.add((a, i + 1, m["offset"]))
    got = {(r["edge_node"], r["pos"], r["offset"]) for r in T.latest_rows_per_agency(spark, odd_dir).collect()}
    assert got == want


def test_collisions_and_late(spark, odd_dir, txn):
    msgs, _ = txn
    ids = collections.defaultdict(list)
    for m in msgs:
        if m["obj"] is not None and m["transaction_id"] is not None:
            ids[m["transaction_id"]].append(m)
    want = {
        i: (len(ms), len({(m["amount"], m["edge_node"], m["fraud"], m["score"], m["timestamp"]) for m in ms}))
        for i, ms in ids.items() if len(ms) >= 2
    }
    got = {r["transaction_id"]: (r["messages"], r["variants"]) for r in T.transaction_id_collisions(spark, odd_dir).collect()}
    assert got == want
    late = {m["offset"] for m in msgs if m["timestamp"] is not None and m["us"] / 1e6 - m["timestamp"] > 60}
    assert {r["offset"] for r in T.late_transactions(spark, odd_dir).collect()} == late


def test_quantiles_are_close_ranks(spark, odd_dir, txn):
    msgs, _ = txn
    by_agency = collections.defaultdict(list)
    for m in msgs:
        if m["edge_node"] is not None and m["amount"] is not None:
            by_agency[m["edge_node"]].append(m["amount"])
    for r in T.approx_amount_quantiles_by_agency(spark, odd_dir).collect():
        vals = sorted(by_agency[r["edge_node"]])
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_estimates_within_five_percent(spark, odd_dir, txn):
    msgs, _ = txn
    days = collections.defaultdict(list)
    for m in msgs:
        days[_ts(m["us"]).date()].append(m)
    for r in T.approx_distinct_agencies_by_day(spark, odd_dir).collect():
        ms = days[r["day"]]
        assert r["messages"] == len(ms)
        exact_a = len({m["edge_node"] for m in ms if m["edge_node"] is not None})
        exact_i = len({m["transaction_id"] for m in ms if m["transaction_id"] is not None})
        assert abs(r["agencies"] - exact_a) <= 0.05 * exact_a
        assert abs(r["ids"] - exact_i) <= 0.05 * exact_i
