import collections
import datetime as dt
import os

import pytest

from tests import brute
from tierstream.plans import sensors as S
from tierstream.plans import weights as W


@pytest.fixture(scope="module")
def readings(odd_dir):
    msgs, rows = brute.load_feed(os.path.join(odd_dir, "sensor_feed.parquet"))
    return [brute.sensor(m) for m in msgs.values()], rows


@pytest.fixture(scope="module")
def weight_msgs(odd_dir):
    msgs, _ = brute.load_feed(os.path.join(odd_dir, "weight_feed.parquet"))
    return [brute.weight(m) for m in msgs.values()]


def _weight(t, v):
    return round(((t or 0.0) + 100 * (v or 0.0)) / 2, 4)


def _fog(topic):
    prefix = "sensor-data-node-"
    return "fog-" + topic[len(prefix):] if topic.startswith(prefix) else None


def test_fog_local_model(spark, odd_dir, readings):
    msgs, _ = readings
    groups = collections.defaultdict(list)
    for m in msgs:
        if _fog(m["topic"]):
            groups[_fog(m["topic"])].append(m)
    got = {r["node_id"]: r for r in S.fog_local_model_result(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for node, ms in groups.items():
        r = got[node]
        t = brute.mean(m["temperature"] for m in ms)
        v = brute.mean(m["vibration"] for m in ms)
        assert r["readings"] == len(ms)
        assert r["anomalies"] == sum(1 for m in ms if (m["temperature"] or 0) > 85 or (m["vibration"] or 0) > 0.08)
        assert brute.close(r["avg_temp"], t) and brute.close(r["avg_vib"], v)
        assert r["weight"] == _weight(t, v)


def test_running_means(spark, odd_dir, readings):
    msgs, _ = readings
    logs = collections.defaultdict(list)
    for m in msgs:
        logs[(m["topic"], m["partition"])].append(m)
    want = {}
    for key, ms in logs.items():
        ms.sort(key=lambda m: m["offset"])
        ts, vs = [], []
        for i, m in enumerate(ms):
            if m["temperature"] is not None:
                ts.append(m["temperature"])
            if m["vibration"] is not None:
                vs.append(m["vibration"])
            want[(*key, m["offset"])] = (i + 1, brute.mean(ts), brute.mean(vs))
    got = S.sensor_running_means(spark, odd_dir, block_size=64).collect()
    assert len(got) == len(want)
    for r in got:
        n, t, v = want[(r["topic"], r["partition"], r["offset"])]
        assert r["run_readings"] == n
        assert brute.close(r["run_avg_temp"], t) and brute.close(r["run_avg_vib"], v)
        assert r["run_weight"] == _weight(r["run_avg_temp"], r["run_avg_vib"])


def test_rounds_and_trajectory(spark, odd_dir, readings):
    msgs, _ = readings
    per = collections.defaultdict(list)
    for m in msgs:
        if _fog(m["topic"]):
            per[_fog(m["topic"])].append(m)
    published = collections.defaultdict(list)
    for node, ms in per.items():
        days = sorted({(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=m["us"])).date() for m in ms})
        for d in days:
            upto = [m for m in ms if (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=m["us"])).date() <= d]
            published[d].append(_weight(brute.mean(m["temperature"] for m in upto), brute.mean(m["vibration"] for m in upto)))
    got = {r["round_date"]: r for r in S.federated_model_rounds(spark, odd_dir).collect()}
    so_far = []
    for d in sorted(published):
        so_far += published[d]
        assert got[d]["nodes_published"] == len(published[d])
        assert got[d]["messages_total"] == len(so_far)
        assert brute.close(got[d]["global_weight"], brute.mean(so_far))


def test_label_audit_and_misrouted(spark, odd_dir, readings):
    msgs, _ = readings

    def rule(m):
        t, v = m["temperature"], m["vibration"]
        return int((t is not None and round(t, 2) > 85) or (v is not None and round(v, 3) > 0.08))

    want = {m["offset"] for m in msgs if m["obj"] is not None and (m["label"] is None or m["label"] != rule(m))}
    got = S.sensor_label_audit(spark, odd_dir).collect()
    assert {(r["topic"], r["offset"]) for r in got} == {(m["topic"], m["offset"]) for m in msgs if m["offset"] in want and m["obj"] is not None and (m["label"] is None or m["label"] != rule(m))}
    mis = {(m["topic"], m["offset"]) for m in msgs if m["sensor_id"] is not None and "sensor-data-" + m["sensor_id"] != m["topic"]}
    assert {(r["topic"], r["offset"]) for r in S.misrouted_readings(spark, odd_dir).collect()} == mis


def test_quality_report(spark, odd_dir, readings):
    msgs, rows = readings
    got = {r["topic"]: r for r in S.sensor_quality_report(spark, odd_dir).collect()}
    assert sum(r["messages"] for r in got.values()) == len(msgs)
    assert sum(r["landed_copies"] for r in got.values()) == rows - len(msgs)
    assert sum(r["undecodable"] for r in got.values()) == sum(1 for m in msgs if m["obj"] is None)
    assert sum(r["bad_temperature"] for r in got.values()) == sum(1 for m in msgs if m["obj"] is not None and m["temperature"] is None)


def test_global_weights(spark, odd_dir, weight_msgs):
    ws = [m["weight"] for m in weight_msgs if m["weight"] is not None]
    r = W.cloud_global_model_result(spark, odd_dir).first()
    assert r["messages"] == len(ws) and brute.close(r["global_weight"], brute.mean(ws))
    by_key = {(m["topic"], m["partition"], m["offset"]): m for m in weight_msgs}
    kept = [
        m["weight"] for k, m in by_key.items()
        if m["weight"] is not None
        and not ((k[0], k[1], k[2] - 1) in by_key and m["value"] is not None and by_key[(k[0], k[1], k[2] - 1)]["value"] == m["value"])
    ]
    r = W.global_weight_deduplicated(spark, odd_dir).first()
    assert r["messages"] == len(kept) and brute.close(r["global_weight"], brute.mean(kept))


def test_weights_by_node(spark, odd_dir, weight_msgs):
    usable = [m for m in weight_msgs if m["node_id"] is not None and m["weight"] is not None]
    groups = collections.defaultdict(list)
    for m in usable:
        groups[m["node_id"]].append(m)
    got = {r["node_id"]: r for r in W.weights_by_node(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for node, ms in groups.items():
        latest = max(ms, key=lambda m: (m["us"], m["partition"], m["offset"]))
        assert got[node]["messages"] == len(ms)
        assert got[node]["latest_weight"] == latest["weight"]
        assert got[node]["zero_weights"] == sum(1 for m in ms if m["weight"] == 0)


def test_federated_classifier_accuracy(spark, odd_dir):
    from tierstream.plans import learning

    rows = {r["node_id"]: r for r in learning.federated_anomaly_classifier(spark, odd_dir).collect()}
    g = rows.pop("global")
    assert g["samples"] == sum(r["samples"] for r in rows.values())
    # Labels are noisy, but the anomaly rule is close to linear in the scaled measures.
    assert g["global_model_accuracy"] > 0.9
    assert g["w_temperature"] > 0 and g["w_vibration"] > 0


def test_routed_messages_round_trip(spark, odd_dir, scratch):
    from pyspark.sql import functions as F

    from tierstream.operators.decode import decode_sensors
    from tierstream.sources.transport import FileTopics

    routed = S.route_sensor_readings(spark, odd_dir, scratch)
    published = FileTopics(f"{scratch}/topics").read(spark)
    assert published.count() == routed.count()
    back = decode_sensors(published.select(F.col("value").cast("binary").alias("value"), "topic"))
    def key(t):
        return tuple((v is None, v if v is not None else 0) for v in t)

    want = sorted(((r["out_topic"], r["sensor_id"], r["temperature"], r["vibration"], r["label"]) for r in routed.collect()), key=key)
    got = sorted(((r["topic"], r["sensor_id"], r["temperature"], r["vibration"], r["label"]) for r in back.collect()), key=key)
    assert got == want


def test_node_weight_publications_match_the_local_model(spark, small_dir):
    from tierstream.plans import streams

    published = {r["node_id"]: r for r in streams.node_weight_publications(spark, small_dir).collect()}
    final = {r["node_id"]: r["weight"] for r in S.fog_local_model_result(spark, small_dir).collect()}
    # One micro-batch over the whole table: every node publishes once, with its final weight and samples 1.
    assert {n: r["weight"] for n, r in published.items()} == final
    assert {r["samples"] for r in published.values()} == {1}
