"""Messages with extreme values, made up for these tests, must neither stop a job nor vanish."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tierstream.functions.json import parse_map
from tierstream.operators.decode import decode_transactions
from tierstream.operators.sensors import label_anomalies
from tierstream.plans import quality, sensors, transactions, weights
from tierstream.sources.feeds import stream_feed
from tierstream.sources.transport import FileTopics
from tierstream.streaming import models, monitor
from tierstream.streaming.sinks import last_batch

FEED = "value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
AT = dt.datetime(2026, 3, 3, 12)


def feed(spark, folder, table, rows):
    path = f"{folder}/{table}.parquet"
    data = [(bytearray(v if isinstance(v, bytes) else json.dumps(v).encode()), topic, 0, i, AT, 0) for i, (topic, v) in enumerate(rows)]
    spark.createDataFrame(data, FEED).write.parquet(path)
    return path


def transaction(number, **values):
    return {"transaction_id": number, "amount": 1.5, "edge_node": "rosso", "fraud": 1, "score": 0.5, "timestamp": 1772539200.0, **values}


@pytest.fixture()
def extreme(spark, scratch):
    rows = [transaction(1), transaction(2, amount=1e29), transaction(3, fraud=2_000_000_000), transaction(4, timestamp=1772539200000.0), transaction(5, timestamp=1e20)]
    feed(spark, scratch, "txn_feed", [("transactions", r) for r in rows])
    return scratch


def test_totals_and_time_reports_cover_extreme_messages(spark, extreme):
    total = transactions.fraud_monitor_kpis(spark, extreme).first()
    assert total.n_transactions == 4 and total.total_amount == pytest.approx(1e29)
    assert transactions.fraud_counts_by_window(spark, extreme).agg(F.sum("transactions")).first()[0] == 4
    assert transactions.hourly_fraud_profile(spark, extreme).agg(F.sum("transactions")).first()[0] == 5


def test_agencies_are_ranked_by_their_whole_blocked_amount(spark, scratch):
    amounts = [("a", 9e17)] * 5 + [("b", 1e18), ("c", 1e17), ("d", -2e18), ("d", 5.0), ("e", 1e17)]
    feed(spark, scratch, "txn_feed", [("transactions", transaction(i, edge_node=n, amount=a)) for i, (n, a) in enumerate(amounts)])
    rows = transactions.top_agencies_by_blocked_amount(spark, scratch).orderBy("rank_no").collect()
    assert [(r.rank_no, r.edge_node, r.blocked_amount) for r in rows] == [(1, "a", 4.5e18), (2, "b", 1e18), (3, "c", 1e17), (4, "e", 1e17), (5, "d", -2e18)]


def test_a_repeated_key_has_its_last_value_everywhere(spark, scratch):
    head, tail = b'{"transaction_id": 1, "edge_node": "rosso", "score": 0.5, "timestamp": 1772539200.0, ', b"}"
    values = [b'"fraud": 1, "amount": 5, "amount": "7"', b'"fraud": 1, "amount": "7", "amount": 5', b'"amount": 1, "fraud": 2, "fraud": 2.5', b'"fraud": 1, "amount": 5, "amount": 6.5']
    path = feed(spark, scratch, "txn_feed", [("transactions", head + v + tail) for v in values])
    rows = decode_transactions(spark.read.parquet(path).withColumnRenamed("timestamp", "ts")).orderBy("offset").collect()
    assert [(r.amount, r.fraud) for r in rows] == [(None, 1), (5.0, 1), (1.0, None), (6.5, 1)]
    report = quality.transaction_quality_report(spark, scratch).first()
    assert (report.undecodable, report.wrong_type, report.missing_field) == (0, 2, 0)


def test_streams_survive_extreme_messages(spark, extreme):
    path = f"{extreme}/txn_feed.parquet"
    for name, start in (("kpis", monitor.stream_fraud_kpis), ("latest", monitor.stream_latest_rows), ("windows", monitor.stream_window_counts)):
        start(stream_feed(spark, path), f"{extreme}/{name}", f"{extreme}/checkpoint-{name}", available_now=True).awaitTermination()
    assert last_batch(spark, f"{extreme}/kpis").first().total_amount == pytest.approx(1e29)
    assert last_batch(spark, f"{extreme}/latest").count() == 4


def test_only_single_strict_json_objects_decode(spark, scratch):
    good = json.dumps(transaction(6)).encode()
    nested = json.dumps(transaction(6, edge_node="a } b", more={"deep": {"er": 1}})).encode()
    bad = [b"{'transaction_id': 5}", good + b" trailing", good + good, good + b"]}", good + b", {}", good + b', {"a": 1}] }', good[:-1], b"[" + good + b"]", b""]
    path = feed(spark, scratch, "txn_feed", [("transactions", v) for v in [good, good + b" \n", nested, *bad]])
    messages = spark.read.parquet(path).withColumnRenamed("timestamp", "ts")
    rows = decode_transactions(messages).orderBy("offset").collect()
    assert [r.is_object for r in rows] == [True] * 3 + [False] * len(bad)
    assert [r.transaction_id for r in rows] == [6] * 3 + [None] * len(bad)
    keys = messages.select("offset", parse_map("value").isNotNull().alias("ok")).orderBy("offset").collect()
    assert [r.ok for r in keys] == [True] * 3 + [False] * len(bad)


def test_running_and_daily_means_cover_huge_measures(spark, scratch):
    reading = {"sensor_id": "node-1", "temperature": 1e29, "vibration": 0.5, "label": 0}
    feed(spark, scratch, "sensor_feed", [("sensor-data-node-1", reading), ("sensor-data-node-1", {**reading, "temperature": 2.0})])
    feed(spark, scratch, "weight_feed", [("model-weights", {"node_id": "fog-1", "weight": 1e29, "samples": 1})])
    means = [r.run_avg_temp for r in sensors.sensor_running_means(spark, scratch).orderBy("offset").collect()]
    assert means == pytest.approx([1e29, 5e28])
    assert sensors.node_weight_trajectory(spark, scratch).first().avg_temp == pytest.approx(5e28)
    assert sensors.federated_model_rounds(spark, scratch).first().global_weight == pytest.approx(2.5e28)
    assert weights.global_weight_by_round(spark, scratch).first().global_weight == pytest.approx(1e29)


def test_nan_is_no_anomaly(spark):
    rows = spark.createDataFrame([(float("nan"), 0.01), (90.0, float("nan"))], "temperature double, vibration double")
    assert [r.label for r in label_anomalies(rows).collect()] == [0, 1]


def test_two_fog_jobs_publish_to_one_topic(spark, scratch):
    topics = FileTopics(f"{scratch}/topics")
    for node in ("1", "2"):
        path = feed(spark, f"{scratch}/{node}", "sensor_feed", [(f"sensor-data-node-{node}", {"sensor_id": f"node-{node}", "temperature": 70.0, "vibration": 0.02, "label": 0})])
        models.fog_local_model(stream_feed(spark, path), topics, f"{scratch}/{node}/model", f"{scratch}/{node}/checkpoint", available_now=True).awaitTermination()
    published = [json.loads(r.value)["node_id"] for r in topics.read(spark, [models.WEIGHTS_TOPIC]).collect()]
    assert sorted(published) == ["fog-1", "fog-2"]


def test_an_upsert_goes_on_with_a_new_checkpoint(spark, scratch):
    for run, ids in enumerate([(1, 2), (3, 4), (2, 5)]):
        rows = [transaction(i, amount=float(run)) for i in ids]
        data = [(bytearray(json.dumps(r).encode()), "transactions", 0, 10 * run + i, AT, 0) for i, r in enumerate(rows)]
        spark.createDataFrame(data, FEED).write.parquet(f"{scratch}/{run}.parquet")
        stream = stream_feed(spark, f"{scratch}/{run}.parquet")
        monitor.upsert_by_id(stream, f"{scratch}/log", f"{scratch}/checkpoint-{run}", available_now=True).awaitTermination()
    table = {r.transaction_id: (r.amount, r.versions) for r in monitor.current_table(spark, f"{scratch}/log").collect()}
    assert table == {1: (0.0, 1), 2: (2.0, 2), 3: (1.0, 1), 4: (1.0, 1), 5: (2.0, 1)}


def test_latest_rows_ignore_repeated_landings_in_one_batch(spark, odd_dir, scratch):
    stream = stream_feed(spark, f"{odd_dir}/txn_feed.parquet")
    monitor.stream_latest_rows(stream, f"{scratch}/latest", f"{scratch}/checkpoint", available_now=True).awaitTermination()
    streamed = [tuple(r) for r in last_batch(spark, f"{scratch}/latest").select("pos", "partition", "offset").orderBy("pos").collect()]
    batch = transactions.fraud_monitor_latest_rows(spark, odd_dir)
    assert len(streamed) == 40 == batch.count()
