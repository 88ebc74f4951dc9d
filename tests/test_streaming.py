import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tierstream.functions import json as J
from tierstream.operators.decode import TRANSACTION_FIELDS, decode_sensors
from tierstream.operators.keys import extra_object
from tierstream.plans import streams
from tierstream.plans import transactions as T
from tierstream.sources.feeds import read_feed, stream_feed
from tierstream.sources.transport import FileTopics, read_topic, with_publication, without_republished
from tierstream.streaming import landing, models, monitor
from tierstream.streaming.sinks import last_batch, latest_per_key, land_once, landed_near, sink_complete, write_batch

FEED = pa.schema(
    [
        ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
    ]
)


def _write_chunks(folder, table, chunks):
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    for i in range(chunks):
        part = table.slice(i * n // chunks, (i + 1) * n // chunks - i * n // chunks)
        pq.write_table(part, os.path.join(folder, f"chunk-{i:03d}.parquet"))
        time.sleep(0.05)


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_stream_kpis_and_latest_equal_batch(spark, odd_dir, scratch):
    feed = _local(scratch) + "/feed"
    _write_chunks(feed, pq.read_table(os.path.join(odd_dir, "txn_feed.parquet")), 3)
    q = landing.dedupe_messages(stream_feed(spark, feed, 1), f"{scratch}/landed", f"{scratch}/ck0", available_now=True)
    q.awaitTermination()
    landed = landing.read_landed_stream(spark, f"{scratch}/landed", 20)  # one file per day and landed batch
    q = monitor.stream_fraud_kpis(landed, f"{scratch}/kpis", f"{scratch}/ck1", available_now=True)
    q.awaitTermination()
    batch_dir = feed  # the batch jobs read the same files
    want = tuple(T.M.monitor_kpis(T.M.filter_transactions(
        T.distinct_messages(T.decode_transactions(read_feed(spark, batch_dir))))).first())
    assert tuple(last_batch(spark, f"{scratch}/kpis").drop("batch_id").first()) == want
    assert spark.read.parquet(f"{scratch}/kpis").select("batch_id").distinct().count() >= 3

    q = monitor.stream_latest_rows(stream_feed(spark, feed, 1), f"{scratch}/latest", f"{scratch}/ck2", available_now=True)
    q.awaitTermination()
    got = [r["offset"] for r in last_batch(spark, f"{scratch}/latest").orderBy("pos").collect()]
    passing = T.M.filter_transactions(T.distinct_messages(T.decode_transactions(read_feed(spark, batch_dir))))
    want = [r["offset"] for r in T.M.latest_rows(passing, 40).orderBy("pos").collect()]
    assert got == want


def test_landing_restart_and_replay(spark, odd_dir, scratch):
    feed = _local(scratch) + "/feed"
    table = pq.read_table(os.path.join(odd_dir, "txn_feed.parquet"))
    first, second = table.slice(0, 5000), table.slice(5000)
    # The second file lands the first file's head again, as an at-least-once landing would.
    second = pa.concat_tables([second, first.slice(0, 100)])
    _write_chunks(feed, first, 1)
    q = landing.dedupe_messages(stream_feed(spark, feed), f"{scratch}/out", f"{scratch}/ck", available_now=True)
    q.awaitTermination()
    pq.write_table(second, os.path.join(feed, "chunk-late.parquet"))
    q = landing.dedupe_messages(stream_feed(spark, feed), f"{scratch}/out", f"{scratch}/ck", available_now=True)
    q.awaitTermination()
    out = spark.read.parquet(f"{scratch}/out")
    distinct = read_feed(spark, feed).dropDuplicates(["topic", "partition", "offset"]).count()
    assert out.count() == distinct
    assert out.select("topic", "partition", "offset").distinct().count() == distinct

    # Replaying a batch id rewrites only that batch's rows.
    rows = read_feed(spark, feed).limit(50)
    land_once(rows, 99, f"{scratch}/replay", ["topic", "partition", "offset"])
    land_once(rows, 99, f"{scratch}/replay", ["topic", "partition", "offset"])
    land_once(rows, 100, f"{scratch}/replay", ["topic", "partition", "offset"])
    assert spark.read.parquet(f"{scratch}/replay").count() == rows.dropDuplicates(["topic", "partition", "offset"]).count()


def test_typed_landing_keeps_one_copy_of_a_batch(spark, scratch, monkeypatch):
    plain = '"transaction_id": 1, "amount": 2.5, "fraud": 0, "timestamp": 5.0'
    payloads = [  # made-up messages: known keys alone, unknown ones, odd spellings of keys and values, and two that are not usable
        f'{{{plain}}}', f'{{{plain}, "edge_node": "a}}b", "score": null}}', f'{{{plain}, "source": {{"amount": 1}}}}', f'{{{plain}, "k": 1, "k": 2}}',
        f'{{{plain}, "score": NaN}}', f'{{{plain}, "rate": NaN, "": 3}}', f'{{{plain}, "\\u0053core": 1, "\\u0073core": 2}}', '{"amount": "2.5"}', None,
    ]
    when = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(p and p.encode(), "t", 0, i, when, 0) for i, p in enumerate(payloads)] * 2
    rows += [(p.encode(), None, None, None, when, 0) for p in (payloads[0], payloads[7])] * 2  # a key of nulls is a key like any other
    feed = _local(scratch) + "/feed"
    _write_chunks(feed, pa.table(list(zip(*rows)), schema=FEED), 1)
    plans = []

    def landed(batch, *args, **more):
        plans.append(batch._jdf.queryExecution().optimizedPlan().toString())
        land_once(batch, *args, **more)

    monkeypatch.setattr(landing, "land_once", landed)
    landing.land_transactions(stream_feed(spark, feed), f"{scratch}/out", f"{scratch}/held", f"{scratch}/ck", True).awaitTermination()
    # What is done to a message happens before the batch is kept; each table only picks its rows.
    picked, kept = zip(*(p.split("InMemoryRelation") for p in plans))
    assert len(plans) == 2 and not any("from_json" in p for p in picked) and all("Aggregate" in k for k in kept)

    extra = extra_object(J.parse_map("value"), TRANSACTION_FIELDS)
    want = {r.offset: r.extra for r in read_feed(spark, feed).select("offset", extra.alias("extra")).collect() if r.offset not in (7, 8)}
    out, held = spark.read.parquet(f"{scratch}/out").collect(), spark.read.parquet(f"{scratch}/held").collect()
    assert {r.offset: r.extra for r in out} == want and len(out) == len(want) and sum(v is not None for v in want.values()) == 4
    assert {(r.offset, r.value and r.value.decode(), r.reason) for r in held} == {
        (7, payloads[7], "no integer transaction_id"), (8, None, "null value"), (None, payloads[7], "no integer transaction_id"),
    } and len(held) == 3


def _sensor_rows(items, start_offset, when):
    out = []
    for i, (topic, t, v) in enumerate(items):
        # Made-up readings for the worked example below.
        value = json.dumps({"sensor_id": topic.split("sensor-data-")[1], "temperature": t, "vibration": v, "label": 0}).encode()
        out.append((value, topic, 0, start_offset.setdefault(topic, 0) + 0, when, 0))
        start_offset[topic] += 1
    return pa.table(list(zip(*out)), schema=FEED)


def test_fog_to_cloud_rounds(spark, scratch):
    feed = _local(scratch) + "/sensors"
    os.makedirs(feed)
    offsets = {}
    when = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rounds = [
        [("sensor-data-node-1", 70.0, 0.05), ("sensor-data-node-1", 80.0, 0.03), ("sensor-data-node-2", 60.0, 0.02)],
        [("sensor-data-node-1", 90.0, 0.10)],
    ]
    for i, items in enumerate(rounds):
        pq.write_table(_sensor_rows(items, offsets, when), os.path.join(feed, f"round-{i}.parquet"))
        time.sleep(0.05)
    topics = FileTopics(f"{scratch}/topics")
    q = models.fog_local_model(stream_feed(spark, feed, 1), topics, f"{scratch}/model", f"{scratch}/ck-fog", available_now=True)
    q.awaitTermination()
    published = topics.read(spark, ["model-weights"]).select(F.get_json_object("value", "$.weight").cast("double").alias("w"), "batch_id")
    assert sorted(r["w"] for r in published.collect()) == [31.0, 39.5, 43.0]
    q = models.cloud_from_topics(spark, topics, f"{scratch}/global", f"{scratch}/ck-cloud", available_now=True)
    q.awaitTermination()
    assert abs(last_batch(spark, f"{scratch}/global").first()["global_weight"] - 37.833333333333336) < 1e-12
    final = {r["node_id"]: r["weight"] for r in latest_per_key(spark, f"{scratch}/model", ["node_id"]).collect()}
    assert final == {"fog-1": 43.0, "fog-2": 31.0}


def test_strict_fog_fails_on_missing_mean(spark, scratch):
    feed = _local(scratch) + "/sensors"
    os.makedirs(feed)
    when = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up reading without a usable temperature.
    rows = [(b'{"sensor_id": "node-3", "temperature": "err", "vibration": 0.02}', "sensor-data-node-3", 0, 0, when, 0)]
    pq.write_table(pa.table(list(zip(*rows)), schema=FEED), os.path.join(feed, "a.parquet"))
    q = models.fog_local_model(stream_feed(spark, feed), FileTopics(f"{scratch}/topics"), f"{scratch}/model", f"{scratch}/ck", strict=True, available_now=True)
    with pytest.raises(Exception, match="fog-3"):
        q.awaitTermination()


def test_upsert_incremental_equals_full(spark, odd_dir, scratch):
    feed = _local(scratch) + "/feed"
    _write_chunks(feed, pq.read_table(os.path.join(odd_dir, "txn_feed.parquet")), 3)
    q = monitor.upsert_by_id(stream_feed(spark, feed, 1), f"{scratch}/log1", f"{scratch}/ck1", available_now=True)
    q.awaitTermination()
    q = monitor.upsert_by_id(stream_feed(spark, feed), f"{scratch}/log2", f"{scratch}/ck2", available_now=True)
    q.awaitTermination()
    inc = monitor.current_table(spark, f"{scratch}/log1")
    full = monitor.current_table(spark, f"{scratch}/log2")
    assert inc.count() == full.count()
    assert inc.exceptAll(full).count() == 0
    # Merging the same messages again (a new run over the same feed) changes nothing.
    before = sorted(tuple(r) for r in inc.collect())
    q = monitor.upsert_by_id(stream_feed(spark, feed), f"{scratch}/log1", f"{scratch}/ck3", available_now=True)
    q.awaitTermination()
    assert sorted(tuple(r) for r in monitor.current_table(spark, f"{scratch}/log1").collect()) == before


def test_federated_pipeline_end_to_end(spark, scratch):
    # Made-up readings: node-1 (70, 0.05), (80, 0.03), (90, 0.10); node-2 (60, 0.02), all in one micro-batch.
    readings = spark.createDataFrame(
        [("node-1", 70.0, 0.05), ("node-1", 80.0, 0.03), ("node-1", 90.0, 0.10), ("node-2", 60.0, 0.02)],
        "sensor_id string, temperature double, vibration double",
    )
    topics = FileTopics(f"{scratch}/topics")
    result = models.federated_model(spark, readings, topics, scratch).first()
    assert result["messages"] == 2 and abs(result["global_weight"] - 37.0) < 1e-12
    routed = topics.read(spark, ["sensor-data-node-1"]).collect()
    assert len(routed) == 3 and all('"label":' in r["value"] for r in routed)


def test_named_building_blocks(spark):
    from tierstream.operators import monitor as M

    df = spark.createDataFrame([(0.5, 0), (0.25, 2), (1.0, 3)], "noise double, fraud int")
    assert [r["score"] for r in M.fraud_score(df).collect()] == [0.5, 1.85, 3.4]
    df = spark.createDataFrame([(0, 50.0), (1, 1000.0), (2, 2500.5), (3, 5000.0), (0, 53.0), (0, 59.0)], "fraud int, amount double")
    rows = M.enrich(df.withColumn("timestamp", F.lit(1706745599.5))).collect()
    assert [r["risk_score"] for r in rows] == [0.25, 30.0, 62.5, 100.0, 0.27, 0.29]
    assert [(r["status"], r["latency_ms"]) for r in rows[:4]] == [("APPROVED", 50), ("BLOCKED", 70), ("BLOCKED", 90), ("BLOCKED", 110)]
    assert {(r["hour"], r["day"], r["month"], r["currency"]) for r in rows} == {(23, 31, 1, "MRU")}
    empty = M.monitor_kpis(M.filter_transactions(df.withColumn("edge_node", F.lit("rosso")), classes=())).first()
    assert tuple(empty) == (0, 0, 0.0, 0)


def _txn_rows(items, first_offset):
    rows = []
    for i, (event, broker) in enumerate(items):
        # Made-up transactions: event time and broker time in epoch seconds.
        value = json.dumps({"transaction_id": first_offset + i, "amount": 100.0, "edge_node": "rosso", "fraud": 1,
                            "score": 0.9, "timestamp": event}).encode()
        rows.append((value, "transactions", 0, first_offset + i, dt.datetime.fromtimestamp(broker, dt.timezone.utc), 0))
    return pa.table(list(zip(*rows)), schema=FEED)


def test_window_counts_finalise_and_drop_late_events(spark, scratch):
    feed = _local(scratch) + "/feed"
    os.makedirs(feed)
    t0 = 1772409600.0  # 2026-03-02 00:00 UTC
    batches = [
        [(t0 + 10, t0 + 10), (t0 + 20, t0 + 20)],            # window [00:00, 00:05)
        [(t0 + 3600, t0 + 3600)],                             # moves the watermark to 00:50
        [(t0 + 3610, t0 + 3610)],                             # window [00:00, 00:05) is final and emitted
        [(t0 + 30, t0 + 3700), (t0 + 3620, t0 + 3720)],       # 00:00:30 arrives after that: dropped
    ]
    offset = 0
    for i, items in enumerate(batches):
        pq.write_table(_txn_rows(items, offset), os.path.join(feed, f"b{i}.parquet"))
        offset += len(items)
        time.sleep(0.05)
    q = monitor.stream_window_counts(stream_feed(spark, feed, 1), f"{scratch}/windows", f"{scratch}/ck", available_now=True)
    q.awaitTermination()
    rows = {r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp(): r["transactions"] for r in spark.read.parquet(f"{scratch}/windows").collect()}
    # The first window was emitted with its two on-time events and the late one was dropped;
    # the window at 01:00 is still open, so it is not emitted.
    assert rows == {t0: 2}


def test_a_replay_completes_a_half_written_batch(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    for kept in (rows.where("k = 1"), rows, rows):
        write_batch(kept, 0, f"{scratch}/table", "w", ["k"])
    write_batch(rows, 1, f"{scratch}/table", "w", ["k"])
    assert spark.read.parquet(f"{scratch}/table").groupBy("batch_id").count().orderBy("batch_id").collect() == [(0, 3), (1, 3)]

    topics = FileTopics(f"{scratch}/topics")
    messages = spark.createDataFrame([("x",), ("x",), ("y",)], "value string")
    for kept in (messages.limit(1), messages, messages):
        topics.write(kept, topic="t", batch_id=0, writer="w")
    assert sorted(r["value"] for r in topics.read(spark, ["t"]).collect()) == ["x", "x", "y"]


def test_jobs_on_one_target_keep_their_batches_apart(spark, scratch):
    for job in ("one", "two"):
        write_batch(spark.createDataFrame([(job, 1.0)], "node string, weight double"), 0, f"{scratch}/table", job, ["node"])
    assert sorted(r.node for r in latest_per_key(spark, f"{scratch}/table", ["node"]).collect()) == ["one", "two"]
    assert [r.node for r in last_batch(spark, f"{scratch}/table").collect()] == ["two"]


def test_a_batch_opens_the_same_files_however_old_its_stream_is(spark, scratch):
    """Days that a batch doesn't touch are not listed, so old batches cost nothing."""
    columns = "offset long, day date"
    day = dt.date(2026, 3, 2)
    opened = []
    for i in range(4):
        rows = spark.createDataFrame([(2 * i, day + dt.timedelta(days=i)), (2 * i + 1, day + dt.timedelta(days=i + 1))], columns)
        land_once(rows, i, f"{scratch}/log", ["offset"], ["day"])
        opened.append(len(landed_near(rows, f"{scratch}/log", ["day", "offset"], ["day"]).inputFiles()))
    assert opened[1:] == [opened[1]] * 3
    assert len(spark.read.parquet(f"{scratch}/log").inputFiles()) > opened[-1]


def test_a_message_published_again_is_read_once(spark):
    def received(offset, batch_id, values):
        rows = spark.createDataFrame([(v,) for v in values], "value string")
        rows = with_publication(rows, "fog", batch_id)
        return rows.selectExpr("'weights' topic", "0 partition", f"{offset} + monotonically_increasing_id() offset", "value", "headers")

    log = received(0, 0, ["a", "a", "b"]).union(received(1 << 40, 0, ["b", "a", "a"])).union(received(1 << 41, 1, ["a"]))
    plain = log.limit(1).selectExpr("topic", "partition", "-1L offset", "'other' value", "cast(null as array<struct<key:string,value:binary>>) headers")
    assert sorted(r.value for r in without_republished(log.union(plain)).collect()) == ["a", "a", "a", "b", "other"]


def test_fog_jobs_share_a_topic_and_restart_alone(spark, scratch):
    """Made-up readings of six nodes; one job is stopped for a while, the other is not, and no weight is published twice."""
    feed = _local(scratch) + "/sensors"
    os.makedirs(feed)
    offsets, when = {}, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def arrive(name, temperature):
        items = [(f"sensor-data-node-{k}", temperature + k, 0.05) for k in range(1, 7)]
        pq.write_table(_sensor_rows(items, offsets, when), os.path.join(feed, f"{name}.parquet"))

    topics = FileTopics(f"{scratch}/topics")

    def run(only=(0, 1)):
        sensors = decode_sensors(stream_feed(spark, feed, 1))
        for job in only:
            models.fog_local_model(
                sensors.filter(models.job_of("topic", 2) == job), topics, f"{scratch}/model-{job}", f"{scratch}/ck-{job}", available_now=True
            ).awaitTermination()
        return models.published_weights(topics.read(spark, [models.WEIGHTS_TOPIC])).collect()

    def cloud():
        models.cloud_from_topics(spark, topics, f"{scratch}/global", f"{scratch}/ck-cloud", available_now=True).awaitTermination()
        return last_batch(spark, f"{scratch}/global").first()

    arrive("a", 60.0)
    assert all(r.weights == 1 for r in run()) and cloud().messages == 6
    arrive("b", 80.0)
    first_only = {r.node_id: r.weights for r in run(only=[0])}
    assert set(first_only.values()) == {1, 2}
    rows = run()
    assert {r.node_id: r.weights for r in rows} == {f"fog-{k}": 2 for k in range(1, 7)}
    assert all(r.weights == 2 for r in run())
    assert {r.node_id: r.last_weight for r in rows} == {f"fog-{k}": pytest.approx((70 + k + 5) / 2) for k in range(1, 7)}
    result = cloud()
    assert result.messages == 12
    assert result.global_weight == pytest.approx(sum(r.weights * r.mean_weight for r in rows) / 12)


def test_the_last_weights_do_not_depend_on_the_number_of_jobs(spark, small_dir):
    final = {r.node_id: r.weight for r in streams.fog_local_model(spark, small_dir).collect()}
    for jobs in (2, 3):
        rows = streams.fog_jobs_to_cloud(spark, small_dir, jobs).collect()
        assert {r.node_id: r.last_weight for r in rows} == final
        mean = sum(r.weights * r.mean_weight for r in rows) / sum(r.weights for r in rows)
        assert [r.global_weight for r in rows] == [pytest.approx(mean)] * len(final)


def test_landing_keeps_each_message_once_over_many_batches(spark, scratch):
    columns = "topic string, partition int, offset long, day date"
    day = dt.date(2026, 3, 2)
    batches = [
        [("7", 0, 1, day), ("7", 0, 2, None)],
        [("7", 0, 2, None), ("a", 1, 1, day), ("7", 0, 9, day)],
        [("7", 0, 1, day), ("a", 1, 1, day), ("a", 1, 2, day + dt.timedelta(days=9))],
        [],
    ]
    for i, batch in enumerate(batches):
        land_once(spark.createDataFrame(batch, columns), i, f"{scratch}/log", ["topic", "partition", "offset"], ["topic", "day"])
    landed = spark.read.parquet(f"{scratch}/log")
    assert sorted((str(r["topic"]), r["offset"]) for r in landed.collect()) == [("7", 1), ("7", 2), ("7", 9), ("a", 1), ("a", 2)]


STREAMS = [
    streams.land_transactions, streams.land_sensor_readings, streams.land_weight_messages, streams.dedupe_transaction_messages,
    streams.archive_feeds_by_day, streams.enriched_transaction_history, streams.card_transaction_consumer, streams.fog_local_model,
    streams.cloud_global_model, streams.stream_local_means, streams.stream_fraud_kpis, streams.stream_latest_rows,
    streams.stream_window_counts_with_watermark, streams.upsert_transactions_by_id,
    streams.node_weight_publications, streams.subscribed_weights, streams.fog_jobs_to_cloud,
]


def test_streams_over_empty_feeds_keep_their_schema(spark, small_dir, scratch):
    for table in ("txn_feed", "sensor_feed", "weight_feed"):
        os.makedirs(_local(scratch), exist_ok=True)
        pq.write_table(FEED.empty_table(), f"{_local(scratch)}/{table}.parquet")
    for job in STREAMS:
        rows = job(spark, scratch).collect()
        assert [tuple(r) for r in rows] == {"cloud_global_model": [(0, None)], "stream_fraud_kpis": [(0, 0, 0.0, 0)]}.get(job.__name__, []), job
    for job in (streams.enriched_transaction_history, streams.stream_latest_rows, streams.upsert_transactions_by_id, streams.land_transactions):
        assert job(spark, scratch).dtypes == job(spark, small_dir).dtypes


def test_jobs_share_one_typed_landing(spark, odd_dir, scratch):
    feed = stream_feed(spark, os.path.join(odd_dir, "sensor_feed.parquet"))
    landing.dedupe_messages(feed, f"{scratch}/raw", f"{scratch}/ck-raw", True).awaitTermination()
    landing.dedupe_messages(feed, f"{scratch}/typed", f"{scratch}/ck-typed", True, decode_sensors).awaitTermination()
    assert "value" not in spark.read.parquet(f"{scratch}/typed").columns
    means, weights = {}, {}
    for name, decode in (("raw", None), ("typed", decode_sensors)):
        landed = landing.read_landed_stream(spark, f"{scratch}/{name}", decode=decode)
        models.stream_local_means(landed, f"{scratch}/means-{name}", f"{scratch}/ck-means-{name}", available_now=True).awaitTermination()
        means[name] = sorted(map(tuple, latest_per_key(spark, f"{scratch}/means-{name}", ["node"]).collect()))
        topics = FileTopics(f"{scratch}/topics-{name}")
        models.fog_local_model(landed, topics, f"{scratch}/model-{name}", f"{scratch}/ck-fog-{name}", available_now=True).awaitTermination()
        weights[name] = sorted(r["value"] for r in topics.read(spark, [models.WEIGHTS_TOPIC]).collect())
    assert means["raw"] and means["typed"] == means["raw"]
    assert weights["raw"] and weights["typed"] == weights["raw"]


def test_the_watermark_query_leaves_out_late_events(spark, small_dir):
    on_time = T.transactions(spark, small_dir, F.col("timestamp").isNotNull() & (F.col("ts").cast("double") - F.col("timestamp") <= 600))
    seen = F.least(F.col("timestamp"), F.col("ts").cast("double"))
    newest = on_time.agg(F.max(seen)).first()[0]
    start = F.floor(seen / 300) * 300
    want = on_time.groupBy(start.alias("start")).count().where(F.col("start") + 300 <= newest - 600)
    got = streams.stream_window_counts_with_watermark(spark, small_dir)
    got = {(int(r[0]), r[1]) for r in got.select(F.col("window_start").cast("double"), "transactions").collect()}
    assert got == {(r["start"], r["count"]) for r in want.collect()}
    assert sum(n for _, n in got) < T.transactions(spark, small_dir, F.col("timestamp").isNotNull()).count()


def test_a_subscriber_stores_every_published_weight(spark, small_dir):
    published = streams.node_weight_publications(spark, small_dir).select("node_id", "weight", "samples")
    received = streams.subscribed_weights(spark, small_dir)
    assert received.count() > 0 and sorted(map(tuple, received.collect())) == sorted(map(tuple, published.collect()))


def test_the_complete_sink_shows_the_whole_aggregate(spark, scratch):
    topics = FileTopics(f"{scratch}/topics")
    topics.write(spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "3")], "topic string, value string"))
    counts = read_topic(spark, topics, ["a", "b"]).groupBy("topic").count()
    sink_complete(counts, f"{scratch}/checkpoint", "memory", "topic_counts", available_now=True).awaitTermination()
    assert sorted(map(tuple, spark.table("topic_counts").collect())) == [("a", 2), ("b", 1)]
