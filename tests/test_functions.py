import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierstream.functions import json as J
from tierstream.functions.numeric import py_round, weight_of
from tierstream.functions.timeparts import epoch_utc_day, epoch_utc_hour, epoch_utc_month, epoch_window_start
from tierstream.operators.decode import decode_card_transactions, decode_transactions


def _round_all(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return [r[0] for r in df.select(py_round("x", digits)).collect()]


def test_py_round_known_cases(spark):
    assert _round_all(spark, [0.265, 0.295, 2.675, 0.125, 0.375, -0.265, 1.0005], 2) == [
        round(v, 2) for v in [0.265, 0.295, 2.675, 0.125, 0.375, -0.265, 1.0005]
    ]
    assert _round_all(spark, [None], 2) == [None]


def test_py_round_matches_python_on_many_values(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 500000) / 1000 for _ in range(20000)]  # near ties at 2 digits
    values += [rng.uniform(-1e6, 1e6) for _ in range(5000)]
    values += [k / 200 + 0.0005 for k in range(2000)]
    for digits in (2, 3, 4):
        assert _round_all(spark, values, digits) == [round(v, digits) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=50))
def test_py_round_property(spark, values):
    assert _round_all(spark, values, 4) == [round(v, 4) for v in values]


def test_weight_boundaries(spark):
    df = spark.createDataFrame([(None, None), (80.0, None), (None, 0.05), (75.0, 0.04)], "t double, v double")
    got = [r[0] for r in df.select(weight_of("t", "v")).collect()]
    assert got == [0.0, 40.0, 2.5, 39.5]


def test_time_parts_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1706745599.5,), (1706745600.0,), (1709208000.0,)], "t double")
        got = [tuple(r) for r in df.select(epoch_utc_hour("t"), epoch_utc_day("t"), epoch_utc_month("t")).collect()]
        assert got == [(23, 31, 1), (0, 1, 2), (12, 29, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_window_start_is_exact_at_boundaries(spark):
    below = math.nextafter(1772410200.0, 0.0)
    df = spark.createDataFrame([(1772410200.0,), (below,)], "t double")
    got = [r[0] for r in df.select(F.unix_seconds(epoch_window_start("t", 300))).collect()]
    assert got == [1772410200, 1772409900]


# The payloads below are made up for the test.
PAYLOADS = [
    b'{"transaction_id": 7, "amount": 12.5, "edge_node": "rosso", "fraud": 1, "score": 0.9, "timestamp": 1.5}',
    b'{"transaction_id": "7", "amount": "12.5", "edge_node": 5, "fraud": 1.0, "score": NaN, "timestamp": "2026-03-02T00:00:00Z"}',
    b'{"amount": NaN, "fraud": null, "edge_node": "Ka\xc3\xa9di", "extra": {"k": [1, 2]}}',
    b"[]",
    b"null",
    b"",
    b'{"transaction_id": 1',
    b"\xff\xfe\x00{}",
    b'{"edge_node": "K\xe9di"}',
    b"<html>502 Bad Gateway</html>",
    None,
    b"{}",
    b'{"fraud": 3000000000, "transaction_id": 9223372036854775807}',
]


def test_transaction_decoding_matches_python(spark):
    from tests import brute

    df = spark.createDataFrame([(i, p) for i, p in enumerate(PAYLOADS)], "offset long, value binary")
    got = {r["offset"]: r for r in decode_transactions(df.withColumn("topic", F.lit("t"))).collect()}
    for i, p in enumerate(PAYLOADS):
        want = brute.transaction({"value": p})
        row = got[i]
        assert row["is_object"] == (want["obj"] is not None), p
        for k in ("transaction_id", "amount", "edge_node", "fraud", "score", "timestamp"):
            assert row[k] == want[k], (p, k)


def test_card_decoding_cases(spark):
    # Made-up payloads in the old card schema, the current schema, a wrong type and junk.
    rows = [
        b'{"Time":1,"Amount":5,"Class":1,"edge_node":"rosso","x":0}',
        b'{"timestamp":1.5,"amount":5.0,"fraud":1,"edge_node":"rosso"}',
        b'{"Amount":"x","Class":1,"edge_node":"kaedi"}',
        b"junk",
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(rows)], "offset long, value binary")
    got = [tuple(r[1:]) for r in decode_card_transactions(df).orderBy("offset").collect()]
    assert got == [(1.0, 5.0, 1, "rosso"), (None, None, None, "rosso"), (None, None, 1, "kaedi"), (None, None, None, None)]


def test_variant_number_types(spark):
    df = spark.createDataFrame([('{"a": 2}',), ('{"a": 2.0}',), ('{"a": "2"}',), ('{"a": true}',)], "s string")
    p = J.parse_fields(F.col("s").cast("binary"), ["a"])
    got = [tuple(r) for r in df.select(J.as_long(p["a"]), J.as_double(p["a"]), J.as_string(p["a"])).collect()]
    assert got == [(2, 2.0, None), (None, 2.0, None), (None, None, "2"), (None, None, None)]
