"""Plain-Python statements of the decoding rules, used as the expected results in tests.

Messages are decoded with the standard ``json`` module: UTF-8, a JSON object,
case-sensitive keys; a field of the wrong JSON type or NaN is None.
"""

import json
import math
from decimal import Decimal

import duckdb


def load_feed(path):
    """Distinct messages of a feed table as dicts (key -> row)."""
    rows = duckdb.sql(
        f"select value, topic, \"partition\", \"offset\", epoch_us(\"timestamp\") as us from read_parquet('{path}')"
    ).fetchall()
    out = {}
    for value, topic, part, off, us in rows:
        out[(topic, part, off)] = {"value": value, "topic": topic, "partition": part, "offset": off, "us": us}
    return out, len(rows)


def decode(value):
    """The payload as a dict, or None when it is not a UTF-8 JSON object."""
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def integer(obj, key):
    v = obj.get(key) if obj else None
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def number(obj, key, keep_nan=False):
    v = obj.get(key) if obj else None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    v = float(v)
    return v if keep_nan or not math.isnan(v) else None


def string(obj, key):
    v = obj.get(key) if obj else None
    return v if isinstance(v, str) else None


def money(values):
    """Sum of amounts rounded to 2 digits via exact decimals; 0.0 for none."""
    total = sum((Decimal(repr(v)) for v in values if v is not None), Decimal(0))
    return float(round(total, 2))


def mean(values):
    vals = [Decimal(repr(v)) for v in values if v is not None]
    return float(sum(vals)) / len(vals) if vals else None


def transaction(msg):
    o = decode(msg["value"])
    return {
        **msg,
        "obj": o,
        "transaction_id": integer(o, "transaction_id"),
        "amount": number(o, "amount"),
        "edge_node": string(o, "edge_node"),
        "fraud": integer(o, "fraud") if integer(o, "fraud") is None or -2**31 <= integer(o, "fraud") < 2**31 else None,
        "score": number(o, "score"),
        "timestamp": number(o, "timestamp"),
    }


def sensor(msg):
    o = decode(msg["value"])
    label = integer(o, "label")
    return {
        **msg,
        "obj": o,
        "sensor_id": string(o, "sensor_id"),
        "temperature": number(o, "temperature"),
        "vibration": number(o, "vibration"),
        "label": label if label is None or -2**31 <= label < 2**31 else None,
    }


def weight(msg):
    o = decode(msg["value"])
    return {
        **msg,
        "obj": o,
        "node_id": string(o, "node_id") if string(o, "node_id") is not None else string(o, "fog_id"),
        "weight": number(o, "weight"),
        "samples": integer(o, "samples"),
    }


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
