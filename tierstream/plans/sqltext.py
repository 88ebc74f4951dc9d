"""DuckDB SQL fragments that state the jobs' results independently of Spark.

The SQL statement of a job (``*_SQL`` constants beside each job) is built from
these fragments. It runs in DuckDB over views named after the tables and is
used in tests as a second statement of what a job returns.
"""

from __future__ import annotations

# DuckDB JSON type names of the value kinds a decoded field accepts.
_KINDS = {
    "long": ("BIGINT", "UBIGINT"),
    "int": ("BIGINT", "UBIGINT"),
    "double": ("BIGINT", "UBIGINT", "DOUBLE"),
    "double_nan": ("BIGINT", "UBIGINT", "DOUBLE"),
    "string": ("VARCHAR",),
}
_CASTS = {"long": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "double_nan": "DOUBLE"}

SUM_DECIMAL = "DECIMAL(38,10)"


def py_round(x: str, digits: int) -> str:
    """Round to nearest on the exact double, exact ties to even (as ``functions.numeric.py_round``)."""
    s = f"{float(10 ** digits)!r}"
    p = f"(({x}) * {s})"
    hi = f"((({x}) * 134217729.0) - ((({x}) * 134217729.0) - ({x})))"
    e = f"(({hi} * {s} - {p}) + (({x}) - {hi}) * {s})"
    settled = f"(CASE WHEN abs({p} - round_even({p}, 0)) = 0.5 AND {e} <> 0 THEN {p} + 0.5 * sign({e}) ELSE round_even({p}, 0) END)"
    return f"(CASE WHEN abs({p}) < 4503599627370496.0 THEN {settled} / {s} ELSE ({x}) END)"


def field(kind: str, key: str, js: str = "_j") -> str:
    """A payload field of the given kind, NULL when absent or of another JSON type (NaN NULL for doubles)."""
    path = f"'$.\"{key}\"'"
    types = ", ".join(f"'{t}'" for t in _KINDS[kind])
    test = f"json_type({js}, {path}) IN ({types})"
    if kind == "string":
        return f"(CASE WHEN {test} THEN json_extract_string({js}, {path}) END)"
    value = f"TRY_CAST(json_extract({js}, {path}) AS {_CASTS[kind]})"
    if kind == "double":
        return f"(CASE WHEN {test} AND NOT isnan({value}) THEN {value} END)"
    return f"(CASE WHEN {test} THEN {value} END)"


def decoded(table: str, fields: dict[str, str], keep_value: bool = False) -> str:
    """CTEs ``msg`` (one row per message) and ``dec`` (typed fields, ``is_object``)."""
    cols = ",\n    ".join(f"{field(kind, key)} AS \"{key}\"" for key, kind in fields.items())
    value = ", value" if keep_value else ""
    return f"""msg AS (
  SELECT topic, "partition", "offset", min("timestamp") AS ts, min(timestampType) AS timestampType, min(value) AS value
  FROM {table} GROUP BY topic, "partition", "offset"
),
obj AS (
  SELECT *, CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))) = 'OBJECT'
                 THEN TRY(decode(value))::JSON END AS _j
  FROM msg
),
dec AS (
  SELECT topic, "partition", "offset", ts{value}, _j IS NOT NULL AS is_object,
    {cols}
  FROM obj
)"""


TRANSACTION_FIELDS = {
    "transaction_id": "long", "amount": "double", "edge_node": "string",
    "fraud": "int", "score": "double", "timestamp": "double",
}
SENSOR_FIELDS = {"sensor_id": "string", "temperature": "double", "vibration": "double", "label": "int"}


def money(x: str) -> str:
    """Sum of non-null amounts rounded to 2 digits, 0.0 when none."""
    return f"coalesce(CAST(CAST(round(sum(CAST({x} AS {SUM_DECIMAL})), 2) AS VARCHAR) AS DOUBLE), 0.0)"


def exact_mean(x: str) -> str:
    return f"(CAST(CAST(sum(CAST({x} AS {SUM_DECIMAL})) AS VARCHAR) AS DOUBLE) / count({x}))"


def pmod(x: str, n: str) -> str:
    return f"(CASE WHEN ({x}) % {n} < 0 THEN (({x}) % {n} + {n}) % {n} ELSE ({x}) % {n} END)"


def utc_date(ts: str) -> str:
    return f"CAST(({ts} AT TIME ZONE 'UTC') AS DATE)"


def epoch_date(t: str) -> str:
    days = f"CAST((({t}) - {pmod(t, '86400.0')}) / 86400.0 AS INTEGER)"
    return f"(CASE WHEN abs({t}) < 1.8e14 THEN DATE '1970-01-01' + {days} END)"


def epoch_hour(t: str) -> str:
    r = pmod(t, "86400.0")
    return f"(CASE WHEN abs({t}) < 'inf'::DOUBLE THEN CAST(({r} - {pmod(r, '3600.0')}) / 3600.0 AS INTEGER) END)"


def epoch_window(t: str, width: int) -> str:
    start = f"(({t}) - {pmod(t, f'{float(width)!r}')})"
    return f"(CASE WHEN abs({t}) < 9.2e12 THEN make_timestamptz(CAST({start} * 1e6 AS BIGINT)) END)"


def weight(t: str, v: str) -> str:
    return py_round(f"((coalesce({t}, 0.0) + 100.0 * coalesce({v}, 0.0)) / 2.0)", 4)
