"""Decoding of broker payloads (UTF-8 JSON objects) into typed columns.

Payloads are parsed once with ``from_json`` into a struct whose fields are all
VARIANT, plus a corrupt-record column. Because a VARIANT field accepts any JSON
value, the corrupt column is set only for payloads that are not a JSON object
(empty, truncated, HTML, ``null``, arrays), and each field keeps its exact JSON
type. The typed accessors below then apply the rule "a field of the wrong JSON
type is NULL": a quoted number is not a number, ``2.0`` is not an integer and a
number is not a string. Bare ``NaN`` tokens parse as numbers; callers turn them
into NULL where a measure is used.

Keys match case-sensitively, unknown keys are skipped by the parser without
being materialised, and a repeated key keeps its last value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt"
_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("FLOAT", "DOUBLE")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Marks the end of a payload when it is checked for text that follows its object.
_END = "_end_of_message"


def payload_text(value) -> Column:
    """The payload bytes as text, NULL when they are not valid UTF-8 or hold more than one object.

    The parser stops after the first complete JSON value, so what follows it has
    to be looked for. A payload whose only closing brace comes last is a single
    object at most. Any other is parsed once more as an array of itself and an
    end mark: text after the object breaks the array or displaces the mark.
    """
    s = _col(value).cast("string")
    marked = F.from_json(
        F.concat(F.lit("["), s, F.lit(f',{{"{_END}":true}}]')), f"array<struct<`{_END}` boolean>>", {"allowSingleQuotes": "false"}
    )
    single = s.rlike(r"^[^}]*\}[ \t\r\n]*$") | ((F.size(marked) == 2) & F.get(marked, F.lit(1)).getField(_END))
    return F.when(F.is_valid_utf8(s) & single, s)


def parse_fields(value, fields: Iterable[str]) -> Column:
    """Parse a binary payload into a struct of VARIANT fields plus ``_corrupt``."""
    names = list(fields)
    schema = ", ".join(f"`{n}` VARIANT" for n in names) + f", `{CORRUPT}` STRING"
    return F.from_json(payload_text(value), schema, _OPTIONS)


def is_object(parsed) -> Column:
    """True when the parsed payload was a JSON object (NULL-safe, never NULL)."""
    p = _col(parsed)
    return F.coalesce(p.isNotNull() & p.getField(CORRUPT).isNull(), F.lit(False))


def json_type(v) -> Column:
    """Type name of a VARIANT value (``BIGINT``, ``DECIMAL(5,2)``, ``STRING``, ...); NULL if absent."""
    return F.schema_of_variant(_col(v))


def is_json_null(v) -> Column:
    return F.coalesce(F.is_variant_null(_col(v)), F.lit(False))


def is_integer(v) -> Column:
    return F.coalesce(json_type(v).isin(*_INTEGER_TYPES), F.lit(False))


def is_number(v) -> Column:
    t = json_type(v)
    return F.coalesce(t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def is_string(v) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def as_string(v) -> Column:
    """The value if it is a JSON string, else NULL."""
    v = _col(v)
    return F.when(is_string(v), v.cast("string"))


def as_long(v) -> Column:
    """The value if it is a JSON integer that fits in 64 bits, else NULL."""
    v = _col(v)
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def as_int(v) -> Column:
    """The value if it is a JSON integer that fits in 32 bits, else NULL."""
    v = _col(v)
    return F.when(is_integer(v), F.try_variant_get(v, "$", "int"))


def as_double(v, keep_nan: bool = False) -> Column:
    """The value if it is a JSON number, else NULL; NaN becomes NULL unless ``keep_nan``."""
    v = _col(v)
    d = F.when(is_number(v), F.try_variant_get(v, "$", "double"))
    return d if keep_nan else F.when(~F.isnan(d), d)


def is_nan(v) -> Column:
    """True when the value is the JSON token NaN."""
    v = _col(v)
    d = F.when(is_number(v), F.try_variant_get(v, "$", "double"))
    return F.coalesce(F.isnan(d), F.lit(False))


def _last_values(m: Column) -> Column:
    """The map with the last value of every key; the parser keeps all of them and would look up the first."""
    keys = F.map_keys(m)
    last = F.filter(F.map_entries(m), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    return F.when(m.isNull() | (F.size(F.array_distinct(keys)) == F.size(keys)), m).otherwise(F.map_from_entries(last))


def parse_map(value) -> Column:
    """Parse a payload into ``map<string, variant>``: every top-level key, NULL unless an object."""
    parsed = F.from_json(payload_text(value), "map<string, variant>", {"allowSingleQuotes": "false"})
    # An array of one element names the parsed map, so that it is parsed once.
    return F.get(F.transform(F.array(parsed), _last_values), F.lit(0))


_TYPED = {"long": "BIGINT", "int": "INT", "double": "DOUBLE", "double_nan": "DOUBLE", "string": "VARIANT"}


def parse_typed(value, fields: dict[str, str]) -> Column:
    """The one typed ``from_json`` of a payload that ``typed_object`` reads."""
    schema = ", ".join(f"`{k}` {_TYPED[kind]}" for k, kind in fields.items()) + f", `{CORRUPT}` STRING"
    return F.from_json(payload_text(value), schema, _OPTIONS)


def decode_object(value, fields: dict[str, str]) -> Column:
    """Decode a payload into typed fields plus ``_object``; see ``typed_object``."""
    return typed_object(parse_typed(value, fields), value, fields)


def typed_object(parsed, value, fields: dict[str, str]) -> Column:
    """Typed fields plus ``_object`` of a payload parsed by ``parse_typed``.

    ``fields`` maps each key to ``long``, ``int``, ``double`` (NaN becomes
    NULL), ``double_nan`` or ``string``. Numbers are parsed typed, which already
    rejects quoted numbers, booleans and fractional values for integers;
    strings are parsed as VARIANT and kept only when the JSON value is a string.
    Three cases the typed parse cannot settle alone are rechecked with a second,
    VARIANT parse that runs only on those rows: an object whose declared fields
    all failed or are absent (object or junk?), a non-finite double (the token
    ``Infinity`` or the quoted text ``"Infinity"``?), and a field that failed
    (was it the last value of a repeated key, after a good one?).
    """
    text = _col(value).cast("string")
    p = _col(parsed)
    any_field = F.lit(False)
    for k in fields:
        any_field = any_field | p.getField(k).isNotNull()
    clean = p.getField(CORRUPT).isNull() | any_field
    recheck = F.from_json(text, f"`{CORRUPT}` STRING", _OPTIONS)
    is_obj = F.coalesce(
        p.isNotNull() & F.when(clean, F.lit(True)).otherwise(recheck.getField(CORRUPT).isNull()), F.lit(False)
    )
    out = {}
    failed = p.getField(CORRUPT).isNotNull()
    for k, kind in fields.items():
        v = p.getField(k)
        exact = F.from_json(text, f"`{k}` VARIANT", {"allowSingleQuotes": "false"}).getField(k)
        if kind == "string":
            out[k] = F.when(is_string(v), v.cast("string"))
        elif kind in ("double", "double_nan"):
            settled = v.isNull() | (~failed & (F.abs(v) < F.lit(float("inf"))))
            checked = F.when(settled, v).when(is_number(exact), v)
            out[k] = F.when(~F.isnan(checked), checked) if kind == "double" else checked
        else:
            out[k] = F.when(v.isNull() | ~failed | is_integer(exact), v)
    return F.struct(*[c.alias(k) for k, c in out.items()], is_obj.alias("_object"))
