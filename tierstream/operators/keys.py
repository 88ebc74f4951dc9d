"""Key-level views of JSON payloads: which keys a message has and of what type.

Payloads are parsed into ``map<string, variant>`` so every top-level key is
visible (the typed decoders skip unknown keys on purpose).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierstream.functions import json as J

# Keys that only the older card schema or only the current one has.
CARD_ONLY_KEYS = ("Time", "Amount", "Class")
CURRENT_ONLY_KEYS = ("transaction_id", "amount", "fraud", "timestamp")


def has_key(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def has_any(m: Column, keys: Sequence[str]) -> Column:
    out = F.lit(False)
    for k in keys:
        out = out | has_key(m, k)
    return out


def is_card_schema(m: Column) -> Column:
    """The payload has keys of the older card schema and none of the current one."""
    return ~has_any(m, CURRENT_ONLY_KEYS) & has_any(m, CARD_ONLY_KEYS)


def present(m: Column, key: str) -> Column:
    """The key is there with a non-null value."""
    return has_key(m, key) & ~J.is_json_null(m[key])


def extra_keys(m: Column, declared: Sequence[str]) -> Column:
    """Array of the payload's keys outside ``declared`` (case-sensitive)."""
    return F.array_except(F.map_keys(m), F.array(*[F.lit(k) for k in declared]))


def only_declared_keys(value: Column, declared: Sequence[str]) -> Column:
    """True for a JSON object without keys outside ``declared``, found without decoding any value.

    False also where the keys can't be listed, as beside a bare ``NaN``: only a full parse tells then.
    """
    keys = F.json_object_keys(value.cast("string"))
    return F.coalesce(F.size(F.array_except(keys, F.array(*[F.lit(k) for k in declared]))) == 0, F.lit(False))


def extra_object(m: Column, declared: Sequence[str]) -> Column:
    """JSON object of the keys outside ``declared``; NULL when there are none."""
    names = F.array(*[F.lit(k) for k in declared])
    rest = F.map_filter(m, lambda k, v: ~F.array_contains(names, k))
    return F.when(F.size(F.map_keys(rest)) > 0, F.to_json(rest))
