"""Second reading of transaction messages that the landing job could not use.

Some producers quote their numbers, write the event time as a date, or still
send the older card schema. What such a message says is certain all the same;
nothing is guessed where a value is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierstream.functions import json as J
from tierstream.operators.decode import KEY_COLUMNS, TRANSACTION_FIELDS
from tierstream.operators.keys import extra_object, is_card_schema

# Card-schema times count from 2026-03-02 00:00 UTC.
CARD_EPOCH = 1772409600

_QUOTED_NUMBER = r"^\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*\z"
_UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def unquoted(v: Column) -> Column:
    """The JSON number inside a JSON string, outer white space aside; NULL for any other value."""
    return F.try_parse_json(F.nullif(F.regexp_extract(J.as_string(v), _QUOTED_NUMBER, 1), F.lit("")))


def utc_seconds(v: Column) -> Column:
    """Epoch seconds of a JSON string like ``2026-03-02T10:00:00Z``; NULL for other text and for dates that don't exist."""
    text = J.as_string(v)
    return F.unix_seconds(F.when(text.rlike(_UTC_TIME), text).try_cast("timestamp")).cast("double")


def decode_recoverable(messages: DataFrame) -> DataFrame:
    """Transactions with quoted numbers, written-out times and the card schema understood.

    Adds to the columns of ``decode_transactions`` the payload ``value``, the
    unknown keys as ``extra``, and ``card_schema``.
    """
    rows = messages.withColumn("_m", J.parse_map("value")).withColumn("card_schema", F.coalesce(is_card_schema(F.col("_m")), F.lit(False)))
    m, card = F.col("_m"), F.col("card_schema")

    def either(read, key: str, card_key: str | None = None) -> Column:
        v = m[key] if card_key is None else F.when(card, m[card_key]).otherwise(m[key])
        return F.coalesce(read(v), read(unquoted(v)))

    seconds = either(J.as_double, "timestamp", "Time")
    return rows.select(
        *KEY_COLUMNS,
        "value",
        m.isNotNull().alias("is_object"),
        either(J.as_long, "transaction_id").alias("transaction_id"),
        either(J.as_double, "amount", "Amount").alias("amount"),
        J.as_string(m["edge_node"]).alias("edge_node"),
        either(J.as_int, "fraud", "Class").alias("fraud"),
        either(J.as_double, "score").alias("score"),
        F.when(card, seconds + F.lit(float(CARD_EPOCH))).otherwise(F.coalesce(seconds, utc_seconds(m["timestamp"]))).alias("timestamp"),
        extra_object(m, TRANSACTION_FIELDS).alias("extra"),
        "card_schema",
    )
