"""Chat records of many layouts as one training format.

Data sets name the same things differently: ``prompt`` and ``completion``,
``instruction`` and ``output``, lists of ``messages``. The nested fields that a
record fills are hashed, and the hash selects the mapping to canonical turns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, combinations

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
_NEW_LINE = "<|n|>"  # a line break in a role, which would end it
ASSISTANT = "assistant"
#: Roles under other names.
ROLES = {"human": "user", "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}

Fields = dict[str, Column]


def _turn(role: Column | str, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else F.coalesce(role, F.lit(""))
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _canonical(role: Column) -> Column:
    for name, canonical in ROLES.items():
        role = F.when(role == name, canonical).otherwise(role)
    return role


def _listed(field: str, role: str, text: str) -> Callable[[Fields], Column]:
    return lambda f: F.transform(f[field], lambda m: _turn(_canonical(m[role]), m[text]))


def _asked(question: Callable[[Fields], Column], answer: str) -> Callable[[Fields], Column]:
    return lambda f: F.array(_turn("user", question(f)), _turn(ASSISTANT, f[answer]))


@dataclass(frozen=True)
class Layout:
    """Fields that a record must fill, those it may leave out, and the turns that they make."""

    needed: tuple[str, ...]
    turns: Callable[[Fields], Column]
    optional: tuple[str, ...] = ()


LAYOUTS = (
    Layout(("messages[].content", "messages[].role"), _listed("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), _listed("conversations", "from", "value")),
    Layout(("prompt",), _asked(lambda f: f["prompt"], "completion"), ("completion",)),
    Layout(("prompt", "response"), _asked(lambda f: f["prompt"], "response")),
    Layout(("question",), _asked(lambda f: f["question"], "answer"), ("answer",)),
    Layout(("instruction",), _asked(lambda f: F.concat_ws("\n\n", f["instruction"], F.nullif(f["input"], F.lit(""))), "output"), ("input", "output")),
)


def _paths(kind: T.DataType, path: str) -> Iterator[str]:
    if isinstance(kind, T.StructType):
        for field in kind:
            yield from _paths(field.dataType, f"{path}.{field.name}" if path else field.name)
    elif isinstance(kind, T.ArrayType):
        yield from _paths(kind.elementType, f"{path}[]")
    else:
        yield path


def _column(path: str) -> str:
    return path.split("[")[0].split(".")[0]


def _fingerprint(paths: tuple[str, ...]) -> int:
    value = xxhash.xxh64_intdigest("\n".join(sorted(paths)).encode(), 42)
    return value - (1 << 64) if value >> 63 else value


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Each record as an array of turns with ``role`` and ``text``; null if it fits no layout.

    ``records`` may mix layouts: a column that a record leaves null is not part
    of its layout. Columns that no layout names are ignored. A missing role or
    text is empty.
    """
    known = {p for layout in layouts for p in (*layout.needed, *layout.optional)}
    held = sorted(known & set(_paths(records.schema, "")))
    filled = F.concat_ws("\n", *[F.when(F.col(f"`{_column(p)}`").isNotNull(), F.lit(p)) for p in held])
    fingerprint = F.xxhash64(filled)
    turns = F.lit(None).cast("array<struct<role string, text string>>")
    for layout in layouts:
        if not set(layout.needed) <= set(held):
            continue
        fields = {_column(p): F.col(f"`{_column(p)}`") if p in held else F.lit(None).cast("string") for p in (*layout.needed, *layout.optional)}
        left_out = chain.from_iterable(combinations(layout.optional, k) for k in range(len(layout.optional) + 1))
        marks = [_fingerprint((*layout.needed, *some)) for some in left_out]
        turns = F.when(fingerprint.isin(*marks), layout.turns(fields)).otherwise(turns)
    return turns


def gathered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Rows of single turns as one record of ``messages`` per conversation, in order of ``turn`` (nulls first)."""
    row = F.struct(F.col(turn).isNotNull(), F.col(turn), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("content"))
    ordered = F.transform(F.array_sort(F.collect_list(row)), lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return turns.groupBy(conversation).agg(ordered.alias("messages"))


def escaped(text: Column) -> Column:
    """``text`` without control strings: one more backslash between each ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted(turns: Column) -> Column:
    """The training text of a conversation as an array of pieces with ``text`` and ``loss``.

    Joined, the pieces are the text. A model learns from those with ``loss``,
    which are the assistant's texts and nothing else.
    """
    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escaped(turn["role"]), F.lit("\n"), F.lit(_NEW_LINE)), F.lit("\n"))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(turn["text"]).alias("text"), (turn["role"] == ASSISTANT).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    return F.flatten(F.transform(turns, pieces))


def joined(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def parsed(text: Column) -> Column:
    """The turns of a formatted conversation, as they were before."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.char_length(role) + 2, F.char_length(part) - F.char_length(role) - 1 - len(END))
        return F.struct(unescaped(F.replace(role, F.lit(_NEW_LINE), F.lit("\n"))).alias("role"), unescaped(body).alias("text"))

    parts = F.split(text, START.replace("|", r"\|"))
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)
