"""Cheapest edits that make a conversation alternate between user and assistant.

A conversation is a string of marks, one per turn, that tell the role and
whether the turn can stay. For a stretch of marks, a 4 x 4 matrix holds the
least cost of leading from each state of the dialogue to each other one.
Stretches repeat a lot, so the marks of many conversations are compressed with
one grammar (Re-Pair), and each rule gets its matrix from those of its two
halves. The edits behind a cost are kept as a rope: the state in which the two
halves meet, for every pair of states.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Costs. Keeping a turn is free.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: One turn each: has to go; or has the role system, user, assistant or another, in capitals if its text is cut off.
MARKS = "xsuaoSUAO"
#: States: nothing yet, after system, after user, after assistant. What may follow, and the state that it leads to.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Edits that put a user or an assistant there. Names sort like the edits that they stand for.
INSERTED, REROLED = {"u": "I", "a": "J"}, {"u": "R", "a": "S"}
#: What ends a dialogue in each state, and its cost.
ENDINGS = ("", "IJ", "J", "")
_STATES = len(FOLLOWS)
_NEVER = 1 << 50
#: Turns with the same ``turn`` divided by this are edited in one stretch.
STRETCH_TURNS = 256
_WHITE = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Transfer:
    """Per first and last state: least cost, place of its edits in ASCII order, and the state between the two halves."""

    cost: np.ndarray
    order: np.ndarray
    middle: np.ndarray


def _mark_edits(mark: str, first: int) -> dict[int, tuple[int, str]]:
    """Cheapest edits of one turn from state ``first``: last state -> cost and edits."""
    best: dict[int, tuple[int, str]] = {}
    state, cost, inserted = first, 0, ""
    for _ in range(3):  # further insertions only repeat a state
        options = [(state, DELETE, "D")]
        if mark != "x":
            extra = TRUNCATED if mark.isupper() else 0
            options += [(to, extra, "K") for role, to in FOLLOWS[state].items() if role == mark.lower()]
            options += [(to, extra + REROLE, REROLED[role]) for role, to in FOLLOWS[state].items() if role in REROLED]
        for last, added, edit in options:
            best[last] = min(best.get(last, (_NEVER, "")), (cost + added, inserted + edit))
        role = "a" if state == 2 else "u"
        state, cost, inserted = FOLLOWS[state][role], cost + INSERT, inserted + INSERTED[role]
    return best


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].reshape(_STATES, _STATES)


class Grammar:
    """Symbols for stretches of marks, with one transfer matrix each."""

    def __init__(self) -> None:
        self.edits = [[_mark_edits(mark, first) for first in range(_STATES)] for mark in MARKS]
        self.halves: list[tuple[int, int] | None] = [None] * len(MARKS)
        self.numbers: dict[tuple[int, int], int] = {}
        self.transfers = []
        for edits in self.edits:
            found = [[edits[i].get(j, (_NEVER, "")) for j in range(_STATES)] for i in range(_STATES)]
            cost = np.array([[c for c, _ in row] for row in found], np.int64)
            self.transfers.append(Transfer(cost, _ranks(np.array([[e for _, e in row] for row in found])), cost))

    def rule(self, left: int, right: int) -> int:
        """The symbol for ``left`` followed by ``right``.

        Edits of one stretch all hold the same number of turns and end in one,
        so none begins another, and their order decides before the rest is read.
        """
        if (left, right) not in self.numbers:
            a, b = self.transfers[left], self.transfers[right]
            paths = (a.cost[:, :, None] + b.cost << 8) + (a.order[:, :, None] << 4) + b.order
            best = paths.min(1)
            self.transfers.append(Transfer(np.minimum(best >> 8, _NEVER), _ranks(best & 255), paths.argmin(1)))
            self.halves.append((left, right))
            self.numbers[left, right] = len(self.halves) - 1
        return self.numbers[left, right]

    def compress(self, marks: Sequence[str], most_rules: int = 500) -> list[int]:
        """One symbol for each of ``marks``. The most frequent pair of neighbours becomes a rule, again and again.

        Pairs too rare to fit ``most_rules`` are joined last, from left to right.
        """
        texts = "|".join(marks)
        symbols = np.array([MARKS.find(m) for m in texts + "|"], np.int64)  # -1 between stretches
        least = max(2, len(symbols) // most_rules)
        while True:
            open_ = (symbols[:-1] >= 0) & (symbols[1:] >= 0)
            pairs, counts = np.unique((symbols[:-1] << 32 | symbols[1:])[open_], return_counts=True)
            if not len(pairs) or counts.max() < least:
                break
            left, right = divmod(int(pairs[counts.argmax()]), 1 << 32)
            at = np.flatnonzero((symbols[:-1] == left) & (symbols[1:] == right))
            # In a run of equal symbols, every second pair shares a symbol with the one before.
            run = np.arange(len(at)) - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[run % 2 == 0]
            symbols[at] = self.rule(left, right)
            symbols = np.delete(symbols, at + 1)
        found = []
        for stretch in np.split(symbols, np.flatnonzero(symbols < 0))[:-1]:
            whole, *rest = stretch[stretch >= 0].tolist()
            for symbol in rest:
                whole = self.rule(whole, symbol)
            found.append(whole)
        return found

    def rope(self, symbol: int, first: int, last: int) -> str:
        """The edits of a stretch between two states, read off its halves."""
        out, waiting = [], [(symbol, first, last)]
        while waiting:
            symbol, first, last = waiting.pop()
            if self.halves[symbol] is None:
                out.append(self.edits[symbol][first][last][1])
            else:
                left, right = self.halves[symbol]
                middle = int(self.transfers[symbol].middle[first, last])
                waiting += [(right, middle, last), (left, first, middle)]
        return "".join(out)

    def repair(self, stretches: Sequence[int]) -> tuple[int, list[str]]:
        """Least cost of a whole conversation, and the edits of each of its ``stretches``."""
        wholes = [stretches[0]]
        for symbol in stretches[1:]:
            wholes.append(self.rule(wholes[-1], symbol))
        whole = self.transfers[wholes[-1]]
        totals = [(int(whole.cost[0, s]) + INSERT * len(ENDINGS[s]), int(whole.order[0, s]), s) for s in range(_STATES)]
        cost, _, state = min(totals)
        edits = [ENDINGS[state]]
        for symbol, before in zip(stretches[:0:-1], wholes[:0:-1]):
            first = int(self.transfers[before].middle[0, state])
            edits.append(self.rope(symbol, first, state))
            state = first
        edits.append(self.rope(stretches[0], 0, state))
        ending, *edits = edits
        edits[0] += ending
        return cost, edits[::-1]


def repaired_marks(conversations: Sequence[Sequence[str]]) -> list[tuple[int, list[str]]]:
    """Cost and edits of conversations, each given as the marks of its stretches. All share one grammar."""
    grammar = Grammar()
    distinct = list(dict.fromkeys(marks for stretches in conversations for marks in stretches))
    symbols = dict(zip(distinct, grammar.compress(distinct)))
    known: dict[tuple[str, ...], tuple[int, list[str]]] = {}
    for stretches in map(tuple, conversations):
        if stretches not in known:
            known[stretches] = grammar.repair([symbols[marks] for marks in stretches])
    return [known[tuple(stretches)] for stretches in conversations]


def _cheapest(marks: Column) -> Column:
    @F.arrow_udf("struct<cost bigint, edits array<string>>")
    def repair(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = repaired_marks(batch.to_pylist())
            costs, edits = pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.list_(pa.string()))
            yield pa.StructArray.from_arrays([costs, edits], ["cost", "edits"])

    return repair(marks)


def _ordered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns needed, with ``stretch`` and ``place``, the order within it: by turn, nulls first, then by content."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    place = F.struct(F.col("turn").isNotNull(), "turn", "role", F.md5("text").alias("digest"))
    # Null turns form the first stretch.
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH_TURNS).cast("long"), F.lit(-(1 << 62)))
    return rows.where("conversation IS NOT NULL").withColumns({"stretch": stretch, "place": place})


def diagnose(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    A turn is ``blank`` without a visible character, else ``duplicate`` if role
    and text came before, else ``truncated`` if it doesn't end in ``.``, ``!`` or
    ``?``. ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose
    roles can't follow each other. ``audit`` names the edits in order: Keep,
    Rerole, Delete, Insert; among equally cheap ones the first in ASCII order.
    ``stretches`` holds them for ``repaired``.

    Null roles and texts count as empty. Turns without a conversation are left
    out. Long conversations are cut into stretches of turns that several tasks
    share; only one character per turn comes together for each conversation.
    """
    rows = _ordered(turns, conversation, turn, role, text)
    stripped = F.rtrim("text", F.lit(_WHITE))
    initial = F.substring("role", 1, 1)
    rows = rows.select(
        "conversation", "turn", "stretch", "place",
        (stripped == "").alias("blank"),
        (~F.right(stripped, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
    )
    same = Window.partitionBy("conversation", "place.role", "place.digest").orderBy("place")
    copy = F.row_number().over(same)
    rows = rows.withColumn("copy", copy).withColumn("duplicate", ~F.col("blank") & (F.col("copy") > 1))
    rows = rows.withColumn("truncated", F.col("truncated") & ~F.col("blank") & ~F.col("duplicate"))
    mark = F.when(F.col("blank") | F.col("duplicate"), "x").when(F.col("truncated"), F.upper("initial")).otherwise(F.col("initial"))
    listed = F.array_sort(F.collect_list(F.struct("place", "copy", mark.alias("mark"), "initial", "turn")))
    faults = ["blank", "duplicate", "truncated"]
    stretches = rows.groupBy("conversation", "stretch").agg(listed.alias("_l"), *[F.count_if(f).alias(f) for f in faults]).select(
        "conversation", *faults,
        F.struct("stretch", F.array_join("_l.mark", "").alias("marks"), F.array_join("_l.initial", "").alias("initials")).alias("_s"),
        F.array_min("_l.turn").alias("low"), F.array_max("_l.turn").alias("high"),
        F.size(F.array_distinct(F.array_compact("_l.turn"))).alias("numbers"),
    )
    whole = stretches.groupBy("conversation").agg(
        F.array_sort(F.collect_list("_s")).alias("_s"), *[F.sum(f).alias(f) for f in faults],
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
    )
    initials = F.array_join("_s.initials", "")
    follow = F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    found = whole.withColumn("_r", _cheapest(F.col("_s.marks")))
    return found.select(
        F.col("conversation").alias(conversation),
        "gaps", *faults,
        (F.char_length(initials) - 1 - follow).cast("long").alias("illegal"),
        "_r.cost",
        F.translate(F.array_join("_r.edits", ""), "JS", "IR").alias("audit"),
        F.arrays_zip(F.col("_s.stretch").alias("stretch"), F.col("_r.edits").alias("edits")).alias("stretches"),
    )


def repaired(turns: DataFrame, diagnosed: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns of the repaired conversations: conversation, ``place`` to order them by, ``role`` and ``text``.

    ``diagnosed`` is the result of ``diagnose`` for the same turns.
    """
    edits = diagnosed.select(F.col(conversation).alias("conversation"), F.explode("stretches").alias("_e")).select("conversation", "_e.*")
    rows = _ordered(turns, conversation, turn, role, text).join(edits, ["conversation", "stretch"])
    number = F.row_number().over(Window.partitionBy("conversation", "stretch").orderBy("place"))
    # Each turn's own edit, with the insertions before it, and after the last one those that end the conversation.
    own = F.get(F.regexp_extract_all("edits", F.lit("[IJ]*[DKRS](?:[IJ]+$)?"), F.lit(0)), F.col("number") - 1)

    def made(edit: Column) -> Column:
        new_role = F.when(edit == "K", F.col("role")).when(edit.isin("I", "R"), "user").otherwise("assistant")
        return F.struct(new_role.alias("role"), F.when(edit.isin("I", "J"), "").otherwise(F.col("text")).alias("text"))

    kept = F.transform(F.filter(F.split(own, ""), lambda e: e.isin(*"IJKRS")), made)
    rows = rows.withColumn("number", number).select("conversation", "stretch", "number", F.posexplode(kept).alias("at", "_t"))
    return rows.select(F.col("conversation").alias(conversation), F.struct("stretch", "number", "at").alias("place"), "_t.role", "_t.text")
