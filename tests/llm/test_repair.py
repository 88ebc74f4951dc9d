import itertools
import random
import re

import pytest

from tierstream.llm.repair import MARKS, diagnose, repaired, repaired_marks

LEGAL = re.compile("(s?(ua)+)?")


def _all_edits(marks):
    """Cost and edits of the cheapest repair, found by trying every edit of every turn and up to two insertions at each place."""
    insertions = ["", "u", "a", "ua", "au"]
    options = []
    for mark in marks:
        own = [("D", "", 2)]
        if mark != "x":
            extra = 5 * mark.isupper()
            own += [("K", mark.lower(), extra)] + [("R", role, extra + 1) for role in "ua"]
        options.append([("I" * len(i) + e, i + r, 5 * len(i) + c) for i in insertions for e, r, c in own])
    options.append([("I" * len(i), i, 5 * len(i)) for i in insertions])
    return min(
        (sum(o[2] for o in chosen), "".join(o[0] for o in chosen))
        for chosen in itertools.product(*options) if LEGAL.fullmatch("".join(o[1] for o in chosen))
    )


def _audit(edits):
    return "".join(edits).translate(str.maketrans("JS", "IR"))


def test_repairs_are_the_cheapest_of_all():
    rng = random.Random(7)
    short = [m for n in (1, 2) for m in map("".join, itertools.product(MARKS, repeat=n))]
    cases = short + ["".join(rng.choices(MARKS, k=3)) for _ in range(60)] + ["".join(rng.choices("uaUs", k=4)) for _ in range(4)]
    for marks, (cost, edits) in zip(cases, repaired_marks([[m] for m in cases])):
        assert (cost, _audit(edits)) == _all_edits(marks), marks


def test_stretches_of_a_long_conversation_are_repaired_as_one():
    rng = random.Random(8)
    for _ in range(20):
        marks = "".join(rng.choices(MARKS + "uauaua", k=300))
        cuts = sorted({0, 300, *rng.sample(range(1, 300), 4)})
        parts = [marks[a:b] for a, b in zip(cuts, cuts[1:])]
        (cost, whole), (same, edits) = repaired_marks([[marks], parts])
        assert same == cost and "".join(edits) == "".join(whole)
        assert [len(re.findall("[DKRS]", e)) for e in edits] == [len(p) for p in parts]


COLUMNS = ("conv", "n", "who", "what")
SCHEMA = "conv long, n long, who string, what string, text string, stretch int"


@pytest.fixture(scope="module")
def turns(spark):
    # Made-up conversations with faults: a repeat, a blank turn, a cut-off text, missing values and a second system turn.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.\n"),
        (2, None, "user", None), (2, 4, None, "Who?"), (2, 9, "assistant", "Me.  "), (2, 9, "user", "cut of"),
        (3, 0, "user", "one."), (3, 700, "assistant", "two."), (3, 300, "system", "three."),
        (4, 0, "assistant", " \t\x0b"), (None, 0, "user", "lost."),
    ]
    return spark.createDataFrame([(*r, "other", 3) for r in rows], SCHEMA).repartition(4)


def test_diagnosis_and_repair(turns):
    found = diagnose(turns, *COLUMNS).cache()
    got = {r.conv: tuple(r)[1:-1] for r in found.collect()}
    assert got == {
        1: (0, 0, 1, 0, 1, 2, "KKDK"),
        2: (4, 1, 0, 1, 2, 5, "DRKD"),
        3: (698, 0, 0, 0, 2, 2, "KDK"),
        4: (0, 1, 0, 0, 0, 2, "D"),
    }
    rows = repaired(turns, found, *COLUMNS).orderBy("conv", "place").collect()
    assert [(r.conv, r.role, r.text) for r in rows] == [
        (1, "system", "Be kind."), (1, "user", "Hi!"), (1, "assistant", "Hello.\n"),
        (2, "user", "Who?"), (2, "assistant", "Me.  "),
        (3, "user", "one."), (3, "assistant", "two."),
    ]


def test_few_faults_and_no_turns(spark):
    # Made-up conversations: one without a fault, and a system turn that an assistant follows.
    rows = [(1, i, ["user", "assistant"][i % 2], f"{i}.", "", 0) for i in range(8)]
    rows = spark.createDataFrame([*rows, (2, 0, "system", "a.", "", 0), (2, 1, "assistant", "b.", "", 0)], SCHEMA)
    found = diagnose(rows, *COLUMNS)
    assert {r.conv: (r.cost, r.audit) for r in found.collect()} == {1: (0, "K" * 8), 2: _all_edits("sa")}
    assert diagnose(rows.where("false"), *COLUMNS).collect() == []
    assert repaired(rows.where("false"), found, *COLUMNS).collect() == []
