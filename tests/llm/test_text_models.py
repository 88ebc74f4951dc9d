import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tierstream.llm.language import LanguageFilters, fit_languages, identify
from tierstream.llm.ngrams import hashed_ngrams, word_hashes
from tierstream.llm.quality import resample
from tierstream.llm.selection import kth_largest
from tierstream.llm.textbytes import text_bytes

SYLLABLES = {"north": ["ka", "ro", "mi", "est"], "south": ["lu", "pen", "da", "oví"], "west": ["ka", "pen", "xo", "yr"]}


def prose(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words)) + "."


def test_word_hashes_depend_on_the_word_alone():
    data, offsets = text_bytes(pa.array(["one, two", None, "two one", "", "a a a b", "one|one"]))
    hashes, first = word_hashes(data, offsets)
    assert np.diff(first).tolist() == [3, 0, 2, 0, 4, 3]
    one, comma, two = hashes[:3]
    assert hashes[3:5].tolist() == [two, one] and len({one, comma, two}) == 3
    assert hashes[6] == hashes[7] == hashes[11] != hashes[5]
    grams, owner = hashed_ngrams(data, offsets, 1 << 30)
    assert np.bincount(owner).tolist() == [5, 0, 3, 0, 7, 5]


def test_kth_largest_counts_ties_and_ignores_nulls(spark):
    rng = random.Random(2)
    values = [rng.gauss(0, 1e6) for _ in range(500)] + [3.5] * 200 + [None] * 5 + [-1e300, 1e300]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted((v for v in values if v is not None), reverse=True)
    for k in (1, 2, 250, 400, len(ordered)):
        assert kth_largest(rows, "v", k) == ordered[k - 1]
    assert kth_largest(rows, "v", 0) == math.inf
    assert kth_largest(rows.where("false"), "v", 3) == -math.inf


def test_resampling_keeps_what_resembles_the_target(spark):
    rng = random.Random(4)
    # Spam made up for the test: shouted or decorated words, and one word again and again.
    spam = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "$$$ "), lambda t: (t.split()[0] + " ") * 80]
    rows = [(i, prose(rng, rng.choice(["north", "south"]), rng.randint(20, 200))) for i in range(600)]
    rows += [(1000 + i, rng.choice(spam)(prose(rng, "north", 100))) for i in range(90)]
    rows += [(2000, None), (2001, ""), (None, "karo mi est."), (5, rows[5][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    target = spark.createDataFrame([(i,) for i in [*range(0, 600, 3), 3, None]], "doc_id long")
    got = resample(docs, target, "doc_id", "text").collect()
    assert len(got) == len(rows)
    kept = {r.doc_id for r in got if r.kept}
    assert len(kept & set(range(600))) >= 595 and len(kept & set(range(1000, 1090))) <= 3
    assert {2000, 2001, None} <= kept
    half = [r for r in resample(docs, target, "doc_id", "text", share=0.5).collect() if r.kept]
    assert abs(len(half) - len(rows) // 2) <= 1
    assert all(r.kept and r.log_weight == 0 for r in resample(docs, target.where("false"), "doc_id", "text").collect())
    assert resample(docs.where("false"), target, "doc_id", "text").collect() == []


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, l, rng.randint(2, 60)), l) for i, l in enumerate(rng.choices(list(SYLLABLES), [8, 2, 1], k=900))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_held_out_texts(labelled):
    filters = fit_languages(labelled.where("doc_id % 3 != 0"), "text", "lang", "doc_id")
    assert filters.languages[0] == "north"
    rows = labelled.where("doc_id % 3 = 0").select("lang", identify("text", filters).alias("f")).collect()
    assert sum(r.lang == r.f.language for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.f.score <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(spark, labelled):
    filters = fit_languages(labelled, "text", "lang", "doc_id")
    texts = [None, "", "12 34 !!", "ka", "é", "karo " * 300_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(identify("text", filters).alias("f")).collect()
    assert [r.f.language == "und" for r in rows] == [True, True, True, False, False, False]
    unlabelled = labelled.withColumn("lang", labelled.lang.substr(9, 0)).where("lang != ''")
    nothing = fit_languages(unlabelled, "text", "lang", "doc_id")
    assert {r.f.language for r in labelled.select(identify("text", nothing).alias("f")).collect()} == {"und"}


def test_filters_of_many_languages_hold_every_ngram():
    rng = np.random.default_rng(1)
    hashes, owner = rng.integers(0, 1 << 63, 5000).astype(np.uint64), rng.integers(0, 70, 5000)
    filters = LanguageFilters.build([f"l{i}" for i in range(70)], hashes, owner)
    for language in (0, 8, 69):
        own = hashes[owner == language]
        shares = filters.known_shares(own, np.array([0, len(own), len(own)]))
        assert shares[0, language] == 1 and shares[0].argmax() == language and (np.delete(shares[0], language) < 0.2).all()
        assert shares[1].max() == 0
