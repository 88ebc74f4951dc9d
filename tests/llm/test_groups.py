import math
import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierstream.llm.neighbours import fit_forest, nearest_vectors
from tierstream.llm.packing import best_fit, pack
from tierstream.llm.queries import pack_documents


def test_neighbours_equal_brute_force_on_a_small_table(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6)], "x") for i in range(300)]
    rows += [(300 + i, rows[20][1], "x") for i in range(60)] + [rows[20]]
    odd = [None, [], [0.0] * 6, [1.0, None] + [1.0] * 4, [math.nan] + [1.0] * 5, [math.inf] + [1.0] * 5, [1.0]]
    rows += [(1000 + 20 * i, v, "x") for i, v in enumerate(odd)] + [(None, [1.0] * 6, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = {}
    for r in nearest_vectors(table, "vec_id", "embedding", F.col("vec_id") % 20 == 0, count=20, recall=1).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    usable = {i: np.array(v) for i, v, _ in rows if i is not None and i < 1000 and any(v)}
    for query in (i for i in usable if i % 20 == 0):
        best = sorted((-float(usable[query] @ v), i) for i, v in usable.items() if i != query)[:20]
        assert sorted(got.pop(query)) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not got
    assert nearest_vectors(table.where("false"), "vec_id", "embedding", F.lit(True)).collect() == []


def test_neighbours_recall_with_deep_trees_and_split_leaves(spark, monkeypatch):
    monkeypatch.setattr("tierstream.llm.neighbours.DEPTHS", (7,))
    monkeypatch.setattr("tierstream.llm.neighbours.PART_ROWS", 100)
    rng = np.random.default_rng(1)
    data = rng.normal(size=(6000, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, "vec_id", "embedding", F.col("vec_id") % 20 == 0, count=20).collect():
        found.setdefault(r.query_id, set()).add(r.id)
    hits = 0
    for query in range(0, 6000, 20):
        scores = data @ data[query]
        scores[query] = -np.inf
        assert len(found[query]) == 20
        hits += len(found[query] & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * 300


def test_searches_of_clustered_vectors_compare_few(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(100, 32)) * 3  # made-up vectors in a hundred clusters
    data = centres[rng.integers(0, 100, 8000)] + rng.normal(size=(8000, 32)) / 2
    forest, visits = fit_forest(np.arange(8000), data, 8000, 20, 0.95, 0)
    leaves, hits, compared = forest.named_leaves(data), 0, 0
    for query in range(0, 8000, 80):
        near = np.isin(leaves, forest.search(data[query], visits, 21))
        scores = data @ data[query]
        scores[query] = -np.inf
        hits += near.any(1)[np.argsort(-scores)[:20]].sum()
        compared += near.sum()
    assert hits >= 0.9 * 20 * 100 and compared < 0.2 * 8000 * 100


def test_every_query_gets_as_many_neighbours_as_there_are(spark):
    rng = np.random.default_rng(6)
    for rows in (1, 2, 15, 21, 60):
        table = spark.createDataFrame([(i, rng.normal(size=8).tolist()) for i in range(rows)], "vec_id long, embedding array<double>")
        found = nearest_vectors(table, "vec_id", "embedding", F.lit(True), count=20).groupBy("query_id").count().collect()
        assert [r["count"] for r in found] == [min(20, rows - 1)] * (rows if rows > 1 else 0)


def test_best_fit_takes_the_tightest_compatible_bin():
    assert best_fit([6, 5, 4, 3], [0, 0, 0, 0], 10) == [0, 1, 0, 1]
    assert best_fit([6, 5, 4, 4], [1, 2, 1, 1], 10) == [0, 1, 1, 2]
    assert best_fit([10, 10, 1], [1, 1, 1], 10) == [0, 1, 2]


def test_packing_plans(spark, monkeypatch):
    monkeypatch.setattr("tierstream.llm.packing.SHARD_ROWS", 200)
    rng = random.Random(5)
    rows = [(i, "a" * int(rng.expovariate(1 / 60)), rng.choice(["hot", "hot", None, *"abcdefgh"]), i // 3 if i < 90 else None) for i in range(900)]
    rows += [(900, None, "a", 1), (901, "", "a", 1), (902, "b" * 12_345, "a", 1), (None, "c" * 7, "b", 2), (5, "d", "a", 1), (5, "d", "a", 1)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, copies int, bin_id string")
    plan = pack(docs, "doc_id", F.char_length("text"), F.col("source"), F.col("copies"), 100).collect()
    bins, lengths = {}, {}
    by_id = {r[0]: r for r in rows}
    for p in plan:
        lengths[p.doc_id] = lengths.get(p.doc_id, 0) + p.length
        assert (p.bin_id is None) == (p.length == 0)
        if p.length:
            bins.setdefault(p.bin_id, []).append(p)
    wanted = {}
    for i, text, *_ in rows:
        wanted[i] = wanted.get(i, 0) + len(text or "")
    assert lengths == wanted
    assert sorted(p.start for p in plan if p.doc_id == 902) == list(range(0, 12_345, 100))
    for held in bins.values():
        assert sum(p.length for p in held) <= 100 and sorted(p.slot for p in held) == list(range(len(held)))
        for column in (2, 3):
            marks = [by_id[p.doc_id][column] for p in held if by_id[p.doc_id][column] is not None and p.doc_id != 5]
            assert len(marks) == len(set(marks))
    assert pack(docs.where("false"), "doc_id", F.char_length("text"), F.col("source"), F.col("copies"), 100).collect() == []


def test_near_copies_do_not_share_a_sequence(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(60)]
    # Made-up texts: one text with another word replaced in each copy, and texts that have nothing in common with it.
    texts = [" ".join([*words[:i], f"other{i}", *words[i + 1 :]]) for i in range(0, 60, 6)]
    texts += [" ".join("".join(rng.choices("qrstuvwxyz", k=6)) for _ in range(20)) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, f"source {i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    plan = pack_documents(docs).collect()
    assert {p.doc_id for p in plan} == set(range(20))
    assert len({p.bin_id for p in plan if p.doc_id < 10}) == 10 == len({p.bin_id for p in plan})


def test_sequences_are_filled_by_tokens(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["7 $ é " * 1500, "word " * 1500, "short text", None, ""]
    docs = spark.createDataFrame([(i, t, f"source {i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    lengths, bins = {}, {}
    for p in pack_documents(docs).collect():
        lengths[p.doc_id] = lengths.get(p.doc_id, 0) + p.length
        if p.length:
            bins[p.bin_id] = bins.get(p.bin_id, 0) + p.length
    assert lengths == {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    assert max(bins.values()) == 1024
