import random
import re
import subprocess
import sys

import numpy as np
import pytest
import xxhash

import tierstream.llm.simhash as simhash_module
from tierstream.llm.components import smallest_reachable
from tierstream.llm.simhash import near_duplicates, near_fingerprints


def brute_fingerprint(text, length=3):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    shingles = [" ".join(words[i : i + length]) for i in range(len(words) - length + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= 3 and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(80)]
    texts = [None, "", " \t\n", "One", "one", "Éa É x\x0by", "ab c d"]
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.randint(1, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "EDITED"
            texts.append("\n".join(copy))
    prints = [brute_fingerprint(t) for t in texts]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in near_duplicates(docs, "doc_id", "text").collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == brute_components(prints)
    assert len(set(brute_components(prints))) < len(texts) - 10


def test_large_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("tierstream.llm.simhash.PART", 50)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.int64)
    flips = (np.int64(1) << rng.integers(0, 14, (40, 12))).sum(axis=1)
    prints = sorted({int(b) for b in base} | {int(base[0] ^ f) for f in flips} | {int(base[0]) ^ i for i in range(300)})
    expected = brute_components(prints)
    for blocks in (4, 5):
        links = near_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), 3, blocks)
        found = {r.node: r.component for r in smallest_reachable(links).collect()}
        assert [found.get(p, p) for p in prints] == [prints[l] for l in expected]


def test_null_and_repeated_ids_and_an_empty_table(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "quite other words here in this one"), (3, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs, "doc_id", "text").collect()), key=str)
    assert got == sorted([(None, 3), (7, 3), (7, 3), (None, None), (3, 3)], key=str)
    assert near_duplicates(docs.where("false"), "doc_id", "text").collect() == []


def test_long_chains_reach_their_smallest_node(spark):
    chain = list(range(200))
    random.Random(1).shuffle(chain)
    edges = spark.createDataFrame(list(zip(chain, chain[1:])) + [(500, 501), (9, 9)], "a long, b long")
    found = {r.node: r.component for r in smallest_reachable(edges).collect()}
    assert found == {n: 0 for n in range(1, 200)} | {501: 500}


def test_long_texts_are_hashed_in_stretches(spark, monkeypatch):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["Ab", "c" * 40, "é", "dd"]) for _ in range(n)) + end for n in (1, 2, 3, 4, 30, 200) for end in ("", " \n ")]
    texts += [" " * 50, "x" * 90, "x" * 90 + " y", "a " + "x" * 90 + " b c"]
    for length in (1, 3, 5):
        for block in (1, 16, 64):
            monkeypatch.setattr(simhash_module, "_BLOCK", block)
            got = [simhash_module._long_fingerprint(np.frombuffer(t.encode(), np.uint8), length) for t in texts]
            assert got == [brute_fingerprint(t, length) for t in texts]


LONG_TEXT = """
import resource
import numpy as np
import pyarrow as pa
from tierstream.llm import copies, ngrams, simhash, textbytes

words = np.random.default_rng(0).integers(97, 123, (50_000_000 // 8, 8), np.uint8)  # made-up words
words[:, 7] = 32
data = words.ravel()
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
{work}
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""


@pytest.mark.parametrize("work,limit", [
    ("simhash._long_fingerprint(data, 3)", 200),
    ("ngrams.word_hashes(data, np.array([0, len(data)]))", 900),
])
def test_a_text_of_50_mb_takes_bounded_memory(work, limit):
    run = subprocess.run([sys.executable, "-c", LONG_TEXT.format(work=work)], capture_output=True, text=True, check=True)
    assert int(run.stdout) < limit
