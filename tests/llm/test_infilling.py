import hashlib

from pyspark.sql import functions as F

import tierstream.llm.infilling as I

TEXTS = [None, "", "a", "ab", "héé 中文 \U0001f600 ends", "holds <M> itself", "<", "P>", "x<S", "word " * 50, "\U0001f600é" * 3000, "\n\t"]


def _example(text, key, seed):
    """The same example from Python strings."""
    text = text or ""
    h = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h = [int(h[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    low, high = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def _made(spark, texts, seed=1):
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    made = rows.select("doc_id", "text", rows["form"].alias("extra"), I.fill_in_middle("text", "doc_id", seed).alias("made"))
    return made.select("*", I.restored(F.col("made.output"), F.col("made.form")).alias("back")).collect()


def test_examples_equal_string_slices_and_restore(spark, monkeypatch):
    rows = _made(spark, TEXTS * 20)
    assert {r.made.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r.made) == _example(r.text, r.doc_id, 1)
        assert r.back == (r.text or "") and r.extra == "kept"


def test_long_texts_are_taken_apart_in_stretches(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(I, "STRETCH_BYTES", 7)
    texts = [t or "" for t in TEXTS[:-3]] + ["é中" * 40, "", "tail"]
    cuts = np.array([[len(t) // 3, len(t) // 2] for t in texts])
    parts = I.cut_in_three(pa.array(texts), cuts[:, 0], cuts[:, 1])
    for text, (low, high), *found in zip(texts, cuts, *(p.to_pylist() for p in parts)):
        assert found == [text[:low], text[low:high], text[high:]]


def test_an_empty_table_has_no_examples(spark):
    assert _made(spark, []) == []
