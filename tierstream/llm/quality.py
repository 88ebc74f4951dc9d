"""Choosing documents that resemble a target collection, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierstream.llm.ngrams import hashed_ngrams
from tierstream.llm.selection import kth_largest
from tierstream.llm.textbytes import blocks, text_bytes

#: Buckets of the n-gram models; also the most rows that a fit brings to the driver.
BUCKETS = 1 << 14
#: Most target documents that the target model is fitted on.
TARGET_DOCUMENTS = 20_000
#: Pseudo-count that draws the ratio of rare n-grams towards 1.
SMOOTHING = 10.0
#: N-grams of one text aren't independent, so a longer text weighs as much as this many of its average.
EVIDENCE = 100
#: A text is expected to be kept unless the raw model explains it better by this many nats.
MARGIN = 15.0

_BLOCK = 2 << 20


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        chosen = np.asarray(batch.column(1).fill_null(False))
        for first, last in blocks(offsets, _BLOCK):
            low = offsets[first]
            grams, owner = hashed_ngrams(data[low : offsets[last]], offsets[first : last + 1] - low, BUCKETS)
            counts[0] += np.bincount(grams, minlength=BUCKETS)
            counts[1] += np.bincount(grams[chosen[first:last][owner]], minlength=BUCKETS)
    seen = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])], names=["bucket", "raw", "target"]
    )


def fit_log_ratio(docs: DataFrame, text: str, target: Column) -> np.ndarray:
    """Per n-gram bucket, the log ratio of its likelihood in ``target`` texts to that in all texts.

    Both models count every text they cover; a task sends one row per bucket.
    """
    counts = (
        docs.select(F.col(text).alias("text"), target.alias("target"))
        .mapInArrow(_count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    raw, chosen = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], chosen[counts["bucket"]] = counts["raw"], counts["target"]
    expected = raw * (chosen.sum() / max(raw.sum(), 1.0))
    return np.log((chosen + SMOOTHING) / (expected + SMOOTHING))


def log_weight(text: Column | str, log_ratio: np.ndarray) -> Column:
    """Log importance weight of each whole text, from the log ratios of all its n-grams.

    It is their sum, scaled down to ``EVIDENCE`` n-grams for longer texts. Null
    and empty texts weigh 0.
    """

    @F.arrow_udf("double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = text_bytes(texts)
            for first, last in blocks(offsets, _BLOCK):
                low = offsets[first]
                grams, owner = hashed_ngrams(data[low : offsets[last]], offsets[first : last + 1] - low, BUCKETS)
                total = np.bincount(owner, log_ratio[grams], minlength=last - first)
                size = np.bincount(owner, minlength=last - first)
                yield pa.array(total * np.minimum(1.0, EVIDENCE / np.maximum(size, 1)))

    return weigh(text)


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on ``key`` and ``seed`` alone, so a repeated task draws it again."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11).cast("double") + 0.5) * F.lit(2.0**-53)
    return -F.log(-F.log(uniform))


@dataclass
class Resampling:
    """A fitted draw: every document's ``log_weight`` and ``sample_key``, and the least key that is kept."""

    text: str
    id_col: str
    seed: int
    log_ratio: np.ndarray
    keys: DataFrame
    cut: float

    def kept(self) -> Column:
        """Whether a document is drawn, as a filter on the documents themselves."""
        return _sample_key(log_weight(self.text, self.log_ratio), F.col(self.id_col), self.seed) >= F.lit(self.cut)


def _sample_key(weight: Column, key: Column, seed: int) -> Column:
    return weight + gumbel(key, seed)


def fit_resampling(
    docs: DataFrame, target_ids: DataFrame, id_col: str, text: str, seed: int = 0, share: float | None = None
) -> Resampling:
    """Importance resampling of ``docs`` towards the target documents.

    Hashed single words and word pairs give two generative models, one of the
    target documents and one of all documents; the ratio of the two likelihoods
    is a document's weight. Gumbel noise on the log weights and a cut at the
    k-th largest sum draw k documents without replacement. k is ``share`` of the
    documents or, by default, the number that the raw model does not explain
    better than the target by ``MARGIN`` nats.

    ``target_ids`` has the target documents' ids in ``id_col``; at most
    ``TARGET_DOCUMENTS`` of them, chosen by hash, fit the target model. Without
    any, all weights are 0 and every document is kept. Documents whose sums tie
    with the k-th are all kept, so repeated rows share their fate. Documents
    with a null id take part like any other.
    """
    chosen = (
        target_ids.select(F.col(id_col).alias("_target"))
        .where(F.col("_target").isNotNull())
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "_target"), "_target")
        .limit(TARGET_DOCUMENTS)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"))
    flagged = texts.join(F.broadcast(chosen), F.col("_id") == F.col("_target"), "left")
    log_ratio = fit_log_ratio(flagged, "_text", F.col("_target").isNotNull())
    keys = (
        texts.select("_id", log_weight("_text", log_ratio).alias("log_weight"))
        .withColumn("sample_key", _sample_key(F.col("log_weight"), F.col("_id"), seed))
        .checkpoint()
    )
    wanted = F.count("*") * F.lit(share) if share is not None else F.count_if(F.col("log_weight") >= -MARGIN)
    cut = kth_largest(keys, "sample_key", int(keys.agg(wanted).first()[0]))
    return Resampling(text, id_col, seed, log_ratio, keys, cut)


def resample(docs: DataFrame, target_ids: DataFrame, id_col: str, text: str, seed: int = 0, share: float | None = None) -> DataFrame:
    """``id_col``, ``log_weight``, ``sample_key`` and ``kept`` of every document; see ``fit_resampling``."""
    drawn = fit_resampling(docs, target_ids, id_col, text, seed, share)
    return drawn.keys.select(
        F.col("_id").alias(id_col), "log_weight", "sample_key", (F.col("sample_key") >= F.lit(drawn.cut)).alias("kept")
    )
