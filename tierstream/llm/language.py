"""Language identification with bit-sliced Bloom filters of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierstream.llm.textbytes import blocks, text_bytes

UNDETERMINED = "und"
#: About this many labelled texts of each language are learned from.
TEXTS_PER_LANGUAGE = 4_000
#: A language's filter holds the n-grams that make up at least this share of its text: 1 / share of them at most.
LEAST_SHARE = 1e-5
#: Bytes of an n-gram, and hash functions of the filters.
GRAM, HASHES = 5, 3

_BLOCK = 2 << 20
#: ASCII letters in lower case, bytes of other characters as they are, the rest as spaces.
_FOLDED = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of texts: hashes of all n-grams, and how many come before each text and at the end."""
    edge, none = pa.scalar(" " * (GRAM - 2), pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts.cast(pa.large_string()).fill_null(""), edge, none)
    data, offsets = text_bytes(padded)
    for first, last in blocks(offsets, _BLOCK):
        part = data[offsets[first] : offsets[last]].tobytes().translate(_FOLDED)
        folded = np.frombuffer(part, np.uint8).astype(np.uint64)
        count = len(folded) - GRAM + 1
        grams = np.zeros(count, np.uint64)
        for i in range(GRAM):
            grams = (grams << np.uint64(8)) | folded[i : i + count]
        starts = offsets[first : last + 1] - offsets[first]
        inside = np.ones(len(folded), bool)
        for back in range(1, GRAM):
            inside[starts[1:] - back] = False
        before = np.concatenate([[0], np.cumsum(inside)])[starts]
        hashes = grams[inside[:count]] * np.uint64(0x9E3779B97F4A7C15)
        yield hashes ^ (hashes >> np.uint64(29)), before


@dataclass
class LanguageFilters:
    """Bloom filters of all languages in one table: bit l of row p tells whether position p is set for language l."""

    languages: list[str]
    table: np.ndarray  # positions x bytes of the language mask
    false_positives: np.ndarray  # per language

    @staticmethod
    def positions(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
        mixed = hashes
        for _ in range(HASHES):
            mixed = mixed * np.uint64(0xD6E8FEB86659FD93)
            mixed = mixed ^ (mixed >> np.uint64(32))
            yield (mixed & np.uint64(size - 1)).astype(np.int64)

    @classmethod
    def build(cls, languages: list[str], hashes: np.ndarray, owner: np.ndarray) -> LanguageFilters:
        most = int(np.bincount(owner, minlength=1).max(initial=1))
        size = 1 << max(10, (8 * most - 1).bit_length())
        bits = np.zeros((size, len(languages)), bool)
        for at in cls.positions(hashes, size):
            bits[at, owner] = True
        return cls(languages, np.packbits(bits, axis=1, bitorder="little"), bits.mean(axis=0) ** HASHES)

    def known_shares(self, hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Per text and language, the share of the text's n-grams that the language has, without false positives."""
        held = None
        for at in self.positions(hashes, len(self.table)):
            held = self.table[at] if held is None else held & self.table[at]
        total = np.maximum(np.diff(before), 1)
        shares = np.empty((len(before) - 1, len(self.languages)))
        for l, false_rate in enumerate(self.false_positives):
            hits = np.concatenate([[0], np.cumsum((held[:, l >> 3] >> (l & 7)) & 1, dtype=np.int64)])
            shares[:, l] = (np.diff(hits[before]) / total - false_rate) / max(1 - false_rate, 1e-9)
        return np.clip(shares, 0, 1)


def fit_languages(labelled: DataFrame, text: str, language: str, key: str) -> LanguageFilters:
    """Learns the filters from rows with a non-null ``language``; ``key`` decides by hash which texts of a language are used."""
    rows = labelled.where(F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language"), F.col(key).alias("key")
    )
    sizes = {r["language"]: r["n"] for r in rows.groupBy("language").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes, key=lambda l: (-sizes[l], l))
    if not languages:
        return LanguageFilters([], np.zeros((1, 1), np.uint8), np.zeros(0))
    number = F.create_map(*(F.lit(x) for i, l in enumerate(languages) for x in (l, i)))
    share = F.create_map(*(F.lit(x) for l in languages for x in (l, min(1.0, TEXTS_PER_LANGUAGE / sizes[l]))))
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share[F.col("language")] * (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = np.asarray(batch.column(1))
            start = 0
            for hashes, before in _grams(batch.column(0)):
                owner = np.repeat(owners[start : start + len(before) - 1], np.diff(before))
                start += len(before) - 1
                for l in np.unique(owner):
                    grams, n = np.unique(hashes[owner == l], return_counts=True)
                    arrays = [pa.array(np.full(len(grams), l, np.int32)), pa.array(grams.view(np.int64)), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(arrays, names=["language", "gram", "n"])

    counts = (
        rows.where(drawn)
        .select("text", number[F.col("language")].alias("language"))
        .mapInArrow(count, "language int, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    least = {r["language"]: r["n"] * LEAST_SHARE for r in counts.groupBy("language").agg(F.sum("n").alias("n")).collect()}
    if not least:
        return LanguageFilters(languages, np.zeros((1, (len(languages) + 7) // 8), np.uint8), np.zeros(len(languages)))
    floor = F.create_map(*(F.lit(x) for l, n in least.items() for x in (l, n)))
    kept = counts.where(F.col("n") >= floor[F.col("language")]).select("language", "gram").toPandas()
    return LanguageFilters.build(languages, kept["gram"].to_numpy().view(np.uint64), kept["language"].to_numpy())


def identify(text: Column | str, filters: LanguageFilters) -> Column:
    """Struct of ``language`` and ``score`` (0 to 1) of each whole text.

    Every n-gram is looked up once; the AND of its masks names all languages
    that contain it. The language that has the largest share of the text's
    n-grams wins, after its filter's expected false positives are taken off;
    ties go to the language with more labelled texts. That share is the score.
    A text that is null, empty or without a letter is ``und`` with score 0, as
    is every text if no language was learned.
    """
    column = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("language string, score double")
    def decide(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(filters.languages, pa.string())
        for texts in batches:
            for hashes, before in _grams(texts):
                shares = filters.known_shares(hashes, before)
                best = shares.argmax(axis=1)
                scores = pa.array(shares[np.arange(len(best)), best])
                yield pa.StructArray.from_arrays([names.take(pa.array(best)), scores], names=["language", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if not filters.languages:
        return unknown
    return F.when(column.rlike(r"\p{L}"), decide(column)).otherwise(unknown)
