"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierstream.llm.components import smallest_reachable
from tierstream.llm.textbytes import blocks, text_bytes

SEED = 42
#: A shard with more fingerprints than this is searched part against part, in several tasks.
PART = 2048
#: Tree nodes that one step of a search may visit, which bounds its memory.
VISITS = 1 << 21

#: Texts are hashed in blocks of about this many bytes, and longer ones in stretches.
_BLOCK = 1 << 20
_WHITE = re.compile(rb"[\x20\x09-\x0D]")


def _shingle_hashes(words: list[bytes], length: int) -> list[int]:
    if len(words) < length:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words])[: len(words) - length + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[length - 1 :] - 1).tolist())]


def _bits(hashes: list[int]) -> np.ndarray:
    """One row of 64 bits for each hash."""
    return np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _long_fingerprint(text: np.ndarray, length: int) -> int:
    """SimHash of a text too long to hash at once: bits are counted stretch by stretch, each going on from the last words before it."""
    ones, total, words, at = np.zeros(64, np.int64), 0, [], 0
    while at < len(text):
        end = _WHITE.search(text, min(at + _BLOCK, len(text)))
        end = end.start() if end else len(text)
        words += text[at:end].tobytes().lower().split()
        at = end
        if len(words) >= length or at == len(text):
            # At the end, words that were all hashed before make no shingle of their own.
            hashes = _shingle_hashes(words, length) if len(words) >= length or not total else []
            total += len(hashes)
            ones += _bits(hashes).sum(0, dtype=np.int64) if hashes else 0
            words = words[len(words) - length + 1 :] if len(words) >= length else words
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def simhash(text: Column | str, length: int = 3) -> Column:
    """64-bit SimHash (as a long) of each whole text's word shingles, repeats included.

    ASCII letters are lower-cased and words are split at ASCII white space. A
    shingle is ``length`` words joined by spaces, hashed by XXH64 with seed 42;
    a shorter text is one shingle. A bit is 1 if more than half the hashes have
    it. A text without words, or null, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = text_bytes(texts)
            for first, last in blocks(offsets, _BLOCK):
                if offsets[last] - offsets[first] > _BLOCK:  # a single text
                    prints = np.array([_long_fingerprint(data[offsets[first] : offsets[last]], length)], "<u8")
                else:
                    prints = _majority([
                        _shingle_hashes(data[a:b].tobytes().lower().split(), length) for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1])
                    ])
                yield pa.array(prints.view(np.int64))

    return fingerprint(text)


def _majority(hashes: list[list[int]]) -> np.ndarray:
    """Per list of 64-bit hashes, the bits that more than half of them have."""
    sizes = np.array([len(h) for h in hashes])
    prints = np.zeros(len(hashes), "<u8")
    some = np.flatnonzero(sizes)
    if len(some):
        bits = _bits([h for i in some for h in hashes[i]])
        ones = np.add.reduceat(bits, np.cumsum(sizes[some]) - sizes[some], axis=0, dtype=np.int64)
        prints[some] = np.packbits(2 * ones > sizes[some][:, None], axis=1, bitorder="little").view("<u8").ravel()
    return prints


class BKForest:
    """One BK-tree per shard: a node's children are keyed by their Hamming distance to it."""

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        """``shard`` is sorted; the fingerprints of a shard differ."""
        self.prints = prints
        _, first, inverse = np.unique(shard, return_index=True, return_inverse=True)
        self.root = first[inverse]
        self.shard_rows = np.bincount(inverse)[inverse]
        waiting = np.setdiff1d(np.arange(len(prints)), first)
        at, edges, children = self.root.copy(), [], []
        while len(waiting):
            keys = at[waiting] * 65 + self.distance(waiting, at[waiting])
            keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
            edges.append(keys)
            children.append(waiting[first])
            at[waiting] = waiting[first][inverse]
            waiting = np.delete(waiting, first)
        self.edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        order = np.argsort(self.edges)
        self.edges = self.edges[order]
        self.children = np.concatenate(children)[order] if children else np.zeros(0, np.int64)

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[a] ^ self.prints[b]).astype(np.int64)

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of nodes of one shard within ``radius`` bits, in portions."""
        portion = np.cumsum(self.shard_rows) // VISITS
        for query in np.split(np.arange(len(self.prints)), np.flatnonzero(np.diff(portion)) + 1):
            node = self.root[query]
            while len(query):
                distance = self.distance(query, node)
                near = (distance <= radius) & (node < query)
                yield query[near], node[near]
                low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
                count = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), "right") - low
                child = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
                query, node = np.repeat(query, count), self.children[child]


def _united(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels``, each row's smallest known companion, after linking rows ``a`` with rows ``b``."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def near_fingerprints(prints: DataFrame, distance: int = 3, blocks: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``print``) within ``distance`` bits.

    The 64 bits are cut into ``blocks``; fingerprints within the distance agree
    on at least ``blocks - distance`` of them, so each choice of that many blocks
    and each value there is a shard, and every near pair meets in one. More
    blocks make smaller shards and more copies. A shard's tree is searched with
    the shard's own fingerprints, and only edges within the radius are followed.
    A shard of more than ``PART`` fingerprints is cut into parts and every two
    parts meet in one task. A shard yields at most one link per fingerprint.
    """
    width = -(-64 // blocks)
    whole = [((1 << 64) - 1 >> max(0, 64 - width * (i + 1))) & ~((1 << width * i) - 1) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(whole, blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    shards = prints.select("print", F.explode(keys).alias("shard"))
    parts = shards.groupBy("shard").agg(F.ceil(F.count("*") / PART).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("print"), "parts")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    groups = (
        shards.join(parts, "shard", "left")
        .select("print", "shard", F.coalesce("parts", F.lit(1).cast("long")).alias("parts"))
        .select("print", "shard", part.alias("part"), other)
        .select("print", F.xxhash64("shard", F.least("part", "other"), F.greatest("part", "other")).alias("group"))
        .repartition("group")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.asarray(b.column(0)), np.asarray(b.column(1))) for b in batches]
        if not held:
            return
        own, group = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((own, group))
        own, group = own[order], group[order]
        labels = np.arange(len(own))
        for a, b in BKForest(group, own.view(np.uint64)).links(distance):
            labels = _united(labels, a, b)
        linked = np.flatnonzero(labels != np.arange(len(own)))
        yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[labels[linked]])], names=["a", "b"])

    return groups.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str, text: str, length: int = 3, distance: int = 3) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable over any number of links, the
    document's own included. Equal fingerprints are compared once, however many
    documents share them. Repeated rows are returned as often as they occur; a
    document with a null id belongs to its group but can't name it, so a group
    of such documents alone has a null ``component_id``.
    """
    marked = docs.select(F.col(id_col).alias("_id"), simhash(text, length).alias("print")).checkpoint()
    firsts = marked.groupBy("print").agg(F.min("_id").alias("first"))
    stars = smallest_reachable(near_fingerprints(firsts.select("print"), distance))
    grouped = firsts.join(stars, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(named, "component").select(F.col("print").alias("_print"), "component_id")
    return marked.join(named, F.col("print") == F.col("_print")).select(
        F.col("_id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, id_col: str, text: str, length: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the document with the smallest id stays.

    Of rows that repeat an id, one stays. A document without an id can't be told
    from others like it and stays.
    """
    found = near_duplicates(docs, id_col, text, length, distance).where(F.col(id_col).isNotNull())
    ids = found.groupBy(F.col(id_col).alias("_id")).agg(
        F.max(F.col(id_col) != F.col("component_id")).alias("copy"), (F.count("*") > 1).alias("repeated")
    )
    ids = ids.where("copy OR repeated").checkpoint()
    same = docs[id_col] == ids["_id"]
    repeated = docs.join(ids.where("repeated AND NOT copy"), same, "left_semi").dropDuplicates([id_col])
    return docs.join(ids, same, "left_anti").union(repeated)
