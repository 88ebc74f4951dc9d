"""Packing documents into training sequences of equal length."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierstream.llm.copies import near_copy_marks
from tierstream.llm.textbytes import blocks, text_bytes
from tierstream.llm.token_counts import token_counter

#: Pieces that one task packs together; their number follows the corpus.
SHARD_ROWS = 2048


def tokens_and_marks(text: Column | str, vocabulary: str) -> Column:
    """Number of tokens (``n_tokens``) of each whole text and the ``marks`` that it shares with near copies.

    Both are made in one visit to Python. A null text is an empty one.
    """

    @F.arrow_udf("n_tokens long, marks array<long>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(vocabulary)
        for texts in batches:
            data, offsets = text_bytes(texts)
            for first, last in blocks(offsets):
                low = offsets[first]
                block = data[low : offsets[last]], offsets[first : last + 1] - low
                yield pa.StructArray.from_arrays([pa.array(counter.count(*block)), near_copy_marks(*block)], ["n_tokens", "marks"])

    return measure(text)


def best_fit(sizes: list[int], marks: list[int], capacity: int) -> list[int]:
    """Bin number of each item; items come in the order in which they are to be placed.

    ``marks`` are bitmaps of what an item may not share a bin over. Open bins
    are ordered by what is left in them. The search starts at the tightest bin
    that an item fits and goes on to its successors until one carries none of
    the item's marks; without such a bin, a new one is opened.
    """
    open_bins: list[tuple[int, int]] = []  # room left, bin
    carried: list[int] = []
    placed = []
    for size, mark in zip(sizes, marks):
        at = bisect_left(open_bins, (size, -1))
        while at < len(open_bins) and carried[open_bins[at][1]] & mark:
            at += 1
        if at < len(open_bins):
            room, number = open_bins.pop(at)
        else:
            room, number = capacity, len(carried)
            carried.append(0)
        carried[number] |= mark
        if room > size:
            insort(open_bins, (room - size, number))
        placed.append(number)
    return placed


def _bitmaps(*columns: list) -> list[int]:
    """Bitmaps of the rows, of which two have a bit in common if the rows share a value in a column.

    A value is an item of a column or, if that is a list, of the list; nulls are
    not shared. Values that the same rows have need one bit.
    """
    holders = defaultdict(list)
    for number, column in enumerate(columns):
        for row, value in enumerate(column):
            for item in set(value) if isinstance(value, list) else (value,):
                if item is not None:
                    holders[number, item].append(row)
    bitmaps = [0] * len(columns[0])
    for bit, rows in enumerate({tuple(rows) for rows in holders.values() if len(rows) > 1}):
        for row in rows:
            bitmaps[row] |= 1 << bit
    return bitmaps


def pack(
    docs: DataFrame, id_col: str, size: Column, source: Column, cluster: Column, capacity: int, alike: Column | None = None
) -> DataFrame:
    """Packing plan: ``id_col``, ``start``, ``length``, ``bin_id`` and ``slot`` for every piece of every document.

    A bin holds pieces of at most ``capacity`` units in all, measured by
    ``size``, and at most one of each ``source`` and of each duplicate
    ``cluster``; null sources and clusters are never in conflict. ``alike`` is an
    array of longs for each document, and documents that have one of them in
    common don't share a bin either. A document longer than a bin is cut into
    whole bins and a rest. Pieces are spread over
    shards by number, so no source or group of copies meets in one task, and
    each shard is packed by best fit, largest pieces first. A document without
    content has one row with length 0 and neither bin nor slot. Repeated rows
    are packed each for itself.
    """
    pieces = (
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            source.cast("string").alias("source"),
            cluster.cast("string").alias("cluster"),
            (F.lit(None) if alike is None else alike).cast("array<long>").alias("alike"),
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity).cast("long"))))
        .withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(capacity)))
        .withColumn("piece", F.monotonically_increasing_id())
        .drop("size")
        .checkpoint()  # keeps the numbers when a task is repeated
    )
    filled = pieces.where("length > 0")
    shards = max(1, math.ceil(filled.count() / SHARD_ROWS))

    def place(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("piece", "ascending")])
        marks = _bitmaps(*(shard[column].to_pylist() for column in ("source", "cluster", "alike")))
        bins = best_fit(shard["length"].to_pylist(), marks, capacity)
        held, slots = Counter(), []
        for number in bins:
            slots.append(held[number])
            held[number] += 1
        numbers = pa.array([b * shards for b in bins], pa.int64())
        return pa.table([shard["id"], shard["start"], shard["length"], pc.add(numbers, shard["shard"]), pa.array(slots, pa.int64())], names=names)

    names = ["id", "start", "length", "bin_id", "slot"]
    shape = f"id {dict(pieces.dtypes)['id']}, start long, length long, bin_id long, slot long"
    packed = filled.withColumn("shard", F.pmod(F.xxhash64("piece"), F.lit(shards))).groupBy("shard").applyInArrow(place, shape)
    none = F.lit(None).cast("long")
    empty = pieces.where("length = 0").select("id", "start", "length", none.alias("bin_id"), none.alias("slot"))
    return packed.union(empty).withColumnRenamed("id", id_col)
