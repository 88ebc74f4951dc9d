"""URL verdicts from rule lists held in Bloom filter cascades."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Array elements of this shape sort by the length of the key, then of its host.
_MATCH = "array<struct<length int, host int, rule string, verdict string>>"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every key a rule could have that fits a URL: each parent domain with each path prefix of a given length."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.char_length(path))
    return F.flatten(F.transform(domains, lambda d: F.transform(lengths, lambda n: F.concat(d, F.substr(path, F.lit(1), n)))))


@dataclass
class BloomLevel:
    """One Bloom filter as 64-bit words, small enough to stand in the query as a literal."""

    number: int
    bits: int
    hashes: int
    words: str = ""

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.number), F.lit(j), key), F.lit(self.bits)) for j in range(self.hashes)]

    def fill(self, keys: DataFrame) -> BloomLevel:
        """Sets the bits of all ``key`` values. At most bits / 64 words reach the driver."""
        at = keys.select(F.explode(F.array(*self.positions(F.col("key")))).alias("at"))
        bit = F.expr("shiftleft(1L, cast(at % 64 as int))")
        words = dict(at.groupBy(F.expr("at div 64")).agg(F.bit_or(bit)).collect())
        self.words = ",".join(str(words.get(i, 0)) for i in range(-(-self.bits // 64)))
        return self

    def holds(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")  # folded into a constant
        found = [F.getbit(F.get(words, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1 for at in self.positions(key)]
        result = found[0]
        for more in found[1:]:
            result = result & more
        return result


@dataclass
class BloomCascade:
    """Exact membership of listed keys among all keys of a corpus.

    The first level holds the listed keys, the second those keys of the corpus
    that the first wrongly lets through, the third the listed keys that the
    second wrongly holds, and so on until no error is left.
    """

    levels: list[BloomLevel]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> BloomCascade:
        """``listed`` and ``universe`` have a column ``key``; ``universe`` may repeat keys.

        The first level's error rate is chosen so that about as many keys pass
        wrongly as are listed. The levels' size therefore follows the list.
        """
        inside = listed.where("key IS NOT NULL").distinct().checkpoint()
        sizes = universe.agg(F.approx_count_distinct("key")).first()[0], inside.count()
        error = min(0.5, max(sizes[1], 1) / max(sizes[0], 1))
        listed, outside, levels = inside, universe, []
        while count := inside.count():
            hashes = max(1, round(-math.log2(error)))
            level = BloomLevel(len(levels), max(64, math.ceil(-1.4427 * math.log2(error) * count)), hashes).fill(inside)
            levels.append(level)
            passed = outside.where(level.holds(F.col("key"))).distinct()
            if outside is universe:  # what is listed passes rightly
                passed = passed.join(listed, "key", "left_anti")
            inside, outside, error = passed.checkpoint(), inside, 0.5
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Whether ``key``, one of the corpus's or of the list's, is listed."""
        result = F.lit(False)
        for level in reversed(self.levels):
            result = level.holds(key) & ~result
        return result


def judge_urls(pages: DataFrame, url: str, rules: DataFrame, default: str = "allow") -> Column:
    """Struct of ``host``, ``path``, ``rule`` and ``verdict`` for the column ``url`` of ``pages``.

    ``rules`` has string columns ``rule`` (a host directly followed by a path
    prefix, such as ``example.org/en/``) and ``verdict`` (``allow`` or
    ``block``). A rule fits its host and all subdomains if the URL's path starts
    with the rule's. The longest fitting rule decides; of equally long ones the
    longer host, then ``block``. Without one, ``rule`` is null and ``verdict``
    is ``default``: the cascades hold every listed key exactly, so nothing on a
    list is missed. A null URL, or one without ``://``, has an empty host and path.

    Pages are read to build one cascade per verdict; judging needs no join.
    """
    column = F.col(url)
    length = F.char_length("rule") - F.char_length(F.substring_index("rule", "/", 1))
    lengths = sorted(r[0] for r in rules.where("rule IS NOT NULL").select(length).distinct().collect()) or [0]
    keys = pages.select(F.explode(candidate_keys(host_of(column), path_of(column), lengths)).alias("key"))
    cascades = {
        verdict: BloomCascade.build(rules.where(F.col("verdict") == verdict).select(F.col("rule").alias("key")), keys)
        for verdict in ("allow", "block")
    }

    def listed_in(verdict: str, candidates: Column) -> Column:
        match = lambda key: F.struct(
            F.char_length(key), F.char_length(F.substring_index(key, "/", 1)), key, F.lit(verdict)
        )
        return F.transform(F.filter(candidates, cascades[verdict].contains), match).cast(_MATCH)

    def longest(candidates: Column) -> Column:
        return F.array_max(F.concat(*(listed_in(verdict, candidates) for verdict in cascades)))

    def judged(parts: Column) -> Column:
        best = F.transform(F.array(candidate_keys(parts["host"], parts["path"], lengths)), longest)[0]
        return F.struct(
            parts["host"].alias("host"),
            parts["path"].alias("path"),
            best["rule"].alias("rule"),
            F.coalesce(best["verdict"], F.lit(default)).alias("verdict"),
        )

    return F.transform(F.array(F.struct(host_of(column).alias("host"), path_of(column).alias("path"))), judged)[0]
