"""Finding credentials in texts by patterns and by entropy, in native expressions."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of spans in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Pattern of each fixed kind, and the least length of its group 1, or of the whole match if it has none.
PATTERNS = {"assign": (_ASSIGN, 8), "access": ("AKIA[A-Z0-9]{12,}", None), "hex": ("[0-9a-f]{32,}", None)}

#: Strings that are tested for randomness: 20 or more characters of keys and tokens, with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Reaching a position in a string takes time in proportion to it, so long strings are measured in stretches of this length.
STRETCH = 128
#: Appending to a list copies it, so matches are first listed in blocks of this size.
BLOCK = 512
#: Character classes, the first that fits counts, and the bits per character from which a window of one is random.
#: About 99 % of the windows of random characters of a class reach its bar.
CLASSES = {r"^[0-9_=+/-]+$": math.inf, r"^[0-9A-Fa-f-]+$": 2.9, r"^[a-z0-9_-]+$|^[A-Z0-9_-]+$": 3.34, "": 3.64}
#: A word, a name of words in camel case, an abbreviation or a letter, each with a short number or none, or a number.
_NAME = "(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]{1,12}+|[a-z])[0-9]{0,4}+|[0-9]++)"
#: Harmless strings that look random: placeholders, runs of the alphabet or digits, UUIDs, numbered paths and joined names.
ALLOWED = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|x{5,}|abcdef|012345|123456"
    r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$|^/?(?:[A-Za-z]+/)++[0-9]*/?$"
    rf"|(?-i:^{_NAME}?+(?:[+/_=-]++{_NAME}?+)*+$)"
)

_SPANS = "array<struct<start int, kind int, end int>>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _found(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column]) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` whose text passes ``keep``.

    Positions are sums of the lengths of matches and of what lies between them.
    The expensive search runs only on texts that have a match at all.
    """
    whole = rf"\G((?s:.*?))({pattern})"
    pairs = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(whole), F.lit(1)).alias("gap"), F.regexp_extract_all(text, F.lit(whole), F.lit(2)).alias("match")
    )
    number = F.lit(KINDS.index(kind))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["match"])
        span = F.array(F.struct(start.alias("start"), number.alias("kind"), end.alias("end")))
        spans = F.when(keep(pair["match"]), F.concat(state["spans"], span.cast(_SPANS))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def append(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(state["at"] + s["start"], s["kind"], state["at"] + s["end"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["spans"], moved.cast(_SPANS)).alias("spans"))

    def located(found: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda first: F.aggregate(F.slice(found, first, F.lit(BLOCK)), begin, step))
        return F.aggregate(blocks, begin, append, lambda s: s["spans"])

    return F.when(text.rlike(pattern), _with(pairs, located)).otherwise(F.array().cast(_SPANS))


def _blanked(text: Column, pattern: str, keep: Callable[[Column], Column], spans: Column) -> Column:
    """``text`` with spaces in place of ``spans``, the matches of ``pattern`` whose text passes ``keep``."""
    whole = rf"\G((?s:.*?))({pattern})"
    pairs = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(whole), F.lit(1)).alias("gap"), F.regexp_extract_all(text, F.lit(whole), F.lit(2)).alias("match")
    )

    def blank(pair: Column) -> Column:
        spaces = F.repeat(F.lit(" "), F.char_length(pair["match"]))
        return F.concat(pair["gap"], F.when(keep(pair["match"]), spaces).otherwise(pair["match"]))

    head = F.array_join(F.transform(pairs, blank), "")
    filled = _with(head, lambda h: F.concat(h, F.substr(text, F.char_length(h) + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, filled).otherwise(text)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any ``window`` characters in a row; null if shorter.

    With counts c, a window's entropy is log2(window) - sum(c * log2(c)) / window.
    A step to the right changes only the counts of the character that enters and
    of the one that leaves, so only their two terms of the sum are replaced.
    Stretches of a long string overlap by all but one character of a window.
    """
    stretch = rf"(?s)(?=(.{{{window},{STRETCH + window - 1}}})).{{1,{STRETCH}}}"
    return F.array_max(F.transform(F.regexp_extract_all(string, F.lit(stretch), F.lit(1)), lambda part: _highest_entropy(part, window)))


def _highest_entropy(string: Column, window: int) -> Column:
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)))

    def count(stretch: Column, character: Column) -> Column:
        return F.char_length(stretch) - F.char_length(F.replace(stretch, character, F.lit("")))

    def step(state: Column, i: Column) -> Column:
        full = i > window
        held = F.substr(string, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
        entering, leaving = F.substr(string, i, F.lit(1)), F.substr(held, F.lit(1), F.lit(1))
        more = count(held, entering)
        less = count(F.concat(held, entering), leaving)
        total = state["total"] + F.get(terms, more + 1) - F.get(terms, more)
        total = F.when(full, total - F.get(terms, less) + F.get(terms, less - 1)).otherwise(total)
        entropy = F.when(i >= window, math.log2(window) - total / window)
        return F.struct(total.alias("total"), F.greatest(state["best"], entropy).alias("best"))

    begin = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(string)), begin, step, lambda s: s["best"])


def _is_random(string: Column) -> Column:
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES.items()):
        least = F.when(string.rlike(pattern), F.lit(bits)).otherwise(least)
    return ~string.rlike(ALLOWED) & (highest_entropy(string) >= least)


def secret_spans(text: Column | str) -> Column:
    """All spans of secrets in each whole text, by start, then kind: array of (start, kind, end).

    Positions are in code points, ``end`` is exclusive and ``kind`` numbers
    ``KINDS``. The fixed patterns always count. Other strings that look like
    keys count if a window of them is more random than text of their character
    class, unless they are on the allow-list. Spans of the fixed patterns are cut
    out of such strings first, and what is left on either side counts on its own.
    A null or empty text has no spans.
    """
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def long_enough(pattern: str, least: int | None) -> Callable[[Column], Column]:
        return lambda match: F.lit(True) if least is None else F.char_length(F.regexp_extract(match, pattern, 1)) >= least

    keeps = {kind: long_enough(pattern, least) for kind, (pattern, least) in PATTERNS.items()}

    def with_random(whole: Column, fixed: Column) -> Column:
        def search(rest: Column, kinds: list[str]) -> Column:
            if not kinds:
                return _found(rest, CANDIDATE, "random", _is_random)
            pattern, keep = PATTERNS[kinds[0]][0], keeps[kinds[0]]
            return _with(_blanked(rest, pattern, keep, fixed[kinds[0]]), lambda blanked: search(blanked, kinds[1:]))

        return F.array_sort(F.concat(*(fixed[kind] for kind in PATTERNS), search(whole, list(PATTERNS))))

    def spans(whole: Column) -> Column:
        fixed = [_found(whole, pattern, kind, keeps[kind]).alias(kind) for kind, (pattern, _) in PATTERNS.items()]
        return _with(F.struct(*fixed), lambda found: with_random(whole, found))

    return _with(column, spans)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every stretch covered by ``spans`` (in order of their starts) replaced by ``mask``."""

    def step(state: Column, span: Column) -> Column:
        kept = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        more = F.when(span["start"] >= state["at"], F.concat(state["out"], kept, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), more.alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(spans, begin, step, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def without_secrets(text: Column | str) -> Column:
    """``text`` with all its secrets masked; null stays null."""
    column = F.col(text) if isinstance(text, str) else text
    return _with(secret_spans(column), lambda spans: redact(column, spans))
