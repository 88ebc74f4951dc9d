"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierstream.llm.textbytes import blocks, text_bytes

#: Begin the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Parts of the output in order, by the form of the example.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
_ANY_MARK = "<[PSM]>"
#: Texts are taken apart in stretches of about this many bytes, which bounds memory whatever their length.
STRETCH_BYTES = 1 << 20


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch begins (one entry more than stretches), and the number of its text. An empty text has one."""
    starts, owner = [], []
    for text, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
        for at in range(int(low), max(int(high), int(low) + 1), STRETCH_BYTES):
            while at > low and data[at] & 0xC0 == 0x80:
                at -= 1
            starts.append(at)
            owner.append(text)
    return np.array([*starts, offsets[-1]], np.int64), np.array(owner, np.int64)


def _units(data: np.ndarray, starts: np.ndarray) -> pa.LargeListArray:
    """The characters of each stretch as a list of strings."""
    first = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    characters = pa.Array.from_buffers(pa.string(), len(first) - 1, [None, pa.py_buffer(first.astype(np.int32)), pa.py_buffer(data)])
    return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(first, starts)), characters)


def _joined(pieces: pa.Array, owner: np.ndarray, count: int) -> pa.Array:
    """One string for each of ``count`` owners, from the ``pieces`` that belong to it in order."""
    ends = np.cumsum(np.bincount(owner, minlength=count))
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(np.append(0, ends)), pieces), "")


def cut_in_three(texts: pa.Array, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
    """The characters of each text before ``low``, from there to before ``high``, and from there on."""
    data, offsets = text_bytes(texts)
    starts, owner = _stretches(data, offsets)
    parts: list[list[pa.Array]] = [[], [], []]
    before, last = 0, -1  # characters of the text ``last`` in earlier blocks
    for first, end in blocks(starts, STRETCH_BYTES):
        units = _units(data[starts[first] : starts[end]], starts[first : end + 1] - starts[first])
        parents = pc.list_parent_indices(units).to_numpy()
        flat, text = pc.list_flatten(units), owner[first:end]
        sizes = np.bincount(text[parents] - text[0], minlength=text[-1] - text[0] + 1)
        ahead = np.append(0, np.cumsum(sizes)[:-1])
        if text[0] == last:
            ahead[0] -= before
        ordinal = np.arange(len(flat)) - ahead[text[parents] - text[0]]
        role = (ordinal >= low[text[parents]]).astype(np.int8) + (ordinal >= high[text[parents]])
        for part, pieces in enumerate(parts):
            chosen = role == part
            pieces.append(_joined(pc.filter(flat, pa.array(chosen)), parents[chosen], end - first))
        before = int(sizes[-1]) + (before if text[0] == last and len(sizes) == 1 else 0)
        last = int(text[-1])
    return [_joined(pa.concat_arrays(pieces), owner, len(texts)) if pieces else pa.array([], pa.string()) for pieces in parts]


@F.arrow_udf(StringType())
def _arranged(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for texts, low, high, form in batches:
        _, offsets = text_bytes(texts)
        low, high = (c.fill_null(0).to_numpy(zero_copy_only=False) for c in (low, high))
        for first, last in blocks(offsets):
            rows = slice(first, last)
            prefix, middle, suffix = cut_in_three(texts[rows], low[rows], high[rows])
            part = {PREFIX: prefix, SUFFIX: suffix, MIDDLE: middle}
            plain = pc.binary_join_element_wise(prefix, middle, suffix, "")
            out = [pc.binary_join_element_wise(*(x for mark in marks for x in (mark, part[mark])), "") for marks in FORMS.values()]
            chosen = form[rows]
            yield pc.case_when(pa.StructArray.from_arrays([pc.equal(chosen, f) for f in FORMS], list(FORMS)), *out, plain)


def _drawn(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(text: Column | str, key: Column | str, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20) -> Column:
    """Each text as a fill-in-the-middle example: a struct of ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Both cuts lie anywhere between the text's characters (code points) with
    equal chance. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first), or ``plain`` for the texts that stay as they are: empty or null ones,
    those that hold a mark themselves, and the share that is not to be moved.
    Rows with the same text, ``key`` and ``seed`` give the same example.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    one, other, moved, order = _drawn(F.col(key) if isinstance(key, str) else key, seed)
    n = F.char_length(text).cast("long")
    cuts = [one % (n + 1), other % (n + 1)]
    plain = (n == 0) | text.rlike(_ANY_MARK) | (moved % 100 >= moved_percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    low, high = F.least(*cuts), F.greatest(*cuts)
    return F.struct(
        n.alias("n"),
        form.alias("form"),
        F.when(~plain, low).alias("prefix_chars"),
        F.when(~plain, high - low).alias("middle_chars"),
        _arranged(text, low, high, form).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, _ANY_MARK)
    at = {f: [F.get(parts, F.lit(marks.index(m) + 1)) for m in (PREFIX, MIDDLE, SUFFIX)] for f, marks in FORMS.items()}
    return F.when(form == "psm", F.concat(*at["psm"])).when(form == "spm", F.concat(*at["spm"])).otherwise(output)
