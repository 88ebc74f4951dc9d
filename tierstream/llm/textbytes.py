"""Text columns as byte buffers, so that NumPy works on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 8 << 20

_SPACE, _SOLID, _TAIL, _LEAD2, _LEAD3 = 1, 2, 3, 4, 5


def _byte_kinds() -> bytes:
    """Per byte: white space, visible ASCII, UTF-8 tail, or a lead byte under which no character is white space."""
    kinds = bytearray(256)
    kinds[0x09:0x0E] = bytes([_SPACE] * 5)
    kinds[0x20] = _SPACE
    kinds[0x21:0x7F] = bytes([_SOLID] * 0x5E)
    kinds[0x80:0xC0] = bytes([_TAIL] * 0x40)
    kinds[0xC3:0xE0] = bytes([_LEAD2] * 0x1D)
    kinds[0xE4:0xF0] = bytes([_LEAD3] * 0x0C)
    return bytes(kinds)


_KINDS = _byte_kinds()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all ``texts`` end to end, and where each begins (one entry more than texts). Null is empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string()).fill_null("")
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer text is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Positions where white space follows a visible character.

    Tokenizers that split on white space before merging never join text across
    such a position, so the two sides can be encoded on their own.
    """
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    at = np.flatnonzero(kinds == _SPACE)
    at = at[at > 0]
    before = kinds[at - 1]
    wide = (kinds[np.maximum(at - 2, 0)] == _LEAD2) | (kinds[np.maximum(at - 3, 0)] == _LEAD3)
    return at[(before == _SOLID) | ((before == _TAIL) & wide)]


def strings(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between neighbouring ``starts`` as an Arrow string array."""
    return pa.Array.from_buffers(
        pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]
    )
