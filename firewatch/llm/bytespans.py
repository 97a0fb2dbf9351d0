"""NumPy helpers over the UTF-8 bytes of many texts at once.

Texts arrive as Arrow columns, whose bytes lie one after another in a single
buffer. Counting and hashing over that buffer costs a few array operations per
slice instead of Python work per text. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A slice holds whole texts; only a text longer than this makes a larger one.
SLICE_BYTES = 1 << 21

#: Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

#: ASCII letters and every byte of a character beyond ASCII.
IS_LETTER = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones((2, 1), np.uint64)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, offsets) for slices of about ``slice_bytes``.

    ``offsets`` has one entry more than the slice has rows; row i's text is
    ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        own = offsets[first : last + 1]
        yield first, data[own[0] : own[-1]], own - own[0]
        first = last


def rows_of_bytes(offsets: np.ndarray) -> np.ndarray:
    """For every byte, the row whose text it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of each run of marked bytes; a run ends with its text."""
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, "right") - 1


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        table = np.ones((2, n), np.uint64)
        table[0, 1:], table[1, 1:] = _MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)
        _powers = np.cumprod(table, axis=1, dtype=np.uint64)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of byte spans, each from two differences of prefix sums.

    Equal spans hash alike wherever they stand.
    """

    def __init__(self, data: np.ndarray):
        powers = _powers_up_to(len(data) + 1)
        self._inverse = powers[1]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[0, : len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])
