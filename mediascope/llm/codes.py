"""Vectorised text codes: words, windows and minimisers over whole Arrow batches.

Texts are handled as the UTF-8 bytes of an Arrow string column, so a batch is a
few NumPy passes instead of a Python loop over words. Words and windows never
cross from one row into the next.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes handled at once; keeps the temporary arrays small. A longer text is handled alone.
SLICE_BYTES = 1 << 17

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LETTERS_DIGITS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of whole texts of about ``size`` bytes. A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
        yield first, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


class Words(NamedTuple):
    """Words of some texts in order: byte ranges, 64-bit codes, and each text's first word (one more entry than texts)."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray


def words_of(raw: np.ndarray, rows: np.ndarray, inside: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of bytes for which the table ``inside`` holds; ``lower`` folds A-Z before coding."""
    if lower:
        raw = LOWER[raw]
    keep = inside[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[rows] = True
    before = np.concatenate(([False], keep))
    after = np.concatenate((keep, [False]))
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    if not len(start):
        return Words(start, end, np.empty(0, np.uint64), np.zeros(len(rows), np.int64))
    size = end - start
    begins = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(begins, size)
    rng = np.random.default_rng(7)
    table = rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    powers = np.cumprod(np.full(int(size.max()), 0x9E3779B97F4A7C15, dtype=np.uint64))
    code = mixed(np.add.reduceat(table[raw[keep]] * powers[place], begins) + size.astype(np.uint64))
    return Words(start, end, code, np.searchsorted(start, rows))


def grams(code: np.ndarray, n: int) -> np.ndarray:
    """Code of the ``n`` consecutive codes that start at each place; the last n - 1 places have none."""
    size = len(code) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total += code[i : i + size] * np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64))
    return mixed(total)


def byte_grams(raw: np.ndarray) -> np.ndarray:
    """Code of the 32 bytes that start at each place; the last 31 places have none."""
    if len(raw) < 32:
        return np.empty(0, np.uint64)
    eight = np.ndarray((len(raw) - 7,), "<u8", np.ascontiguousarray(raw), strides=(1,)).astype(np.uint64)
    size = len(raw) - 31
    total = np.zeros(size, np.uint64)
    for i, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)):
        part = eight[8 * i : 8 * i + size]
        total += (part ^ (part >> np.uint64(29))) * np.uint64(factor)
    return mixed(total)


def window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` consecutive values."""
    span, low = 1, values
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    size = len(values) - width + 1
    return np.minimum(low[:size], low[width - span : width - span + size])


class Segments(NamedTuple):
    """Runs of consecutive windows with their minimiser at the same place: text row, first unit within the text, units
    covered, minimiser, and a code of the covered content."""

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def segments_of(gram: np.ndarray, gram_size: int, window: int, rows: np.ndarray) -> Segments:
    """Cuts texts into segments so that every window of ``window`` units lies in exactly one.

    ``gram`` has the code of the ``gram_size`` units from each place on, ``rows`` the first unit of each text. Equal
    windows have the same minimiser at the same distance, so they meet if segments are grouped by it, and two windows
    of one segment are never equal.
    """
    width = window - gram_size + 1
    if len(gram) < width:
        nothing = np.empty(0, np.int64)
        return Segments(nothing, nothing, nothing, np.empty(0, np.uint64), np.empty(0, np.uint64))
    # The low bits hold the place, so that of equal codes the leftmost is taken.
    bits = np.uint64(len(gram).bit_length())
    low = window_min((gram >> bits << bits) | np.arange(len(gram), dtype=np.uint64), width)
    at = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # A window across two texts gets place -1.
    ends = rows[1:-1]
    for_end = np.zeros(len(at) + 1, np.int64)
    np.add.at(for_end, np.clip(ends - window + 1, 0, len(at)), 1)
    np.add.at(for_end, np.clip(ends, 0, len(at)), -1)
    at[np.cumsum(for_end[:-1]) > 0] = -1
    begins = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    count = np.diff(np.append(begins, len(at)))
    good = at[begins] >= 0
    begins, count = begins[good], count[good]
    size = count + window - 1
    # Two running sums, plain and weighted by place, code the content of any stretch without reading it again.
    plain = np.concatenate((np.zeros(1, np.uint64), np.cumsum(gram, dtype=np.uint64)))
    weighted = np.concatenate((np.zeros(1, np.uint64), np.cumsum(gram * np.arange(len(gram), dtype=np.uint64), dtype=np.uint64)))
    stop = begins + size - gram_size + 1
    total = plain[stop] - plain[begins]
    moment = weighted[stop] - weighted[begins] - total * begins.astype(np.uint64)
    content = mixed(mixed(total) + moment * np.uint64(0x9E3779B97F4A7C15) + size.astype(np.uint64))
    row = np.searchsorted(rows, begins, side="right") - 1
    return Segments(row, begins - rows[row], size, gram[at[begins]], content)


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal ranges covered by the given ranges; ranges that touch become one."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate(([True], start[1:] > reach[:-1]))
    return start[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]
