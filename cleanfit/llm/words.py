"""Whitespace words of whole texts as 64-bit hashes, computed for a column at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z. The same word has the same hash in every
process. Texts are handled in slices of about a megabyte, so memory stays bounded
by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_CODES = EXACT_CODES.copy()
FOLDED_CODES[65:91] = FOLDED_CODES[97:123]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, below `size`."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def running_hash(data: np.ndarray, codes: np.ndarray = FOLDED_CODES) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of a polynomial hash of `data`, and the factors that make the
    difference of two prefixes independent of its position."""
    size = 1 << max(20, int(len(data) + 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return sums, down


def text_slices(column: pa.Array, limit: int = SLICE_BYTES, rows: int = 1 << 16) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into them) for runs of at most `rows` rows
    that hold about `limit` bytes of text. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    # The buffers are read in place: a batch of long texts is not copied.
    _, offset_buffer, data_buffer = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offset_buffer, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = min(row + rows, max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    # Workers outlive their tasks and would hold on to the memory of earlier batches.
    pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of the first word of each row
    (with the total at the end)."""
    inside = ~_BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of the first word of each row."""
    starts, ends, rows = word_spans(data, offsets)
    sums, down = running_hash(data)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), rows


def hash_texts(texts: list[str | None]) -> list[np.ndarray]:
    """Word hashes of each text of a small list."""
    out = []
    for _, data, offsets in text_slices(pa.array(texts, pa.string())):
        words, rows = hashed_words(data, offsets)
        out += [words[a:b] for a, b in zip(rows[:-1], rows[1:])]
    return out


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `width` consecutive words within a row, and the row of each.

    A row of fewer words gives its whole sequence as one; an empty row gives none.
    """
    counts = np.diff(rows)
    total = len(words)
    value = np.zeros(total, np.uint64)
    reach = np.repeat(rows[1:], counts) - np.arange(total)
    for step in range(width):
        at = np.minimum(np.arange(total) + step, total - 1)
        value = np.where(reach > step, mix(value + words[at] * np.uint64(2 * step + 1)), value)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(total) - np.repeat(rows[:-1], counts)
    keep = (reach >= width) | (place == 0)
    return value[keep], row[keep]
