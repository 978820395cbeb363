"""Vectorised word scans over the UTF-8 bytes of Arrow text columns.

Words are found, and hashed to 64 bits, for a few megabytes of texts at once, so no
Python code runs per word. A word's hash depends on its bytes alone: equal words have
equal hashes in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone, whole.
CHUNK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_GRAM_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def byte_class(*ranges: tuple[int, int], inverted: bool = False) -> np.ndarray:
    """A 256-entry table that is true for bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return ~table if inverted else table


#: Letters, digits and every non-ASCII character (text already lower-cased).
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but ASCII white space.
NOT_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D), inverted=True)

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class _Powers:
    """Powers of the hash multiplier and of its inverse, extended as longer texts come."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            size = max(size, CHUNK_BYTES + 1)
            inverse = np.uint64(pow(int(_STEP), -1, 2**64))
            for name, factor in (("up", _STEP), ("down", inverse)):
                powers = np.full(size, factor, dtype=np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))
        return cls.up, cls.down


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; spans are in order and do not overlap."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = _Powers.upto(len(data) + 1)
    values = _BYTE_VALUES[data] * up[: len(data)]
    if np.array_equal(starts[1:], ends[:-1]):
        sums = np.add.reduceat(values[: ends[-1]], starts)
    else:
        edges = np.empty(2 * len(starts), dtype=np.int64)
        edges[0::2], edges[1::2] = starts, ends
        if edges[-1] == len(data):
            values = np.append(values, np.uint64(0))
        sums = np.add.reduceat(values, edges)[0::2]
    return mix(sums * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Some rows of a text column: their bytes end to end, and where each row begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole rows of about ``chunk_bytes``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """The words of some rows: byte spans, hashes, and each row's first word number."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def words(texts: Texts, table: np.ndarray, hashed: bool = True) -> Words:
    """The maximal runs of bytes in ``table`` after lower-casing A-Z; hashes are left out if not asked for."""
    data = LOWER[texts.data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = table[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    edges = inside != before
    # A word ends where its row ends, even if the next row begins with a word.
    borders = np.unique(texts.offsets[1:-1])
    borders = borders[inside[borders] & before[borders]]
    edges = np.sort(np.concatenate([np.flatnonzero(edges), borders, borders]))
    starts, ends = edges[0::2], edges[1::2]
    hashes = span_hashes(data, starts, ends) if hashed else np.zeros(0, dtype=np.uint64)
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.offsets))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, row borders ignored."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * _GRAM_STEP + hashes[k : k + count]
    return mix(total + np.uint64(size))
