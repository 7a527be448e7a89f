"""Vectorised reading of text columns: bytes, words, lines and their 64-bit fingerprints.

Executors receive texts as Arrow columns. The functions here work on the UTF-8 bytes of many
texts at once with numpy, so no Python code runs per word. A word is a run of bytes other than
the space and the control characters 0x09 to 0x0D; every byte of a non-ASCII character belongs
to a word. A NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many bytes; one longer text forms its own group.
GROUP_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 3
_MASK = (1 << 64) - 1
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (one to one)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the hash base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.ones(1, np.uint64)
        while len(table) < 1 << bits:
            table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
        tables.append(table)
    return tables[0], tables[1]


def forget_powers() -> None:
    _powers.cache_clear()


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(21, int(size).bit_length()))


@dataclass
class Texts:
    """Some neighbouring texts of a column: their bytes end to end, and where each one begins."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def lowered(self) -> Texts:
        """The same texts with the letters A to Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets, self.first)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column and the offsets of its rows; NULL is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    places = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, places


def groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[Texts]:
    """The column's texts in order, in groups of about `limit` bytes."""
    data, offsets = column_bytes(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield Texts(data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start], start)
        start = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each byte range, equal for equal contents wherever they stand."""
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Where the words of some texts stand, and which text each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    #: For each text, the index of its first word; one more entry at the end.
    bounds: np.ndarray


def words(texts: Texts) -> Words:
    data = texts.data
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(len(texts) + 1, np.int64))
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts.offsets] = True
    first, last = edge[:-1].copy(), edge[1:].copy()
    first[1:] |= ~inside[:-1]
    last[:-1] |= ~inside[1:]
    starts, ends = np.flatnonzero(first & inside), np.flatnonzero(last & inside) + 1
    bounds = np.searchsorted(starts, texts.offsets)
    return Words(starts, ends, np.repeat(np.arange(len(texts)), np.diff(bounds)), bounds)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of `size` words inside one text, and the text of each.

    A text with fewer words, but at least one, gives its whole sequence as its only shingle.
    """
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    total = max(0, len(hashes) - size + 1)
    value = np.zeros(total, np.uint64)
    for k in range(size):
        value = value * np.uint64(_BASE) + hashes[k : k + total]
    whole = owner[:total] == owner[size - 1 : size - 1 + total]
    value, texts = mix(value[whole] + np.uint64(size)), owner[:total][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        rest = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = counts[short] > k
            rest[more] = rest[more] * np.uint64(_BASE) + hashes[bounds[short][more] + k]
        value = np.concatenate([value, mix(rest + counts[short].astype(np.uint64))])
        texts = np.concatenate([texts, short])
        order = np.argsort(texts, kind="stable")
        value, texts = value[order], texts[order]
    return value, texts


def distinct_pairs(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by owner and value and keep each pair once."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    if len(owner):
        new = np.r_[True, (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])]
        owner, values = owner[new], values[new]
    return owner, values
