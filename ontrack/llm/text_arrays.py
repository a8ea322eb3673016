"""Whole texts as NumPy arrays inside Spark tasks.

Arrow hands a task each batch of texts as one byte buffer with offsets.  The
functions here find and hash the words of such a buffer with array operations,
so no Python code runs per word.  Work space is bounded: buffers are cut into
blocks of whole texts, and long texts are hashed a segment at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 19

_BYTES = np.arange(256)
#: Each byte with A-Z mapped to a-z.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: True for every byte that is not ASCII white space.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: True for ASCII letters and digits and for every byte of a non-ASCII character.
ALPHANUMERIC = (((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90))
                | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))

#: 0 for white space, 1 for letters, digits and non-ASCII bytes, 2 for other symbols.
WORD_OR_SYMBOL = np.where(ALPHANUMERIC, 1, np.where(NOT_SPACE, 2, 0)).astype(np.uint8)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash step and of its inverse modulo 2**64."""
    if len(_powers["up"]) < size:
        for name, step in (("up", _STEP), ("down", _STEP_INVERSE)):
            table = np.full(size, step, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


class Block(NamedTuple):
    """Consecutive texts of a batch: text i is ``data[offsets[i]:offsets[i+1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a string column in blocks of about ``block_bytes``; a
    longer text is a block of its own and a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(offsets) - 1)
        yield Block(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last


class Words(NamedTuple):
    """Words in text order: byte range, text number within the block, hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def find_runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of one non-zero kind; runs stop at text ends."""
    if not len(kinds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.empty(len(kinds) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=edge[1:-1])
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    inside = kinds[edges[:-1]] != 0
    return edges[:-1][inside], edges[1:][inside]


def window_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of which any window's hash can be made: it is the
    difference of the sums at its ends, times the factor at its start."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    values = _BYTE_VALUES[data] if data.dtype == np.uint8 else mix(data)
    np.cumsum(values * up[:len(data)], out=total[1:])
    return total, down


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                prefixes: tuple[int, ...] = ()) -> np.ndarray:
    """A 64-bit hash of the bytes (or code points) of each range; ranges are
    sorted and equal content gives equal hashes wherever it stands.  With ``prefixes``, a row for the
    whole ranges and one for their first bytes, of each number given."""
    out = np.empty((1 + len(prefixes), len(start)), np.uint64)
    i = 0
    while i < len(start):
        base = start[i]
        stop = max(int(np.searchsorted(end, base + SEGMENT_BYTES, side="right")), i + 1)
        top = int(end[i:stop].max())
        total, down = window_sums(data[base:top])
        a, b = start[i:stop] - base, end[i:stop] - base
        out[0, i:stop] = (total[b] - total[a]) * down[a]
        for row, size in enumerate(prefixes, 1):
            out[row, i:stop] = (total[np.minimum(b, a + size)] - total[a]) * down[a]
        i = stop
    return mix(out) if prefixes else mix(out[0])


def hash_words(block: Block, kinds: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """The words of a block: runs of bytes of one non-zero kind in ``kinds``."""
    start, end = find_runs(kinds[block.data], block.offsets)
    data = LOWER[block.data] if lower else block.data
    row = np.searchsorted(block.offsets, start, side="right") - 1
    return Words(start, end, row, hash_ranges(data, start, end))


class Lookup:
    """Finds many 64-bit keys at once in a fixed set of distinct ones."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(len(keys).bit_length() + 2, 8)
        self.slots = np.full(1 << self.bits, -1, np.int32)
        self.keys = np.append(keys.astype(np.uint64), np.uint64(0))
        rest, slot = np.arange(len(keys)), self._first_slots(self.keys[:-1])
        while len(rest):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = rest[free]
            lost = self.slots[slot] != rest
            rest, slot = rest[lost], (slot[lost] + 1) & ((1 << self.bits) - 1)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _STEP) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key in the set, or -1."""
        keys = keys.astype(np.uint64, copy=False)
        slot = self._first_slots(keys)
        out = self.slots[slot]
        rest = np.flatnonzero((out >= 0) & (self.keys[out] != keys))
        while len(rest):
            slot[rest] = (slot[rest] + 1) & ((1 << self.bits) - 1)
            out[rest] = self.slots[slot[rest]]
            rest = rest[(out[rest] >= 0) & (self.keys[out[rest]] != keys[rest])]
        return out


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(int(size.sum())) + np.repeat(start - (np.cumsum(size) - size), size)


def blocks_of(texts: list[str | None], block_bytes: int = 1 << 18) -> Iterator[Block]:
    """The blocks of a list of texts, small ones to spare the memory of the
    driver, where training samples are read."""
    return text_blocks(pa.array(texts, pa.string()), block_bytes)


def hash_of(word: str) -> int:
    """The hash that ``hash_words`` gives a single word."""
    raw = LOWER[np.frombuffer(word.encode(), np.uint8)]
    return int(hash_ranges(raw, np.array([0]), np.array([len(raw)]))[0])
