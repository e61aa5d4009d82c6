"""Words and word n-grams of many texts at once, as numpy arrays.

Texts arrive as Arrow string columns. They are read in slices of a few
megabytes, so memory does not grow with the size of a batch; one text is never
split, so it does grow with the longest text. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
STEP = 0xD6E8FEB86659FD93
LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def spaced(data: np.ndarray) -> np.ndarray:
    """Bytes of words set apart by ASCII white space."""
    return ~((data == 32) | ((data - np.uint8(9)) < 5))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Bytes of words made of ASCII letters, digits and all non-ASCII characters."""
    return ((data | np.uint8(32)) - np.uint8(97) < 26) | (data - np.uint8(48) < 10) | (data > 127)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    return data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)


@dataclass
class Slice:
    """Some consecutive texts: row ``first + i`` of the column holds the bytes
    ``data[offsets[i]:offsets[i + 1]]`` and the words ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts, each run of about ``size`` bytes."""
    row = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        if not len(chunk):
            continue
        _, places, data = chunk.buffers()
        offsets = np.frombuffer(places, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield row + at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end
        row += len(chunk)


def word_slices(column: pa.Array | pa.ChunkedArray, is_word=spaced, lower: bool = False, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of a column with the places of their words."""
    for first, data, offsets in text_slices(column, size):
        inside = is_word(data)
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        yield Slice(first, lower_ascii(data) if lower else data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over the output."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(STEP)
    return values ^ (values >> np.uint64(29))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same in every process."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded.data, strides=(1,))
    left = ends - starts
    result = (eights[starts] & LOW_BYTES[np.minimum(left, 8)]) + left.astype(np.uint64) * MULTIPLIER
    result = mixed(result)
    live = np.flatnonzero(left > 8)
    at = 8
    while len(live):
        part = eights[starts[live] + at] & LOW_BYTES[np.minimum(left[live] - at, 8)]
        result[live] = mixed((result[live] ^ part) * MULTIPLIER)
        at += 8
        live = live[left[live] > at]
    return result


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` word hashes; shorter by n - 1 than ``words``."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    done, length, power, size = None, 0, words, 1
    rest = n
    while rest:
        if rest & 1:
            if done is None:
                done, length = power, size
            else:
                total = len(words) - length - size + 1
                done = done[:total] * np.uint64(pow(STEP, size, 1 << 64)) + power[length : length + total]
                length += size
        rest >>= 1
        if rest:
            power = power[: len(power) - size] * np.uint64(pow(STEP, size, 1 << 64)) + power[size:]
            size *= 2
    return mixed(done)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending. Sorting them beats hashing many different ones."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def repeated(values: np.ndarray) -> np.ndarray:
    """The values that occur more than once, ascending."""
    values = np.sort(values)
    return distinct(values[1:][values[1:] == values[:-1]])


def by_place(values: np.ndarray) -> bytes:
    """64-bit integers as bytes grouped by their place in the integer, which compresses well."""
    planes = np.empty((8, len(values)), np.uint8)
    for plane, column in zip(planes, np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T):
        plane[:] = column
    return planes.tobytes()


def from_places(packed: bytes) -> np.ndarray:
    """The integers given to :func:`by_place`, as unsigned ones."""
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    values = np.empty((planes.shape[1], 8), np.uint8)
    for column, plane in zip(values.T, planes):
        column[:] = plane
    return values.view(np.uint64).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending integers as the bytes of their differences, grouped by byte
    position, which the compression of shuffles and files makes small."""
    return by_place(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    """The integers given to :func:`pack_sorted`, as unsigned 64-bit ones."""
    return np.cumsum(from_places(packed), dtype=np.uint64)


class HashIndex:
    """Finds many hashes among ``ascending``, distinct ones.

    A table by leading bits gives the first candidate, and as hashes are spread evenly,
    few lie between it and the right place. Bisecting a large array for each value would
    take about ten times as long. Unevenly spread values are bisected in the end.
    """

    STEPS = 12

    def __init__(self, ascending: np.ndarray):
        self.ascending = ascending
        if len(ascending):
            self.low, high = ascending[0], ascending[-1]
            self.shift = np.uint64(max(0, int(high - self.low).bit_length() - len(ascending).bit_length()))
            groups = np.bincount(((ascending - self.low) >> self.shift).view(np.int64))
            self.starts = np.cumsum(groups) - groups

    def places(self, values: np.ndarray) -> np.ndarray:
        """For each value, the place of the first one that is not smaller; the last place if all are."""
        if not len(self.ascending):
            return np.zeros(len(values), np.int64)
        last = len(self.ascending) - 1
        inside = np.clip(values, self.low, self.ascending[last])
        at = self.starts[((inside - self.low) >> self.shift).view(np.int64)]
        behind = np.flatnonzero(self.ascending[at] < inside)
        for _ in range(self.STEPS):
            if not len(behind):
                return at
            at[behind] += 1
            behind = behind[self.ascending[at[behind]] < inside[behind]]
        at[behind] = np.searchsorted(self.ascending, inside[behind])
        return at

    def has(self, values: np.ndarray) -> np.ndarray:
        """For each value, whether it is among the ascending ones."""
        if not len(self.ascending):
            return np.zeros(len(values), bool)
        return self.ascending[self.places(values)] == values


def contains(ascending: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value, whether it is among the ascending ones."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values
