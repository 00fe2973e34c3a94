"""Whole texts as byte arrays, for vectorised work inside tasks.

A slice of a column of texts is one array of UTF-8 bytes with the offset of
each text.  Words and fixed-length strings are hashed from running sums of
``byte * BASE^position`` modulo 2^64, so every hash costs a subtraction and a
multiplication, whatever the string's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20


def byte_slices(batch: pa.RecordBatch, text: int, most: int = SLICE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """``rows, data, offsets`` for consecutive slices of a batch, each of about
    ``most`` bytes or a single longer text.  Texts may be strings or bytes; a null one is empty."""
    column = batch.column(text).cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, where, what = column.buffers()
    ends = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(what, np.uint8) if what is not None and what.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield slice(first, last), data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case the bytes A to Z."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a sum's bits so that any part of them can serve as a hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Hasher:
    """Hashes of substrings of byte arrays; keeps the powers of ``BASE`` for one task."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Running sums over ``values``, to be handed to ``spans``."""
        if len(self.powers) <= len(values):
            n = max(SLICE_BYTES, len(values)) + 1
            steps = np.full((2, n), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
            steps[:, 0] = 1
            self.powers, self.inverses = np.cumprod(steps, axis=1, dtype=np.uint64)
        terms = (values.astype(np.uint64) + np.uint64(1)) * self.powers[:len(values)]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span; equal spans have equal hashes anywhere."""
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def owners(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The text that each position lies in."""
    return np.searchsorted(offsets, positions, "right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts, ends, text`` of every word: a longest run of bytes other than
    space and 0x09 to 0x0D, within one text."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    after = np.ones(len(data) + 1, bool)
    after[1:] = space
    after[offsets] = True
    before = np.ones(len(data) + 1, bool)
    before[:-1] = space
    before[offsets] = True
    starts = np.flatnonzero(~space & after[:-1])
    ends = np.flatnonzero(~space & before[1:]) + 1
    return starts, ends, owners(offsets, starts)
