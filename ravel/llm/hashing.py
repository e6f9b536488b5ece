"""Hashes of stretches of bytes, computed for a whole text at once.

The hash of a stretch is a polynomial of its bytes modulo 2**64, read off running sums,
so that all stretches of a text cost a few array operations.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_WORD = 1 << 64


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, _WORD)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


class StretchHashes:
    """Hashes of stretches of ``data`` (an array of bytes or of 64-bit values)."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _powers(max(1 << 17, 1 << int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the stretches from ``starts`` up to ``ends``; equal stretches have equal hashes."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


# The constants of xxhash64.
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)
SHORT = 32  # bytes from which xxhash64 works in another way
_CRC_STEPS = np.array([zlib.crc32(bytes([255 ^ i])) ^ 0xFF000000 for i in range(256)], np.uint32)


def _turned(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


class Stretches:
    """Many stretches of ``data``, handled at once by their length."""

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        self.data, self.starts, self.ends, self.sizes = data, starts, ends, ends - starts
        self.bytes = np.frombuffer(data, np.uint8)
        #: The eight bytes from each place on, as a number.
        self.eights = np.ascontiguousarray(np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,)))

    def _by_size(self, which: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Places in ``which`` of the short stretches that it numbers, by length."""
        sizes = np.minimum(self.sizes[which], SHORT).astype(np.uint8)
        order = np.argsort(sizes, kind="stable")
        limits = np.searchsorted(sizes[order], np.arange(SHORT + 1))
        for size in range(SHORT):
            if limits[size] < limits[size + 1]:
                yield size, order[limits[size] : limits[size + 1]]

    def _long(self, which: np.ndarray) -> Iterator[tuple[int, bytes]]:
        for i in which[self.sizes[which] >= SHORT].tolist():
            yield i, self.data[self.starts[i] : self.ends[i]]

    def xxhash64(self) -> np.ndarray:
        """The xxhash64 of every stretch."""
        every = np.arange(len(self.starts))
        hashes = np.zeros(len(every), np.uint64)
        for size, which in self._by_size(every):
            at, left = self.starts[which], size
            h = np.full(len(which), _P5 + np.uint64(size), np.uint64)
            while left >= 8:
                h = _turned(h ^ _turned(self.eights[at] * _P2, 31) * _P1, 27) * _P1 + _P4
                at, left = at + 8, left - 8
            if left >= 4:
                h = _turned(h ^ (self.eights[at] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
                at, left = at + 4, left - 4
            for i in range(left):
                h = _turned(h ^ self.bytes[at + i].astype(np.uint64) * _P5, 11) * _P1
            h = (h ^ (h >> np.uint64(33))) * _P2
            h = (h ^ (h >> np.uint64(29))) * _P3
            hashes[which] = h ^ (h >> np.uint64(32))
        for i, stretch in self._long(every):
            hashes[i] = xxhash.xxh64_intdigest(stretch)
        return hashes

    def crc32(self, which: np.ndarray) -> np.ndarray:
        """The CRC-32 of the stretches numbered ``which``, in a table of all numbers."""
        sums = np.zeros(len(self.starts), np.uint32)
        for size, places in self._by_size(which):
            some = which[places]
            at, crc = self.starts[some], np.full(len(some), 0xFFFFFFFF, np.uint32)
            for i in range(size):
                crc = _CRC_STEPS[(crc ^ self.bytes[at + i]) & np.uint32(255)] ^ (crc >> np.uint32(8))
            sums[some] = ~crc
        for i, stretch in self._long(which):
            sums[i] = zlib.crc32(stretch)
        return sums

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the stretches numbered ``a`` and ``b`` have the same bytes, pair by pair."""
        same = self.sizes[a] == self.sizes[b]
        alike = np.flatnonzero(same)
        for size, places in self._by_size(a[alike]):
            pairs = alike[places]
            one, other = self.starts[a[pairs]], self.starts[b[pairs]]
            differ = np.zeros(len(pairs), np.uint64)
            for i in range(0, size, 8):
                beyond = np.uint64(8 * max(0, i + 8 - size))  # bits that belong to what follows
                differ |= (self.eights[one + i] ^ self.eights[other + i]) << beyond
            same[pairs] = differ == 0
        for i in np.flatnonzero(same & (self.sizes[a] >= SHORT)).tolist():
            x, y = a[i], b[i]
            same[i] = self.data[self.starts[x] : self.ends[x]] == self.data[self.starts[y] : self.ends[y]]
        return same
