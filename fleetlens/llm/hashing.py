"""Hashes of words and word windows, and fixed-size filters filled across a cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

SEGMENT_BITS = 10  # a hash's leading bits: the part of a filter that one task fills at a time
SEGMENTS = 1 << SEGMENT_BITS
FLUSH_HASHES = 4_000_000


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring runs of words, from the hashes of both."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + np.uint64(0xD1B54A32D192ED03))
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words, from their hashes; none if fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, covered, power, width = None, 0, words, 1
    while True:
        if size & width:
            part = power[covered:covered + count]
            out = part if out is None else _joined(out, part)
            covered += width
        width *= 2
        if width > size:
            return out
        power = _joined(power[:len(power) - width // 2], power[width // 2:])


def packed_by_segment(hashes: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """``(segment, packed 32-bit remainders)``: sorted, as differences, equal bytes together.

    In that order the shuffle's compression removes what is common to neighbouring values.
    """
    keys = np.sort(hashes) >> np.uint64(32 - SEGMENT_BITS)
    segments = (keys >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(segments, prepend=-1))
    for segment, values in zip(segments[starts], np.split(keys.astype(np.uint32), starts[1:])):
        steps = np.diff(values, prepend=np.uint32(0))
        yield int(segment), np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32)
    return np.cumsum(steps.ravel(), dtype=np.uint32)


def slots(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places in a segment's filter of ``2**bits`` for each 32-bit remainder."""
    again = values * np.uint32(0x9E3779B1)
    return values >> np.uint32(32 - bits), (again ^ (again >> np.uint32(15))) & np.uint32((1 << bits) - 1)


class HashFilter:
    """A Bloom filter of fixed size, made of one equal part for each segment."""

    def __init__(self, data: bytes):
        self.data = np.frombuffer(data, np.uint8)
        self.bits = (len(data) * 8 // SEGMENTS).bit_length() - 1

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        keys = hashes >> np.uint64(32 - SEGMENT_BITS)
        base = (keys >> np.uint64(32)) << np.uint64(self.bits)
        found = np.ones(len(hashes), bool)
        for slot in slots(keys.astype(np.uint32), self.bits):
            place = base + slot
            found &= (self.data[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1) > 0
        return found


def collect_filter(parts: DataFrame, filter_bits: int) -> bytes:
    """The filter whose parts ``segment int, part binary`` tasks have made.

    The driver receives at most ``2**filter_bits`` bits, however large the input.
    """
    size = (1 << filter_bits) // SEGMENTS // 8
    data = bytearray(size * SEGMENTS)
    for segment, part in parts.toLocalIterator():
        data[segment * size:(segment + 1) * size] = part
    return bytes(data)


def by_segment(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[int, Iterator[pd.DataFrame]]]:
    """Groups frames sorted by ``segment`` without holding more than one frame."""
    pieces = ((int(segment), piece) for frame in frames for segment, piece in frame.groupby("segment"))
    waiting = next(pieces, None)

    def same(segment: int) -> Iterator[pd.DataFrame]:
        nonlocal waiting
        while waiting is not None and waiting[0] == segment:
            yield waiting[1]
            waiting = next(pieces, None)

    while waiting is not None:
        segment = waiting[0]
        yield segment, same(segment)


def batched(arrays: Iterable[tuple[np.ndarray, ...]], flush: Callable[..., Iterator]) -> Iterator:
    """Joins small arrays until they hold FLUSH_HASHES values, then hands them to ``flush``."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0
    for item in arrays:
        held.append(item)
        size += len(item[0])
        if size >= FLUSH_HASHES:
            yield from flush(*map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield from flush(*map(np.concatenate, zip(*held)))
