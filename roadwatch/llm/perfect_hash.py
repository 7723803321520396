"""Minimal perfect hashes: every key of a fixed set has a slot of its own, and no slot is empty.

Each level is a row of bits.  A key whose bit no other key of the level shares gets the next free slot, and
the others go on to the next level.  Any other string may lead to a slot too, so the keys are stored in
slot order and a string counts as found only if the key in its slot equals it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

BITS_PER_KEY = 2
LEVELS = 64


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), dtype="<u8").reshape(-1, 2)


def _bits(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = hashes[:, 0] + hashes[:, 1] * np.uint64(2 * level + 1)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    levels: list[np.ndarray]  # the bits of each level in 64-bit words
    keys: pa.Array            # in slot order

    def __post_init__(self) -> None:
        counts = [np.bitwise_count(words).astype(np.int64) for words in self.levels]
        ends = np.cumsum(np.concatenate(counts)) if counts else np.zeros(0, dtype=np.int64)
        self.before = np.split(ends - np.concatenate(counts), np.cumsum([len(c) for c in counts])[:-1]) if counts else []

    def slots(self, strings: list[bytes]) -> np.ndarray:
        """The slot of each string, -1 for those that aren't keys."""
        slots, left, hashes = np.full(len(strings), -1), np.arange(len(strings)), _hashes(strings)
        for level, (words, before) in enumerate(zip(self.levels, self.before)):
            at = _bits(hashes[left], level, 64 * len(words))
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            rank = before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[left[hit]] = rank[hit]
            left = left[~hit]
        some = np.flatnonzero(slots >= 0)
        same = pc.equal(self.keys.take(pa.array(slots[some])), pa.array(strings, pa.binary()).take(pa.array(some)))
        slots[some[~same.to_numpy(zero_copy_only=False)]] = -1
        return slots


def perfect_hash(keys: list[bytes]) -> PerfectHash:
    """A hash of distinct keys."""
    hashes, left, levels, placed = _hashes(keys), np.arange(len(keys)), [], []
    while len(left):
        if len(levels) == LEVELS:
            raise ValueError("keys must be distinct")
        words = -(-BITS_PER_KEY * len(left) // 64)
        at = _bits(hashes[left], len(levels), 64 * words)
        alone = np.bincount(at, minlength=64 * words) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        own = alone[at]
        placed.append(left[own][np.argsort(at[own])])
        left = left[~own]
    order = np.concatenate(placed) if placed else left
    return PerfectHash(levels, pa.array(keys, pa.binary()).take(pa.array(order)))
