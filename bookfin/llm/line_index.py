"""A minimal perfect hash over 128-bit line digests, with arrays beside it.

Keys are placed level by level: each level is a bit array about twice as long as
the keys that are left, and a key takes the bit that no other key of the level
wants. A key's rank among the set bits is its place in the arrays, which hold the
second half of its digest (its fingerprint) and the number of its documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS_PER_KEY = 2


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) >> np.uint64(16)) % np.uint64(size)


@dataclass
class LineIndex:
    sizes: list[int]  # bits in each level
    bits: np.ndarray  # uint64 words; every level begins a new word
    fingerprints: np.ndarray
    counts: np.ndarray

    def __post_init__(self) -> None:
        self.ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray) -> LineIndex:
        """``keys`` (uint64) must be distinct."""
        sizes, levels, left = [], [], keys
        while len(left):
            size = -(-BITS_PER_KEY * len(left) // 64) * 64
            slots = _slots(left, len(sizes), size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[slots]]
        index = cls(sizes, np.concatenate(levels) if levels else np.zeros(0, np.uint64), np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint32))
        places = index.places(keys)
        index.fingerprints[places] = fingerprints
        index.counts[places] = np.minimum(counts, 0xFFFFFFFF)
        return index

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key in the arrays. Other keys get -1 or any place, which the fingerprint tells."""
        found, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slots = _slots(keys[open_], level, size)
            words, shifts = (slots >> np.uint64(6)).astype(np.int64) + start, slots & np.uint64(63)
            below = self.bits[words] & ((np.uint64(1) << shifts) - np.uint64(1))
            here = (self.bits[words] >> shifts & np.uint64(1)).astype(bool)
            found[open_[here]] = self.ranks[words[here]] + np.bitwise_count(below[here])
            open_, start = open_[~here], start + size // 64
        return found

    def documents(self, keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Number of documents of each line; 0 for lines that the index does not hold."""
        places = self.places(keys)
        held = places >= 0
        held[held] = self.fingerprints[places[held]] == fingerprints[held]
        return np.where(held, self.counts[places] if len(self.counts) else 0, 0)
