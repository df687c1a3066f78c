"""Three-way peeling, the construction behind fuse filters and minimal perfect
hashes: each key touches three slots, one in each of three successive segments, and keys
are removed in rounds as long as some slot is touched by one key only."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .hashing import mix


@dataclass(frozen=True)
class Shape:
    """Where keys may fall: ``segments + 2`` segments of ``width`` slots."""

    seed: int
    width: int
    segments: int

    @property
    def slots(self) -> int:
        return self.width * (self.segments + 2)

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """The three slots of each 64-bit key, as an array of three rows."""
        h = mix(keys + np.uint64(self.seed * 0x9E3779B97F4A7C15 % (1 << 64)))
        segment = ((h >> np.uint64(32)) * np.uint64(self.segments)) >> np.uint64(32)
        base = segment.astype(np.int64) * self.width
        inner = np.uint64(self.width - 1)
        more = mix(h)
        return np.stack([
            base + (h & inner).astype(np.int64),
            base + self.width + (more & inner).astype(np.int64),
            base + 2 * self.width + ((more >> np.uint64(32)) & inner).astype(np.int64),
        ])


@dataclass
class Peeling:
    shape: Shape
    places: np.ndarray  # three slots of each key
    rounds: list[tuple[np.ndarray, np.ndarray]]  # keys removed, and the slot that is each one's own


def peel(keys: np.ndarray) -> Peeling:
    """Peel distinct 64-bit keys; tries further seeds until every key goes."""
    n = len(keys)
    width = 1 << max(2, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 4)))
    for seed in range(1, 1000):
        size = n * factor * (1 + 0.02 * (seed - 1)) + 8
        shape = Shape(seed, width, max(1, -(-int(size) // width) - 2))
        places = shape.positions(keys)
        degree = np.bincount(places.ravel(), minlength=shape.slots)
        owner = np.zeros(shape.slots, np.int64)
        for row in places:
            np.bitwise_xor.at(owner, row, np.arange(n))
        rounds, gone = [], 0
        free = np.flatnonzero(degree == 1)
        while len(free):
            removed, at = np.unique(owner[free], return_index=True)
            rounds.append((removed, free[at]))
            gone += len(removed)
            touched = places[:, removed].ravel()
            np.subtract.at(degree, touched, 1)
            np.bitwise_xor.at(owner, touched, np.tile(removed, 3))
            touched = np.unique(touched)
            free = touched[degree[touched] == 1]
        if gone == n:
            return Peeling(shape, places, rounds)
    raise ValueError("keys repeat; peeling needs distinct 64-bit keys")


def solve(peeling: Peeling, wanted, combine) -> np.ndarray:
    """Fill the slots so that ``combine`` over a key's three slots gives what
    ``wanted(keys, own slot)`` asks; goes back through the rounds."""
    slots = np.zeros(peeling.shape.slots, np.uint8)
    for keys, own in reversed(peeling.rounds):
        slots[own] = combine(wanted(keys, own), slots[peeling.places[:, keys]])
    return slots
