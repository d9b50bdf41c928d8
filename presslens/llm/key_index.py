"""Vectorized hash table lookups for 64-bit keys."""

import numpy as np

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio. It mixes keys into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class KeyIndex:
    """Linear-probing hash table that maps distinct keys to their indices in the input array.

    Missing keys map to -1, so a value array can store a default in an extra trailing element.
    """

    def __init__(self, keys: np.ndarray):
        n_bits = (3 * len(keys) + 1).bit_length()
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        self._shift = np.uint64(64 - n_bits)
        self._places = np.full(1 << n_bits, -1, np.int32)

        pending = np.arange(len(keys))
        slots = self._home(self._keys[:-1])
        while len(pending):
            is_free = self._places[slots] < 0
            self._places[slots[is_free]] = pending[is_free]
            is_collision = self._places[slots] != pending
            pending = pending[is_collision]
            slots = self._next(slots[is_collision])

    def find(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        slots = self._home(keys)
        indices = self._places[slots]
        pending = np.flatnonzero((indices >= 0) & (self._keys[indices] != keys))
        slots = slots[pending]
        while len(pending):
            slots = self._next(slots)
            indices[pending] = candidates = self._places[slots]
            is_collision = (candidates >= 0) & (self._keys[candidates] != keys[pending])
            pending = pending[is_collision]
            slots = slots[is_collision]
        return indices

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_RATIO_64 >> self._shift).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._places) - 1)
