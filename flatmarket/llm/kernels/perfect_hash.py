"""A minimal perfect hash function for 64-bit keys, built as a cascade of bit arrays (Limasset et al., 2017).

At each level, collision-free keys set their bit and colliding keys fall through to the next level. A key's slot is
the rank of its bit (the number of set bits before it). This takes about 3.3 bits per key and 1.6 probes on average.
"""

from dataclasses import dataclass

import numpy as np

_BITS_PER_KEY = 2


def splitmix64(keys: np.ndarray, seed: int) -> np.ndarray:
    """Apply the SplitMix64 finalizer. It is a bijection for any given seed, so distinct keys never collide."""
    mixed = keys.astype(np.int64).view(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


@dataclass(frozen=True)
class PerfectHash:
    """The bit arrays of all levels packed into 64-bit ``words``, with each level's word count in ``level_words``."""

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash function must differ")
        levels = [np.zeros(0, "<u8")]
        while len(keys):
            n_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            bit_positions = _bit_position(keys, len(levels), n_bits)
            is_singleton = np.bincount(bit_positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[bit_positions]]
        return cls(
            np.array([len(level) for level in levels[1:]], "<u8"),
            np.concatenate(levels),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the build set map to -1 or to another key's slot."""
        popcounts = np.bitwise_count(self.words).astype(np.int64)
        rank_offsets = np.cumsum(popcounts) - popcounts
        slots = np.full(len(keys), -1)
        pending_idx = np.arange(len(keys))
        level_offset = 0
        for level, n_words in enumerate(self.level_words.tolist(), 1):
            bit_positions = _bit_position(keys[pending_idx], level, 64 * n_words)
            word_idx = level_offset + bit_positions // 64
            masks = np.uint64(1) << (bit_positions % 64).astype(np.uint64)
            found = (self.words[word_idx] & masks) != 0
            ranks = rank_offsets[word_idx] + np.bitwise_count(
                self.words[word_idx] & (masks - np.uint64(1))
            )
            slots[pending_idx[found]] = ranks[found]
            pending_idx = pending_idx[~found]
            level_offset = level_offset + n_words
        return slots


def _bit_position(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (splitmix64(keys, level) % np.uint64(n_bits)).astype(np.int64)
