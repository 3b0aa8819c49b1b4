"""A minimal perfect hash function that uses about three bits per key.

See Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Keys are hashed into a
bit array, and colliding keys are rehashed at the next level. A key's slot is the rank of its collision-free bit.
"""

import numpy as np

from lotline.llm.arrays import splitmix64, sizes_to_offsets


class PerfectHash:
    """Maps ``n`` distinct keys, each a row of two unsigned 64-bit hashes, to the slots 0 to ``n - 1``."""

    def __init__(self, level_sizes: np.ndarray, bits: np.ndarray):
        self.level_sizes, self.bits = level_sizes, bits
        self._bits_before = sizes_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            size = 64 * (len(keys) // 64 + 1)
            positions = _places(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(np.array([len(level) for level in levels]), bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot."""
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_offset + _places(keys[pending], level, size), 64
            )
            prefix_bits = self.bits[word] << (63 - bit).astype(np.uint64)
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                self._bits_before[word[found]]
                + np.bitwise_count(prefix_bits[found])
                - 1
            )
            pending = pending[~found]
            level_offset = level_offset + size
        return slots


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        splitmix64(splitmix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
        % np.uint64(size)
    ).astype(np.int64)
