"""MinHash signatures, LSH bands and odd sketches for estimating text similarity.

See Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches" (2014). Each MinHash
sample flips one bit of a bitmap. Samples shared by two texts cancel in the XOR of their bitmaps, so its population
count estimates the number of differing samples. The estimate is most accurate at high similarity.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from lotline.llm.arrays import to_binary_array, splitmix64
from lotline.llm.shingles import shingle_sets


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches from shingles of ``shingle_words`` words, for a Jaccard similarity threshold of ``percent``.

    For a pair exactly at the threshold, LSH banding and the sketch filter each have a false negative probability of at
    most ``miss_chance``. The probability drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    n_samples: int = 160
    sketch_bits: int = 512
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.sketch_bits % 64
            or not 0 < self.percent <= 100
            or not self.band_samples
        ):
            raise ValueError(
                "A sketcher needs a word, whole 64-bit numbers, and enough samples for its percentage."
            )

    @property
    def band_samples(self) -> int:
        """The largest number of samples per band that keeps the false negative probability within ``miss_chance``."""
        threshold, n = self.percent / 100, self.n_samples
        return max(
            (
                r
                for r in range(1, n + 1)
                if (1 - threshold**r) ** (n // r) <= self.miss_chance
            ),
            default=0,
        )

    @cached_property
    def least_estimate(self) -> float:
        """The minimum similarity estimate for a candidate pair, from the exact distribution of Hamming distances."""
        threshold, n = self.percent / 100, self.n_samples
        odd_fraction = np.linspace(0, 1, self.sketch_bits + 1)
        pmf = np.eye(1, len(odd_fraction))[0]
        marginal_pmf = 0
        for n_differing in range(n + 1):
            marginal_pmf += (
                math.comb(n, n_differing)
                * (1 - threshold) ** n_differing
                * threshold ** (n - n_differing)
                * pmf
            )
            # A differing sample flips one bit for each of the two texts.
            for _ in range(2):
                pmf = np.roll(pmf * (1 - odd_fraction), 1) + np.roll(
                    pmf * odd_fraction, -1
                )
        return self.estimate(
            np.searchsorted(np.cumsum(marginal_pmf), 1 - self.miss_chance)
        ).item()

    def estimate(self, n_odd_bits: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches, correcting for bit collisions."""
        parity_bias = np.maximum(1 - 2 * n_odd_bits / self.sketch_bits, 1e-300)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias), 0
        )

    def sizes_digests_bands(self, texts: pa.Array) -> list:
        """Return each text's shingle count, 128-bit shingle set digest and LSH band keys."""
        sets, offsets = shingle_sets(texts, self.shingle_words)
        digests = [
            xxh3_128_digest(shingles) for shingles in np.split(sets, offsets[1:-1])
        ]
        n_bands = self.n_samples // self.band_samples
        banded = self._samples(sets, offsets)[:, : n_bands * self.band_samples].reshape(
            len(texts), n_bands, -1
        )
        keys = pa.FixedSizeListArray.from_arrays(
            banded.sum(axis=2).view(np.int64).ravel(), n_bands
        )
        return [
            np.diff(offsets),
            pa.array(digests, pa.binary()),
            keys.cast(pa.list_(pa.int64())),
        ]

    def sizes_sketches_sets(self, texts: pa.Array) -> list:
        """Return each text's shingle count, odd sketch as bytes, and shingle set."""
        sets, offsets = shingle_sets(texts, self.shingle_words)
        bit_positions = (
            self._samples(sets, offsets) % np.uint64(self.sketch_bits)
        ).astype(np.int64)
        parities = np.zeros((len(texts), self.sketch_bits), np.uint8)
        for column in bit_positions.T:
            parities[np.arange(len(texts)), column] ^= 1
        sketches = to_binary_array(
            np.packbits(parities), np.arange(len(texts) + 1) * (self.sketch_bits // 8)
        )
        return [
            np.diff(offsets),
            sketches,
            pa.ListArray.from_arrays(offsets.astype(np.int32), sets.view(np.int64)),
        ]

    def _samples(self, sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures: each set's minimum under each permutation, hashed with that permutation's seed."""
        elements = (splitmix64(sets) >> 32).astype(np.uint32)
        is_nonempty = np.diff(offsets) > 0
        seeds = splitmix64(np.arange(self.n_samples, dtype=np.uint64))
        starts = offsets[:-1][is_nonempty]
        minima = np.zeros((self.n_samples, len(is_nonempty)), np.uint32)
        permuted = np.empty_like(elements)
        for i, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            minima[i, is_nonempty] = np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts
            )
        return splitmix64(minima.T.copy() + seeds)
