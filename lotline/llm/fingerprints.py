"""One-permutation MinHash document fingerprints, using only built-in Spark functions.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang 2012). An empty bin is filled from the first non-empty bin in its own random probe sequence (Shrivastava, "Optimal
densification for fast and accurate minwise hashing", 2017). Only a few low bits of each bin are stored, and the
similarity estimate is corrected for the resulting random collisions (Li and Koenig 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.sql import let

# Direct probes per empty bin. SQL has no unbounded loop, so the fallback scans all bins in hashed order.
_DIRECT_TRIES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes ``bins * bits``-bit fingerprints of lowercase word shingles, comparable only under the same settings.

    The standard error of a similarity estimate is at most about ``0.5 / sqrt(bins)``.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "Bins and bits must be powers of two, with at most 16 bits and at least 64 in all."
            )

    def add_to(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add a fingerprint column: an array of 64-bit integers that depends only on the text and is never null.

        A text shorter than a shingle counts as one shingle, so null, empty and blank texts share a fingerprint.
        """
        bins_per_long = 64 // self.bits
        packed_sql = f"""
            transform(sequence(0, {self.bins - 1}, {bins_per_long}), first_bin ->
              aggregate(sequence(first_bin, first_bin + {bins_per_long - 1}), 0L, (packed, bin) ->
                shiftleft(packed, {self.bits}) | ({self._sample("bin")} & {2**self.bits - 1})))"""
        bindings = {
            "words": f"transform(regexp_extract_all(lower(coalesce(`{text_col}`, '')), r'\\S+', 0), w -> xxhash64(w))",
            "hashes": f"""
                sort_array(transform(sequence(1, greatest(size(words) - {self.shingle_words - 1}, 1)), i ->
                  shiftrightunsigned(xxhash64(slice(words, i, {self.shingle_words})), 1)))""",
            "minima": f"filter(hashes, (h, i) -> i = 0 OR {self._bin('h')} != {self._bin('hashes[i - 1]')})",
            "by_bin": f"""
                flatten(transform(minima, (h, i) -> array_append(array_repeat(
                  NULL::BIGINT, {self._bin("h")} - coalesce({self._bin("get(minima, i - 1)")}, -1) - 1), h)))""",
        }
        for variable, value in reversed(bindings.items()):
            packed_sql = let(variable, value, packed_sql)
        return docs.withColumn(output_col, F.expr(packed_sql))

    def likeness(self, left_col: str, right_col: str) -> Column:
        """Estimate the Jaccard similarity of two fingerprint columns, from 0 to 1; null if either is null."""
        any_bit_differs = " | ".join(
            f"shiftrightunsigned(x ^ y, {shift})" for shift in range(self.bits)
        )
        lsb_mask = -1 if self.bits == 1 else (2**64 - 1) // (2**self.bits - 1)
        n_mismatches = F.expr(f"""
            aggregate(zip_with(`{left_col}`, `{right_col}`, (x, y) -> bit_count(({any_bit_differs}) & {lsb_mask}L)),
                      0, (total, n) -> total + n)""")
        # Bins with different minima still collide in their stored bits with probability 1 / 2 ** bits.
        estimate = 1 - n_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def _bin(self, shingle_hash: str) -> str:
        return f"int(shiftright({shingle_hash}, {64 - self.bins.bit_length()}))"

    def _sample(self, bin_id: str) -> str:
        probes = (
            f"get(by_bin, int(pmod(xxhash64({bin_id}, {n}), {self.bins})))"
            for n in range(_DIRECT_TRIES)
        )
        ranked = f"transform(minima, h -> named_struct('turn', xxhash64({bin_id}, -1, {self._bin('h')}), 'hash', h))"
        fill_hash = f"coalesce({', '.join(probes)}, array_min({ranked}).hash)"
        # Rehash the fill value with the bin ID, or one random collision would repeat in every bin that uses it.
        return f"coalesce(get(by_bin, {bin_id}), xxhash64({bin_id}, {fill_hash}))"


def as_hex(fingerprint_col: str) -> Column:
    """Format a fingerprint column as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint_col, lambda value: F.lpad(F.hex(value), 16, "0")),
            "",
        )
    )
