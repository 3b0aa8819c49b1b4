"""Helpers for hashing and for representing text as flat NumPy arrays.

``offsets`` arrays hold the start index of each item, followed by the total length.
"""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# Unicode has no letters or digits beyond its first four planes.
_SCRIPT_POINTS = 0x40000


def pad_texts(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Add a fixed prefix and suffix to each text, treating nulls as empty strings."""
    return pc.binary_join_element_wise(
        before, texts.fill_null("").cast(pa.string()), after, ""
    )


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    _, offsets, data = (large_binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of each slice delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of a string array that has no nulls."""
    code_points = np.frombuffer(
        str(to_flat_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def from_code_points(code_points: np.ndarray) -> str:
    return str(code_points.astype(np.uint32, copy=False), "utf-32-le")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 output function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


@cache
def folding_table(categories: str) -> np.ndarray:
    """Build a lookup table that lowercases code points in the given major Unicode categories and maps others to space.

    Look up with ``take(code_points, mode="clip")`` so that out-of-range code points use the last entry.
    """
    characters = map(chr, range(_SCRIPT_POINTS))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in characters
    )
    return np.fromiter(folded, np.uint32)
