"""Word shingle sets as sorted 64-bit hashes. Text is split on ASCII whitespace, and only A-Z is lowercased."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotline.llm.arrays import (
    SPACE,
    to_flat_bytes,
    splitmix64,
    sizes_to_offsets,
    pad_texts,
    spread,
    find_true_runs,
)

_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte blocks, mixing each block with its distance from the end of the span."""
    blocks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (blocks[positions] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)])
            ^ splitmix64(remaining.astype(np.uint64))
        )

    hashes = hash_blocks(starts, ends - starts)
    span_idx, block_idx = spread(np.maximum(ends - starts - 1, 0) >> 3)
    positions = starts[span_idx] + 8 * (block_idx + 1)
    np.add.at(hashes, span_idx, hash_blocks(positions, ends[span_idx] - positions))
    return hashes


def hash_values(values: pa.Array) -> np.ndarray:
    data, offsets = to_flat_bytes(values)
    return hash_spans(data, offsets[:-1], offsets[1:])


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets and their offsets. A text with too few words has one shingle, or none if blank."""
    data, offsets = to_flat_bytes(pc.ascii_lower(pad_texts(texts, after=" ")))
    starts, ends = find_true_runs(
        (data != SPACE) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    )
    n_words = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad after each text so that shingles do not cross into the next one.
    text_idx, word_idx = spread(n_words)
    padded_offsets = sizes_to_offsets(n_words + shingle_words)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[padded_offsets[text_idx] + word_idx] = hash_spans(data, starts, ends)
    shingle_hashes = word_hashes[:-shingle_words]
    for shift in range(1, shingle_words):
        shingle_hashes = (
            splitmix64(shingle_hashes) + word_hashes[shift : shift - shingle_words]
        )

    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    sets = [
        _distinct(shingle_hashes[start : start + n])
        for start, n in zip(padded_offsets[:-1], n_shingles, strict=True)
    ]
    return np.concatenate(sets), sizes_to_offsets(
        [len(shingle_set) for shingle_set in sets]
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )
