"""Word-level caching of token ids, for tokenizers whose tokens never span word boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from lotline.llm.arrays import to_binary_array

# The cache is cleared once its words and token ids exceed this many bytes.
_CACHE_BYTES = 32 << 20


class WordCache:
    """Per-task cache of token ids by word. ``encode_words`` maps strings to lists of 32-bit token ids."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._clear()

    def _clear(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text, given as UTF-8 bytes. Words start at text offsets and flagged bytes."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._clear()
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        n_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        if len(encoded.dictionary) > n_cached:
            self._words = encoded.dictionary
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    self._encode_words(self._words[n_cached:].cast(pa.string())),
                ]
            )
        token_ids = self._ids.take(encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(boundaries, offsets)),
            token_ids.values,
        )
