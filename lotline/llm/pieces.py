"""Tokenization of documents into chunks of token ids that each fit in a training sequence."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lotline.llm.arrays import to_binary_array, sizes_to_offsets, spread
from lotline.llm.batches import map_slices
from lotline.llm.word_encoder import TextEncoder, WordEncoder


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and split into chunks of up to ``max_length``.

    Returns ``doc_id``, the zero-based chunk index ``piece``, the token offset ``start``, the ``length``, and the ``ids``
    as little-endian uint32 values. A null or empty text yields one chunk containing only ``end_id``. Every row is
    treated as a separate document, regardless of its id.

    ``by_word`` produces the same ids several times faster, for tokenizers that ``WordEncoder`` supports.
    """
    encoder = _load_encoder(tokenizer_path, by_word)

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoded = encoder.encode(batch["text"].fill_null(""))
        n_tokens = encoded.value_lengths().to_numpy()
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(n_tokens), end_id
        ).astype("<u4")
        row_index, chunk_index = spread(n_tokens // max_length + 1)
        lengths = np.minimum(
            n_tokens[row_index] + 1 - chunk_index * max_length, max_length
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_index),
                "piece": chunk_index.astype(np.int32),
                "start": chunk_index * max_length,
                "length": lengths,
                "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
            }
        )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return map_slices(
        texts,
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
        by="text",
    )


@cache
def _load_encoder(tokenizer_path: str, by_word: bool) -> TextEncoder | WordEncoder:
    return (WordEncoder if by_word else TextEncoder)(
        Tokenizer.from_file(str(tokenizer_path))
    )
