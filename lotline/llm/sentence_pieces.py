"""SentencePiece encoding and decoding that matches the output of the ``sentencepiece`` library.

The library is only used to load the model. Texts are encoded with a prefix table, in one pass and without a shuffle.
"""

import re
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from lotline.llm.arrays import (
    SPACE,
    to_code_points,
    to_flat_bytes,
    sizes_to_offsets,
    pad_texts,
    from_code_points,
)
from lotline.llm.batches import add_columns
from lotline.llm.prefix_table import PrefixTable
from lotline.llm.word_cache import WordCache

# SentencePiece's whitespace marker. In input text, it is equivalent to a space.
_SPACE_MARK = "▁"
# Used to check that a model applies BPE merges, has byte fallback, prepends a space and does no other normalisation.
_PROBE_TEXT = (
    " Unmistakably  Ａﬁne\ttokenization,\n1234 \U0010fffd antidisestablishmentarianism "
)
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Replace ``text`` with its token ``ids``, without BOS or EOS tokens. Null or empty text yields an empty array.

    Raises ``ValueError`` unless the model is BPE with byte fallback and no normalisation.
    """
    codec = load_codec(model_path)
    return add_columns(
        docs,
        lambda texts: [codec.encode(texts)],
        ["text"],
        "ids array<int>",
        drop=["text"],
    )


def decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``. A null or empty array yields an empty string.

    Null and control ids produce no text, out-of-vocabulary ids decode as the unknown token, and each byte that is not
    part of a valid UTF-8 sequence becomes U+FFFD.
    """
    codec = load_codec(model_path)
    return add_columns(
        docs, lambda ids: [codec.decode(ids)], ["ids"], "text string", drop=["ids"]
    )


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and the round-tripped ``decoded`` text, in one pass."""
    codec = load_codec(model_path)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return add_columns(
        docs, round_trip, ["text"], "ids array<int>, decoded string", drop=["text"]
    )


@cache
def load_codec(model_path: str) -> "PieceCodec":
    model = SentencePieceProcessor(model_file=model_path)
    codec = PieceCodec(model)
    if codec.encode(pa.array([_PROBE_TEXT])).to_pylist() != model.encode([_PROBE_TEXT]):
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback and without normalisation."
        )
    return codec


class PieceCodec:
    """Encoder and decoder for Arrow columns that stores a model's vocabulary as arrays."""

    def __init__(self, model: SentencePieceProcessor):
        self._unknown_id = model.unk_id()
        self._byte_ids = np.full(256, model.unk_id())
        vocab, surfaces = {}, []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[ord(surfaces[-1])] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            elif " " in piece.lstrip(" "):
                raise ValueError(f"The piece {piece!r} spans two words.")
            else:
                surfaces.append(piece.encode())
                vocab[piece] = piece_id
        ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in vocab.values()],
            return_inverse=True,
        )[1]
        ranked_pieces = zip(vocab, ranks.tolist(), strict=True)
        splits = (
            (piece[:i], piece[i:], rank)
            for piece, rank in ranked_pieces
            for i in range(1, len(piece))
        )
        self._table = PrefixTable(
            vocab,
            {(a, b): rank for a, b, rank in splits if a in vocab and b in vocab},
            model.unk_id(),
        )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._words = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(pad_texts(texts, before=" "), _SPACE_MARK, " ")
        data, offsets = to_flat_bytes(pc.if_else(pc.equal(texts, " "), "", texts))
        is_space = data == SPACE
        return self._words.encode(data, offsets, is_space & ~np.roll(is_space, 1))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points, offsets = to_code_points(words)
        tokens, positions = self._table.encode(code_points, offsets)
        is_unknown = tokens == self._unknown_id
        fallback_chars = code_points[positions[is_unknown]]
        n_ids = np.ones(len(tokens), np.int64)
        n_ids[is_unknown] += np.searchsorted([0x7F, 0x7FF, 0xFFFF], fallback_chars)
        ids = np.repeat(tokens, n_ids)
        ids[np.repeat(is_unknown, n_ids)] = self._byte_ids[
            np.frombuffer(from_code_points(fallback_chars).encode(), np.uint8)
        ]
        id_offsets = sizes_to_offsets(n_ids)[np.searchsorted(positions, offsets)]
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), ids.astype(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._surfaces)))
        data, byte_offsets = to_flat_bytes(
            self._surfaces.take(pc.if_else(in_vocab, ids, self._unknown_id)).fill_null(
                b""
            )
        )
        text_offsets = byte_offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        first_indices = np.searchsorted(byte_offsets, text_offsets, "right") - 1
        # A token that decodes to nothing still terminates a run of byte tokens.
        breaks = byte_offsets[:-1][np.diff(byte_offsets) == 0]
        texts = []
        for start, end, first_idx in zip(
            text_offsets[:-1], text_offsets[1:], first_indices[:-1], strict=True
        ):
            # Strip the leading space added during encoding, which is never a byte token.
            if start < end and data[start] == SPACE and in_vocab[first_idx].as_py():
                start += ids[first_idx].as_py() not in (
                    self._unknown_id,
                    self._byte_ids[SPACE],
                )
            boundaries = [
                start,
                *breaks[slice(*breaks.searchsorted([start, end]))],
                end,
            ]
            texts.append(
                "".join(
                    _decode_utf8(data[low:high]) for low, high in pairwise(boundaries)
                )
            )
        return pa.array(texts, pa.string())


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", str(data, "utf-8", "surrogateescape")
        )
