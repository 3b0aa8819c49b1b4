"""Tests for encoding and decoding against the SentencePiece library and a reference BPE implementation."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from lotline.llm import sentence_pieces, word_cache
from lotline.llm.arrays import to_code_points
from lotline.llm.prefix_table import PrefixTable
from lotline.llm.queries import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows

MODEL = get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=MODEL)


def reference_bpe_merge(text: str, ranks: dict[tuple[str, str], int]) -> list[str]:
    tokens = list(text)
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in ranks
    ]:
        index = min(candidates)[1]
        tokens[index : index + 2] = ["".join(tokens[index : index + 2])]
    return tokens


@pytest.mark.parametrize("seed", range(10))
def test_prefix_table_matches_reference_bpe_with_tied_and_unordered_ranks(seed):
    rng = random.Random(seed)
    multi_char_tokens = [
        "".join(letters)
        for size in (2, 3, 4, 5)
        for letters in product("ab", repeat=size)
    ]
    tokens = ["a", "b", *rng.sample(multi_char_tokens, 40)]
    ranks = {
        (a, b): rng.randrange(8)
        for a, b in product(tokens, repeat=2)
        if a + b in tokens
    }
    texts = ["".join(rng.choices("ab?", [9, 9, 1], k=size)) for size in range(1, 60)]
    texts.append("".join(rng.choices("ab", k=400)))
    table = PrefixTable(
        {token: n for n, token in enumerate(tokens)}, ranks, unknown_id=len(tokens)
    )
    token_ids, _ = table.encode(*to_code_points(pa.array(texts)))
    assert np.array([*tokens, "?"])[token_ids].tolist() == [
        token for text in texts for token in reference_bpe_merge(text, ranks)
    ]


def test_edge_case_encoding_matches_sentencepiece_when_cache_overflows(
    library, monkeypatch
):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 10_000)
    rng = random.Random(1)
    codec = sentence_pieces.load_codec(MODEL)
    fragments = [
        " ",
        " ",
        "   ",
        "▁",
        "a",
        "the",
        "in",
        "\n",
        "\r",
        ";",
        "\0",
        "中",
        "\U0010ffff",
        "é",
        "<s>",
        "--",
        "1",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    repeated_char_texts = [
        character * size + "a" for character in " =a" for size in range(150)
    ]
    for batch in (texts[:20], texts[:40], texts, repeated_char_texts):
        assert codec.encode(pa.array(batch)).to_pylist() == library.encode(batch)


def test_decoding_arbitrary_ids_matches_sentencepiece(library):
    rng = random.Random(2)
    # Unknown and control IDs, a space as both a byte token and a piece, and bytes of incomplete UTF-8 sequences.
    special_ids = [0, 1, 2, 35, 28705, 200, 230, 150, 131]
    id_lists = [
        rng.choices([*special_ids, rng.randrange(32_000)], k=rng.randrange(7))
        for _ in range(3000)
    ]
    decoded = sentence_pieces.load_codec(MODEL).decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == list(map(library.decode, id_lists))


def test_edge_case_rows_round_trip(spark, library):
    docs_df = documents(spark, EDGE_CASE_ROWS, "IDS", "a.b")
    expected_encoded = [
        (doc_id, "old", library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    encoded_df = sentence_pieces.encode(docs_df, MODEL)
    assert sorted_rows(encoded_df.collect()) == sorted_rows(expected_encoded)
    decoded = sentence_pieces.decode(encoded_df, MODEL).collect()
    assert sorted_rows(decoded) == sorted_rows(
        (*row[:2], library.decode(row[2])) for row in expected_encoded
    )
    assert (
        sentence_pieces.encode_and_decode(documents(spark, []), MODEL).collect() == []
    )


def test_decodes_null_and_out_of_range_ids(spark, library):
    ids_df = spark.createDataFrame(
        [(None,), ([None, 272],), ([-1, 99_999],)], "ids array<int>"
    ).coalesce(1)
    assert [row.text for row in sentence_pieces.decode(ids_df, MODEL).collect()] == [
        "",
        "the",
        library.decode([0, 0]),
    ]
