"""Tests for chunking against the tokenizer's output, and for sequence packing against invariants and known optima."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotline.llm.genetic import Island, bin_count_lower_bound
from lotline.llm.packing import EvolutionConfig, assemble_sequences, pack
from lotline.llm.pieces import tokenize_and_chunk
from lotline.llm.queries import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows

WORDS = get_tokenizer_path("word_bpe_49k.json")
BYTES = get_tokenizer_path("byte_bpe_50k.json")
# Each group of six exactly fills two bins of 100, but best-fit decreasing pairs the longest items and wastes capacity.
ADVERSARIAL_LENGTHS = [44, 32, 24, 40, 33, 27] * 10


def validated_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting that its chunks are contiguous and fit within the capacity."""
    end_offsets = defaultdict(int)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


@pytest.mark.parametrize(("path", "by_word"), [(WORDS, True), (BYTES, False)])
def test_chunks_match_full_text_tokenization(spark, path, by_word):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(path)
    fragments = [
        " ",
        "\n",
        "\t",
        ".",
        ",",
        "'s",
        "'",
        "It",
        "e",
        "\N{COMBINING ACUTE ACCENT}",
        "Σ",
        "7",
        "<|endoftext|>",
    ]
    fragments += ["ß", "É", "é", "<|ENDOFTEXT|>", "J\N{COMBINING CARON}"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 40))) for n in range(800)
    ] + EDGE_CASE_ROWS
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = [ids[start : start + 16] for start in range(0, len(ids), 16)]
        expected += [
            (doc_id, n, 16 * n, len(chunk), chunk.tobytes())
            for n, chunk in enumerate(chunks)
        ]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows, "length"), path, max_length=16, by_word=by_word
    )
    assert sorted_rows(chunks_df.collect()) == sorted_rows(expected)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize_and_chunk(documents(spark, []), BYTES, by_word=True)


def test_crossover_injects_donor_bins_and_removes_overlapping_bins():
    island = Island(np.array([5, 5, 4, 3, 2]), 10, 2, np.random.default_rng(11))
    recipient = np.array([0, 1, 0, 1, 2])
    donor = np.array([0, 0, 1, 2, 3])
    children = {tuple(island.cross(recipient, donor).tolist()) for _ in range(50)}
    assert children == {
        (3, 3, -1, -1, 2),
        (3, 3, 4, -1, 2),
        (3, 3, 4, 5, 2),
        (3, 3, 4, 5, 6),
    }


def test_lower_bound_accounts_for_unusable_capacity():
    assert [
        bin_count_lower_bound(np.array(lengths), 10)
        for lengths in ([6, 6, 6], [7, 7, 4, 4, 4], [5, 5, 10])
    ] == [3, 4, 2]


def test_genetic_algorithm_beats_best_fit_decreasing(spark):
    greedy = Island(np.array(ADVERSARIAL_LENGTHS), 100, 1, np.random.default_rng(0))
    greedy.seed()
    chunks_df = spark.createDataFrame(
        [(length,) for length in ADVERSARIAL_LENGTHS], "length bigint"
    )
    assert greedy.population[0].max() + 1 == 23
    assert (
        len(validated_sequence_lengths(pack(chunks_df, 100).collect(), 100))
        <= bin_count_lower_bound(np.array(ADVERSARIAL_LENGTHS), 100) + 1
        == 21
    )


def test_packs_each_chunk_once_across_shards_and_assembles_sequences(spark):
    rng = random.Random(2)
    rows = [(rng.choice([n, 7, None]), "word " * rng.randrange(90)) for n in range(900)]
    chunks_df = tokenize_and_chunk(documents(spark, rows), WORDS, 64).selectExpr(
        "*", "1 AS shard", "2 AS offset"
    )
    packed_df = pack(chunks_df, 64, EvolutionConfig(shard_pieces=300))
    packed_rows = packed_df.collect()
    assert sorted_rows(row[:-2] for row in packed_rows) == sorted_rows(
        chunks_df.drop("offset").collect()
    )
    sequence_lengths = validated_sequence_lengths(packed_rows, 64)
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 64
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[chunk.sequence_id].startswith(chunk.ids, 4 * chunk.offset)
        for chunk in packed_rows
    )


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(tokenize_and_chunk(documents(spark, []), WORDS)).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.createDataFrame([(None,), (0,), (9,), (8,)], "length int"), 8)
