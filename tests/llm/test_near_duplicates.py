"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm import near_duplicates
from lotline.llm.batches import rebatch_by_key
from lotline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from lotline.llm.odd_sketches import Sketcher
from lotline.llm.shingles import shingle_sets
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sorted_rows,
    random_text,
    shingles,
)


def reference_duplicate_groups(rows: list[tuple], n_words: int) -> list[tuple]:
    shingles_by_id = {doc_id: shingles(text, n_words) for doc_id, text in rows}
    eligible_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingles_by_id.items()
        if shingle_set and doc_id is not None
    ]
    pairs = combinations(eligible_docs, 2)
    edges = [
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in pairs
        if 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b))
    ]
    component_ids = {
        doc_id: min(component)
        for component in brute_force.components(edges)
        for doc_id in component
    }
    return [
        (
            n,
            len(shingles_by_id[n]),
            component_ids.get(n, n),
            component_ids.get(n, n) == n,
        )
        for n, _ in rows
    ]


def test_shingling_normalizes_only_ascii_case_and_whitespace():
    words = ["a", "A", "É", "é", "a\0", "a\N{NO-BREAK SPACE}b", "12345678", "123456789"]
    words += ["x" * 8 + "y" * 8, "y" * 8 + "x" * 8]
    rng = random.Random(1)
    texts = [
        "".join(
            word + rng.choice(" \t\n\v\f\r\x1c") for word in rng.choices(words, k=n)
        )
        for n in range(200)
    ]
    for n_words in (1, 2, 5):
        _, offsets = shingle_sets(pa.array(texts), n_words)
        assert np.diff(offsets).tolist() == [
            len(shingles(text, n_words)) for text in texts
        ]


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    rng = random.Random(2)
    sketcher = Sketcher()
    errors = []
    for _ in range(400):
        texts = [
            text := random_text(rng, 300),
            apply_random_edits(rng, text, rng.randint(1, 6)),
        ]
        _, sketches, _ = sketcher.sizes_sketches_sets(pa.array(texts))
        sketch_a, sketch_b = (
            np.frombuffer(sketch, np.uint8) for sketch in sketches.tolist()
        )
        set_a, set_b = (shingles(doc_text, 5) for doc_text in texts)
        jaccard = len(set_a & set_b) / len(set_a | set_b)
        estimate = sketcher.estimate(np.bitwise_count(sketch_a ^ sketch_b).sum())
        errors.append(
            (estimate - jaccard) / np.sqrt(jaccard * (1 - jaccard) / sketcher.n_samples)
        )
    # Errors are in units of the standard error of comparing the samples directly, which would take 20x the space.
    assert abs(np.mean(errors)) < 0.2 and np.std(errors) < 1.25


def test_rebatching_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2, 3], [4], [4, 5])
    ]
    assert [batch["key"].tolist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1, 1, 2],
        [3],
        [4, 4],
        [5],
    ]


@pytest.mark.parametrize(
    ("n_words", "tile_docs", "broadcasts"), [(4, 512, True), (5, 8, False)]
)
def test_groups_match_reference_for_dense_clusters_chains_and_borderline_pairs(
    spark, request, n_words, tile_docs, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(n_words)
    original = random_text(rng, 150)
    template = random_text(rng, 100)
    shared_prefix = random_text(rng, 60)
    edit_chain = [random_text(rng, 100)]
    while len(edit_chain) < 30:
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    borderline_texts = [
        " ".join(map(str, range(n_shingles + n_words - 1)))
        for n_shingles in (63, 80, 100)
    ]
    texts = [original.upper()] * 60 + [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(80)
    ]
    texts += [apply_random_edits(rng, template, 2) for _ in range(60)] + [
        f"{shared_prefix} {random_text(rng, 15)}" for _ in range(40)
    ]
    texts += [
        *edit_chain,
        *borderline_texts,
        "two words",
        "Two\nwords",
        "two words more",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    groups_df = find_near_duplicates(
        documents(spark, rows, "bands", "kept"), Sketcher(n_words), tile_docs
    )
    assert sorted_rows(groups_df.collect()) == sorted_rows(
        reference_duplicate_groups(rows, n_words)
    )


def test_large_near_duplicate_group_takes_linear_work(spark, monkeypatch):
    tile_sizes = []
    original_links_in = near_duplicates._links_in

    def record_tile_sizes(tiles_df, *args):
        tile_sizes.extend(
            size for _, size in tiles_df.groupBy("tile").count().collect()
        )
        return original_links_in(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_in", record_tile_sizes)
    text = random_text(random.Random(3), 100)
    groups_df = find_near_duplicates(
        documents(spark, [(n, f"{text} {n}") for n in range(3000)]), tile_docs=100
    )
    assert groups_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(tile_sizes) < 4 * 3000 and max(tile_sizes) < 150


def test_keeps_one_row_per_duplicate_group(spark):
    text = random_text(random.Random(4), 100)
    rows = [(1, text), (2, text), (3, f"{text} more"), *EDGE_CASE_ROWS]
    deduplicated = drop_near_duplicates(documents(spark, rows, "row")).collect()
    assert sorted_rows(deduplicated) == sorted_rows(
        (*row, "old") for row in {rows[0], *EDGE_CASE_ROWS}
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []
