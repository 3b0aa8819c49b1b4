"""Test fingerprints against the exact Jaccard similarity of shingle sets, and successors against a reference sort."""

import random

import numpy as np
import pytest

from lotline.llm.fingerprints import Fingerprinter, as_hex
from lotline.llm.successors import with_next_values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sorted_rows,
    random_text,
    has_no_python_udfs,
    shingles,
)


def errors(
    spark, fingerprinter: Fingerprinter, pairs: list[tuple[str, str]]
) -> np.ndarray:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = fingerprinter.add_to(
        fingerprinter.add_to(pairs_df, "one", "one"), "other", "other"
    )
    shingle_sets = [(shingles(left, 5), shingles(right, 5)) for left, right in pairs]
    estimates = [
        row[0]
        for row in fingerprints_df.select(
            fingerprinter.likeness("one", "other")
        ).collect()
    ]
    return np.subtract(estimates, [len(a & b) / len(a | b) for a, b in shingle_sets])


@pytest.mark.parametrize(("bits", "n_words"), [(4, 1000), (4, 20), (1, 200), (16, 200)])
def test_similarity_estimate_is_unbiased_with_dense_and_sparse_bins(
    spark, bits, n_words
):
    rng = random.Random(bits)
    texts = [random_text(rng, n_words) for _ in range(150)]
    residuals = errors(
        spark,
        Fingerprinter(bits=bits),
        [(text, apply_random_edits(rng, text, n_words // 15)) for text in texts],
    )
    assert abs(residuals.mean()) < 0.015 and residuals.std() < (
        0.07 if bits == 1 else 0.045
    )


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        errors(
            spark, Fingerprinter(), [(f"one {n}", f"other {n}") for n in range(200)]
        ).max()
        < 0.1
    )


def test_edge_case_fingerprints_depend_only_on_normalized_words(spark):
    rows = [*EDGE_CASE_ROWS, (1, "TWICE the very  same row of words\n")]
    fingerprints_df = Fingerprinter().add_to(
        documents(spark, rows, "fingerprint", "words", "h")
    )
    actual = fingerprints_df.select("doc_id", as_hex("fingerprint")).collect()
    by_id = dict(actual)
    assert len(actual) == len(rows) and {
        len(fingerprint) for _, fingerprint in actual
    } == {256}
    assert (
        by_id[901] == by_id[902] == by_id[903]
        and by_id[904] == by_id[1]
        and len(set(by_id.values())) == 6
    )
    assert (
        has_no_python_udfs(fingerprints_df)
        and Fingerprinter().add_to(documents(spark, [])).collect() == []
    )


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        Fingerprinter(bins=100)


@pytest.mark.parametrize(
    "ids", [[], [5], [None, None, 3, 3, -(2**63), 2**63 - 1, *range(-500, 500, 7)]]
)
def test_adds_next_row_value_with_wraparound(spark, ids):
    rows = sorted(
        ((doc_id, f"text {n}") for n, doc_id in enumerate(ids)),
        key=lambda row: (row[0] is not None, row),
    )
    result_df = with_next_values(
        documents(spark, rows[::-1], "next_text", "row", "home"), "text"
    )
    expected = [
        (*row, "old", "old", next_row[1])
        for row, next_row in zip(rows, rows[1:] + rows[:1], strict=True)
    ]
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)
    assert (
        "SinglePartition"
        not in result_df._jdf.queryExecution().executedPlan().toString()
        or len(ids) < 2
    )
