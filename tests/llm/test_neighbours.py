"""Tests for block-wise nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from lotline.llm.neighbours import QuantisedBlock, nearest_neighbours


def make_vectors_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    return df.selectExpr("*", "'old' AS score", "'old' AS width")


def brute_force_neighbours(
    queries: list[tuple], rows: list[tuple], k: int
) -> list[tuple]:
    result = []
    for query_id, query in queries:
        candidates = (
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        )
        top_k = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in candidates
        )[:k]
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(result)


@pytest.mark.parametrize("width", [1, 64, 2000])
def test_dot_product_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    left, right = rng.normal(size=(2, 50, width)) * 10.0 ** rng.integers(
        -20, 20, (2, 50, 1)
    )
    lower, upper = QuantisedBlock(left).bounds(QuantisedBlock(right))
    assert np.all((lower <= left @ right.T) & (left @ right.T <= upper))
    assert np.all(
        upper - lower
        < 0.05 * np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


@pytest.mark.parametrize("block_size", [500, 1 << 21])
def test_search_is_exact_with_duplicates_near_duplicates_and_unequal_norms(
    spark, block_size
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(600, 16)) * rng.lognormal(size=(600, 1))
    matrix[::3] = 3 * matrix[0]
    matrix[1::6] = 3 * matrix[1] + rng.normal(size=(100, 16)) * 1e-5
    rows = list(enumerate(matrix.astype(np.float32).tolist()))
    neighbours_df = nearest_neighbours(
        make_vectors_df(spark, rows[::7]), make_vectors_df(spark, rows), 10, block_size
    )
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(
        rows[::7], rows, 10
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 2.0]),
        (-(2**63), [-1.0, 3.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    df = make_vectors_df(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (2, [5.0, 5.0]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert sorted(nearest_neighbours(df, df).collect()) == brute_force_neighbours(
        valid_rows, valid_rows, 20
    )
    assert nearest_neighbours(df, df.limit(0)).collect() == []
    assert nearest_neighbours(df.limit(0), df).collect() == []
