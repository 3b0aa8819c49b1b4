"""Exact nearest neighbour search by inner product, implemented as a block join of queries and candidates.

Each pair of blocks is a *tile*. Within a tile, vectors are quantised to 8 bits and multiplied as matrices, and the
quantisation error norms give lower and upper bounds on each true product. A candidate is pruned if its upper bound is
below the k-th best lower bound. The rest are rescored in double precision, and a heap merges each query's top k across
tiles. The bounds are guaranteed, so the result matches a brute-force search.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lotline.llm.batches import iter_key_runs
from lotline.runtime import get_shuffle_partitions

# Maximum number of elements in an intermediate matrix.
_MATRIX_SIZE = 1 << 21
_NEIGHBOUR_LIST_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_size: int = 1 << 21
) -> DataFrame:
    """Return up to ``k`` nearest candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the inner product, summed in order in double precision;
    ties go to the smaller id. A query never matches its own id or vectors of a different dimension. Rows are ignored if
    the id is null or the vector is null, zero, or contains a null or non-finite value. Duplicate ids are resolved to
    the lexicographically smallest vector. ``block_size`` is the approximate maximum number of elements per block.
    """
    if k < 1:
        raise ValueError("k must be 1 or more.")
    spark, queries, candidates = (
        queries.sparkSession,
        _filter_valid_vectors(queries),
        _filter_valid_vectors(candidates),
    )
    sizes = [df.agg(F.sum("width")).first()[0] or 1 for df in (queries, candidates)]
    # Square tiles minimise shuffle volume. Shrink them if there would be too few to keep all cores busy.
    tile_size = min(
        block_size,
        math.sqrt(math.prod(sizes) / (2 * spark.sparkContext.defaultParallelism)),
    )
    n_rows, n_columns = (math.ceil(size / tile_size) for size in sizes)

    def group_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ) -> GroupedData:
        tile_exprs = (
            f"int(pmod(xxhash64(vec_id), {n_blocks})) AS {block_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        )
        tile_keys = ("width", "tile_row", "tile_column")
        return (
            df.selectExpr("*", *tile_exprs)
            .repartition(get_shuffle_partitions(spark), *tile_keys)
            .groupBy(*tile_keys)
        )

    query_groups = group_by_tile(queries, "tile_row", n_rows, "tile_column", n_columns)
    candidate_groups = group_by_tile(
        candidates, "tile_column", n_columns, "tile_row", n_rows
    )
    tile_results = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_tile(left, right, k), _NEIGHBOUR_LIST_SCHEMA
    )
    by_query = tile_results.repartition("query_id").sortWithinPartitions("query_id")
    merged = by_query.mapInArrow(
        lambda batches: _merge_top_k(batches, k), _NEIGHBOUR_LIST_SCHEMA
    )
    ranked = merged.selectExpr(
        "query_id", "posexplode(arrays_zip(vec_ids, scores)) AS (place, found)"
    )
    return ranked.selectExpr(
        "query_id",
        "place + 1 AS rank",
        "found.vec_ids AS vec_id",
        "found.scores AS score",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('infinity'))"
    valid = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS width"
    )


class QuantisedBlock:
    """Vectors quantised to 8-bit codes, with each vector's scale, norm and quantisation error norm."""

    def __init__(self, vectors: np.ndarray):
        self.scales = np.abs(vectors).max(axis=1) / 127
        scaled = vectors / self.scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        self.norms = self.scales * np.linalg.norm(scaled, axis=1)
        # The second term is a safety margin that covers all double-precision rounding error.
        self.errors = (
            self.scales * np.linalg.norm(scaled - codes, axis=1) + 1e-9 * self.norms
        )
        # NumPy matrix multiplication is only fast for floats. This dtype represents every dot product exactly.
        self.codes = codes.astype(
            np.float32 if vectors.shape[1] * 127**2 < 2**24 else np.float64
        )

    def bounds(self, other: "QuantisedBlock") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise inner products with the vectors in ``other``."""
        approx = (self.codes @ other.codes.T) * np.outer(self.scales, other.scales)
        max_error = np.outer(self.errors, other.norms) + np.outer(
            self.norms + self.errors, other.errors
        )
        return approx - max_error, approx + max_error


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    results = []
    if len(query_table) and len(candidate_table):
        (query_ids, queries), (ids, vectors) = _deduplicate_by_id(
            query_table
        ), _limit_duplicate_vectors(*_deduplicate_by_id(candidate_table), k)
        block = QuantisedBlock(vectors)
        chunk_size = max(_MATRIX_SIZE // len(ids), 1)
        for start in range(0, len(query_ids), chunk_size):
            chunk_ids = query_ids[start : start + chunk_size]
            chunk = queries[start : start + chunk_size]
            lower, upper = QuantisedBlock(chunk).bounds(block)
            is_self_match = chunk_ids[:, None] == ids
            lower[is_self_match] = -np.inf
            kth_index = max(len(ids) - k, 0)
            rows, columns = np.nonzero(
                (upper >= np.partition(lower, kth_index)[:, kth_index, None])
                & ~is_self_match
            )

            scores = np.zeros(len(rows))
            for dim in range(vectors.shape[1]):
                scores += chunk[rows, dim] * vectors[columns, dim]
            order = np.lexsort((ids[columns], -scores, rows))
            for run_start, run_end in iter_key_runs(rows):
                top_k = order[run_start:run_end][:k]
                results.append(
                    (chunk_ids[rows[run_start]], ids[columns[top_k]], scores[top_k])
                )
    return pa.table(_as_batch(results))


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's unique ids and the lexicographically smallest vector of each, sorted by vector and then id."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(ids), -1)
    )
    order = np.lexsort((ids, *vectors.T[::-1]))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    return ids[order], vectors[order]


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first ``k + 1`` copies of each vector. Copies tie, so later ones cannot rank even after a self-match."""
    keep_mask = np.ones(len(ids), bool)
    keep_mask[k + 1 :] = (vectors[k + 1 :] != vectors[: -k - 1]).any(axis=1)
    return ids[keep_mask], vectors[keep_mask]


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-tile neighbour lists by streaming them through a min-heap of the top ``k``."""

    def merge(
        query_id: int, lists: Iterator[dict]
    ) -> tuple[int, list[int], list[float]]:
        heap: list[tuple[float, int]] = []
        for neighbours in lists:
            for score, vec_id in zip(
                neighbours["scores"], neighbours["vec_ids"], strict=True
            ):
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec_id))
                elif heapq.heappushpop(heap, (score, -vec_id)) == (score, -vec_id):
                    break
        heap.sort(reverse=True)
        return (
            query_id,
            [-negated_id for _, negated_id in heap],
            [score for score, _ in heap],
        )

    by_query = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        key=lambda row: row["query_id"],
    )
    return map(_as_batch, batched((merge(*group) for group in by_query), 4096))


def _as_batch(lists: Sequence[tuple]) -> pa.RecordBatch:
    fields = {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
    return pa.RecordBatch.from_struct_array(pa.array(lists, pa.struct(fields)))
