"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

Documents with identical sets are collapsed to one representative. Representatives that match on a MinHash band share
an LSH bucket. Within a bucket, odd sketches filter out most pairs, and the rest are verified against the full sets.

Candidate pairs are never materialized. Documents are grouped into *tiles* of bounded size, where each document on the
left is compared with each on the right, and a tile emits only the edges needed to connect its matches. The first pass
compares each bucket's pivot (its lowest id) with the other members, which connects a near-duplicate cluster of any size
in linear time. The second pass covers all pairs in a bucket that are still in different components, so none is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.arrays import to_flat_bytes, sizes_to_offsets
from lotline.llm.batches import add_columns, iter_key_runs, rebatch_by_key
from lotline.llm.odd_sketches import Sketcher
from lotline.operators.components import connected_components
from lotline.operators.frames import union_all
from lotline.operators.lookup import Lookup
from lotline.runtime import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Bit flags for the sides of a tile. Documents with both flags set are also compared with each other.
_LEFT, _RIGHT = 1, 2
# Each tile side has about ``tile_docs`` slots. A document takes one slot, plus one per this many shingles.
_SHINGLES_PER_SLOT = 2048
# Lower bound on the tile size when tiles are shrunk to give every task some work.
_SMALL_TILE_DOCS = 64
# A bucket is typical of a component if it holds at least 1 / _TYPICAL_SHARE of the component's members.
_TYPICAL_SHARE = 64


def find_near_duplicates(
    docs: DataFrame, sketcher: Sketcher | None = None, tile_docs: int = 512
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked if their shingle sets meet the sketcher's similarity threshold. Each connected component is
    identified by its smallest id, and that document is kept. Rows with no words or a null id are unlinked and kept.
    Duplicate rows get the same result, and different texts with the same id may be treated as one document.
    """
    sketcher = sketcher or Sketcher()
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    schema = "n_shingles bigint, digest binary, bands array<bigint>"
    signatures = materialize(
        add_columns(
            texts, sketcher.sizes_digests_bands, ["text"], schema, drop=["text"]
        )
    )
    is_valid = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")

    digests = (
        signatures.filter(is_valid)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("n"))
    )
    duplicates = Lookup.build(digests.filter("n > 1").drop("n"), "digest")
    node = F.when(is_valid, F.coalesce("original", "doc_id")).alias("node")
    representatives = duplicates.join(signatures).filter(node == F.col("doc_id"))
    pivot_pairs, n_pairs = _pair_with_pivots(
        representatives.select(
            "doc_id", "n_shingles", F.explode("bands").alias("bucket")
        )
    )

    sets = _build_shingle_sets(texts, pivot_pairs, sketcher)
    components = _build_component_lookup(
        _links_in(
            _build_pivot_tiles(
                pivot_pairs, _choose_tile_size(pivot_pairs, n_pairs, tile_docs)
            ),
            sets,
            sketcher,
        )
    )
    candidates, n_slots = _find_unresolved_candidates(
        pivot_pairs, components, sets, sketcher.percent, tile_docs
    )
    labelled = _relabel(
        duplicates.join(signatures.drop("bands")).select("doc_id", "n_shingles", node),
        components,
    )
    if n_slots:
        extra_edges = _links_in(
            _build_cross_component_tiles(
                candidates, _choose_tile_size(candidates, n_slots, tile_docs)
            ),
            sets,
            sketcher,
        )
        labelled = (
            labelled
            if extra_edges.isEmpty()
            else _relabel(labelled, _build_component_lookup(extra_edges))
        )

    result = labelled.select(
        "doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("component_id")
    )
    return result.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, sketcher: Sketcher | None = None
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. For a duplicate id, keep the text that sorts first."""
    by_id = (
        find_near_duplicates(docs, sketcher).dropna(subset="doc_id").groupBy("doc_id")
    )
    id_status = by_id.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
    id_status = materialize(id_status.filter("NOT kept OR n_rows > 1"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = Lookup.build(id_status.select("doc_id"), "doc_id").join(
        rows, "left_anti"
    )
    duplicate_ids = Lookup.build(id_status.filter("kept").select("doc_id"), "doc_id")
    if not duplicate_ids.is_empty:
        min_text_row = F.min_by("row", F.struct("row.text"))
        deduplicated = deduplicated.union(
            duplicate_ids.join(rows, "left_semi").groupBy("doc_id").agg(min_text_row)
        )
    return deduplicated.select("row.*")


def _pair_with_pivots(entries: DataFrame) -> tuple[DataFrame, int]:
    """Pair each bucket's ``pivot`` (lowest id) with its other members. Also return the approximate distinct pair count."""
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    members = Lookup.build(
        id_ranges.filter("pivot < last").drop("last"), "bucket"
    ).join(entries, "inner")
    n_slots = F.expr(f"1 + n_shingles DIV {_SHINGLES_PER_SLOT}").alias("room")
    pivot_pairs = members.filter("doc_id != pivot").select(
        "bucket", "pivot", "doc_id", n_slots
    )
    pivot_pairs, metrics = materialize_with_metrics(
        pivot_pairs, n_pairs=F.approx_count_distinct(F.xxhash64("pivot", "doc_id"))
    )
    return pivot_pairs, metrics["n_pairs"]


def _build_shingle_sets(
    texts: DataFrame, pivot_pairs: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Compute the odd sketch and shingle set of each document that shares a bucket, dropping duplicate rows."""
    candidate_ids = Lookup.of_keys(
        pivot_pairs.selectExpr("explode(array(pivot, doc_id)) AS doc_id"), "doc_id"
    )
    schema = "n_shingles bigint, sketch binary, shingles array<bigint>"
    sets = add_columns(
        candidate_ids.join(texts, "semi"),
        sketcher.sizes_sketches_sets,
        ["text"],
        schema,
        drop=["text"],
    )
    sets, metrics = materialize_with_metrics(
        sets.filter("n_shingles > 0"), n_rows=F.count("*")
    )
    return (
        sets
        if metrics["n_rows"] == candidate_ids.table.count()
        else materialize(sets.distinct())
    )


def _choose_tile_size(df: DataFrame, room: int, tile_docs: int) -> int:
    return min(
        tile_docs,
        max(room // get_shuffle_partitions(df.sparkSession), _SMALL_TILE_DOCS),
    )


def _build_pivot_tiles(pivot_pairs: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that compare each pivot with every member of its buckets, once per pair across all shared buckets."""
    pivot_pairs = pivot_pairs.drop("bucket").distinct()
    block_counts = Lookup.build(
        pivot_pairs.groupBy("pivot").agg(
            F.ceil(F.sum("room") / tile_size).alias("n_blocks")
        ),
        "pivot",
    )
    pivots = block_counts.table.selectExpr(
        "pivot", "pivot AS doc_id", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    members = block_counts.join(pivot_pairs).withColumn(
        "block", _hash_to_block("n_blocks")
    )
    tile_rows = union_all(
        pivots.withColumn("sides", F.lit(_LEFT)),
        members.withColumn("sides", F.lit(_RIGHT)),
    )
    return tile_rows.selectExpr(
        "xxhash64(pivot) DIV 2 + block AS tile",
        "sides",
        "doc_id",
        "doc_id AS component",
    )


def _find_unresolved_candidates(
    pivot_pairs: DataFrame,
    components: Lookup,
    sets: DataFrame,
    percent: int,
    tile_docs: int,
) -> tuple[DataFrame, int]:
    """Return the non-pivot documents that still need comparing, keyed by ``arena``, and their slot count before pruning.

    An ``arena`` is a comparison group: a bucket with several components, the largest being the *major* one. Buckets that
    are typical of one component and dominated by it are merged, so its members are shuffled once instead of per band.
    """
    labelled = components.join(pivot_pairs.withColumn("node", F.col("doc_id"))).fillna(
        {"n_members": 1}
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    is_typical = (_TYPICAL_SHARE * F.count("*") >= F.max("n_members")).alias(
        "is_typical"
    )
    component_stats = labelled.groupBy("bucket", "component").agg(
        F.sum("room").alias("room"), is_typical
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.expr("max(struct(room, component, is_typical)) AS major"),
        F.expr("sum(room) - max(room) AS minor_room"),
    )
    bucket_groups = bucket_stats.filter("minor_room > 0").selectExpr(
        "bucket",
        "major.component AS major_component",
        f"minor_room > {tile_docs} AS is_crowded",
        "if(major.is_typical AND major.room >= minor_room AND !is_crowded, xxhash64(major.component), bucket) AS arena",
    )
    members = Lookup.build(bucket_groups, "bucket").join(labelled, "inner")
    columns = (
        "arena",
        "is_crowded",
        "doc_id",
        "room",
        "component",
        "component = major_component AS is_major",
    )
    candidates, metrics = materialize_with_metrics(
        members.selectExpr(*columns).distinct(),
        room=F.sum("room"),
        n_crowded=F.count_if("is_crowded"),
    )
    if metrics["n_crowded"]:
        overlapping = _prune_low_overlap_docs(
            candidates.filter("is_crowded"), sets, percent
        )
        candidates = candidates.filter("NOT is_crowded").unionByName(overlapping)
    return candidates, metrics["room"]


def _prune_low_overlap_docs(
    candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Drop documents that share too few shingles with all other components combined to reach the threshold.

    Shared boilerplate puts such documents in oversized buckets, where comparing them would take quadratic time.
    """
    docs = candidates.select("doc_id", "component").distinct().join(sets, "doc_id")
    shingles = docs.select(
        "doc_id", "component", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS is_shared")
    )
    shared = Lookup.build(
        shingle_flags.filter("is_shared").select("shingle"), "shingle"
    ).join(shingles, "semi")
    overlapping = (
        shared.groupBy("doc_id", "n_shingles")
        .count()
        .filter(f"100 * count >= {percent} * n_shingles")
    )
    return materialize(candidates.join(overlapping, "doc_id", "semi"))


def _build_cross_component_tiles(candidates: DataFrame, tile_size: int) -> DataFrame:
    """Split each group into blocks, major component last, and pair each minor block with itself and all later blocks."""
    block_counts = candidates.groupBy("arena").agg(
        F.expr(f"ceil(sum(if(is_major, 0, room)) / {tile_size}) AS n_minor"),
        F.expr(f"ceil(sum(if(is_major, room, 0)) / {tile_size}) AS n_major"),
    )
    block = F.when(
        F.col("is_major"), F.col("n_minor") + _hash_to_block("n_major")
    ).otherwise(_hash_to_block("n_minor"))
    paired_block = F.expr(
        "explode(sequence(0, n_minor + if(is_major, 0, n_major) - 1))"
    )
    assigned = (
        Lookup.build(block_counts.filter("n_minor > 0"), "arena")
        .join(candidates, "inner")
        .withColumn("block", block)
    )
    return assigned.withColumn("partner", paired_block).selectExpr(
        "arena DIV 2 + greatest(block, partner) * n_minor + least(block, partner) AS tile",
        f"if(block <= partner, {_LEFT}, 0) | if(block >= partner, {_RIGHT}, 0) AS sides",
        "doc_id",
        "component",
    )


def _hash_to_block(n_blocks_col: str) -> Column:
    return F.expr(f"pmod(xxhash64(doc_id), {n_blocks_col})")


def _build_component_lookup(edges: DataFrame) -> Lookup:
    """Map each linked ``node`` to its ``component``, identified by the smallest node, and the component's size."""
    labels = connected_components(edges.toDF("a", "b"))
    stats = labels.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("n_members")
    )
    nodes = Lookup.build(stats, "component").join(labels)
    return Lookup.build(
        nodes.selectExpr("node", "smallest AS component", "n_members"), "node"
    )


def _relabel(df: DataFrame, components: Lookup) -> DataFrame:
    return (
        components.join(df)
        .withColumn("node", F.coalesce("component", "node"))
        .select(*df.columns)
    )


def _links_in(tiles: DataFrame, sets: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Find the edges in each tile: prefilter by sketch, then verify the remaining documents with full shingle sets."""

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            is_candidate = np.zeros(len(batch), bool)
            for _, candidates in _iter_tile_candidates(batch, sketcher):
                for row, right_rows in candidates:
                    is_candidate[row] = is_candidate[right_rows] = True
            yield batch.filter(is_candidate).select(
                ["tile", "sides", "doc_id", "component"]
            )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            src, dst = (
                np.array(list(_iter_spanning_edges(batch, sketcher)), np.int64)
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {"a": batch["component"].take(src), "b": batch["component"].take(dst)}
            )

    def partition_by_tile(df: DataFrame) -> DataFrame:
        # Tiles of the same pivot or comparison group have consecutive ids, which spreads them across partitions.
        n_partitions = get_shuffle_partitions(df.sparkSession)
        partitioned = df.repartitionById(
            n_partitions, F.expr(f"int(pmod(tile, {n_partitions}))")
        )
        return partitioned.sortWithinPartitions("tile", "doc_id")

    prefiltered = materialize(
        partition_by_tile(tiles.join(sets.drop("shingles"), "doc_id")).mapInArrow(
            prefilter, tiles.schema
        )
    )
    return materialize(
        partition_by_tile(prefiltered.join(sets, "doc_id")).mapInArrow(
            verify, "a bigint, b bigint"
        )
    )


def _iter_tile_candidates(
    batch: pa.RecordBatch, sketcher: Sketcher
) -> Iterator[tuple[slice, list]]:
    """Yield each tile's row slice and the (left row, right rows) candidates that pass the size and sketch filters."""
    sides, components, sizes = (
        batch[name].to_numpy() for name in ("sides", "component", "n_shingles")
    )
    sketches = np.frombuffer(to_flat_bytes(batch["sketch"])[0], np.uint64).reshape(
        len(batch), -1
    )
    meets_threshold = (
        sketcher.estimate(np.arange(sketcher.sketch_bits + 1))
        >= sketcher.least_estimate
    )
    for start, end in iter_key_runs(batch["tile"].to_numpy()):
        left, right = (
            start + np.flatnonzero(sides[start:end] & side) for side in (_LEFT, _RIGHT)
        )
        left = left[:, None]
        is_candidate = meets_threshold[
            np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=2)
        ]
        is_candidate &= (components[left] != components[right]) & (
            (sides[left] == _LEFT) | (left < right)
        )
        smaller = np.minimum(sizes[left], sizes[right])
        larger = np.maximum(sizes[left], sizes[right])
        is_candidate &= 100 * smaller >= sketcher.percent * larger
        yield slice(start, end), [
            (left.item(i), right[is_candidate[i]])
            for i in np.flatnonzero(is_candidate.any(axis=1))
        ]


def _iter_spanning_edges(
    batch: pa.RecordBatch, sketcher: Sketcher
) -> Iterator[tuple[int, int]]:
    """Yield row pairs whose exact Jaccard similarity meets the threshold, skipping those already connected in the tile."""
    sizes = batch["n_shingles"].to_numpy()
    sets = np.split(
        batch["shingles"].flatten().to_numpy().view(np.uint64), np.cumsum(sizes)[:-1]
    )
    labels = batch["component"].to_numpy().copy()
    for tile, candidates in _iter_tile_candidates(batch, sketcher):
        for row, right_rows in candidates:
            if not len(right_rows := right_rows[labels[right_rows] != labels[row]]):
                continue
            left_set = sets[row]
            right_sets = np.concatenate([sets[right_row] for right_row in right_rows])
            is_shared = (
                left_set.take(np.searchsorted(left_set, right_sets), mode="clip")
                == right_sets
            )
            n_shared = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[right_rows])[:-1], dtype=np.int64
            )
            matches = right_rows[
                100 * n_shared
                >= sketcher.percent * (sizes[row] + sizes[right_rows] - n_shared)
            ]
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            labels[tile][(labels[tile, None] == matched_labels).any(axis=1)] = labels[
                row
            ]
            yield from (
                (row, right_row) for right_row in matches[first_indices].tolist()
            )
