"""Tests that operators stay correct and keep partitions balanced under data skew."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotline.operators import frames
from lotline.operators.components import connected_components
from lotline.operators.frames import collect_distinct, number_rows
from lotline.operators.lookup import BROADCAST_LIMIT_CONF, Lookup
from lotline.operators.proximity import weights_within_radius
from tests import brute_force


@pytest.fixture
def piled_rows(spark):
    """Return a skewed DataFrame: a third of the rows share one key and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN int(id) END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, piled_rows, no_broadcast, how):
    lookup_df = spark.range(20_000).selectExpr("id DIV 2 AS key", "id AS value")
    salted_df = Lookup.build(lookup_df, "key").join(piled_rows, how)
    assert sorted(salted_df.collect(), key=str) == sorted(
        piled_rows.join(lookup_df, "key", how).collect(), key=str
    )


def test_salted_join_balances_skewed_keys(spark, piled_rows, no_broadcast, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    lookup = Lookup.build(spark.range(30_000).selectExpr("int(id) AS key"), "key")
    sizes = [
        row["count"]
        for row in lookup.join(piled_rows)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(sizes) < 2 * sum(sizes) / len(sizes)


def test_broadcast_threshold_uses_uncompressed_size(spark, configure):
    compressible_df = spark.range(1000).selectExpr(
        "id AS key", "array(struct(repeat('x', 1000))) AS value"
    )
    lookup = Lookup.build(compressible_df, "key")
    assert 1_000_000 < lookup.n_bytes < 1_200_000 and lookup.fits_broadcast
    configure(BROADCAST_LIMIT_CONF, 1_000_000)
    assert not lookup.fits_broadcast


def test_large_lookup_is_prefiltered_by_semi_join_for_small_input(
    spark, configure, capsys
):
    configure(BROADCAST_LIMIT_CONF, 1000)
    lookup = Lookup.build(
        spark.range(10_000).selectExpr("id AS key", "-id AS value"), "key"
    )
    joined_df = lookup.join(
        spark.createDataFrame([(5,), (5,), (20_000,), (None,)], "key int")
    )
    assert sorted(joined_df.collect(), key=str) == [
        (20_000, None),
        (5, -5),
        (5, -5),
        (None, None),
    ]
    joined_df.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out


def test_number_rows_matches_window_row_number(piled_rows):
    df = piled_rows.withColumn("rank", F.sha2(F.col("id").cast("string"), 256))
    numbered_df = number_rows(df, ["key"], ["rank"], "found")
    comparison_df = numbered_df.withColumn(
        "expected", F.row_number().over(Window.partitionBy("key").orderBy("rank"))
    )
    assert comparison_df.filter("found = expected").count() == 30_000
    assert (
        numbered_df.filter("key = 7").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_collect_distinct_returns_one_row_per_group_or_raises_if_oversized(
    spark, monkeypatch
):
    rows = [("big", n % 7) for n in range(20)] + [("small", 2), ("small", 1)]
    df = spark.createDataFrame(rows, "key string, n int")
    collected_df = collect_distinct(df, ["key"], "n", "numbers")
    assert sorted(collected_df.collect()) == [
        ("big", list(range(7))),
        ("small", [1, 2]),
    ]
    monkeypatch.setattr(frames, "MAX_ROW_BYTES", 50)
    with pytest.raises(ValueError, match="numbers of .*big"):
        collect_distinct(df, ["key"], "n", "numbers")


@pytest.fixture
def size_estimates(monkeypatch) -> list[int]:
    """Record the number of digits in Spark's size estimate for each lookup table joined during a test."""
    digit_counts, original_join = [], Lookup.join

    def record_estimate_and_join(lookup, *args, **kwargs):
        digit_counts.append(
            len(
                str(
                    lookup.table._jdf.queryExecution()
                    .optimizedPlan()
                    .stats()
                    .sizeInBytes()
                )
            )
        )
        return original_join(lookup, *args, **kwargs)

    monkeypatch.setattr(Lookup, "join", record_estimate_and_join)
    return digit_counts


def test_long_chain_converges_without_broadcast_and_with_bounded_size_estimates(
    spark, no_broadcast, size_estimates
):
    chain_df = spark.range(100_000).selectExpr(
        "md5(string(id)) AS a", "md5(string(id + 1)) AS b"
    )
    assert connected_components(chain_df).groupBy("component").count().select(
        "count"
    ).collect() == [(100_001,)]
    assert len(size_estimates) > 6 and max(size_estimates) < 10


@pytest.mark.parametrize("batch_edges", [40, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, configure, batch_edges
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_edges)
    rng = random.Random(4)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(5000, 5000), (1, 0)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    nodes_by_component = defaultdict(list)
    edges_df = spark.createDataFrame([*edges, (None, 6000)], "a bigint, b bigint")
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, brute_force.components(edges))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_radius_sums_in_dense_cluster_are_exact_without_all_pairs_join(spark):
    rng = random.Random(6)
    cluster_points = {(rng.uniform(-20, 20), rng.uniform(-20, 20)) for _ in range(1200)}
    sparse_points = {
        (30.0 * rng.randrange(-9, 9), 30.0 * rng.randrange(-9, 9)) for _ in range(150)
    }
    weights = {xy: rng.randint(1, 9) for xy in cluster_points | sparse_points}
    points_df = spark.createDataFrame(
        [(*xy, w) for xy, w in weights.items()], "x double, y double, weight bigint"
    )
    partial_sums_df = weights_within_radius(points_df, points_df, 150.0, few=4)
    actual = {
        (x, y): total
        for x, y, total in partial_sums_df.groupBy("x", "y").sum("weight").collect()
    }
    assert actual == {
        xy: sum(w for other, w in weights.items() if math.dist(xy, other) <= 150)
        for xy in weights
    }
    assert partial_sums_df.count() < len(cluster_points) ** 2 / 20


def test_radius_sum_refinement_keeps_size_estimates_bounded(
    spark, no_broadcast, size_estimates
):
    targets_df = spark.range(8).selectExpr(
        "133.3 + (id - 3.5) / 4D AS x", "0D AS y", "1L AS weight"
    )
    partial_sums_df = weights_within_radius(
        spark.sql("SELECT -16.7D AS x, 0D AS y"), targets_df, 150.0, few=1
    )
    assert partial_sums_df.groupBy().sum("weight").first()[0] == 4
    assert len(size_estimates) > 12 and max(size_estimates) < 20
