"""Approximate aggregations using mergeable sketches, which avoid shuffling raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.permits import size_class

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def build_hll_sketches(
    df: DataFrame, key: str, columns: Mapping[str, str]
) -> DataFrame:
    """Build HyperLogLog sketches per key, ignoring null and ''. ``columns`` maps output names to string columns."""
    sketches = [
        F.expr(f"hll_sketch_agg(nullif({column}, ''), {_HLL_PRECISION}) AS {name}")
        for name, column in columns.items()
    ]
    return df.groupBy(key).agg(*sketches)


def estimate_distinct_counts(sketches: DataFrame, key: str) -> DataFrame:
    """Estimate distinct counts per key from ``build_hll_sketches`` output, plus an overall row with a null key."""
    sketch_columns = [name for name in sketches.columns if name != key]
    merged = sketches.agg(
        *(F.hll_union_agg(name).alias(name) for name in sketch_columns)
    )
    all_sketches = sketches.unionByName(merged, allowMissingColumns=True)
    return all_sketches.select(
        key, *(F.hll_sketch_estimate(name).alias(name) for name in sketch_columns)
    )


def estimate_density_quantiles(
    density: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of ``duac`` per year and size class. Results are observed values, not interpolated."""
    quantiles = F.percentile_approx(
        "duac", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    grouped = density.filter("dwellings >= 1").groupBy(
        "year", size_class().alias("size_class")
    )
    return grouped.agg(
        F.count("*").alias("n_permits"),
        *(quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the string column values that occur in more than ``min_share`` of the rows, with exact counts.

    The first pass finds at most 2 / ``min_share`` candidates per column, with no false negatives. The second counts
    each candidate and groups all other rows under a null value.
    """
    key_columns = ("key_name", "key_value")
    freq_items = (
        df.stat.freqItems(list(columns), min_share / 2)
        .toDF(*columns)
        .unpivot([], list(columns), *key_columns)
    )
    candidates = F.broadcast(
        freq_items.selectExpr(
            "key_name", "explode(key_value) AS key_value", "true AS is_candidate"
        )
    )
    counts = (
        df.unpivot([], list(columns), *key_columns)
        .join(candidates, list(key_columns), "left")
        .groupBy("key_name", F.expr("IF(is_candidate, key_value, NULL) AS key_value"))
        .agg(F.count("*").alias("est_rows"))
    )
    shares = counts.withColumn(
        "share",
        F.col("est_rows") / F.sum("est_rows").over(Window.partitionBy("key_name")),
    )
    return shares.filter(F.isnotnull("key_value") & (F.col("share") > min_share)).drop(
        "share"
    )
