"""General-purpose DataFrame helpers, all safe to use on skewed data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.operators.lookup import Lookup, estimate_table_bytes
from lotline.runtime import checkpoint, get_shuffle_partitions

# Spark's maximum row size.
MAX_ROW_BYTES = 2**31 - 1
# Number of hash buckets per shuffle partition used to estimate group sizes.
_BUCKETS_PER_PARTITION = 4


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_costly_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row, at this point in the query plan.

    With a plain ``withColumn``, a filter on the column inlines a copy of the expression and is pushed down to the
    scan. Producing the column with a generator blocks that predicate pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def filter_with_reasons(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Return rows that match any of the named conditions, listing the matching names in ``reasons``."""
    reasons = [F.when(condition, name) for name, condition in conditions.items()]
    return df.filter(F.coalesce(*reasons).isNotNull()).withColumn(
        "reasons", F.array_compact(F.array(*reasons))
    )


def first_row_struct(order: Sequence[str], *extra_columns: str) -> Column:
    """Build a struct whose ``min`` is a group's first row in ascending order, nulls last, including ``extra_columns``.

    Unlike a window function, ``min`` partially aggregates each group before the shuffle.
    """
    sort_fields = [f"{name} IS NULL AS no_{name}, {name}" for name in order]
    return F.expr(f"struct({', '.join([*sort_fields, *extra_columns])})")


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``, without forcing any group into a single task.

    Rows are range-partitioned and sorted, splitting each group into per-partition segments. A window runs over only
    the segment sizes to compute each segment's row number offset.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    segment_key = F.struct(
        F.struct(*keys or [F.lit(0)]).alias("group"),
        F.spark_partition_id().alias("partition"),
    )
    indexed = checkpoint(
        sorted_df.withColumns(
            {"_stretch": segment_key, "_id": F.monotonically_increasing_id()}
        )
    )
    segments = indexed.groupBy("_stretch").agg(
        F.count("*").alias("size"), F.max("_id").alias("last_id")
    )
    cumulative_window = Window.partitionBy("_stretch.group").orderBy(
        "_stretch.partition"
    )
    offsets = segments.select(
        "_stretch",
        (F.sum("size").over(cumulative_window) - F.col("last_id")).alias("_shift"),
    )
    return (
        Lookup.build(offsets, "_stretch")
        .join(indexed)
        .select(*df.columns, F.expr("_id + _shift").alias(name))
    )


def collect_distinct(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Collect each group's distinct values into a sorted array. Raises ``ValueError`` if one exceeds the row size limit.

    Values are deduplicated across the cluster first, so a task collects no more data than the result contains.
    """
    distinct_values = df.select(*keys, column).distinct()
    size = estimate_table_bytes(distinct_values.select(column)).alias("n_bytes")
    too_large = F.col("n_bytes") > MAX_ROW_BYTES
    # Bucket size is an upper bound on group size, and computing it shuffles very little data.
    bucket = F.pmod(
        F.xxhash64(F.lit(0), *keys),
        F.lit(_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)),
    )
    has_oversized_bucket = df.groupBy(bucket).agg(size).filter(too_large).count() > 0
    if has_oversized_bucket and (
        oversized := distinct_values.groupBy(*keys).agg(size).filter(too_large).first()
    ):
        raise ValueError(
            f"The {name} of {oversized[:-1]} has {oversized.n_bytes} bytes, more than a row can hold."
        )
    return distinct_values.groupBy(*keys).agg(
        F.sort_array(F.collect_list(column)).alias(name)
    )
