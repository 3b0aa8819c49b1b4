"""A distributed ``lead`` over documents that avoids an unpartitioned window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.runtime import get_shuffle_partitions


def with_next_values(docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``next_<column>`` with the next row's value in ``doc_id`` order. The last row wraps around to the first.

    Null ids sort first, and ties are broken by ``columns``. Rows are range-partitioned by id in a single shuffle, and
    each partition also receives a copy of the next partition's first document.
    """
    ids_df = docs.select(F.col("doc_id").cast("bigint"))
    by_partition = ids_df.repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), "doc_id"
    ).groupBy(F.spark_partition_id())
    min_ids = [
        min_row.doc_id
        for _, min_row in sorted(by_partition.agg(F.min(F.struct("doc_id"))).collect())
    ] or [None]
    range_starts = F.expr(
        f"array({', '.join('NULL::BIGINT' if min_id is None else f'{min_id}L' for min_id in min_ids)})"
    )

    base_df = docs.drop(*(f"next_{name}" for name in columns))
    indexed_df = base_df.select(
        F.struct("*").alias("row"),
        _find_range_index(F.col("doc_id"), range_starts, len(min_ids)).alias("home"),
    )
    is_range_start = F.col("row.doc_id").eqNullSafe(F.get(range_starts, "home"))
    replicated_df = indexed_df.withColumn(
        "is_copy", F.explode(F.sequence(F.lit(0), is_range_start.cast("int")))
    )
    assigned_df = replicated_df.withColumn(
        "range_no", F.pmod(F.col("home") - F.col("is_copy"), F.lit(len(min_ids)))
    )
    window = Window.partitionBy("range_no").orderBy(
        "is_copy", "row.doc_id", *(f"row.{name}" for name in columns)
    )
    lead_cols = {f"next_{name}": F.lead(f"row.{name}").over(window) for name in columns}
    with_next_df = assigned_df.repartitionById(len(min_ids), "range_no").withColumns(
        lead_cols
    )
    return with_next_df.filter("is_copy = 0").select("row.*", *lead_cols)


def _find_range_index(key: Column, range_starts: Column, n_ranges: int) -> Column:
    """Binary search for the index of the last range start that is less than or equal to ``key``."""
    steps = F.lit([2**power for power in reversed(range(n_ranges.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(range_starts, idx + step) <= key, idx + step
        ).otherwise(idx),
    )
