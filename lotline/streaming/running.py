"""Helpers for reading input tables as streams and running queries with the available-now trigger."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.runtime import (
    PARTITIONS_SETTING,
    is_local_mode,
    new_scratch_path,
    get_shuffle_partitions,
    tune_session,
)
from lotline.sources import files
from lotline.sources.store import PARQUET, Store
from lotline.sources.tables import SCHEMAS, read_table, table_path

# Minimum number of micro-batches to split a backlog into, and maximum number of files per micro-batch.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

_SPLIT_FILE_BYTES = 1 << 20
_stream_start_lock = threading.Lock()


def open_stream_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, stream_name: str
) -> Store:
    """Tune the session and open the store for a stream's tables, checkpoints and state."""
    tune_session(spark, data_dir)
    return Store.open(spark, out_dir).within(f"streams/{stream_name}")


def read_table_stream(store: Store, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream.

    A directory is streamed in place, and files added to it are picked up by the next run. A single-file table is
    first split into smaller files in its stored row order, once per store.
    """
    spark = store.spark
    path = table_path(data_dir, table_name)
    if size := files.file_size(spark, path):
        n_files = BACKLOG_BATCHES * min(
            size // _SPLIT_FILE_BYTES + 1, spark.sparkContext.defaultParallelism
        )
        path = _split_into_files(
            store, f"inbox/{table_name}", read_table(spark, path, table_name), n_files
        )
    files_per_batch = min(
        max(files.count_data_files(spark, path) // BACKLOG_BATCHES, 1),
        MAX_FILES_PER_BATCH,
    )
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _split_into_files(
    store: Store, staging_table: str, df: DataFrame, n_files: int
) -> str:
    if not store.is_complete(staging_table):
        split_options = {"maxRecordsPerFile": str(math.ceil(df.count() / n_files))}
        store.write(
            staging_table,
            df,
            replace(PARQUET, write_options=PARQUET.write_options | split_options),
        )
    return store.path(staging_table)


def deduplicate_stream(lines: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``line_id``, no matter how late the duplicates arrive.

    Spark's stateful deduplication would shuffle all copies of a line to one task, whereas an aggregation reduces them
    map-side first. ``now()`` is constant within a batch, so a line is new if its first and last seen times are equal.
    """
    timestamped = lines.select(
        "line_id", F.struct(*lines.columns).alias("line"), F.now().alias("seen_at")
    )
    is_new = F.min("seen_at") == F.max("seen_at")
    deduplicated = timestamped.groupBy("line_id").agg(
        F.any_value("line").alias("line"), is_new.alias("is_new")
    )
    return deduplicated.filter("is_new").select("line.*")


def run_available(
    store: Store,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
) -> None:
    """Call ``handler`` with each micro-batch's new or updated rows, blocking until all available data is processed.

    Offsets and state are checkpointed in the store, so the next run resumes from there. An interrupted batch is
    replayed with the same ID, which every sink in this package uses to overwrite its partial output.
    """
    scratch = Store.open(store.spark, new_scratch_path(store.spark, "stream"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream disables AQE in its session, including for queries derived from a batch. Small partitions
        # would never be coalesced nor writes rebalanced, so such a batch is reloaded in the caller's session.
        aqe_enabled = (
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        )
        handler(batch_df if aqe_enabled else scratch.keep("batch", batch_df), batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _limit_state_partitions(store.spark):
        query = writer.option(
            "checkpointLocation", store.path(f"progress/{name}")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, cap the state partitions of a stream started in this context at the number of cores.

    The count comes from the shuffle setting. State partitions can't be coalesced, and each commits files every batch.
    """
    with _stream_start_lock:
        original_partitions = get_shuffle_partitions(spark)
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(
            PARTITIONS_SETTING,
            (
                min(original_partitions, cores)
                if is_local_mode(spark)
                else original_partitions
            ),
        )
        try:
            yield
        finally:
            spark.conf.set(PARTITIONS_SETTING, original_partitions)
