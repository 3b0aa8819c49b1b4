"""Processed CSV output for city reports, one partition each: ``processed/year=<year>/report=<name>_<digest>``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.sql import quoted
from lotline.functions.text import file_name
from lotline.operators import city
from lotline.operators.intake import IngestionResult
from lotline.plans.cleaning import PROCESSED_TABLE
from lotline.runtime import checkpoint, get_shuffle_partitions
from lotline.sources import files
from lotline.sources.store import CSV, Store

_DIGEST_LENGTH = 16
# Directory names are limited to 255 bytes, and a character takes up to four bytes.
_MAX_NAME_LENGTH = 50


def write_reports(
    store: Store, ingestion: IngestionResult, years: Sequence[int] | None
) -> DataFrame:
    """Overwrite each ingested report's CSV for ``years`` (all years if None) and return the rows written.

    Stale partitions are cleared when a report is now rejected, has no permits left or has moved to another year.
    """
    permits = checkpoint(
        city.filter_by_issue_year(ingestion.permits, years).withColumn(
            "report", _report_name()
        )
    )
    if store.has(PROCESSED_TABLE):
        existing = _list_report_folders(store).join(
            ingestion.files.table.select(_path_digest()), "digest", "left_semi"
        )
        existing = (
            existing if years is None else existing.filter(F.col("year").isin(*years))
        )
        for stale in existing.join(
            _places(permits), ["year", "digest"], "left_anti"
        ).toLocalIterator():
            store.write(stale.folder, permits.drop("year", "report").limit(0), CSV)
    # Range partitioning keeps a small report in one task and splits a large one across several.
    partitioned = permits.repartitionByRange(
        get_shuffle_partitions(store.spark), "report", *city.PERMIT_ROW_KEY
    )
    store.replace_partitions(PROCESSED_TABLE, partitioned, ["year", "report"], CSV)
    return permits


def load_reports(store: Store, written: DataFrame) -> DataFrame:
    """Read only the partitions ``write_reports`` wrote, with the same schema. Other runs' schemas may differ."""
    folders = (
        _list_report_folders(store)
        .join(_places(written), ["year", "digest"], "left_semi")
        .collect()
    )
    if not folders:
        return store.empty(written.schema)
    reader = store.spark.read.options(
        **CSV.read_options, basePath=store.path(PROCESSED_TABLE)
    ).schema(written.schema)
    loaded = reader.csv([store.path(row.folder) for row in folders]).select(
        *map(quoted, written.columns)
    )
    # The scan creates a task for every few files, however small. Rebalance so downstream tasks scale with data size.
    return loaded.hint("rebalance", "year", "permit_number")


def _report_name() -> Column:
    stem = F.regexp_replace(file_name("source_file"), r"\.[^.]*\z", "")
    return F.concat(
        F.left(stem, F.lit(_MAX_NAME_LENGTH)), F.lit("_processed_"), _path_digest()
    )


def _path_digest() -> Column:
    """Hash the source path to distinguish files with the same name in different directories."""
    return F.left(F.sha2("source_file", 256), F.lit(_DIGEST_LENGTH)).alias("digest")


def _places(permits: DataFrame) -> DataFrame:
    return permits.select("year", _path_digest()).distinct()


def _list_report_folders(store: Store) -> DataFrame:
    paths = files.glob_paths(
        store.spark, store.path(f"{PROCESSED_TABLE}/year=*/report=*")
    )
    return store.spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    ).selectExpr(
        "substring_index(path, '/', -3) AS folder",
        "int(regexp_extract(folder, 'year=(-?[0-9]+)')) AS year",
        f"right(folder, {_DIGEST_LENGTH}) AS digest",
    )
