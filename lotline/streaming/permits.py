"""Streaming jobs that incrementally update the permit tables.

No stream uses a watermark: lines can arrive years late and must not be dropped. Rerunning a job with the same
``out_dir`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.functions.text import file_jurisdiction
from lotline.operators import city, county, overrides
from lotline.operators.frames import union_all
from lotline.operators.intake import (
    ingest_city_reports,
    ingest_county_exports,
    pack_extra_columns,
)
from lotline.operators.locating import (
    LOCATION_COLUMNS,
    LOCATION_SCHEMA,
    get_unlocated_rows,
)
from lotline.operators.lookup import Lookup
from lotline.plans.inputs import InputTables
from lotline.runtime import checkpoint, run_in_parallel
from lotline.sources.workbooks import (
    list_empty_files,
    parse_first_sheets,
    stream_workbook_folder,
)
from lotline.streaming.running import (
    MAX_FILES_PER_BATCH,
    deduplicate_stream,
    open_stream_store,
    run_available,
    read_table_stream,
)
from lotline.streaming.sinks import KeyedTable, append_batch

_FILE_LOG_SCHEMA = (
    "source_file string, jurisdiction string, outcome string, n_rows bigint"
)
_CORRECTED_SCHEMA = """
    year int, permit_number string, old_geocode string, override_line_id bigint, address string, geocode string,
    dwellings int, removed boolean"""


def stream_workbook_inbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Ingest each uploaded workbook once, append its permits to a year-partitioned table, and return the file log."""
    store = open_stream_store(spark, data_dir, out_dir, "workbooks")
    if workbook_dir:
        uploads = stream_workbook_folder(spark, workbook_dir, MAX_FILES_PER_BATCH)
    else:
        uploads = read_table_stream(store, data_dir, "workbooks")

    def ingest_batch(workbooks: DataFrame, batch_id: int) -> None:
        tagged = workbooks.withColumn("jurisdiction", file_jurisdiction("source_file"))
        sheets = checkpoint(
            parse_first_sheets(tagged.filter("jurisdiction IS NOT NULL"))
        )
        results = run_in_parallel(
            spark,
            lambda: ingest_city_reports(sheets),
            lambda: ingest_county_exports(sheets),
        )
        permits = union_all(
            *(pack_extra_columns(result.permits, result.further) for result in results)
        )
        permits = checkpoint(
            permits.withColumn("jurisdiction", file_jurisdiction("source_file"))
        )
        files = union_all(
            tagged.select("source_file"),
            *(result.files.table for result in results),
            permits
        )
        file_log = files.groupBy(
            "source_file", file_jurisdiction("source_file").alias("jurisdiction")
        ).agg(
            F.expr("coalesce(max(outcome), 'ignored') AS outcome"),
            F.count(files["jurisdiction"]).alias("n_rows"),
            F.max("reason").alias("reason"),
        )
        run_in_parallel(
            spark,
            lambda: append_batch(
                store,
                "permits",
                permits.hint("rebalance", "year"),
                batch_id,
                by=["year"],
            ),
            lambda: append_batch(store, "files", file_log, batch_id),
        )

    run_available(store, "inbox", uploads, ingest_batch)
    if workbook_dir:
        # Spark's file source skips zero-byte files, so ingest them in separate batches with decreasing negative IDs.
        file_log = store.read(
            "files", StructType.fromDDL("source_file string, batch_id bigint")
        )
        skipped = checkpoint(
            list_empty_files(spark, workbook_dir).join(
                file_log, "source_file", "left_anti"
            )
        )
        if not skipped.isEmpty():
            ingest_batch(
                skipped.withColumn("content", F.lit(b"")),
                min(file_log.agg(F.min("batch_id")).first()[0] or 0, 0) - 1,
            )
    return store.read("files", StructType.fromDDL(_FILE_LOG_SCHEMA))


def stream_city_permits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return the cleaned city permits table, handling amendments, duplicates and late-arriving lines."""
    store = open_stream_store(spark, data_dir, out_dir, "city_permits")
    lines = read_table_stream(store, data_dir, "city_lines")
    columns = (
        "line_id",
        *city.PERMIT_ROW_KEY,
        "permit_issued_date",
        "address",
        "permit_type",
        "dwellings",
        "valuation",
    )
    residential_lines = city.filter_residential_lines(lines).select(*columns)

    def merge_permit_lines(distinct_lines: DataFrame) -> DataFrame:
        return city.merge_lines(
            distinct_lines, city.PERMIT_ROW_KEY, ["valuation"], n_lines=F.count("*")
        )

    stored_lines = KeyedTable(
        store, "lines", (*city.PERMIT_KEY, "line_id"), residential_lines.schema
    )
    permits = KeyedTable(
        store,
        "permits",
        city.PERMIT_ROW_KEY,
        merge_permit_lines(residential_lines).schema,
    )

    def upsert_permits(batch_df: DataFrame, batch_id: int) -> None:
        changed_keys = Lookup.of_keys(
            stored_lines.upsert(batch_df.distinct(), batch_id), *city.PERMIT_KEY
        )
        permits.upsert(
            merge_permit_lines(stored_lines.read(batch_id, among=changed_keys)),
            batch_id,
        )

    def quarantine(rejected: DataFrame, batch_id: int) -> None:
        append_batch(store, "rejected", rejected, batch_id)

    run_in_parallel(
        spark,
        lambda: run_available(store, "permits", residential_lines, upsert_permits),
        lambda: run_available(
            store,
            "rejected",
            deduplicate_stream(city.rejected_lines(lines)),
            quarantine,
        ),
    )
    return permits.read()


def stream_locate_county(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layer_dir: str | None = None,
) -> DataFrame:
    """Clean and locate incoming county lines, append unmatched rows to a work list, and return the located table."""
    store = open_stream_store(spark, data_dir, out_dir, "county_locations")
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    lines, gazetteer = run_in_parallel(
        spark,
        lambda: read_table_stream(store, data_dir, "county_lines"),
        inputs.gazetteer,
    )
    permits = county.clean_permits(lines)

    def locate_batch(batch_df: DataFrame, batch_id: int) -> None:
        located = checkpoint(gazetteer.locate(batch_df))
        run_in_parallel(
            spark,
            lambda: append_batch(store, "located", located, batch_id),
            lambda: append_batch(
                store, "work_list", get_unlocated_rows(located), batch_id
            ),
        )

    run_available(store, "located", permits, locate_batch)
    stored = store.read(
        "located", StructType([*permits.schema, *StructType.fromDDL(LOCATION_SCHEMA)])
    )
    return stored.select(
        "line_id", "permit_number", "geocode", "address", "dwellings", *LOCATION_COLUMNS
    )


def stream_overrides(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply corrections to permits regardless of arrival order, and return the table of corrected rows.

    A stream-stream join would pair every line of a permit with every correction to it. Instead, a single aggregation
    selects one line per permit row and one correction per permit number, the latter stored under a null year.
    """
    store = open_stream_store(spark, data_dir, out_dir, "corrections")
    city_lines, override_lines = run_in_parallel(
        spark,
        lambda: read_table_stream(store, data_dir, "city_lines"),
        lambda: overrides.parse_lines(
            read_table_stream(store, data_dir, "override_lines")
        ),
    )
    candidates = union_all(
        city.filter_residential_lines(city_lines).selectExpr(
            *city.PERMIT_ROW_KEY, "struct(address, dwellings) AS line"
        ),
        override_lines.selectExpr(
            "permit_number", "struct(line_id, address, geocode) AS override"
        ),
    )
    stream = (
        candidates.filter("permit_number IS NOT NULL")
        .groupBy(*city.PERMIT_ROW_KEY)
        .agg(F.min("line").alias("line"), F.min("override").alias("override"))
    )
    selected = KeyedTable(store, "winners", city.PERMIT_ROW_KEY, stream.schema)
    corrected = KeyedTable(
        store,
        "corrected",
        (*city.PERMIT_KEY, "old_geocode"),
        StructType.fromDDL(_CORRECTED_SCHEMA),
    )

    def upsert_corrected_rows(batch_df: DataFrame, batch_id: int) -> None:
        changed_keys = (
            selected.upsert(batch_df, batch_id).select("permit_number").distinct()
        )
        active_overrides = (
            selected.read(batch_id)
            .filter("year IS NULL")
            .select("permit_number", "override.*")
        )
        corrections = overrides.build_correction_lookup(
            active_overrides.join(changed_keys, "permit_number")
        )
        permits = selected.read(batch_id, among=corrections).filter("year IS NOT NULL")
        corrected.upsert(
            overrides.apply_corrections(
                permits.select(*city.PERMIT_ROW_KEY, "line.*"), corrections
            ),
            batch_id,
        )

    run_available(store, "winners", stream, upsert_corrected_rows)
    return corrected.read()
