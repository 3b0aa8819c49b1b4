"""Jobs that process uploaded workbooks or archived sheets.

Workbooks are read from the ``workbooks`` table, or from the files under ``workbook_dir`` if it is set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.functions.text import file_jurisdiction
from lotline.operators import city, county, sheets
from lotline.operators.density import Measurement
from lotline.operators.intake import (
    IngestionResult,
    ingest_city_reports,
    ingest_county_exports,
    pack_extra_columns,
)
from lotline.operators.lookup import Lookup
from lotline.operators.quality import warn_if_any
from lotline.operators.summaries import summarize_run
from lotline.plans.annual import analyse_permits
from lotline.plans.cleaning import PROCESSED_TABLE
from lotline.plans.inputs import InputTables
from lotline.plans.publishing import DensityTable, ReportTables, checkpoint_with_years
from lotline.plans.report_files import load_reports, write_reports
from lotline.rules import DEFAULT_RULES, Rules
from lotline.runtime import checkpoint, run_in_parallel
from lotline.sources.store import CSV, Store, collect_distinct_years
from lotline.sources.workbooks import parse_first_sheets, get_unreadable_files

_CITY_RESULT_COLUMNS = "source_file permit_number geocode year permit_issued_date address permit_type dwellings".split()


def load_sheets(inputs: InputTables, jurisdiction: str | None = None) -> DataFrame:
    workbooks = inputs.workbooks()
    if jurisdiction:
        workbooks = workbooks.filter(file_jurisdiction("source_file") == jurisdiction)
    return checkpoint(parse_first_sheets(workbooks))


def write_rejects(
    store: Store, ingestion: IngestionResult, keep_other_files: bool = False
) -> None:
    """Overwrite the rejected file and line tables. With ``keep_other_files``, replace only the ingested files' rows."""

    def write_table(table: str, df: DataFrame) -> None:
        if keep_other_files and store.has(table):
            df = df.unionByName(
                checkpoint(
                    ingestion.files.join(store.read(table, df.schema), "left_anti")
                )
            )
        store.write(table, df)

    run_in_parallel(
        store.spark,
        lambda: write_table("refused_files", ingestion.refused_files),
        lambda: write_table("rejected", ingestion.rejected_lines),
    )


def ingest_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Parse the first sheet of each workbook into a table of cells, and record unreadable files."""
    store = Store.open(spark, out_dir).within("workbooks")
    sheet_rows = load_sheets(InputTables(spark, data_dir, workbook_dir=workbook_dir))
    cells, _ = run_in_parallel(
        spark,
        lambda: store.keep("cells", sheets.explode_cells(sheet_rows)),
        lambda: store.write("unreadable", get_unreadable_files(sheet_rows)),
    )
    return cells


def _write_city_csv(
    inputs: InputTables, store: Store
) -> tuple[IngestionResult, DataFrame]:
    ingestion = ingest_city_reports(load_sheets(inputs, "city"), inputs.rules)
    written, _ = run_in_parallel(
        inputs.spark,
        lambda: write_reports(store, ingestion, inputs.years),
        lambda: write_rejects(store, ingestion, keep_other_files=True),
    )
    return ingestion, written


def _write_county_csv(inputs: InputTables, store: Store) -> DataFrame:
    ingestion = ingest_county_exports(load_sheets(inputs, "county"), inputs.rules)

    def write_permits() -> DataFrame:
        permits = checkpoint(city.filter_by_issue_year(ingestion.permits, inputs.years))
        sort_columns = ("permit_issued_date", "source_file", "row_no")
        store.replace_years(PROCESSED_TABLE, permits, inputs.years, CSV, sort_columns)
        return permits

    return run_in_parallel(
        inputs.spark, write_permits, lambda: write_rejects(store, ingestion)
    )[0]


def city_workbooks_to_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Convert each city report to a CSV of residential permits, rejecting malformed or multi-year reports."""
    store = Store.open(spark, out_dir).within("city_workbooks")
    return _write_city_csv(
        InputTables(spark, data_dir, workbook_dir=workbook_dir), store
    )[1].select(*_CITY_RESULT_COLUMNS)


def county_workbooks_to_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Convert county exports to CSVs of new-housing permits, partitioned by year and sorted oldest first."""
    store = Store.open(spark, out_dir).within("county_workbooks")
    return _write_county_csv(
        InputTables(spark, data_dir, workbook_dir=workbook_dir), store
    )


def process_county_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_dir: str | None = None,
    years: Sequence[int] | None = None,
    layer_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build yearly summaries from county workbooks: clean, combine, geocode, compute density, aggregate and reconcile.

    Permits are deduplicated across all exports. ``n_files`` is the number of exports that contribute to each year.
    """
    inputs = InputTables(
        spark, data_dir, rules, years, layer_dir, workbook_dir=workbook_dir
    )
    store = Store.open(spark, out_dir)
    folder = "county_workbooks"
    written = _write_county_csv(inputs, store.within(folder))
    loaded = store.read(f"{folder}/{PROCESSED_TABLE}", written.schema, CSV)
    permits = county.filter_identifiable_permits(
        loaded if years is None else loaded.filter(F.col("year").isin(*years))
    )
    file_counts = (
        county.filter_identifiable_permits(written)
        .groupBy("year")
        .agg(F.count_distinct("source_file").alias("n_files"))
    )
    return analyse_permits(inputs, store, "county", permits, folder=folder).join(
        file_counts, "year"
    )


def process_city_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_dir: str | None = None,
    years: Sequence[int] | None = None,
    layer_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    correction_dir: str | None = None,
) -> DataFrame:
    """Build a summary of each city workbook: clean, geocode, compute density, aggregate and reconcile.

    Each report is aggregated separately and overwrites its own earlier output; other reports' rows are preserved.
    If ``correction_dir`` is set, its correction files are applied before geocoding.
    """
    inputs = InputTables(
        spark, data_dir, rules, years, layer_dir, correction_dir, workbook_dir
    )
    store = Store.open(spark, out_dir).within("city_workbooks")
    (permits, tables), gazetteer, parcels = run_in_parallel(
        spark,
        lambda: _load_city_reports(inputs, store),
        inputs.gazetteer,
        inputs.parcel_grid,
    )
    geocoded = checkpoint(
        gazetteer.locate(inputs.corrected(permits) if correction_dir else permits)
    )

    def write_density_and_summarize() -> DataFrame:
        density = DensityTable.prepare(
            Measurement.of(geocoded, parcels, ("source_file", *city.PERMIT_KEY))
        )
        totals = summarize_run(density.measured.permits, ["source_file", "year"]).drop(
            "review_permits"
        )
        return run_in_parallel(
            spark, lambda: checkpoint(totals), lambda: density.write(tables)
        )[0]

    summary, _ = run_in_parallel(
        spark,
        write_density_and_summarize,
        lambda: tables.write_located(permits, geocoded),
    )
    tables.write("summary", summary)
    warn_if_any(
        summary.filter("NOT balanced").select("source_file"),
        "Reports whose size classes don't add up",
    )
    return summary


def _load_city_reports(
    inputs: InputTables, store: Store
) -> tuple[DataFrame, ReportTables]:
    """Write the processed CSV and read it back. Return the permits and the output tables for these reports."""
    ingestion, written = _write_city_csv(inputs, store)
    permits, years = checkpoint_with_years(
        pack_extra_columns(
            load_reports(store, written).drop("report"), ingestion.further
        )
    )
    years = (
        sorted({*years, *_get_stored_report_years(store, ingestion.files)})
        if inputs.years is None
        else inputs.years
    )
    return permits, ReportTables(store, years, ingestion.files)


def _get_stored_report_years(store: Store, reports: Lookup) -> list[int]:
    if not store.has("permits"):
        return []
    return collect_distinct_years(
        reports.join(
            store.read("permits", StructType.fromDDL("source_file string, year int")),
            "semi",
        )
    )


def promote_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label archived sheet cells using each file's header row, dropping banners and blank rows and columns."""
    return sheets.promote_headers(InputTables(spark, data_dir).table("sheet_rows"))


def check_sheet_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived sheet's columns with those required for cleaning, to detect schema drift early."""
    return sheets.build_layout_report(InputTables(spark, data_dir).table("sheet_rows"))
