"""Validate and clean uploaded workbooks. Files are accepted or rejected independently, but share one query plan."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.sql import quoted
from lotline.functions.text import file_jurisdiction, report_timestamp
from lotline.operators import city, county
from lotline.operators.frames import with_costly_column
from lotline.operators.lookup import Lookup
from lotline.operators.sheets import (
    CITY_COLUMNS,
    header_row_no,
    extract_data_rows,
    parse_header_columns,
    format_name_difference,
)
from lotline.rules import DEFAULT_RULES, Rules
from lotline.runtime import checkpoint

# County export headers must match these names exactly.
COUNTY_HEADERS = tuple(
    column.replace("_", " ").title() for column in county.EXPORT_COLUMNS
)

# Column limit for Spark's CSV reader.
_MAX_CSV_COLUMNS = 20_000
# Columns added during cleaning. A colliding report column gets a suffix with a space, which no parsed header contains.
_RESERVED_COLUMN_NAMES = "source_file line_id year permit_type dwellings city first_line reasons report".split()
_RESERVED_COLUMN_NAMES += (
    "outcome reason report_year further_columns _bucket _ways _salt".split()
)


@dataclass(frozen=True)
class IngestionResult:
    """The result of ingesting a set of workbooks.

    ``files`` has one row per workbook, with its ``outcome`` ('loaded', 'unreadable', 'missing_columns' or
    'not_one_year') and any rejection ``reason``. ``permits`` holds the cleaned rows of the loaded files, with a string
    column for each extra header listed in ``further``.
    """

    files: Lookup
    rejected_lines: DataFrame
    permits: DataFrame
    further: Sequence[str] = ()

    @property
    def refused_files(self) -> DataFrame:
        return self.files.table.filter("outcome != 'loaded'").select(
            "source_file", "outcome", "reason"
        )


def _validate_headers(
    sheets: DataFrame, jurisdiction: str, missing_columns: Column
) -> Lookup:
    """Return one row per file in the jurisdiction, setting ``outcome`` if it is unreadable or lacks required columns."""
    jurisdiction_sheets = sheets.filter(
        file_jurisdiction("source_file") == jurisdiction
    )
    files = (
        jurisdiction_sheets.filter(
            F.isnull("row_no") | (F.col("row_no") == header_row_no())
        )
        .groupBy("source_file")
        .agg(
            F.max("problem").alias("problem"),
            F.expr("coalesce(max(cells), array()) AS header"),
        )
        .withColumn("columns", parse_header_columns("header"))
        .withColumn("missing", missing_columns)
    )
    validated = files.selectExpr(
        "source_file",
        "columns",
        "header",
        "CASE WHEN problem IS NOT NULL THEN 'unreadable' WHEN missing != '' THEN 'missing_columns' END AS outcome",
        "CASE WHEN problem IS NOT NULL THEN problem WHEN missing != '' THEN 'lacks ' || missing END AS reason",
    )
    return Lookup.build(validated, "source_file")


def pack_extra_columns(df: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    """Pack the extra columns into one JSON object, for tables whose schema must not depend on the reports."""
    extra_json = (
        F.to_json(F.struct(*map(quoted, extra_columns)))
        if extra_columns
        else F.lit("{}")
    )
    return df.withColumn("further_columns", F.nullif(extra_json, F.lit("{}"))).drop(
        *extra_columns
    )


def _map_extra_columns(headers: DataFrame) -> dict[str, str]:
    """Map each non-required column in the accepted headers to its output column name."""
    names = (
        headers.filter("outcome IS NULL")
        .select(F.explode("columns.name").alias("name"))
        .distinct()
    )
    extra_names = sorted(
        row.name
        for row in names.filter(~F.col("name").isin(*CITY_COLUMNS)).take(
            _MAX_CSV_COLUMNS + 1
        )
    )
    if len(extra_names) > _MAX_CSV_COLUMNS:
        raise ValueError(
            f"The reports name over {_MAX_CSV_COLUMNS} different columns; process fewer at a time."
        )
    return {
        name: f"{name} in report" if name in _RESERVED_COLUMN_NAMES else name
        for name in extra_names
    }


def _extract_city_lines(
    sheets: DataFrame, headers: Lookup, extra_column_map: dict[str, str]
) -> DataFrame:
    """Extract lines from the reports that have all required columns, using the sheet row number as ``line_id``."""
    column_map = {name: name for name in CITY_COLUMNS} | extra_column_map
    data_rows = (
        extract_data_rows(sheets, headers)
        .filter("outcome IS NULL")
        .withColumn("by_name", F.map_from_entries("fields"))
    )
    lines = data_rows.select(
        "source_file",
        F.col("row_no").alias("line_id"),
        *(
            F.try_element_at("by_name", F.lit(name)).alias(column)
            for name, column in column_map.items()
        ),
    )
    return lines.withColumn(
        "permit_issued_date", report_timestamp("permit_issued_date")
    )


def _validate_report_years(files: DataFrame, report_years: DataFrame) -> DataFrame:
    """Check that each file not yet rejected covers exactly one year, setting ``outcome`` and, if so, ``report_year``."""
    with_year_counts = files.join(report_years, "source_file", "left").fillna(
        {"n_years": 0}
    )
    return with_year_counts.selectExpr(
        "source_file",
        "coalesce(outcome, IF(n_years = 1, 'loaded', 'not_one_year')) AS outcome",
        "coalesce(reason, IF(n_years = 1, NULL, 'has lines of ' || n_years || ' years')) AS reason",
        "IF(n_years = 1, first_year, NULL) AS report_year",
    )


def ingest_city_reports(
    sheets: DataFrame, rules: Rules = DEFAULT_RULES
) -> IngestionResult:
    """Clean each city report from ``parse_first_sheets`` independently, rejecting it unless it covers exactly one year.

    Extra columns are passed through as strings. When lines are merged, each takes its first populated value.
    """
    headers = _validate_headers(
        sheets,
        "city",
        format_name_difference(F.lit(list(CITY_COLUMNS)), "columns.name"),
    )
    extra_column_map = _map_extra_columns(headers.table)
    lines = checkpoint(_extract_city_lines(sheets, headers, extra_column_map))
    file_outcomes = Lookup.build(
        _validate_report_years(headers.table, city.get_years_per_report(lines, rules)),
        "source_file",
    )
    accepted = file_outcomes.join(
        city.filter_residential_lines(lines, rules), "inner"
    ).filter("outcome = 'loaded'")
    extra_columns = list(extra_column_map.values())
    permits = city.merge_lines(
        accepted, ("source_file", *city.PERMIT_ROW_KEY), extra_columns
    )
    rejected = pack_extra_columns(city.rejected_lines(lines), extra_columns)
    return IngestionResult(
        file_outcomes,
        rejected,
        permits.withColumn("city", F.lit(rules.city_name)),
        extra_columns,
    )


def ingest_county_exports(
    sheets: DataFrame, rules: Rules = DEFAULT_RULES
) -> IngestionResult:
    """Clean the county exports from ``parse_first_sheets``. Lines are keyed by ``source_file`` and ``row_no``."""
    headers = _validate_headers(
        sheets, "county", format_name_difference(F.lit(list(COUNTY_HEADERS)), "header")
    )
    data_rows = headers.join(
        sheets.filter(F.col("row_no") > header_row_no()), "inner"
    ).filter("outcome IS NULL")
    fields = [
        F.expr(
            f"get(cells, int(array_position(header, '{header_name}')) - 1) AS {column}"
        )
        for column, header_name in zip(
            county.EXPORT_COLUMNS, COUNTY_HEADERS, strict=True
        )
    ]
    lines = with_costly_column(data_rows, "line", F.struct(*fields)).select(
        "source_file", "row_no", "line.*"
    )
    files = headers.table.selectExpr(
        "source_file", "coalesce(outcome, 'loaded') AS outcome", "reason"
    )
    return IngestionResult(
        replace(headers, table=files),
        county.rejected_lines(lines, rules),
        county.clean_permits(lines, rules, keep=("source_file", "row_no")),
    )
