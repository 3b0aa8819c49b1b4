"""Parse spreadsheet rows (``source_file``, ``row_no``, ``cells``) using each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import file_name
from lotline.operators import county
from lotline.operators.frames import union_all, with_costly_column
from lotline.operators.lookup import Lookup

CITY_HEADER_ROW = 5
COUNTY_HEADER_ROW = 1
# City report columns required by the cleaning step.
CITY_COLUMNS = (
    "permit_number",
    "geocode",
    "permit_issued_date",
    "address",
    "subtype",
    "number_of_dwellings",
)


def _is_city_file() -> Column:
    return file_name("source_file").startswith("city_")


def header_row_no() -> Column:
    return F.when(_is_city_file(), CITY_HEADER_ROW).otherwise(COUNTY_HEADER_ROW)


def parse_header_columns(header_cells: str) -> Column:
    """Return the normalized ``name`` and ``position`` of each named column, keeping the leftmost of any duplicates."""
    names_sql = f"transform({header_cells}, cell -> replace(lower(cell), ' ', '_'))"
    return F.expr(
        f"""
        transform(array({names_sql}), names -> transform(
          filter(array_distinct(names), name -> name != ''),
          name -> named_struct('name', name, 'position', int(array_position(names, name)) - 1)))[0]"""
    )


def explode_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its 1-based ``col_no``."""
    cells = sheet_rows.selectExpr(
        "source_file", "row_no", "posexplode(cells) AS (position, cell_value)"
    )
    return cells.filter("cell_value != ''").selectExpr(
        "source_file", "row_no", "position + 1 AS col_no", "cell_value"
    )


def extract_data_rows(sheet_rows: DataFrame, headers: Lookup) -> DataFrame:
    """Map rows below each file's header to its ``columns`` as ``fields``, dropping rows where all of them are null."""
    data_rows = headers.join(
        sheet_rows.filter(F.col("row_no") > header_row_no()), "inner"
    )
    fields = F.expr(
        "transform(columns, c -> struct(c.name AS column_name, get(cells, c.position) AS cell_value))"
    )
    return with_costly_column(data_rows, "fields", fields).filter(
        "array_max(fields.cell_value) IS NOT NULL"
    )


def _build_header_lookup(sheet_rows: DataFrame) -> Lookup:
    header_rows = sheet_rows.filter(F.col("row_no") == header_row_no()).distinct()
    return Lookup.build(
        header_rows.select(
            "source_file", parse_header_columns("cells").alias("columns")
        ),
        "source_file",
    )


def promote_headers(sheet_rows: DataFrame) -> DataFrame:
    """Deduplicate the input and return one row per data row and named column, regardless of a file's column order."""
    data_rows = extract_data_rows(
        sheet_rows.distinct(), _build_header_lookup(sheet_rows)
    )
    return data_rows.select("source_file", "row_no", F.inline("fields"))


def build_layout_report(sheet_rows: DataFrame) -> DataFrame:
    """Report each file's data row count and its missing, extra and empty columns."""
    headers = _build_header_lookup(sheet_rows)
    non_null_fields = extract_data_rows(sheet_rows.distinct(), headers).selectExpr(
        "source_file",
        "posexplode(filter(fields, field -> field.cell_value IS NOT NULL).column_name) AS (n, filled)",
    )
    file_stats = (
        union_all(sheet_rows.select("source_file"), headers.table, non_null_fields)
        .groupBy("source_file")
        .agg(
            F.expr("count_if(n = 0) AS n_lines"),
            F.expr("flatten(collect_set(columns.name)) AS named"),
            F.collect_set("filled").alias("filled"),
        )
    )
    required = F.when(_is_city_file(), F.lit(list(CITY_COLUMNS))).otherwise(
        F.lit(list(county.EXPORT_COLUMNS))
    )
    report = file_stats.select(
        "source_file",
        "n_lines",
        format_name_difference(required, "named").alias("missing_columns"),
        format_name_difference("named", required).alias("extra_columns"),
        format_name_difference("named", "filled").alias("empty_columns"),
    )
    return report.selectExpr("*", "missing_columns = '' AS conforms")


def format_name_difference(names: str | Column, excluded: str | Column) -> Column:
    """Return the ``names`` not in ``excluded`` as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_except(names, excluded)), ",")
