"""Parse, validate and deduplicate the city's construction report lines into permit rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.permits import dwelling_count, permit_code
from lotline.functions.sql import quoted
from lotline.functions.text import dataset_name, year_in_file_name
from lotline.operators.frames import union_all, filter_with_reasons
from lotline.operators.lookup import Lookup
from lotline.rules import DEFAULT_RULES, Rules

PERMIT_KEY = ("year", "permit_number")
PERMIT_ROW_KEY = (*PERMIT_KEY, "geocode")
DETAIL_COLUMNS = ("construction_type", "description", "valuation")

# Sort order for deduplication: the first line per key supplies the values. None of these columns is ever null.
_PRECEDENCE = "address, dwellings, line_id"


def filter_by_issue_year(lines: DataFrame, years: Iterable[int] | None) -> DataFrame:
    """Keep lines issued in the given years, or all lines if ``years`` is None."""
    return lines if years is None else lines.filter(is_issued_in(years))


def is_issued_in(years: Iterable[int]) -> Column:
    """Return an issue year predicate, written as date ranges to allow Parquet predicate pushdown."""
    ranges = [
        f"permit_issued_date >= TIMESTAMP_NTZ '{year:04d}-01-01' "
        f"AND permit_issued_date <= TIMESTAMP_NTZ '{year:04d}-12-31 23:59:59.999999'"
        for year in years
    ]
    return F.expr(" OR ".join(ranges) or "false")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``year``, ``permit_type`` and ``dwellings`` (null if unparseable), and replace null addresses with ''."""
    return lines.withColumns(
        {
            "year": F.year("permit_issued_date"),
            "address": F.expr("coalesce(address, '')"),
            "permit_type": permit_code("subtype"),
            "dwellings": dwelling_count("number_of_dwellings"),
        }
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that fail validation, with an array of rejection ``reasons``."""
    reject_conditions = {
        "no_permit_number": F.isnull("permit_number"),
        "no_date": F.isnull("permit_issued_date"),
        "bad_dwellings": F.isnull(dwelling_count("number_of_dwellings")),
    }
    return filter_with_reasons(lines, reject_conditions)


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and keep those that pass validation."""
    return parse_lines(lines).filter(_is_valid_line())


def _is_valid_line() -> Column:
    return F.expr(
        "permit_number IS NOT NULL AND permit_issued_date IS NOT NULL AND dwellings IS NOT NULL"
    )


def _is_master(rules: Rules) -> Column:
    return F.col("address").contains(rules.master_marker)


def _changes_dwellings(rules: Rules) -> Column:
    """Match non-master lines with a nonzero dwelling count, including negative counts for removed dwellings."""
    return F.expr("dwellings != 0") & ~_is_master(rules)


def has_code(codes: Sequence[str]) -> Column:
    return F.col("permit_type").isin(*codes)


def filter_residential_lines(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return valid lines with a residential code that add or remove dwellings, excluding master permits."""
    return filter_valid_lines(lines).filter(
        has_code(rules.residential_codes) & _changes_dwellings(rules)
    )


def merge_lines(
    lines: DataFrame,
    keys: Sequence[str],
    detail_cols: Sequence[str] = (),
    **aggs: Column,
) -> DataFrame:
    """Deduplicate parsed lines to one row per key. Supports batch and streaming DataFrames.

    Date, address, type and dwellings come from the first line. Each of ``detail_cols`` takes its first non-null
    value, so a row may combine values from several lines. ``aggs`` specifies additional named aggregates.
    """
    first_line = F.expr(
        f"min(struct({_PRECEDENCE}, permit_issued_date, permit_type)) AS first_line"
    )
    first_values = [
        F.expr(
            f"min_by({name}, IF({name} IS NULL, NULL, struct({_PRECEDENCE}))) AS {name}"
        )
        for name in map(quoted, detail_cols)
    ]
    merged = lines.groupBy(*keys).agg(
        first_line, *first_values, *(value.alias(name) for name, value in aggs.items())
    )
    first_line_cols = [
        f"first_line.{name}"
        for name in ("permit_issued_date", "address", "permit_type", "dwellings")
    ]
    return merged.select(*keys, *first_line_cols, *map(quoted, detail_cols), *aggs)


def clean_permits(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return residential permits, deduplicated by year, permit number and geocode."""
    return merge_lines(
        filter_residential_lines(lines, rules), PERMIT_ROW_KEY, DETAIL_COLUMNS
    ).withColumn("city", F.lit(rules.city_name))


def upsert_uploaded_permits(existing: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Upsert cleaned workbook rows, which have a ``source_file`` and ``received_at``, into cleaned report rows.

    A permit takes all its rows from the latest workbook that lists it, and is then flagged as ``uploaded``.
    """
    version = F.struct("received_at", "source_file")
    latest = Lookup.build(
        uploaded.groupBy(*PERMIT_KEY).agg(F.max(version).alias("latest")), *PERMIT_KEY
    )
    updates = (
        latest.join(uploaded, "inner")
        .filter(version == F.col("latest"))
        .select(*existing.columns)
    )
    return union_all(
        updates.withColumn("uploaded", F.lit(True)),
        latest.join(existing, "left_anti").withColumn("uploaded", F.lit(False)),
    )


def get_permits_adding_dwellings(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return residential permits from lines with at least one dwelling, flagging apartments filed as commercial."""
    filed_commercial = (F.col("dwellings") >= 3) & F.col(
        "construction_type"
    ).eqNullSafe(rules.commercial_filing)
    additions = filter_residential_lines(lines, rules).filter("dwellings >= 1")
    return merge_lines(
        additions, PERMIT_ROW_KEY, filed_commercial=F.bool_or(filed_commercial)
    )


def get_permits_with_codes(
    lines: DataFrame, codes: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per year and permit for the given codes, regardless of dwelling count."""
    matching_lines = filter_valid_lines(lines).filter(
        has_code(codes) & ~_is_master(rules)
    )
    permits = merge_lines(
        matching_lines, PERMIT_KEY, ("geocode", "description", "valuation")
    )
    return permits.select(
        *PERMIT_ROW_KEY,
        *(name for name in permits.columns if name not in PERMIT_ROW_KEY),
    )


def get_years_per_report(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize issue years per report file, over lines that add or remove dwellings regardless of code."""
    eligible_year = F.when(
        _is_valid_line() & _changes_dwellings(rules), F.col("year")
    ).alias("year")
    per_year = (
        parse_lines(lines)
        .groupBy("source_file", eligible_year)
        .agg(F.count_distinct("line_id").alias("n"))
    )
    per_file = per_year.groupBy("source_file").agg(
        F.expr("sum(IF(year IS NULL, 0, n)) AS n_lines"),
        F.count("year").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    with_file_metadata = per_file.select(
        "source_file",
        dataset_name("source_file").alias("dataset"),
        year_in_file_name("source_file").alias("name_year"),
        *per_file.columns[1:],
    )
    checks = (
        "n_years = 1 AS single_year",
        "n_years = 1 AND first_year <=> name_year AS matches_name",
    )
    return with_file_metadata.selectExpr("*", *checks)
