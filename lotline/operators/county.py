"""Extract new-housing permits from the county's permit exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.permits import (
    keyword_dwellings,
    keyword_pattern,
    first_housing_keyword,
)
from lotline.functions.text import report_timestamp
from lotline.operators.frames import (
    number_rows,
    with_costly_column,
    filter_with_reasons,
)
from lotline.operators.lookup import Lookup
from lotline.rules import DEFAULT_RULES, Rules
from lotline.runtime import run_in_parallel

# Export columns required for cleaning.
EXPORT_COLUMNS = (
    "permit_id",
    "geo_code",
    "issued_date",
    "property_address",
    "type_of_work",
    "description",
    "property_city",
)


def _null_if_missing(column: str, rules: Rules) -> Column:
    """Replace missing-value markers in the column with null."""
    null_markers = F.lit(list(rules.missing_marks)).cast("array<string>")
    return F.when(~F.array_contains(null_markers, F.col(column)), F.col(column))


def rejected_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return raw lines with a missing town or unparseable date, adding ``reasons``. Blank lines are not rejected."""
    normalized = {column: _null_if_missing(column, rules) for column in EXPORT_COLUMNS}
    reject_conditions = {
        "no_town": normalized["property_city"].isNull()
        & F.coalesce(*normalized.values()).isNotNull(),
        "bad_date": normalized["issued_date"].isNotNull()
        & report_timestamp("issued_date").isNull(),
    }
    return filter_with_reasons(lines, reject_conditions)


def clean_permits(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Return one cleaned row per new-housing line in the configured towns, passing through the ``keep`` columns.

    Supports batch and streaming input. Exports have no dwelling count, so it is inferred from the first keyword in
    the description.
    """
    housing = lines.withColumns(
        {column: _null_if_missing(column, rules) for column in EXPORT_COLUMNS}
    ).filter(
        (F.col("type_of_work") == rules.county_work_type)
        & F.lower("property_city").isin(*rules.county_towns)
        & F.col("description").rlike(keyword_pattern(rules, rules.whole_word_keywords))
    )
    with_dates = with_costly_column(
        housing, "permit_issued_date", report_timestamp("issued_date")
    )
    with_dwellings = with_dates.withColumn(
        "dwellings",
        keyword_dwellings(first_housing_keyword("description", rules), rules),
    )
    return with_dwellings.filter(
        "issued_date IS NULL OR permit_issued_date IS NOT NULL"
    ).selectExpr(
        *keep,
        "year(permit_issued_date) AS year",
        "permit_id AS permit_number",
        "replace(geo_code, '-', '') AS geocode",
        "permit_issued_date",
        "upper(property_address) AS address",
        "dwellings",
        "dwellings IS NULL AS needs_review",
        "type_of_work AS permit_type",
        "description",
        "property_city AS city",
    )


def filter_identifiable_permits(permits: DataFrame) -> DataFrame:
    """Keep rows with a non-null permit number and year."""
    return permits.filter("permit_number IS NOT NULL AND year IS NOT NULL")


def combine_exports(permits: DataFrame) -> DataFrame:
    """Number the cleaned lines from every ``source_system`` by date within each year, without deduplicating.

    Adds ``sort_position`` and an ``in_both`` flag for permit numbers exported by more than one system.
    """
    permit_sources = (
        permits.filter("permit_number IS NOT NULL")
        .select("permit_number", "source_system")
        .distinct()
    )
    multi_source = (
        permit_sources.groupBy("permit_number")
        .agg((F.count("*") > 1).alias("in_both"))
        .filter("in_both")
    )
    multi_source_lookup, numbered = run_in_parallel(
        permits.sparkSession,
        lambda: Lookup.build(multi_source, "permit_number"),
        lambda: number_rows(
            permits, ["year"], ["permit_issued_date", "line_id"], "sort_position"
        ),
    )
    return multi_source_lookup.join(numbered).selectExpr(
        *numbered.columns, "in_both IS NOT NULL AS in_both"
    )


def find_ambiguous_keyword_matches(
    permits: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Permits whose keyword is only part of a word ('transfer shed') or is contradicted ('2400 sf duplex')."""
    whole_word_matches = F.regexp_extract_all(
        "description", F.lit(keyword_pattern(rules, whole_words=True))
    )
    with_keywords = with_costly_column(
        permits, "words", F.transform(whole_word_matches, lambda word: F.lower(word))
    )
    has_conflict = F.exists(
        "words",
        lambda word: ~keyword_dwellings(word, rules).eqNullSafe(F.col("dwellings")),
    )
    flagged = with_keywords.withColumns(
        {
            "keyword": first_housing_keyword("description", rules),
            "word_keyword": F.get("words", 0),
            "doubt": F.when(F.size("words") == 0, "no_whole_word").when(
                has_conflict, "conflict"
            ),
        }
    )
    return flagged.filter("doubt IS NOT NULL").drop("words")
