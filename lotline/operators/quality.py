"""Data quality checks on keys and totals, with helpers to fail or warn on violations."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.permits import is_parcel_id, repaired_parcel_id
from lotline.operators.city import PERMIT_KEY
from lotline.operators.lookup import Lookup

log = logging.getLogger(__name__)

_MAX_EXAMPLES = 50


class DataQualityError(ValueError):
    """Raised when a data quality check finds violations in strict mode."""


def _describe_violations(violations: DataFrame, description: str) -> str | None:
    """Return a message with the violation count and example rows, or None if there are no violations."""
    examples = violations.orderBy(*violations.columns).take(_MAX_EXAMPLES)
    if not examples:
        return None
    count = len(examples) if len(examples) < _MAX_EXAMPLES else violations.count()
    examples_text = "; ".join(" ".join(map(str, row)) for row in examples)
    return f"{description} ({count}): {examples_text}{'; ...' if count > len(examples) else ''}"


def fail_if_any(violations: DataFrame, description: str) -> None:
    if message := _describe_violations(violations, description):
        raise DataQualityError(message)


def warn_if_any(violations: DataFrame, description: str) -> None:
    if message := _describe_violations(violations, description):
        log.warning(message)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate values of a string key with their row counts, ignoring nulls and empty strings."""
    counts = (
        df.filter(F.col(key) != "")
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.filter("n_rows > 1")


def propose_geocode_repairs(raw_geocodes: DataFrame, parcels: DataFrame) -> DataFrame:
    """Propose a repair for each malformed ``raw_geocode`` per ``jurisdiction`` and flag whether it matches a parcel."""
    repairs = (
        raw_geocodes.filter(~is_parcel_id(F.col("raw_geocode")))
        .groupBy("jurisdiction", "raw_geocode")
        .agg(F.count_distinct("line_id").alias("n_lines"))
        .select(
            "jurisdiction",
            "raw_geocode",
            repaired_parcel_id("raw_geocode").alias("repaired_geocode"),
            "n_lines",
        )
    )
    parcel_ids = parcels.selectExpr(
        "parcelid AS repaired_geocode", "true AS known"
    ).distinct()
    joined = Lookup.build(parcel_ids, "repaired_geocode").join(repairs)
    return joined.selectExpr(*repairs.columns, "known IS NOT NULL AS finds_parcel")


def find_cross_jurisdiction_duplicates(register: DataFrame, max_days: int) -> DataFrame:
    """Match county permits to city permits by geocode within ``max_days``, returning the count and nearest match.

    To avoid a pairwise join, permits are aggregated to one row per geocode and day before applying a sliding window.
    Even a skewed geocode with a third of all permits puts at most one row per day in its window partition.
    """
    permits = register.filter("geocode != ''").withColumn(
        "day", F.unix_date("issued_on")
    )
    daily = permits.groupBy("geocode", "day").agg(
        F.expr("count_if(jurisdiction = 'city') AS n_city"),
        F.expr(
            "min(IF(jurisdiction = 'city', struct(day, permit_number, year, dwellings), NULL)) AS first_city"
        ),
        F.expr("bool_or(jurisdiction = 'county') AS has_county"),
    )
    day_window = Window.partitionBy("geocode").orderBy("day")
    windowed = daily.withColumns(
        {
            "n_candidates": F.sum("n_city").over(
                day_window.rangeBetween(-max_days, max_days)
            ),
            "earlier": F.max("first_city").over(day_window.rangeBetween(-max_days, 0)),
            "later": F.min("first_city").over(day_window.rangeBetween(0, max_days)),
        }
    )
    nearest = "IF(earlier IS NULL OR later.day - day < day - earlier.day, later, earlier) AS nearest"
    matches = windowed.filter("has_county AND n_candidates > 0").selectExpr(
        "geocode", "day", "n_candidates", nearest
    )
    matched = Lookup.build(matches, "geocode", "day").join(
        permits.filter("jurisdiction = 'county'"), "inner"
    )
    return matched.selectExpr(
        *PERMIT_KEY,
        "geocode",
        "n_candidates",
        "nearest.year AS city_year",
        "nearest.permit_number AS city_permit_number",
        "day - nearest.day AS days_apart",
        "coalesce(dwellings = nearest.dwellings, false) AS same_dwellings",
    )
