"""Permit and dwelling aggregations by size class, jurisdiction and period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.permits import size_class
from lotline.operators import county
from lotline.operators.city import PERMIT_KEY
from lotline.operators.frames import first_row_struct, union_all

JURISDICTIONS = ("city", "county")
SUMMARY_KEY = ("year", "jurisdiction")
MEASURES = (
    "tot_permits",
    "tot_dwellings",
    "sd",
    "dup_units",
    "dup_permits",
    "md_units",
    "md_permits",
)
SUMMARY_SCHEMA = ", ".join(
    ["year int", "jurisdiction string", *(f"{measure} bigint" for measure in MEASURES)]
)

_CLASSIFIED_DWELLINGS_SQL = (
    "coalesce(sd, 0) + coalesce(dup_units, 0) + coalesce(md_units, 0)"
)


def size_class_aggregates(
    classed_by: str = "dwellings", n_permits: str = "1L"
) -> list[Column]:
    """Build the aggregates for ``MEASURES``, weighting each row by ``n_permits``. An empty class sums to null.

    ``classed_by`` is the column that determines whether a permit's dwellings count toward ``sd`` or ``md_units``.
    """

    def sum_units_sql(condition: str) -> str:
        return f"sum(IF({condition}, dwellings * {n_permits}, NULL))"

    def count_permits_sql(condition: str) -> str:
        return f"sum(IF({condition}, {n_permits}, 0L))"

    agg_exprs = (
        count_permits_sql("true"),
        sum_units_sql("true"),
        sum_units_sql(f"{classed_by} = 1"),
        sum_units_sql("dwellings = 2"),
        count_permits_sql("dwellings = 2"),
        sum_units_sql(f"{classed_by} >= 3"),
        count_permits_sql("dwellings >= 3"),
    )
    return [
        F.expr(expr).alias(name) for name, expr in zip(MEASURES, agg_exprs, strict=True)
    ]


def _is_balanced() -> Column:
    """Check whether single, duplex and multi-unit dwellings sum to the summary row's total."""
    return F.expr(
        f"coalesce(tot_dwellings, 0) = {_CLASSIFIED_DWELLINGS_SQL} AS balanced"
    )


def summarize_run(
    measured: DataFrame, keys: Sequence[str], classed_by: str = "dwellings"
) -> DataFrame:
    """Summarize measured permits by ``keys``, including geocoding quality metrics."""
    quality_metrics = {
        "unlocated_rows": "sum(unlocated_rows)",
        "measured_permits": "count_if(n_parcels > 0)",
        "sum_duac": "coalesce(sum(duac), 0D)",
        "review_permits": "count_if(dwellings IS NULL)",
    }
    totals = measured.groupBy(*keys).agg(
        *size_class_aggregates(classed_by),
        *(F.expr(expr).alias(name) for name, expr in quality_metrics.items()),
    )
    return totals.select(*keys, *MEASURES, _is_balanced(), *quality_metrics)


def reconcile(summary: DataFrame, permits: DataFrame) -> DataFrame:
    """Compare the summary's total and classified dwellings for each year and jurisdiction in the permit register.

    ``unexplained_dwellings`` is the part of the difference not explained by the register's lost dwellings (negative
    counts). If the summary row is missing, it is null and ``balanced`` is false.
    """
    register_totals = permits.groupBy(*SUMMARY_KEY).agg(
        F.expr("sum(least(dwellings, 0)) AS lost_dwellings"),
        F.expr("count_if(dwellings IS NULL) AS review_permits"),
    )
    classified_dwellings = F.expr(_CLASSIFIED_DWELLINGS_SQL).alias("classed_dwellings")
    stored = summary.select(
        *SUMMARY_KEY, "tot_dwellings", classified_dwellings, _is_balanced()
    )
    joined = stored.join(register_totals, list(SUMMARY_KEY), "right")
    unexplained = F.expr(
        "coalesce(tot_dwellings, 0) - classed_dwellings - lost_dwellings"
    )
    return joined.fillna({"balanced": False}).withColumn(
        "unexplained_dwellings", unexplained
    )


def audit(summary: DataFrame, permits: DataFrame) -> DataFrame:
    """Validate each summary measure against the permit register, for both jurisdictions and every year in either input.

    ``finding`` is 'ok', 'differs', or 'missing' if there is no summary row. The ``classes_add_up`` check compares
    the row's total with the sum of its own size classes.
    """
    measures = F.struct(*MEASURES, F.expr(_CLASSIFIED_DWELLINGS_SQL).alias("classed"))
    stored = summary.select(*SUMMARY_KEY, measures.alias("stored"))
    expected = permits.groupBy(*SUMMARY_KEY).agg(
        F.struct(*size_class_aggregates()).alias("expected")
    )
    joined = stored.join(expected, list(SUMMARY_KEY), "full")
    audit_rows = build_zero_summary(joined).join(joined, list(SUMMARY_KEY), "left")
    checks = [
        f"'{name}', stored.{name}, IF(expected IS NULL, {name}, expected.{name})"
        for name in MEASURES
    ]
    checks.append(
        "'classes_add_up', IF(stored IS NULL, NULL, coalesce(stored.tot_dwellings, 0)), stored.classed"
    )
    unpivot_sql = f"stack({len(checks)}, {', '.join(checks)}) AS (check_name, stored_value, expected_value)"
    finding_sql = "IF(stored IS NULL, 'missing', IF(stored_value <=> expected_value, 'ok', 'differs'))"
    return (
        audit_rows.selectExpr(*SUMMARY_KEY, "stored", unpivot_sql)
        .withColumn("finding", F.expr(finding_sql))
        .drop("stored")
    )


def build_zero_summary(years: DataFrame) -> DataFrame:
    """Build a zero-filled summary row for each jurisdiction and distinct year."""
    zeros = [F.lit(0).cast("bigint").alias(name) for name in MEASURES]
    jurisdiction = F.explode(F.lit(list(JURISDICTIONS))).alias("jurisdiction")
    return years.select("year").distinct().select("year", jurisdiction, *zeros)


def find_size_class_mismatches(permit_rows: DataFrame) -> DataFrame:
    """Find permits that match zero or two size classes when classified by the sum of dwellings over their rows."""
    permits = permit_rows.groupBy(*PERMIT_KEY).agg(
        F.count("*").alias("n_rows"),
        F.min(first_row_struct(["geocode"], "dwellings"))["dwellings"].alias(
            "own_count"
        ),
        F.sum("dwellings").alias("row_sum"),
    )
    classified = permits.withColumn(
        "n_classes", F.expr("int(row_sum = 1) + int(own_count = 2) + int(row_sum >= 3)")
    )
    return classified.filter("n_classes != 1").withColumn(
        "gap", F.expr("own_count * (1L - n_classes)")
    )


def register(city_rows: DataFrame, county_rows: DataFrame) -> DataFrame:
    """Deduplicate to the first row per jurisdiction, year and permit number. Supports batch and streaming input."""
    permit_rows = union_all(
        city_rows.withColumn("jurisdiction", F.lit("city")),
        county.filter_identifiable_permits(county_rows).withColumn(
            "jurisdiction", F.lit("county")
        ),
    )
    first_row = first_row_struct(
        ["geocode", "address", "dwellings"],
        "line_id",
        "CAST(permit_issued_date AS date) AS issued_on",
    )
    permits = permit_rows.groupBy("jurisdiction", *PERMIT_KEY).agg(
        F.min(first_row).alias("lead"), F.count("*").alias("n_rows")
    )
    first_row_columns = [
        f"lead.{name}" for name in ("geocode", "address", "dwellings", "issued_on")
    ]
    size_class_column = size_class("lead.dwellings").alias("size_class")
    return permits.select(
        "jurisdiction", *PERMIT_KEY, *first_row_columns, size_class_column, "n_rows"
    )


def aggregate_permits(
    permits: DataFrame, *keys: str | Column, **extra_aggs: Column
) -> DataFrame:
    """Compute ``n_permits``, ``sum_dwellings`` and any named ``extra_aggs``, grouped by ``keys``."""
    agg_exprs = {
        "n_permits": F.count("*"),
        "sum_dwellings": F.sum("dwellings"),
    } | extra_aggs
    return permits.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def compute_housing_mix(permits: DataFrame) -> DataFrame:
    """Cube the permit register by year, jurisdiction and size class, adding each class's share of dwellings.

    Permits are pre-aggregated at the finest grain so the cube doesn't expand every permit into eight rows.
    """
    dimensions = (*SUMMARY_KEY, "size_class")
    cube = (
        aggregate_permits(permits, *dimensions)
        .cube(*dimensions)
        .agg(
            F.sum("n_permits").alias("n_permits"),
            F.sum("sum_dwellings").alias("sum_dwellings"),
        )
    )
    total_dwellings = F.max(F.expr("IF(size_class IS NULL, sum_dwellings, NULL)")).over(
        Window.partitionBy(*SUMMARY_KEY)
    )
    return cube.withColumn(
        "dwelling_share", F.try_divide("sum_dwellings", total_dwellings)
    )


def compute_monthly_trend(permits: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series per jurisdiction, with a rolling 12-month total and year-over-year change."""
    month_window = Window.partitionBy("jurisdiction").orderBy("month_start")
    monthly_totals = aggregate_permits(
        permits, "jurisdiction", F.trunc("issued_on", "month").alias("month_start")
    )
    # Fill gaps by generating the empty months between each month with permits and the next.
    gap_end = F.coalesce(
        F.add_months(F.lead("month_start").over(month_window), -1), "month_start"
    )
    filled_months = (
        monthly_totals.withColumn("before_next", gap_end)
        .selectExpr(
            "*",
            "explode(sequence(month_start, before_next, INTERVAL 1 MONTH)) AS month",
        )
        .selectExpr(
            "jurisdiction",
            "IF(month = month_start, n_permits, 0) AS n_permits",
            "IF(month = month_start, coalesce(sum_dwellings, 0), 0) AS dwellings",
            "month AS month_start",
        )
    )
    return filled_months.select(
        "jurisdiction",
        "month_start",
        "n_permits",
        "dwellings",
        F.sum("dwellings")
        .over(month_window.rowsBetween(-11, 0))
        .alias("dwellings_12m"),
        (F.col("dwellings") - F.lag("dwellings", 12).over(month_window)).alias(
            "year_change"
        ),
    )
