"""Data quality jobs that validate the reports and their keys, producing findings for clerks to act on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.operators import city, county, overrides, quality, sketches, summaries
from lotline.operators.frames import union_all
from lotline.plans.cleaning import quarantine_city_lines, quarantine_county_lines
from lotline.plans.inputs import InputTables
from lotline.plans.publishing import (
    REGISTER_TABLE,
    SUMMARY_TABLE,
    read_summary,
    upsert_totals,
)
from lotline.runtime import checkpoint, run_in_parallel
from lotline.sources.store import Store

_FINDING_LOG_FORMAT = "%(year)s %(jurisdiction)s %(check_name)s %(finding)s: stored %(stored_value)s, expected %(expected_value)s"


def check_single_year(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each city report covers only the calendar year in its file name. If ``strict``, fail on violations."""
    reports = city.get_years_per_report(
        InputTables(spark, data_dir).table("city_lines")
    )
    if strict:
        reports = checkpoint(reports)
        invalid_reports = reports.filter("NOT matches_name").select("source_file")
        quality.fail_if_any(
            invalid_reports, "Reports that don't cover just the year in their name"
        )
    return reports


def rejected_report_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine malformed city and county lines and return a row per rejection reason. If ``strict``, fail on any."""
    inputs = InputTables(spark, data_dir)
    store = Store.open(spark, out_dir)

    def explode_reasons(
        jurisdiction: str, rejected: DataFrame, parse_error: str, value_column: str
    ) -> DataFrame:
        return rejected.withColumn("reason", F.explode("reasons")).select(
            F.lit(jurisdiction).alias("jurisdiction"),
            "line_id",
            "reason",
            "source_file",
            F.when(F.col("reason") == parse_error, F.col(value_column)).alias(
                "bad_value"
            ),
        )

    city_rejected, county_rejected = run_in_parallel(
        spark,
        lambda: quarantine_city_lines(inputs, store.within("city")),
        lambda: quarantine_county_lines(inputs, store.within("county")),
    )
    errors = union_all(
        explode_reasons("city", city_rejected, "bad_dwellings", "number_of_dwellings"),
        explode_reasons("county", county_rejected, "bad_date", "issued_date"),
    )
    if strict:
        quality.fail_if_any(errors, "Faults in report lines")
    return errors


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate permit numbers and lookup keys, which violate primary keys or make a lookup ambiguous."""
    inputs = InputTables(spark, data_dir)
    addresses = inputs.table("addrs")
    checks = {
        "city_permit": (inputs.city_permits(), "permit_number"),
        "county_permit": (inputs.county_permits(), "permit_number"),
        "override": (
            overrides.parse_lines(inputs.table("override_lines")),
            "permit_number",
        ),
        "parcel_id": (inputs.table("parcels"), "parcelid"),
        "full_address": (addresses, "fulladdress"),
        "address_parcel": (addresses, "parcelid"),
    }
    return union_all(
        *(
            quality.find_duplicate_keys(*check).select(
                F.lit(name).alias("check_name"), "*"
            )
            for name, check in checks.items()
        )
    )


def reconcile_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile each stored summary row's size classes with its total, reporting how much lost dwellings explain.

    The summary table is populated first if it doesn't exist.
    """
    store = Store.open(spark, out_dir)
    register = checkpoint(
        InputTables(spark, data_dir)
        .register()
        .select(*summaries.SUMMARY_KEY, "dwellings")
    )
    if not store.has(SUMMARY_TABLE):
        upsert_totals(store, register)
    return summaries.reconcile(read_summary(store), register)


def audit_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Audit the stored summary against the register written by ``permit_register``, without modifying either.

    Logs a warning for each finding: a stale, modified or missing row, or size classes that don't sum to the total.
    """
    store = Store.open(spark, store_dir)
    if not store.has(REGISTER_TABLE):
        raise FileNotFoundError(
            f"{store_dir} has no register to audit against; run permit_register into it."
        )
    register = store.read(
        REGISTER_TABLE,
        StructType.fromDDL("year int, jurisdiction string, dwellings int"),
    )
    findings = checkpoint(summaries.audit(read_summary(store), register))
    # Safe to collect: the summary has only one row per year and jurisdiction.
    for finding in (
        findings.filter("finding != 'ok'").orderBy(*findings.columns).collect()
    ):
        quality.log.warning(_FINDING_LOG_FORMAT, finding.asDict())
    return findings


def explain_summary_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the permits that cause size classes not to sum to the total in ``city_annual_report_by_rows``."""
    return summaries.find_size_class_mismatches(
        InputTables(spark, data_dir).city_permits()
    )


def audit_county_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """List county permits whose dwelling count was inferred from an ambiguous keyword match."""
    ambiguous = county.find_ambiguous_keyword_matches(
        InputTables(spark, data_dir).county_permits()
    )
    return ambiguous.select(
        "line_id", "permit_number", "dwellings", "keyword", "word_keyword", "doubt"
    )


def repair_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose repairs for parcel IDs corrupted by spreadsheets or typos, and report which ones match a parcel."""
    inputs = InputTables(spark, data_dir)
    raw_geocodes = union_all(
        inputs.table("city_lines").selectExpr(
            "'city' AS jurisdiction", "geocode AS raw_geocode", "line_id"
        ),
        inputs.table("county_lines").selectExpr(
            "'county' AS jurisdiction", "geo_code AS raw_geocode", "line_id"
        ),
    )
    return quality.propose_geocode_repairs(raw_geocodes, inputs.table("parcels"))


def cross_jurisdiction_duplicates(
    spark: SparkSession, data_dir: str, max_days: int = 90
) -> DataFrame:
    """Find county permits that likely duplicate a city permit, to avoid double counting in combined totals."""
    register = InputTables(spark, data_dir).register().drop("address", "size_class")
    return quality.find_cross_jurisdiction_duplicates(checkpoint(register), max_days)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct permits, geocodes and addresses per year, and across all years from the stored sketches."""
    store = Store.open(spark, out_dir).within("city")
    lines = (
        InputTables(spark, data_dir)
        .table("city_lines")
        .withColumn("year", F.year("permit_issued_date"))
    )
    sketch_columns = {
        "permits": "permit_number",
        "geocodes": "geocode",
        "addresses": "address",
    }
    yearly_sketches = sketches.build_hll_sketches(
        lines.filter("permit_issued_date IS NOT NULL"), "year", sketch_columns
    )
    store.replace_years("sketches", yearly_sketches)
    return sketches.estimate_distinct_counts(
        store.read("sketches", yearly_sketches.schema), "year"
    )


def frequent_lookup_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Detect placeholder geocodes and addresses, which map many permits to one point, by their share of the lines."""
    return sketches.find_frequent_values(
        InputTables(spark, data_dir).table("city_lines"),
        ("geocode", "address"),
        min_share,
    )
