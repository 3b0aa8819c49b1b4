"""Jobs that clean raw city and county report lines into permit tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators import city, county
from lotline.operators.frames import union_all
from lotline.plans.inputs import InputTables
from lotline.rules import DEFAULT_RULES, Rules
from lotline.runtime import checkpoint, run_in_parallel
from lotline.sources.store import CSV, Store

PROCESSED_TABLE = "processed"
_OLDEST_FIRST = ("permit_issued_date", "line_id")


def clean_city_permits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Clean city lines into residential permits, one row per permit and parcel, and write CSV partitioned by year.

    Malformed lines are quarantined, and reports that don't cover exactly one year are listed in ``not_one_year``.
    """
    inputs = InputTables(spark, data_dir, rules, years)
    store = Store.open(spark, out_dir).within("city")
    invalid_reports = city.get_years_per_report(
        inputs.table("city_lines"), rules
    ).filter("NOT single_year")
    permits, _, _ = run_in_parallel(
        spark,
        lambda: _write_processed(store, inputs.city_permits(), years),
        lambda: quarantine_city_lines(inputs, store),
        lambda: store.write(
            "not_one_year",
            invalid_reports.select("source_file", "n_years", "first_year", "last_year"),
        ),
    )
    return permits


def clean_county_permits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Clean county lines into new-housing permits and write CSV partitioned by year, sorted oldest first.

    Lines with a missing town or an unparseable date are quarantined.
    """
    inputs = InputTables(spark, data_dir, rules, years)
    store = Store.open(spark, out_dir).within("county")
    permits, _ = run_in_parallel(
        spark,
        lambda: _write_processed(store, inputs.county_permits(), years, _OLDEST_FIRST),
        lambda: quarantine_county_lines(inputs, store),
    )
    return permits


def quarantine_city_lines(inputs: InputTables, store: Store) -> DataFrame:
    """Write the rejected lines for all years, since a line without a date can't be assigned to a year."""
    return store.keep(
        "rejected", city.rejected_lines(inputs.table("city_lines")).distinct()
    )


def quarantine_county_lines(inputs: InputTables, store: Store) -> DataFrame:
    return store.keep(
        "rejected", county.rejected_lines(inputs.table("county_lines"), inputs.rules)
    )


def _write_processed(
    store: Store,
    permits: DataFrame,
    years: Sequence[int] | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    permits = checkpoint(permits)
    store.replace_years(PROCESSED_TABLE, permits, years, CSV, order_by)
    return permits


def combine_county_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    write_each_system: bool = False,
) -> DataFrame:
    """Combine permits from the county's legacy and current source systems, ordered by date within each year."""
    store = Store.open(spark, out_dir).within("county")
    permits = checkpoint(
        InputTables(spark, data_dir).county_permits(keep=("line_id", "source_system"))
    )
    id_columns = ("line_id", "source_system", "year")
    value_columns = (
        "permit_number",
        "geocode",
        "permit_issued_date",
        "address",
        "dwellings",
    )
    combined, _ = run_in_parallel(
        spark,
        lambda: county.combine_exports(permits.select(*id_columns, *value_columns)),
        lambda: store.replace_years(
            "combined", permits, file_format=CSV, order_by=_OLDEST_FIRST
        ),
    )
    if write_each_system:
        store.write("by_system", permits, CSV, ["source_system", "year"], _OLDEST_FIRST)
    return combined.select(*id_columns, "sort_position", *value_columns, "in_both")


def load_processed_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the yearly CSV for both jurisdictions and load it back losslessly into a single permits table."""
    inputs = InputTables(spark, data_dir)
    store = Store.open(spark, out_dir)

    def round_trip_csv(jurisdiction: str, permits: DataFrame) -> DataFrame:
        scoped_store = store.within(jurisdiction)
        scoped_store.replace_years(PROCESSED_TABLE, permits, file_format=CSV)
        return scoped_store.read(PROCESSED_TABLE, permits.schema, CSV).withColumn(
            "jurisdiction", F.lit(jurisdiction)
        )

    loaded = run_in_parallel(
        spark,
        lambda: round_trip_csv("city", inputs.city_permits()),
        lambda: round_trip_csv("county", inputs.county_permits()),
    )
    common_columns = (
        "permit_issued_date",
        "address",
        "dwellings",
        "permit_type",
        "description",
    )
    return store.keep(
        "all_permits",
        union_all(*loaded).select(
            "jurisdiction", *city.PERMIT_ROW_KEY, *common_columns
        ),
    )


def strict_residential_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the permits that add at least one dwelling, flagging apartments filed as commercial construction."""
    return city.get_permits_adding_dwellings(
        InputTables(spark, data_dir).city_lines()
    ).drop("permit_issued_date")


def commercial_permits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the annual commercial construction report, one row per permit."""
    return _write_report_for_codes(
        InputTables(spark, data_dir),
        DEFAULT_RULES.commercial_codes,
        out_dir,
        "commercial",
    )


def public_permits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the annual public and institutional construction report, one row per permit."""
    return _write_report_for_codes(
        InputTables(spark, data_dir), DEFAULT_RULES.public_codes, out_dir, "public"
    )


def _write_report_for_codes(
    inputs: InputTables, codes: Sequence[str], out_dir: str | None, table: str
) -> DataFrame:
    permits = checkpoint(city.get_permits_with_codes(inputs.table("city_lines"), codes))
    Store.open(inputs.spark, out_dir).within("city").replace_years(
        table, permits, file_format=CSV
    )
    return permits
