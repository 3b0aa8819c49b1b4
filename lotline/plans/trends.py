"""Jobs that build reporting tables and time series from combined city and county permits."""

from pyspark.sql import DataFrame, SparkSession

from lotline.operators import summaries
from lotline.plans.inputs import InputTables
from lotline.plans.publishing import REGISTER_TABLE
from lotline.sources.store import Store


def permit_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per city or county permit, classified by dwelling count."""
    inputs = InputTables(spark, data_dir)
    store = Store.open(spark, out_dir)
    register = summaries.register(inputs.city_permits(), inputs.county_permits())
    store.replace_years(REGISTER_TABLE, register)
    return store.read(REGISTER_TABLE, register.schema)


def housing_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate permits and dwellings by year, jurisdiction and size class, with all subtotals."""
    return summaries.compute_housing_mix(InputTables(spark, data_dir).register())


def monthly_dwelling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dwellings permitted per month, with a rolling 12-month total and the year-over-year change."""
    return summaries.compute_monthly_trend(InputTables(spark, data_dir).register())
