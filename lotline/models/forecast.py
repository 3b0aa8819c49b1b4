"""A year-ahead forecast of each region's new dwellings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.models.scoring import Predictions
from lotline.operators.regions import REGION_KEY

# Exponential decay factor for a region's share: each year's weight relative to the following year.
SHARE_DECAY = 0.7


def forecast_regions(series: DataFrame, year: int) -> Predictions:
    """Forecast ``year`` from earlier years of ``build_yearly_series`` output. The baseline is the region's past mean.

    A single region's series is too noisy to fit a trend, as one apartment block can double a year's total. Instead,
    fit a linear trend to the layer's total and allocate it by each region's recent share.
    """
    layer_window = Window.partitionBy("layer")
    history = series.withColumn("past", F.expr(f"IF(year < {year}, dwellings, NULL)"))
    # Every region has a row for every year, so regressing over all rows gives the trend of the layer's average region.
    trend = F.regr_intercept("past", F.col("year") - year).over(layer_window)
    regions = (
        history.withColumn(
            "expected_average", F.coalesce(trend, F.avg("past").over(layer_window))
        )
        .groupBy(*REGION_KEY, "expected_average")
        .agg(
            F.avg("past").alias("baseline"),
            F.expr(f"sum(past * pow({SHARE_DECAY}D, {year} - year)) AS recent"),
            F.expr(f"max(IF(year = {year}, dwellings, NULL)) AS actual"),
        )
    )
    forecast = F.try_divide("recent", F.avg("recent").over(layer_window)) * F.greatest(
        "expected_average", F.lit(0.0)
    )
    return Predictions(regions.withColumn("predicted", forecast).filter("baseline > 0"))
