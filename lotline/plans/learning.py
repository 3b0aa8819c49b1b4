"""Jobs that train and apply models. Each logs its model and baseline scores and stores them under ``models``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.addresses import tokenize_address, street_keys
from lotline.models import address_tagger, lines
from lotline.models.forecast import forecast_regions
from lotline.models.scoring import Predictions
from lotline.models.suspects import rank_by_anomaly_score
from lotline.models.terms import TermClassifier
from lotline.operators import city, regions
from lotline.operators.frames import first_row_struct, union_all, with_costly_column
from lotline.operators.lookup import Lookup
from lotline.plans.inputs import CORE_COLUMNS, InputTables
from lotline.runtime import checkpoint, run_in_parallel
from lotline.sources.store import Store

log = logging.getLogger(__name__)

FIRST_TEST_YEAR = 2016
_LINE_COLUMNS = (
    "line_id",
    "year",
    "permit_type",
    "dwellings",
    "description",
    "construction_type",
    "valuation",
)


def _checkpoint_predictions(predictions: Predictions, *keys: str) -> Predictions:
    return Predictions(
        checkpoint(predictions.rows.select(*keys, "actual", "predicted", "baseline"))
    )


def _report_score(store: Store, score: DataFrame) -> None:
    score_row = store.keep("score", score).first()
    log.info(
        "%(metric)s on %(n_rows)d rows: %(model)s, against %(baseline)s for the baseline",
        score_row.asDict(),
    )


def learn_size_class(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Train a size classifier on the descriptions of city lines with dwelling counts, and classify county lines."""
    inputs = InputTables(spark, data_dir)
    store = Store.open(spark, out_dir).within("models/size_class")
    labelled = lines.with_size_label(inputs.table("city_lines")).select(
        "line_id", "year", "description", "actual"
    )
    labelled = checkpoint(labelled.distinct())
    lines.fit_size_class(labelled.filter(F.col("year") < test_from)).save(store)
    inference_lines = union_all(
        labelled.filter(F.col("year") >= test_from).withColumn(
            "jurisdiction", F.lit("city")
        ),
        inputs.spread("county_lines")
        .selectExpr("'county' AS jurisdiction", "line_id", "description")
        .dropna(),
    )
    predictions = _checkpoint_predictions(
        lines.predict_size_class(TermClassifier.load(store), inference_lines),
        "jurisdiction",
        "line_id",
    )
    _report_score(store, predictions.accuracy())
    class_columns = ("actual AS actual_class", "predicted AS predicted_class")
    return predictions.rows.selectExpr("jurisdiction", "line_id", *class_columns)


def learn_permit_type(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Predict the permit code for city lines that lack one and are currently assumed to be residential."""
    valid_lines = city.filter_valid_lines(
        InputTables(spark, data_dir).table("city_lines")
    ).select(*_LINE_COLUMNS)
    predictions = _checkpoint_predictions(
        lines.predict_permit_type(checkpoint(valid_lines.distinct()), test_from),
        "line_id",
    )
    _report_score(
        Store.open(spark, out_dir).within("models/permit_type"), predictions.accuracy()
    )
    return predictions.rows.selectExpr(
        "line_id", "actual AS actual_type", "predicted AS predicted_type"
    )


def learn_dwelling_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Predict unparseable dwelling counts on residential lines, to estimate the dwellings lost to rejected rows."""
    inputs = InputTables(spark, data_dir)
    residential_lines = city.parse_lines(inputs.table("city_lines")).filter(
        city.has_code(inputs.rules.residential_codes)
    )
    usable_lines = (
        residential_lines.filter("year IS NOT NULL AND coalesce(dwellings, 1) >= 1")
        .select(*_LINE_COLUMNS)
        .distinct()
    )
    predictions = _checkpoint_predictions(
        lines.predict_dwelling_count(usable_lines, test_from), "line_id"
    )
    _report_score(
        Store.open(spark, out_dir).within("models/dwelling_count"),
        predictions.mean_absolute_error(),
    )
    return predictions.rows.selectExpr(
        "line_id", "actual AS actual_dwellings", "predicted AS predicted_dwellings"
    )


def learn_address_tagger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag the house number and street in all free-text addresses with a model trained on the address layer.

    Evaluates on addresses whose rule-based keys exist in the layer. The baseline uses the first two tokens.
    """
    inputs = InputTables(spark, data_dir)
    address_keys = (
        inputs.table("addrs")
        .select(F.struct("addnum", "roadname").alias("keys"))
        .distinct()
    )
    tagger, raw_addresses, address_lookup = run_in_parallel(
        spark,
        lambda: address_tagger.fit_tagger(inputs.spread("addrs")),
        lambda: checkpoint(
            inputs.table("city_lines").select("address").dropna().distinct()
        ),
        lambda: Lookup.build(address_keys.withColumn("actual", F.col("keys")), "keys"),
    )
    tagged = with_costly_column(
        address_tagger.tag_addresses(tagger, raw_addresses),
        "keys",
        street_keys("address"),
    )
    tagged = checkpoint(tagged)
    evaluation_rows = (
        address_lookup.join(tagged, "inner")
        .withColumn("words", tokenize_address("address"))
        .selectExpr(
            "actual",
            "struct(tagged_addnum AS addnum, tagged_roadname AS roadname) AS predicted",
            "struct(try_cast(get(words, 0) AS int) AS addnum, get(words, 1) AS roadname) AS baseline",
        )
    )
    _report_score(
        Store.open(spark, out_dir).within("models/address_tagger"),
        Predictions(evaluation_rows).accuracy(),
    )
    return tagged.drop("keys")


def forecast_region_dwellings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_year: int = 2010,
    year: int = 2017,
    layer_dir: str | None = None,
) -> DataFrame:
    """Forecast each region's new dwellings for ``year`` from prior years, and return forecast and actual counts."""
    totals = checkpoint(
        regions.aggregate_by_size_class(
            InputTables(spark, data_dir, layer_dir=layer_dir).region_members()
        )
    )
    series = regions.build_yearly_series(totals, range(first_year, year + 1))
    predictions = _checkpoint_predictions(
        forecast_regions(series, year), *regions.REGION_KEY
    )
    _report_score(
        Store.open(spark, out_dir).within("models/region_forecast"),
        predictions.mean_absolute_error(),
    )
    return predictions.rows.selectExpr(
        *regions.REGION_KEY,
        "baseline AS past_mean",
        "actual AS actual_dwellings",
        "predicted AS forecast_dwellings"
    )


def rank_suspect_permits(
    spark: SparkSession, data_dir: str, layer_dir: str | None = None
) -> DataFrame:
    """Rank all city permits by a joint anomaly score over dwellings, valuation and density, given their permit code."""
    inputs = InputTables(spark, data_dir, layer_dir=layer_dir)
    measurement = inputs.measured(
        inputs.city_permits().select(*CORE_COLUMNS, "permit_type", "valuation")
    )
    first_row_agg = F.min(
        first_row_struct(["geocode"], "permit_type", "valuation")
    ).alias("lead")
    permits = measurement.permits.join(
        measurement.located.groupBy(*city.PERMIT_KEY).agg(first_row_agg),
        list(city.PERMIT_KEY),
    )
    permit_columns = (
        "address",
        "lead.permit_type",
        "dwellings",
        "lead.valuation",
        "acres",
        "duac",
    )
    return rank_by_anomaly_score(
        checkpoint(permits.select(*city.PERMIT_KEY, *permit_columns))
    )
