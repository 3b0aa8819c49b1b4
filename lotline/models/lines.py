"""Models that impute missing values in the city's report lines.

Each model trains on lines issued before ``test_from`` and also predicts later lines with known values, which serve as
a holdout set for evaluation. Input lines must already be deduplicated.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.permits import (
    keyword_dwellings,
    first_housing_keyword,
    size_class,
)
from lotline.models.scoring import Predictions
from lotline.models.terms import TermClassifier, labelled_terms, log_bin_sql, text_terms
from lotline.operators import city
from lotline.rules import DEFAULT_RULES, Rules
from lotline.runtime import checkpoint_observed


def with_size_label(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return valid lines with a description, adding their size class as ``actual`` ('none' if they add no housing)."""
    adds_housing = city.has_code(rules.residential_codes) & (F.col("dwellings") >= 1)
    with_description = city.filter_valid_lines(lines).filter("description IS NOT NULL")
    return with_description.withColumn(
        "actual", F.when(adds_housing, size_class()).otherwise("none")
    )


def fit_size_class(labelled: DataFrame) -> TermClassifier:
    examples = labelled.groupBy("description", F.col("actual").alias("label")).count()
    return TermClassifier.fit(examples.withColumn("terms", text_terms("description")))


def predict_size_class(
    model: TermClassifier, lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> Predictions:
    """Predict each line's size class from its description alone. The baseline is the county's keyword rule."""
    keyword = first_housing_keyword("description", rules)
    predicted = model.predict(
        lines.withColumns(
            {
                "terms": text_terms("description"),
                "by_keyword": keyword_dwellings(keyword, rules),
            }
        )
    )
    baseline = F.when(keyword == "", "none").otherwise(
        size_class("coalesce(by_keyword, 3)")
    )
    return Predictions(
        predicted.fillna({"predicted": "none"}).withColumn("baseline", baseline)
    )


def predict_permit_type(lines: DataFrame, test_from: int) -> Predictions:
    """Predict the permit code of valid lines without using their subtype. The baseline is the most frequent code."""
    inputs = lines.selectExpr(
        "line_id",
        "year",
        "IF(permit_type IN ('', 'None'), NULL, upper(permit_type)) AS actual",
        "description",
        "construction_type",
        f"{log_bin_sql('dwellings')} AS size",
        f"{log_bin_sql('valuation')} AS cost",
    )
    field_terms = labelled_terms(
        size="size",
        cost="cost",
        filing="construction_type",
        both="size || construction_type",
    )
    terms = F.concat(text_terms("description"), field_terms)
    examples = (
        inputs.filter(f"actual IS NOT NULL AND year < {test_from}")
        .groupBy(
            "description",
            "construction_type",
            "size",
            "cost",
            F.col("actual").alias("label"),
        )
        .count()
    )
    model = TermClassifier.fit(examples.withColumn("terms", terms))
    predicted = model.predict(
        inputs.filter(f"actual IS NULL OR year >= {test_from}").withColumn(
            "terms", terms
        )
    )
    majority_label = model.labels[0] if model.labels else None
    return Predictions(
        predicted.withColumn("baseline", F.lit(majority_label).cast("string"))
    )


def _dwelling_count_features(rules: Rules) -> Column:
    def extract_number(pattern: str) -> str:
        return f"try_cast(nullif(regexp_extract(description, r'(?i){pattern}', 1), '') AS double)"

    units = (
        "coalesce("
        + ", ".join(
            map(extract_number, (r"\b(\d{1,4})[ -]*(?:unit|plex)", r"\((\d{1,4})\)"))
        )
        + ")"
    )
    floor_area = extract_number(r"\b(\d{1,7}) *s[fq]")
    amounts = [
        F.expr(f"log1p(greatest({amount}, 0D))")
        for amount in (units, floor_area, "valuation")
    ]
    flags = [
        F.col("construction_type").eqNullSafe(rules.commercial_filing),
        *(F.col("permit_type") == code for code in rules.residential_codes),
        *(
            F.col("keyword").eqNullSafe(keyword)
            for keyword, _ in rules.keyword_dwellings
        ),
    ]
    return array_to_vector(
        F.concat(F.array(*amounts), F.array(*flags).cast("array<double>"))
    )


def predict_dwelling_count(
    lines: DataFrame, test_from: int, rules: Rules = DEFAULT_RULES
) -> Predictions:
    """Predict the dwelling count of parsed lines from their code, valuation and the numbers in their description.

    A random forest is fit on the log count, whose mean approximates the median that minimizes absolute error.
    The baseline is the median count.
    """
    featurized = lines.withColumn(
        "keyword", first_housing_keyword("description", rules)
    ).select(
        "line_id",
        "year",
        F.col("dwellings").alias("actual"),
        _dwelling_count_features(rules).alias("features"),
    )
    is_training = f"actual IS NOT NULL AND year < {test_from}"
    median = F.expr(f"percentile_approx(IF({is_training}, actual, NULL), 0.5)")
    featurized, metrics = checkpoint_observed(featurized, median=median)
    to_score = featurized.filter(f"NOT ({is_training})").withColumn(
        "baseline", F.lit(float(metrics["median"] or 1))
    )
    if metrics["median"] is None:
        return Predictions(to_score.withColumn("predicted", F.col("baseline")))
    forest = RandomForestRegressor(
        numTrees=10,
        maxDepth=8,
        maxBins=64,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.7",
        seed=1,
    )
    model = forest.fit(
        featurized.filter(is_training).withColumn("label", F.log("actual"))
    )
    return Predictions(
        model.transform(to_score).withColumn(
            "predicted", F.expr("greatest(round(exp(prediction)), 1D)")
        )
    )
