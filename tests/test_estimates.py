"""Tests for approximate jobs: sketches and clustering against error bounds, models against held-out years."""

from collections import Counter

import numpy as np
import pytest

from lotline.definitions import build_definition_sql
from lotline.models import terms
from lotline.models.centers import assign_service_centers
from lotline.models.forecast import forecast_regions
from lotline.operators import city
from lotline.plans import checks, density, growth, learning
from lotline.rules import DEFAULT_RULES
from tests.builders import box, city_line, county_line, parcel, write_tables
from tests.comparison import create_duckdb_session


@pytest.fixture(params=["town_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_model_score(spark, out_dir):
    return spark.read.parquet(f"{out_dir}/models/*/score").first()


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = create_duckdb_session(data_dir).sql("""
        SELECT year(permit_issued_date) AS year, count(DISTINCT nullif(COLUMNS('^(permit_number|geocode|address)'), ''))
        FROM city_lines WHERE permit_issued_date IS NOT NULL GROUP BY ROLLUP (year)""")
    expected = {
        row[0]: pytest.approx(row[1:], rel=0.05, abs=2)
        for row in exact_counts.fetchall()
    }
    assert {
        row[0]: row[1:]
        for row in checks.approx_distinct_counts(spark, data_dir).collect()
    } == expected


def test_frequent_keys_are_all_found_with_exact_counts(spark, data_dir):
    lines = (
        create_duckdb_session(data_dir)
        .sql("SELECT geocode, address FROM city_lines")
        .fetchall()
    )
    counts = Counter(
        pair
        for line in lines
        for pair in zip(("geocode", "address"), line, strict=True)
    )
    expected = [
        (*key, n)
        for key, n in counts.items()
        if key[1] is not None and n > 0.0015 * len(lines)
    ]
    assert sorted(checks.frequent_lookup_keys(spark, data_dir).collect()) == sorted(
        expected
    )


def test_clustering_converges_with_nearest_centers_and_no_empty_clusters(
    spark, data_dir
):
    permits_pdf = (
        create_duckdb_session(data_dir)
        .sql(build_definition_sql("permit_points"))
        .filter("dwellings >= 1")
        .df()
    )
    pdf = permits_pdf.merge(
        growth.growth_centers(spark, data_dir).toPandas(),
        how="outer",
        validate="one_to_one",
    )
    points = pdf[["x", "y"]].to_numpy()
    assigned_centers = pdf[["center_x", "center_y"]].to_numpy()
    weights = pdf["dwellings"]

    def compute_inertia(mask) -> float:
        centroid = np.average(points[mask], axis=0, weights=weights[mask])
        return weights[mask] @ ((points[mask] - centroid) ** 2).sum(axis=1)

    centers = np.unique(assigned_centers, axis=0)
    distances = np.linalg.norm(points - assigned_centers, axis=1)
    assert len(centers) == 8 and set(pdf["center_no"]) == set(range(1, 9))
    assert np.all(
        distances
        <= np.linalg.norm(points[:, None] - centers, axis=2).min(axis=1) + 0.01
    )
    inertia = weights @ distances**2
    assert (
        sum(compute_inertia(pdf["center_no"] == center_no) for center_no in range(1, 9))
        >= 0.99 * inertia
    )
    assert inertia <= compute_inertia(weights > 0) / 3


@pytest.mark.parametrize("n_points", [0, 1, 3])
def test_each_point_is_a_center_when_fewer_than_k(spark, n_points):
    permits_df = spark.range(2 * n_points).selectExpr(
        "double(id DIV 2) / 10 AS x", "0.3D AS y", "3 AS dwellings"
    )
    rows = assign_service_centers(permits_df, 8).collect()
    assert [row[-3:] for row in rows] == [
        (n // 2 + 1, n // 2 / 10, 0.3) for n in range(2 * n_points)
    ]


@pytest.mark.parametrize(
    ("job", "margin"),
    [(learning.learn_size_class, 0.1), (learning.learn_permit_type, 0.25)],
)
def test_classifiers_beat_baseline_on_held_out_years(
    spark, sample_dir, tmp_path, job, margin
):
    held_out = [
        row[-2:]
        for row in job(spark, sample_dir, tmp_path).collect()
        if row[-2] is not None
    ]
    score = read_model_score(spark, tmp_path)
    assert score.model == pytest.approx(
        np.mean([actual == predicted for actual, predicted in held_out])
    )
    assert (
        score.n_rows == len(held_out) > 1000 and score.model > score.baseline + margin
    )


def test_dwelling_count_model_beats_median_baseline_on_held_out_years(
    spark, sample_dir
):
    predictions_pdf = learning.learn_dwelling_count(spark, sample_dir).toPandas()
    assert (
        predictions_pdf["line_id"].is_unique
        and (predictions_pdf["predicted_dwellings"] >= 1).all()
    )
    actual, predicted = predictions_pdf.dropna().to_numpy()[:, 1:].T
    lines_df = city.parse_lines(
        spark.read.parquet(f"{sample_dir}/city_lines.parquet").distinct()
    )
    train_df = lines_df.filter(city.has_code(DEFAULT_RULES.residential_codes)).filter(
        "year < 2016 AND dwellings >= 1"
    )
    training_median = train_df.selectExpr("median(dwellings)").first()[0]
    assert (
        np.abs(predicted - actual).mean()
        <= 0.6 * np.abs(training_median - actual).mean()
    )


def test_classifier_learns_all_labels_or_raises_above_size_limit(
    spark, tmp_path, monkeypatch
):
    codes = {f"C{n}": f"kind {chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(130)}
    lines = [
        city_line("P", year=y, subtype=code, description=codes[code])
        for code in codes
        for y in (2015, 2016)
    ]
    data_dir = write_tables(tmp_path, city_lines=lines)
    assert dict(
        learning.learn_permit_type(spark, data_dir).drop("line_id").collect()
    ) == {code: code for code in codes}
    monkeypatch.setattr(terms, "MAX_MODEL_BYTES", 129 * 8 * terms.N_FEATURES)
    with pytest.raises(ValueError, match="more than 129 labels"):
        learning.learn_permit_type(spark, data_dir)


def test_models_train_on_earlier_years_only_and_handle_malformed_lines(spark, tmp_path):
    def make_lines(
        text: str, dwellings: str, code: str, year: int, count: int
    ) -> list[dict]:
        return [
            city_line("P", dwellings, year, description=text, subtype=code)
            for _ in range(count)
        ]

    train_lines = make_lines("cottage", "1", "BNSFR", 2015, 20) + make_lines(
        "twin homes", "2", "BNRDX", 2015, 10
    )
    conflicting_lines = make_lines("TWIN Homes", "9", "BNMRB", 2016, 50)
    unlabeled_lines = [
        city_line("P", None, 2012, subtype=None),
        city_line(None, "two", 2012, subtype=None, valuation=-1),
    ]
    county_lines = [county_line("twin HOMES"), county_line(""), county_line(None)]
    data_dir = write_tables(
        tmp_path,
        city_lines=train_lines + conflicting_lines * 2 + unlabeled_lines,
        county_lines=county_lines,
    )

    def count_predictions(job) -> Counter:
        return Counter(row[-2:] for row in job(spark, data_dir).collect())

    assert count_predictions(learning.learn_size_class) == {
        ("multi", "duplex"): 50,
        (None, "duplex"): 1,
        (None, "single"): 1,
    }
    type_preds = count_predictions(learning.learn_permit_type)
    dwelling_preds = count_predictions(learning.learn_dwelling_count)
    assert (
        type_preds["BNMRB", "BNRDX"] == 50
        and type_preds[None, "BNSFR"] + type_preds[None, "BNRDX"] == 1
    )
    assert dwelling_preds.total() == 51 and {
        predicted for _, predicted in dwelling_preds
    } <= {1, 2}


def test_forecast_beats_historical_mean(spark, sample_dir):
    pdf = learning.forecast_region_dwellings(spark, sample_dir).toPandas()
    errors = (
        pdf[["forecast_dwellings", "past_mean"]]
        .sub(pdf["actual_dwellings"], axis=0)
        .abs()
        .sum()
    )
    assert (pdf["forecast_dwellings"] >= 0).all() and errors[
        "forecast_dwellings"
    ] < 0.8 * errors["past_mean"]


def test_forecast_extrapolates_trend_without_target_year_leakage(spark):
    series = {
        ("up", "A"): [10, 20, 30, 999],
        ("up", None): [1, 2, 3, 0],
        ("up", "new"): [0, 0, 0, 5],
        ("down", "B"): [9, 3, 0, 7],
    }
    rows = [
        (*region, 2014 + n, value)
        for region, values in series.items()
        for n, value in enumerate(values)
    ]
    yearly_df = spark.createDataFrame(
        rows, "layer string, name string, year int, dwellings bigint"
    )
    forecast = forecast_regions(yearly_df, 2017)
    assert dict(forecast.rows.select("name", "predicted").collect()) == pytest.approx(
        {"A": 40, None: 4, "B": 0}
    )


def test_data_entry_errors_rank_first(spark, tmp_path):
    normal_lines = [
        city_line(f"house {n}", valuation=200_000 + 1000 * n) for n in range(60)
    ]
    normal_lines += [
        city_line(f"block {n}", "24", subtype="BNMRB", valuation=3_000_000)
        for n in range(5)
    ]
    # Synthetic data entry errors.
    error_lines = [
        city_line("count", "24", valuation=250_000),
        city_line("price", valuation=250),
        city_line("blank"),
    ]
    data_dir = write_tables(
        tmp_path,
        city_lines=normal_lines + error_lines,
        parcels=[parcel(1, "G1", box(0, 0, 110, 198))],
    )
    ranked = (
        learning.rank_suspect_permits(spark, data_dir).orderBy("suspect_rank").collect()
    )
    assert [row.suspect_rank for row in ranked] == list(range(1, 69))
    assert [row.permit_number for row in ranked if row.score > 0] == ["count", "price"]
    assert ranked[1].main_reason == "valuation_per_dwelling"


def test_data_entry_error_with_rare_code_ranks_first(spark, tmp_path):
    normal_lines = [
        city_line(f"house {n}", valuation=200_000 + 1000 * n) for n in range(60)
    ]
    # The first line's dwelling count and valuation are synthetic errors.
    rare_lines = [city_line("error", "900", subtype="BNROS", valuation=5)]
    rare_lines.append(city_line("fine", subtype="BNSFT", valuation=210_000))
    ranked_df = learning.rank_suspect_permits(
        spark, write_tables(tmp_path, city_lines=normal_lines + rare_lines)
    ).filter("score > 0")
    first, second = ranked_df.orderBy("suspect_rank").collect()
    assert (first.permit_number, second.permit_number, second.main_reason) == (
        "error",
        "fine",
        "code",
    )
    assert first.score > 5 * second.score
