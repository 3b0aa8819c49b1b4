"""Tests for job output in the store, including reruns, partial runs and recovery from interrupted runs."""

import csv
import itertools
from datetime import datetime
from pathlib import Path

import pytest

from lotline.operators.quality import DataQualityError
from lotline.plans import annual, checks, cleaning, density, layers, publishing, regions
from lotline.sources.store import CSV, Store
from tests.builders import (
    append_rows,
    box,
    city_line,
    county_line,
    parcel,
    write_tables,
)

LOT = parcel(1, "G1", box(0, 0, 110, 198))


def list_data_files(directory: Path) -> set[Path]:
    """List part files recursively. Spark uses new names on every write, so unchanged names mean no rewrite."""
    files = set(directory.rglob("part-*"))
    assert files
    return files


def delivery_record(record_id: int, fid: int, parcelid: str, **overrides) -> dict:
    record = {"record_id": record_id, "layer": "parcels", "srid": 2256}
    return parcel(fid, parcelid, box(0, 0, 10, 10)) | record | overrides


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic strings built from characters that CSV readers often mishandle.
    tokens = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "\N{BYTE ORDER MARK}",
        "é",
        "N",
        "007",
        "null",
    ]
    texts = [None, *{"".join(parts) for parts in itertools.product(tokens, repeat=3)}]
    rows = [
        (text, [2016, None][n % 2], n, datetime(2016, 3, 13, 2, 30, 0, n), text)
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "first string, year int, n int, issued timestamp_ntz, last string"
    )
    store = Store.open(spark, tmp_path)
    store.replace_years("texts", df, file_format=CSV)
    assert store.read("texts", df.schema, CSV).orderBy("n").collect() == rows


def test_county_csv_is_sorted_by_date_and_rejected_rows_are_stored(spark, tmp_path):
    raw_dates = ["12/1/2016", "2016-01-05", "42436", "soon"]
    data_dir = write_tables(
        tmp_path / "in",
        county_lines=[county_line(issued_date=text) for text in raw_dates],
    )
    cleaning.clean_county_permits(spark, data_dir, tmp_path)
    files = sorted(list_data_files(tmp_path / "county/processed/year=2016"))
    dates = [
        row["permit_issued_date"][:10]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert dates == ["2016-01-05", "2016-03-07", "2016-12-01"]
    rejected_df = spark.read.parquet(f"{tmp_path}/county/rejected")
    assert rejected_df.select("issued_date", "reasons").collect() == [
        ("soon", ["bad_date"])
    ]


def test_multi_year_reports_are_flagged_and_fail_strict_mode(spark, tmp_path):
    lines = [
        city_line("A"),
        city_line("B", year=2015),
        city_line("C", year=2015, source_file="data/city_2016.xlsx"),
    ]
    data_dir = write_tables(tmp_path / "in", city_lines=lines)
    cleaning.clean_city_permits(spark, data_dir, tmp_path)
    assert spark.read.parquet(f"{tmp_path}/city/not_one_year").collect() == [
        ("data/city_2016.xlsx", 2, 2015, 2016)
    ]
    with pytest.raises(DataQualityError, match=r"\(1\): data/city_2016.xlsx"):
        checks.check_single_year(spark, data_dir, strict=True)


def test_rerun_overwrites_only_selected_year_partitions(spark, tmp_path):
    lines = [
        city_line("A", year=2014),
        city_line("B", year=2015),
        city_line("C"),
        city_line("D", geocode="unknown"),
    ]
    annual.city_annual_report(
        spark, write_tables(tmp_path / "old", city_lines=lines, parcels=[LOT]), tmp_path
    )
    original_files = list_data_files(tmp_path / "city/density/year=2014")

    new_dir = write_tables(
        tmp_path / "new",
        city_lines=[city_line("D", "2"), city_line("E", year=2014)],
        parcels=[LOT],
    )
    annual.city_annual_report(spark, new_dir, tmp_path, years=[2015, 2016])
    assert list_data_files(tmp_path / "city/density/year=2014") == original_files
    stored_df = spark.read.parquet(f"{tmp_path}/city/density").select(
        "year", "permit_number"
    )
    assert sorted(stored_df.collect()) == [(2014, "A"), (2016, "D")]
    assert spark.read.parquet(f"{tmp_path}/city/unlocated").isEmpty()
    summary_df = publishing.read_summary(Store.open(spark, tmp_path)).select(
        "year", "tot_dwellings"
    )
    assert sorted(summary_df.collect()) == [(2014, 1), (2016, 2)]


def test_summary_upsert_preserves_other_jurisdiction(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        city_lines=[city_line("A", "2", 2015)],
        county_lines=[county_line()],
    )
    store = Store.open(spark, tmp_path)
    before = sorted(annual.upsert_summary(spark, data_dir, tmp_path).collect())
    assert [row[:4] for row in before] == [
        (2015, "city", 1, 2),
        (2015, "county", 0, 0),
        (2016, "city", 0, 0),
        (2016, "county", 1, 1),
    ]
    assert sorted(annual.upsert_summary(spark, data_dir, tmp_path).collect()) == before

    updates_df = spark.createDataFrame(
        before[:1], publishing.read_summary(store).schema
    )
    publishing.update_summary(store, "County", updates_df)
    publishing.seed_summary(store, updates_df)
    assert sorted(publishing.read_summary(store).collect()) == [
        before[0],
        (2015, "county", *before[0][2:]),
        *before[2:],
    ]


def test_interrupted_run_resumes_without_reprocessing_or_duplicates(
    spark, tmp_path, monkeypatch
):
    lines = [
        city_line("A", "2", 2013),
        city_line("B", "3", 2014),
        city_line("C", "4", 2015, geocode="unknown"),
    ]
    data_dir = write_tables(tmp_path / "in", city_lines=lines, parcels=[LOT])
    out_dir = tmp_path / "out"
    annual.finish_annual_reports(spark, data_dir, out_dir, years=[2013])
    initial_files = list_data_files(out_dir / "city/density/year=2013")

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(annual, "update_summary", interrupt)
        annual.finish_annual_reports(spark, data_dir, out_dir)
    assert list_data_files(out_dir / "city/density/year=2014")

    expected = [(2013, 1, 1, 2, 1, 2), (2014, 3, 1, 3, 1, 3), (2015, 3, 0, 0, 1, 4)]
    assert (
        sorted(annual.finish_annual_reports(spark, data_dir, out_dir).collect())
        == expected
    )
    all_files = list_data_files(out_dir / "city/density") | list_data_files(
        out_dir / "summary"
    )
    assert (
        sorted(annual.finish_annual_reports(spark, data_dir, out_dir).collect())
        == expected
    )
    assert (
        initial_files
        < all_files
        == list_data_files(out_dir / "city/density")
        | list_data_files(out_dir / "summary")
    )


def test_late_arriving_lines_rewrite_only_affected_year_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", city_lines=[city_line("A", "4", 2015), city_line("B", "4")]
    )
    annual.republish_late_years(spark, data_dir, tmp_path)
    original_files = list_data_files(tmp_path / "city/permits/year=2015")
    late_lines = [city_line("B", "2", received_at=datetime(2018, 2, 1))]
    for dwellings_before in (4, 2):
        append_rows(data_dir, "city_lines", late_lines)
        result = sorted(
            annual.republish_late_years(spark, data_dir, tmp_path).collect()
        )
        assert result == [
            (2015, False, 1, 4, 1, 4),
            (2016, True, 1, dwellings_before, 1, 2),
        ]
    assert list_data_files(tmp_path / "city/permits/year=2015") == original_files


def test_layer_refresh_skips_complete_layers_and_rewrites_partial_ones(spark, tmp_path):
    features = [
        delivery_record(1, 1, "G1"),
        delivery_record(2, 1, "G2", layer="condos", name="Row"),
        delivery_record(3, 2, "G3", srid=0),
    ]
    data_dir = write_tables(
        tmp_path / "in", source_features=features, city_lines=[city_line("A")]
    )
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "layers/condos").mkdir(parents=True)
    (tmp_path / "layers/condos/part-0.parquet").write_bytes(b"PAR1")

    catalog = sorted(layers.refresh_base_layers(spark, data_dir, tmp_path).collect())
    assert [row[:5] for row in catalog] == [
        ("condos", 1, 2, "Row", 5),
        ("parcels", 1, 1, "G1", 5),
        ("parcels", 2, 3, "G3", 0),
    ]
    assert spark.read.parquet(f"{tmp_path}/layers/unconverted/parcels").collect() == [
        (2, 3, 0, "unknown_srid")
    ]
    original_files = list_data_files(tmp_path / "layers")
    for overwrite in (False, True):
        assert (
            sorted(
                layers.refresh_base_layers(
                    spark, data_dir, tmp_path, overwrite
                ).collect()
            )
            == catalog
        )
        assert (
            original_files.isdisjoint(list_data_files(tmp_path / "layers")) == overwrite
        )
    report_df = annual.city_annual_report(
        spark, data_dir, layer_dir=f"{tmp_path}/layers"
    )
    assert report_df.select("measured_permits", "sum_duac").collect() == [(1, 435)]


def test_parcel_updates_merge_incrementally(spark, tmp_path):
    def merge_updates(subdir: str, *features: dict) -> list:
        data_dir = write_tables(
            tmp_path / subdir, parcels=[LOT], source_features=list(features)
        )
        return sorted(
            layers.merge_parcel_updates(spark, data_dir, tmp_path)
            .select("parcelid", "area_sqft")
            .collect()
        )

    first_batch = (
        delivery_record(1, 2, "G2"),
        delivery_record(2, 1, "lost", geometry=None),
    )
    assert (
        merge_updates("first", *first_batch)
        == merge_updates("again", *first_batch)
        == [("G1", 21780), ("G2", 100)]
    )
    assert merge_updates("second", delivery_record(3, 1, "G0")) == [
        ("G0", 100),
        ("G2", 100),
    ]


def test_region_summary_uses_selected_years_layer_and_name_column(spark, tmp_path):
    layer_by_fid = {8: "wards", 7: "wards", 1: "other"}
    shapes = [
        LOT | {"fid": fid, "layer": layer, "name": "Same"}
        for fid, layer in layer_by_fid.items()
    ]
    lines = [city_line("A", "2"), city_line("B", "2", 2015)]
    data_dir = write_tables(
        tmp_path / "in", city_lines=lines, parcels=[LOT], region_shapes=shapes
    )
    regions.region_summary(
        spark, data_dir, tmp_path, years=[2016], layer="wards", name_column="fid"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/city/regions/wards/duplex").select(
        "year", "name", "sum_dwellings"
    )
    assert stored_df.collect() == [(2016, "7", 2), (2016, "8", 2)]


@pytest.mark.parametrize(
    "job", [density.permit_density, annual.upsert_summary, layers.refresh_base_layers]
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()
