"""Tests for geocoding, density and totals on a single-street dataset small enough to verify by hand."""

import json
import math

import pytest
from lotline.operators.density import Measurement
from lotline.plans import annual, density, publishing, regions
from lotline.sources import geojson
from lotline.sources.store import Store
from tests.builders import (
    box,
    city_line,
    county_line,
    override_line,
    parcel,
    point,
    write_tables,
)


@pytest.fixture(scope="module")
def street_dir(tmp_path_factory) -> str:
    def make_lot(lot_no: int, depth: int = 198) -> list[dict]:
        """Build a rectangular lot, which is half an acre at the default depth."""
        return box(110 * lot_no, 0, 110 * (lot_no + 1), depth)

    def make_address_point(fid: int, lot_no: int, **fields) -> dict:
        return {"fid": fid, "geometry": point(110 * lot_no + 5, 5), **fields}

    return write_tables(
        tmp_path_factory.mktemp("street"),
        parcels=[
            *(
                parcel(lot_no, f"G{lot_no}", make_lot(lot_no))
                for lot_no in (1, 2, 3, 4)
            ),
            parcel(5, "G5", make_lot(5, depth=792)),
            {"fid": 0, "parcelid": "G6", "geometry": None},
        ],
        addrs=[
            make_address_point(8, 4, fulladdress="3 ELM ST"),
            make_address_point(7, 3, fulladdress="3 ELM ST"),
            make_address_point(9, 4, parcelid="G6"),
            make_address_point(
                10, 5, addnum=5, roadname="OLD MILL", fulladdress="", parcelid=""
            ),
        ],
        condos=[
            {"fid": fid, "name": "Row", "geometry": [[make_lot(lot_no)]]}
            for fid, lot_no in enumerate((3, 4, 4))
        ],
        city_lines=[
            city_line("two lots", "2", geocode="G1"),
            city_line("two lots", "2", geocode="G2"),
            city_line("by address", "3", geocode="G6", address="3 ELM ST"),
            city_line("by address parcel", "5", geocode="G6", address='"Côte" \\ 4'),
            city_line("by street", "1", geocode=None, address="5 n Old Mill Rd #2"),
            city_line("nowhere", "1", geocode="", address=None),
        ],
    )


def test_project_density_replaces_parcel_density(spark, street_dir, tmp_path):
    corrected_df = density.apply_project_density(spark, street_dir, tmp_path).drop(
        "year"
    )
    assert sorted(corrected_df.collect()) == [
        ("by address", 3, "Row", 6, 8),
        ("by address parcel", 5, "Row", 10, 8),
        ("by street", 1, None, 0, 1),
        ("two lots", 2, None, 2, 2),
    ]
    assert spark.read.parquet(f"{tmp_path}/city/projects").collect() == [
        ("Row", 2, 8, 1, 8, 2016)
    ]
    stored_rows = (
        spark.read.parquet(f"{tmp_path}/city/density")
        .selectExpr("address", "duac", "size(geometry)")
        .collect()
    )
    assert stored_rows == [
        ('"Côte" \\ 4', 8, 1),
        ("1 ELM ST", 2, 2),
        ("3 ELM ST", 8, 1),
        ("5 n Old Mill Rd #2", 1, 1),
    ]


def test_class_totals_reconcile_by_permit_but_not_by_row(spark, street_dir, caplog):
    metric_cols = (
        "tot_dwellings",
        "sd",
        "dup_units",
        "md_units",
        "balanced",
        "unlocated_rows",
    )
    assert annual.city_annual_report(spark, street_dir).select(
        *metric_cols
    ).collect() == [(12, 2, 2, 8, True, 1)]
    assert "don't add up" not in caplog.text
    row_level_df = annual.city_annual_report_by_rows(spark, street_dir)
    assert row_level_df.select(*metric_cols).collect() == [(12, 2, 2, 10, False, 2)]
    assert "don't add up (1): 2016" in caplog.text


def test_geojson_export_writes_features_in_lon_lat(spark, street_dir, tmp_path):
    density.export_density_geojson(spark, street_dir, tmp_path)
    files = (tmp_path / "city/geojson/year=2016").glob("*.json")
    features = [
        json.loads(line)
        for file in files
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    (feature,) = (f for f in features if f["properties"]["permit_number"] == "two lots")
    assert (len(features), feature["type"], feature["geometry"]["type"]) == (
        4,
        "Feature",
        "MultiPoint",
    )
    (west_lon, _), (east_lon, lat) = feature["geometry"]["coordinates"]
    assert -117.1 < west_lon < east_lon < -116.9 and 43.9 < lat < 44.1


def test_permit_with_many_points_yields_one_row_and_one_feature(spark, tmp_path):
    permit_key_exprs = ("2016 AS year", "'A' AS permit_number")
    located_df = spark.range(200_002).selectExpr(
        *permit_key_exprs,
        "string(id) AS geocode",
        "'' AS address",
        "1 AS dwellings",
        "double(id DIV 2) AS x",
        "0D AS y",
    )
    stack_df = spark.range(1).selectExpr(
        *permit_key_exprs, "1L AS n_parcels", "'G' AS parcel_geocode", "43560D AS area"
    )
    table = publishing.DensityTable.prepare(Measurement.on_stacks(located_df, stack_df))
    table.write(publishing.YearlyTables(Store.open(spark, tmp_path), None))
    assert [path.name for path in tmp_path.iterdir()] == ["density"]
    features_df = geojson.to_features(spark.read.parquet(f"{tmp_path}/density"))
    assert features_df.selectExpr("size(geometry.coordinates)").collect() == [
        (100_001,)
    ]


def test_location_override_preserves_dwelling_count(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        city_lines=[
            city_line("A", "4"),
            city_line("A", "2", geocode="G2"),
            city_line("gone", "9"),
        ],
        override_lines=[
            override_line("A,\t3 OAK ST,\tG3"),
            override_line("gone,\t,\tREMOVE"),
        ],
        parcels=[parcel(3, "G3", box(0, 0, 110, 198))],
    )
    report_df = annual.corrected_annual_report(spark, data_dir)
    assert report_df.select(
        "tot_permits", "md_units", "dup_permits", "sum_duac"
    ).collect() == [(1, 4, 0, 8)]


def test_county_density_and_region_summary(spark, tmp_path):
    lot = parcel(1, "G1", box(0, 0, 110, 198))
    descriptions = {"C1": "duplex", "C2": "New SFR", "C3": "multi family"}
    lines = [
        county_line(text, permit_id=permit_id)
        for permit_id, text in descriptions.items()
    ] + [county_line("duplex")]
    region = lot | {"layer": "nhoods", "name": "Mill"}
    data_dir = write_tables(
        tmp_path, county_lines=lines, parcels=[lot], region_shapes=[region]
    )
    density_df = density.county_permit_density(spark, data_dir).select(
        "permit_number", "acres", "duac"
    )
    assert sorted(density_df.collect()) == [
        ("C1", 0.5, 4),
        ("C2", 0.5, 2),
        ("C3", 0.5, None),
    ]
    totals_df = regions.county_region_summary(spark, data_dir).drop("year", "layer")
    assert sorted(totals_df.collect()) == [
        ("Mill", "duplex", 1, 2),
        ("Mill", "single", 1, 1),
    ]
