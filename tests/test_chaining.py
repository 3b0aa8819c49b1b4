"""Tests for jobs that consume stored upstream outputs: layers, corrections, the density table and the summary."""

from datetime import date, datetime

import pytest
from lotline.plans import (
    annual,
    checks,
    density,
    layers,
    publishing,
    regions,
    trends,
    workbooks,
)
from lotline.sources.store import Store
from tests.builders import (
    append_rows,
    box,
    city_line,
    county_line,
    parcel,
    upload,
    write_tables,
)
from tests.test_store import list_data_files
from tests.test_workbooks import city_report, line

WEST, EAST, NEW = (box(110 * n, 0, 110 * n + 100, 217.8) for n in range(3))


def feature(layer: str, fid: int, ring: list | None, **attributes) -> dict:
    """Build a feature row for a layer table such as ``region_shapes``, or for ``source_features``."""
    geometry = ring and [[ring]]
    return {
        "layer": layer,
        "fid": fid,
        "record_id": fid,
        "srid": 2256,
        "geometry": geometry,
    } | attributes


def write_files(directory, **files: str) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / f"{name}.txt").write_bytes(text.encode())
    return str(directory)


def test_layer_updates_and_corrections_change_region_totals(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        city_lines=[city_line("A", "4"), city_line("B", "3")],
        parcels=[parcel(1, "G1", WEST)],
        region_shapes=[feature("nhoods", 1, WEST, name="West")],
        source_features=[
            feature("parcels", 3, NEW, parcelid="G3"),
            feature("nhoods", 4, NEW, name="New"),
        ],
    )
    layer_dir = tmp_path / layers.MERGED_LAYERS
    correction_dir = write_files(tmp_path / "fixes", a="A,\t9 NEW ST,\tG3\n")

    def publish_totals(**options) -> list:
        report_df = regions.publish_region_reports(
            spark, data_dir, tmp_path, layer_dir=layer_dir, **options
        )
        return sorted(
            report_df.select("name", "sum_dwellings", "corrected_permits").collect()
        )

    layers.merge_layer_updates(spark, data_dir, tmp_path)
    assert publish_totals() == [("West", 7, 0)]
    lookup_files = list_data_files(layer_dir / "derived")
    assert publish_totals(correction_dir=correction_dir) == [
        ("New", 4, 1),
        ("West", 3, 0),
    ]
    assert list_data_files(layer_dir / "derived") == lookup_files

    append_rows(
        data_dir, "source_features", [feature("parcels", 1, NEW, parcelid="G1")]
    )
    layers.merge_parcel_updates(spark, data_dir, tmp_path)
    assert publish_totals() == [("New", 7, 0)]


def test_latest_workbook_replaces_entire_permit(spark, tmp_path):
    latest_upload = upload("city_a.xlsx", city_report(line("A", dwellings="5"))) | {
        "received_at": datetime(2018, 1, 1)
    }
    data_dir = write_tables(
        tmp_path / "in",
        city_lines=[city_line("A", "3"), city_line("B", "3")],
        workbooks=[
            latest_upload,
            upload(
                "city_b.xlsx",
                city_report(line("A", dwellings="4"), line("C", dwellings="6")),
            ),
        ],
        parcels=[parcel(1, "G1", WEST), parcel(2, "01", EAST)],
        region_shapes=[
            feature("nhoods", 1, WEST, name="West"),
            feature("nhoods", 2, EAST, name="East"),
        ],
    )
    report_df = regions.publish_region_reports(spark, data_dir, tmp_path)
    totals_df = report_df.select("name", "sum_dwellings", "uploaded_permits")
    assert sorted(totals_df.collect()) == [("East", 11, 2), ("West", 3, 0)]

    regions_only_dir = write_tables(
        tmp_path / "wards", region_shapes=[feature("wards", 7, EAST)]
    )
    ward_totals_df = regions.total_stored_density(
        spark, regions_only_dir, tmp_path, [2016], "wards", "fid"
    )
    assert ward_totals_df.select("name", "sum_dwellings").collect() == [("7", 11)]

    correction_dir = write_files(tmp_path / "fixes", a="A,\t,\tREMOVE")
    corrected_df = workbooks.process_city_workbooks(
        spark, data_dir, correction_dir=correction_dir
    )
    assert corrected_df.select("source_file", "tot_dwellings").collect() == [
        ("inbox/city_b.xlsx", 6)
    ]


def test_permit_density_and_region_tags_use_merged_layers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        city_lines=[
            city_line("A", "4"),
            city_line("B", geocode="G3"),
            city_line("C", geocode="unknown"),
        ],
        parcels=[parcel(1, "G1", box(0, 0, 110, 198))],
        condos=[feature("condos", 1, WEST, name="Row")],
        annexations=[
            feature("annexations", 1, WEST, name="Old", annexed_on=date(2005, 1, 1))
        ],
        region_shapes=[
            feature("nhoods", 1, WEST, name="West"),
            feature("nhoods", 2, WEST, name="Elm"),
        ],
        source_features=[
            feature("parcels", 1, box(0, 0, 110, 99), parcelid="G1"),
            feature("parcels", 3, box(220, 0, 330, 198), parcelid="G3"),
            feature("condos", 1, None, name="Ignored"),
            feature("annexations", 1, NEW, name="Moved"),
            feature("nhoods", 2, WEST, name=None),
            feature("ufda_regions", 1, NEW, name="Edge"),
        ],
    )
    for _ in range(2):
        assert sorted(
            density.remeasure_after_refresh(spark, data_dir, tmp_path)
            .drop("year")
            .collect()
        ) == [
            ("A", 4, 1, 0.25, 16, 8, "Row", None, "West", None),
            ("B", 1, 1, 0.5, 2, None, None, "Moved", None, "Edge"),
            ("C", 1, 0, None, None, None, None, None, None, None),
        ]
    merged_store = Store.open(spark, tmp_path / layers.MERGED_LAYERS)
    assert spark.read.parquet(
        merged_store.current("annexations")
    ).first().annexed_on == date(2005, 1, 1)
    assert (
        spark.read.parquet(merged_store.path("unconverted/condos")).first().problem
        == "unusable_geometry"
    )
    actions_df = layers.merge_layer_updates(spark, data_dir).filter(
        "layer IN ('parcels', 'condos')"
    )
    assert sorted(actions_df.collect()) == [
        ("condos", "kept", 1),
        ("parcels", "inserted", 1),
        ("parcels", "updated", 1),
    ]


def test_missing_layer_directory_raises(spark, town_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no map layers"):
        layers.parcel_areas(spark, town_dir, layer_dir=tmp_path / "mistyped")


def test_reports_edited_and_missing_summary_rows(spark, tmp_path, caplog):
    lines = [city_line("A", "4"), city_line("B", "-1")]
    data_dir = write_tables(
        tmp_path / "in", city_lines=lines, county_lines=[county_line()]
    )
    county_summary = (
        annual.upsert_summary(spark, data_dir, tmp_path)
        .filter("jurisdiction = 'county'")
        .collect()[0]
        .asDict()
    )
    edited_df = spark.createDataFrame(
        [county_summary | {"tot_dwellings": 7}], publishing.SUMMARY_SCHEMA
    )
    publishing.update_summary(Store.open(spark, tmp_path), "county", edited_df)
    append_rows(data_dir, "city_lines", [city_line("late", year=2015)])
    trends.permit_register(spark, data_dir, tmp_path)
    files_before = list_data_files(tmp_path)

    findings_df = checks.audit_summary(spark, tmp_path)
    assert sorted(
        findings_df.filter("finding = 'differs'").drop("year", "finding").collect()
    ) == [
        ("city", "classes_add_up", 3, 4),
        ("county", "classes_add_up", 7, 1),
        ("county", "tot_dwellings", 7, 1),
    ]
    missing_df = findings_df.filter(
        "finding = 'missing' AND check_name IN ('sd', 'md_units')"
    ).drop("finding")
    assert sorted(missing_df.collect()) == [
        (2015, "city", "md_units", None, None),
        (2015, "city", "sd", None, 1),
        (2015, "county", "md_units", None, 0),
        (2015, "county", "sd", None, 0),
    ]
    assert (
        findings_df.count() == 32
        and "2016 county tot_dwellings differs: stored 7, expected 1" in caplog.text
    )

    reconciled_df = checks.reconcile_summary(spark, data_dir, tmp_path)
    assert sorted(
        reconciled_df.select(
            "year", "jurisdiction", "balanced", "unexplained_dwellings"
        ).collect()
    ) == [
        (2015, "city", False, None),
        (2016, "city", False, 0),
        (2016, "county", False, 6),
    ]
    assert list_data_files(tmp_path) == files_before
