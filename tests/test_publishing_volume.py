"""Tests that publishing the density table avoids unnecessary shuffles of the permits."""

from types import SimpleNamespace

from lotline.operators import frames
from lotline.plans.inputs import InputTables
from lotline.plans.publishing import DensityTable
from tests.builders import box, city_line, parcel, write_tables


def test_density_rows_are_written_without_extra_join(spark, tmp_path, capsys):
    parcels = [parcel(1, "G1", box(0, 0, 10, 10)), parcel(2, "G2", box(20, 0, 30, 10))]
    lines = [city_line("A"), city_line("A", geocode="G2"), city_line("B", geocode="G3")]
    table = DensityTable.prepare(
        InputTables(
            spark, write_tables(tmp_path, city_lines=lines, parcels=parcels)
        ).measured()
    )
    written_tables = {}
    table.write(
        SimpleNamespace(
            write=lambda name, df, order_by: written_tables.update({name: df})
        )
    )
    assert written_tables["density"].select("permit_number", "geometry").collect() == [
        ("A", [(5, 5), (25, 5)])
    ]
    written_tables["density"].explain()
    assert "Join" not in capsys.readouterr().out


def test_duplicates_do_not_count_toward_group_size_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_ROW_BYTES", 50)
    df = spark.range(100).selectExpr("'only' AS key", "id % 2 AS n")
    assert frames.collect_distinct(df, ["key"], "n", "numbers").collect() == [
        ("only", [0, 1])
    ]
