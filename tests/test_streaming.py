"""Tests that streams recover from mid-batch failures and process new files incrementally."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType
from lotline.operators.lookup import Lookup
from lotline.sources.store import Store
from lotline.streaming import permits, running, totals
from lotline.streaming.sinks import KeyedTable
from tests.builders import (
    append_rows,
    box,
    city_line,
    override_line,
    parcel,
    workbook,
    write_tables,
)
from tests.test_workbooks import city_report, line


def fail_before_commit(failing_batch_id: int):
    """Return a ``run_available`` replacement that fails after writing the given batch but before committing it."""

    def run(store, name, stream_df, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise InterruptedError("stopped for the test")

        running.run_available(store, name, stream_df, process_and_fail)

    return run


def test_inbox_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "city_1.xlsx").write_bytes(city_report(line("A")))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(permits, "run_available", fail_before_commit(0))
        permits.stream_workbook_inbox(spark, "", tmp_path, inbox)
    (inbox / "county_2.xlsx").write_bytes(workbook([]))
    log_df = permits.stream_workbook_inbox(spark, "", tmp_path, inbox)
    assert sorted(log_df.select("outcome", "n_rows").collect()) == [
        ("loaded", 1),
        ("missing_columns", 0),
    ]
    stored_df = spark.read.parquet(f"{tmp_path}/streams/workbooks/permits")
    assert stored_df.select("year", "permit_number").collect() == [(2016, "A")]


def test_late_arriving_line_retracts_permit_from_previous_aggregates(spark, tmp_path):
    lot = parcel(1, "G1", box(0, 0, 110, 198))
    region = lot | {"layer": "nhoods", "name": None}
    data_dir = write_tables(
        tmp_path / "in",
        city_lines=[city_line("A", "4")],
        parcels=[lot],
        region_shapes=[region],
    )

    def run_streams() -> list:
        jobs = (totals.stream_summary, totals.stream_region_totals)
        return [job(spark, data_dir, tmp_path).collect() for job in jobs]

    assert run_streams() == [
        [(2016, "city", 1, 4, None, None, 0, 4, 1)],
        [(date(2016, 3, 1), None, 1, 4)],
    ]
    append_rows(
        data_dir,
        "city_lines",
        [city_line("A", "2", geocode="G0", permit_issued_date=datetime(2016, 1, 9))],
    )
    assert run_streams() == [
        [(2016, "city", 1, 2, None, 2, 1, None, 0)],
        [(date(2016, 1, 1), None, 1, 2)],
    ]


def test_lowest_sorting_override_applies_regardless_of_arrival_order(spark, tmp_path):
    lower_override = override_line("A,\t,\tREMOVE")
    higher_override = override_line("A,\t2 OAK ST,\t")
    data_dir = write_tables(tmp_path / "in", override_lines=[higher_override])

    def run_stream() -> list:
        return (
            permits.stream_overrides(spark, data_dir, tmp_path)
            .select("address", "geocode", "removed")
            .collect()
        )

    assert run_stream() == []
    append_rows(data_dir, "city_lines", [city_line("A"), city_line("B")])
    assert run_stream() == [("2 OAK ST", None, False)]
    append_rows(data_dir, "override_lines", [lower_override])
    assert run_stream() == [("", "REMOVE", True)]


def test_keyed_table_upsert_handles_snapshots_and_replayed_batches(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    table = KeyedTable(
        Store.open(spark, tmp_path), "table", ["key"], schema, batches_per_snapshot=2
    )
    batches = [[("a", 1), (None, 1), ("b", 1)], [("a", None)], [(None, 3)]]
    for batch_id in (0, 1, 1, 2, 2):
        table.upsert(spark.createDataFrame(batches[batch_id], schema), batch_id)
    assert sorted(table.read().collect(), key=str) == [("a", None), ("b", 1), (None, 3)]
    assert dict(table.read(as_of=0).collect()) == dict(batches[0])
    assert {path.split("/")[-3][-10:] for path in table.read().inputFiles()} == {
        "1-snapshot",
        "02-changes",
    }


def test_single_permit_batch_reads_and_compacts_only_its_partition(spark, tmp_path):
    df = spark.range(60).selectExpr(
        "int(2015 + id % 2) AS year", "string(id) AS permit_number", "1 AS dwellings"
    )
    table = KeyedTable(
        Store.open(spark, tmp_path),
        "table",
        df.columns[:2],
        df.schema,
        batches_per_snapshot=2,
    )
    table.upsert(df, 0)
    updated_df = table.upsert(spark.createDataFrame([(2016, "7", 2)], df.schema), 1)
    versions_df = table.after_and_before(
        1, among=Lookup.of_keys(updated_df, *table.keys)
    )
    assert sorted(versions_df.select("sign", "dwellings").collect()) == [
        (-1, 1),
        (1, 2),
    ]
    (affected_partition,) = {path.split("/")[-2] for path in versions_df.inputFiles()}
    assert [path.name for path in tmp_path.glob("table/*-snapshot/part=*")] == [
        affected_partition
    ]
    assert len(list(tmp_path.glob("table/*0-changes/part=*"))) == 8
    assert table.read().groupBy().sum("dwellings").first()[0] == 61


def test_redelivered_lines_are_deduplicated(spark, tmp_path):
    lines = [city_line("A"), city_line("A", "two")]
    data_dir = write_tables(tmp_path / "in")
    for batch in (lines * 2, [*lines, city_line("A", valuation=5)]):
        append_rows(data_dir, "city_lines", batch)
        stored_df = permits.stream_city_permits(spark, data_dir, tmp_path)
    assert stored_df.select("valuation", "n_lines").collect() == [(5, 2)]
    assert spark.read.parquet(f"{tmp_path}/streams/city_permits/rejected").count() == 1


def test_stateful_stream_batch_handler_coalesces_small_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", city_lines=[city_line(str(n)) for n in range(40)]
    )
    store = Store.open(spark, tmp_path)
    partition_sizes = []

    def record_partition_sizes(batch_df, _):
        partition_sizes.append(
            batch_df.groupBy("permit_number").count().rdd.glom().map(len).collect()
        )

    counts_df = (
        running.read_table_stream(store, data_dir, "city_lines")
        .groupBy("permit_number", "geocode")
        .count()
    )
    running.run_available(store, "counts", counts_df, record_partition_sizes)
    assert [sizes for sizes in partition_sizes if any(sizes)] == [[40]]
