"""Tests that the task count for small reports scales with row count rather than file count."""

from lotline.operators.intake import IngestionResult
from lotline.operators.lookup import Lookup
from lotline.plans.report_files import load_reports, write_reports
from lotline.runtime import tune_session
from lotline.sources import files
from lotline.sources.store import Store


def test_small_reports_are_loaded_into_one_partition(spark, tmp_path):
    tune_session(spark)
    permits_df = spark.range(40).selectExpr(
        "concat('city_', id, '.xlsx') AS source_file",
        "2016 AS year",
        "string(id) AS permit_number",
        "'G1' AS geocode",
    )
    store = Store.open(spark, tmp_path)
    written_df = write_reports(
        store,
        IngestionResult(
            Lookup.of_keys(permits_df, "source_file"), permits_df.limit(0), permits_df
        ),
        None,
    )
    loaded_df = load_reports(store, written_df)
    assert sorted(loaded_df.collect()) == sorted(written_df.collect())
    assert loaded_df.rdd.getNumPartitions() == 1


def test_glob_paths_preserves_special_characters(spark, tmp_path):
    names = ["a b", "c,d", "e\nf", "é%20"]
    for name in names:
        (tmp_path / name).mkdir()
    assert sorted(files.glob_paths(spark, f"{tmp_path}/*")) == [
        f"file:{tmp_path}/{name}" for name in names
    ]
    assert (
        files.glob_paths(spark, f"{tmp_path}/none*")
        == files.glob_paths(spark, f"{tmp_path}/none")
        == []
    )
