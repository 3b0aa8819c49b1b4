"""Tests for query plans, the shared checkpoint directory and the CLI."""

from types import SimpleNamespace

import pytest

from lotline import runtime
from lotline.__main__ import build_parser, main
from lotline.jobs import JOBS
from lotline.plans import annual
from lotline.plans.inputs import InputTables
from lotline.sources import files
from lotline.sources.store import Store
from tests.builders import city_line, write_tables


def capture_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_year_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    plan = capture_query_plan(
        InputTables(spark, sample_dir, years=[2016]).city_permits().select("dwellings"),
        capsys,
    )
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert "GreaterThanOrEqual(permit_issued_date,2016-01-01" in pushed_filters
    assert "description" not in plan and "partial_min" in plan


def test_finished_years_are_skipped_by_predicate_pushdown(
    spark, sample_dir, tmp_path, capsys
):
    store = Store.open(spark, tmp_path)
    store.replace_years(
        "city/finished_years", spark.sql("SELECT 2013 AS year, 1 AS finished_in_run")
    )
    plan = capture_query_plan(
        annual.get_pending_permits(InputTables(spark, sample_dir), store), capsys
    )
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert "Or(LessThan(permit_issued_date,2013-01-01" in pushed_filters


@pytest.mark.parametrize(
    "job", ["top_density_permits", "region_coverage", "address_parcel_join"]
)
def test_spatial_joins_are_equi_joins_without_python_udfs(spark, town_dir, capsys, job):
    plan = capture_query_plan(JOBS[job](spark, town_dir), capsys)
    assert not any(
        node in plan
        for node in ("NestedLoop", "Cartesian", "Python", "InPandas", "InArrow")
    )


def test_outputs_default_to_checkpoint_dir(spark, town_dir):
    paths = JOBS["rejected_report_lines"](spark, town_dir).inputFiles()
    assert paths and all(
        runtime.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in paths
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        runtime.get_checkpoint_dir(cluster_session)


def test_cluster_shuffle_partitions_scale_with_input_size(spark, monkeypatch):
    session = spark.newSession()
    session.conf.unset(runtime.PARTITIONS_SETTING)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(files, "total_size", lambda *_: 1 << 40)
    runtime.tune_session(session, "tables")
    assert runtime.get_shuffle_partitions(session) == 4096


def test_tune_session_preserves_explicit_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    runtime.tune_session(session)
    assert runtime.get_shuffle_partitions(session) == 3


def test_cli_runs_job(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "in", city_lines=[city_line("early", year=2015), city_line("wanted")]
    )
    main(
        [
            "clean_city_permits",
            data_dir,
            "--out-dir",
            str(tmp_path),
            "--years",
            "2016",
            "2017",
        ]
    )
    stdout = capsys.readouterr().out
    assert "wanted" in stdout and "early" not in stdout
    assert (tmp_path / "city/processed/year=2016").is_dir()
    assert all(name in build_parser().format_help() for name in JOBS)
