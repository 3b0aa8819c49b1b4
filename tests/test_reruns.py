"""Tests that rerunning a job against an existing store produces the same output as a run against an empty one."""

import csv
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotline.jobs import JOBS
from tests.builders import (
    box,
    city_line,
    county_line,
    parcel,
    upload,
    workbook,
    write_tables,
)
from tests.test_workbooks import COUNTY_HEADER, city_report, line

OVERWRITE_JOBS = """
    clean_city_permits clean_county_permits combine_county_exports load_processed_csv commercial_permits
    approx_distinct_counts permit_register locate_permits unlocated_permits apply_overrides new_units_per_parcel
    export_density_geojson apply_project_density city_annual_report region_summary publish_region_reports
    process_city_workbooks process_county_workbooks""".split()


def read_stored_rows(store_dir: Path) -> Counter:
    """Count the occurrences of each row in a store, keyed by table, partition and row contents."""
    row_counts = Counter()
    for file in store_dir.rglob("part-*"):
        if file.suffix == ".parquet":
            rows = pq.ParquetFile(file).read().to_pylist()
        else:
            lines = file.read_text().splitlines()
            rows = csv.DictReader(lines) if file.suffix == ".csv" else lines
        row_counts.update(
            f"{file.parent.relative_to(store_dir)}: {row}" for row in rows
        )
    return row_counts


def write_rerun_inputs(data_dir: Path, mended: bool) -> str:
    """Write the original input tables, or the corrected ones if `mended` is true.

    The original inputs have a mistyped year and a missing date. In the corrected inputs,
    reports become empty, are rejected or move to another year.
    """
    year, issued_date = (2016, "2016-03-07") if mended else (2061, None)
    parcels = [
        parcel(1, "G1", box(0, 0, 110, 198)),
        parcel(2, "01", box(110, 0, 220, 198)),
    ]
    county_rows = [
        [str(n), "G-1", date, "", "New Construction", "sfr", "Bonner"]
        for n, date in enumerate((f"3/7/{year}", issued_date))
    ]
    files = {
        "north/city_1.xlsx": city_report(
            line("N", subtype="BNCOP" if mended else "BNSFR")
        ),
        "south/city_1.xlsx": city_report(
            line("S", f"{year}-05-05"), line("T", dwellings="0" if mended else "two")
        ),
        "city_2.xlsx": b"" if mended else city_report(line("R")),
        "city_3.xlsx": city_report(line("M")) if mended else b"",
        "county_1.xlsx": workbook([COUNTY_HEADER, *county_rows]),
    }
    return write_tables(
        data_dir,
        city_lines=[
            city_line("A", year=year),
            city_line("B", year=year, geocode="unknown"),
            city_line("C", year=year, subtype="BNCOP"),
        ],
        county_lines=[county_line(issued_date=issued_date)],
        workbooks=[upload(*file) for file in files.items()],
        parcels=parcels,
        condos=[parcels[0] | {"name": "Row"}],
        region_shapes=[lot | {"layer": "nhoods", "name": "Mill"} for lot in parcels],
    )


@pytest.fixture(scope="module")
def runs_under_way(request, spark, tmp_path_factory):
    """Yield futures for the selected jobs, run concurrently because a job on small tables leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("reruns")
    original_dir = write_rerun_inputs(base_dir / "faulty", mended=False)
    corrected_dir = write_rerun_inputs(base_dir / "mended", mended=True)

    def run_job(job: str, store_name: str, *data_dirs: str) -> tuple[list, Counter]:
        for data_dir in data_dirs:
            result = JOBS[job](spark, data_dir, base_dir / job / store_name).collect()
        return sorted(result, key=str), read_stored_rows(base_dir / job / store_name)

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.originalname == "test_rerun"
    ]
    with ThreadPoolExecutor(4) as pool:
        scenarios = (("used", original_dir, corrected_dir), ("new", corrected_dir))
        yield {
            job: [pool.submit(run_job, job, *scenario) for scenario in scenarios]
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", OVERWRITE_JOBS)
def test_rerun(runs_under_way, job):
    rerun_output, fresh_output = (future.result() for future in runs_under_way[job])
    assert all(fresh_output) and rerun_output == fresh_output


def test_ingesting_other_reports_preserves_earlier_rejections(spark, tmp_path):
    for name in ("north", "south"):
        files = [
            upload(f"{name}/city_1.xlsx", b""),
            upload(f"{name}/city_2.xlsx", city_report(line("A"), line(None))),
        ]
        JOBS["city_workbooks_to_csv"](
            spark, write_tables(tmp_path / name, workbooks=files), tmp_path
        )
    for table in ("refused_files", "rejected"):
        assert (
            spark.read.parquet(f"{tmp_path}/city_workbooks/{table}")
            .select("source_file")
            .distinct()
            .count()
            == 2
        )
