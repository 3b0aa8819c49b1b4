"""Tests for workbook ingestion, validation and cleaning. The malformed files are synthetic."""

import csv
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotline.definitions import build_definition_sql
from lotline.operators import county
from lotline.operators.sheets import CITY_COLUMNS
from lotline.plans import regions, workbooks
from lotline.streaming.permits import stream_workbook_inbox
from tests import brute_force
from tests.builders import (
    TABLE_SCHEMAS,
    box,
    parcel,
    upload,
    workbook,
    workbook_from_xml,
    write_tables,
)
from tests.comparison import assert_same_rows, create_duckdb_session

CITY_HEADER = [
    "Permit Number",
    "GEOCODE",
    "Permit Issued Date",
    "Address",
    "Subtype",
    "Number of Dwellings",
]
COUNTY_HEADER = "Permit Id,Geo Code,Issued Date,Property Address,Type Of Work,Description,Property City".split(
    ","
)


def city_report(*lines: list, header: list = CITY_HEADER) -> bytes:
    return workbook([["Banner"], [], [], [], header, *lines])


def line(
    permit_number: str,
    issued_date: str = "42436",
    dwellings: str = "1",
    subtype: str = "BNSFR",
) -> list:
    return [permit_number, "01", issued_date, "1 ELM ST", subtype, dwellings]


def test_ingestion_preserves_raw_cell_values(spark, tmp_path):
    sheet_xml = """
        <row r="2"><c r="B2" t="s"><v>1</v></c><c r="C2" t="s"><v>0</v></c><c r="AA2" s="1"><v>42436.50</v></c></row>
        <row><c t="inlineStr"><is><t> a &amp;&#10;b </t></is></c><c/><c t="str"><f>A1</f><v>sum</v></c></row>"""
    shared_strings_xml = """
        <si><t/></si>
        <si><r><rPr><b/></rPr><t>Cô</t></r><r><t xml:space="preserve">te </t></r><rPh><t>hint</t></rPh></si>"""
    valid_workbook = workbook_from_xml(sheet_xml, shared_strings_xml)
    files = {
        "good.XLSX": valid_workbook,
        "good.csv": valid_workbook,
        "empty.xlsx": b"",
        "cut.xlsx": valid_workbook[:-40],
        "bad_xml.xlsx": workbook_from_xml(sheet_xml + "<row>", shared_strings_xml),
        "no_strings.xlsx": workbook_from_xml(sheet_xml),
    }
    data_dir = write_tables(
        tmp_path / "in", workbooks=[upload(*file) for file in files.items()]
    )
    cells_df = workbooks.ingest_workbooks(spark, data_dir, tmp_path / "out")
    expected = [(2, 2, "Côte "), (2, 27, "42436.50"), (3, 1, " a &\nb "), (3, 3, "sum")]
    assert sorted(cells_df.collect()) == [
        ("inbox/good.XLSX", *cell) for cell in expected
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/out/workbooks/unreadable").dropna().count() == 5
    )


def test_files_are_validated_independently(spark, tmp_path):
    county_row = [
        "C1",
        "0-1",
        "3/7/2016",
        "1 Elm St",
        "New Construction",
        "duplex",
        "Bonner",
    ]
    files = {
        "city_good.xlsx": city_report(
            line("A"), line("A"), line("B", "2015-01-01", "0"), ["Lines listed: 3"]
        ),
        "city_offices.xlsx": city_report(line("A", subtype="BNCOP")),
        "city_two_years.xlsx": city_report(
            line("A"), line("B", "2015-12-31", subtype="BNCOP")
        ),
        "city_no_lines.xlsx": city_report(),
        "city_short.xlsx": city_report(line("A"), header=CITY_HEADER[:-1]),
        "city_blank.xlsx": workbook([]),
        "county_good.xlsx": workbook(
            [[*COUNTY_HEADER, "Description"], [*county_row, "barn"], county_row]
        ),
        "county_capitals.xlsx": workbook(
            [[name.upper() for name in COUNTY_HEADER], county_row]
        ),
        "county_text.csv": b"Permit Id",
        "notes.xlsx": b"",
    }
    data_dir = write_tables(
        tmp_path, workbooks=[upload(*file) for file in files.items()]
    )
    log = {
        row[0].removeprefix("inbox/"): row[1:]
        for row in stream_workbook_inbox(spark, data_dir).collect()
    }
    assert log == {
        "city_good.xlsx": ("city", "loaded", 1),
        "city_offices.xlsx": ("city", "loaded", 0),
        "city_two_years.xlsx": ("city", "not_one_year", 0),
        "city_no_lines.xlsx": ("city", "not_one_year", 0),
        "city_short.xlsx": ("city", "missing_columns", 0),
        "city_blank.xlsx": ("city", "missing_columns", 0),
        "county_good.xlsx": ("county", "loaded", 2),
        "county_capitals.xlsx": ("county", "missing_columns", 0),
        "county_text.csv": ("county", "unreadable", 0),
        "notes.xlsx": (None, "ignored", 0),
    }


def test_writes_one_csv_per_report_including_extra_columns(spark, tmp_path):
    notes = [f"note_{n}" for n in range(70)]
    header = [
        *CITY_HEADER,
        "Ward",
        None,
        "Fee ($)",
        "Year",
        "Order",
        "Sq. `Ft`",
        *notes,
    ]
    first = [*line("A"), None, "unnamed", "5", "MMXVI"]
    second = [*line("A", dwellings="2"), "3", None, "6", None, None, "900", *notes]
    files = [
        upload(
            f"{subdir}/city_2016.rev2.xlsx", city_report(first, second, header=header)
        )
        for subdir in "ab"
    ]
    data_dir = write_tables(tmp_path / "in", workbooks=files)
    assert workbooks.process_city_workbooks(spark, data_dir, tmp_path).count() == 2
    csv_a, csv_b = (tmp_path / "city_workbooks/processed/year=2016").glob(
        "report=city_2016.rev2_processed_*/*.csv"
    )
    (row,) = csv.DictReader(csv_a.read_text().splitlines())
    expected = {
        "geocode": "01",
        "dwellings": "1",
        "ward": "3",
        "order": "",
        "fee_($)": "5",
        "sq._`ft`": "900",
    }
    assert (
        row.items()
        >= (
            expected | {"year in report": "MMXVI"} | {note: note for note in notes}
        ).items()
    )
    assert csv_a.parent != csv_b.parent


@pytest.mark.parametrize("source", ["table", "folder", "stream"])
def test_corrupt_files_are_reported_without_failing_job(spark, tmp_path, source):
    files = {
        "city_empty +%20é.xlsx": b"",
        "city_far_row.xlsx": workbook_from_xml(
            '<row r="99999999999999999999"><c><v>1</v></c></row>'
        ),
        "city_no_string.xlsx": workbook_from_xml(
            '<row><c t="s"><v>-1</v></c></row>', "<si><t>last</t></si>"
        ),
        "city_sound +%20é.xlsx": city_report(line("A")),
    }
    (inbox := tmp_path / "inbox").mkdir()
    for name, content in files.items():
        (inbox / name).write_bytes(content)
    data_dir = write_tables(
        tmp_path / "in", workbooks=[upload(*file) for file in files.items()]
    )
    if source == "stream":
        assert [
            stream_workbook_inbox(spark, data_dir, tmp_path, inbox).count()
            for _ in range(2)
        ] == [4, 4]
        unreadable_df = spark.read.parquet(
            f"{tmp_path}/streams/workbooks/files"
        ).filter("outcome = 'unreadable'")
    else:
        workbooks.ingest_workbooks(
            spark, data_dir, tmp_path, inbox if source == "folder" else None
        )
        unreadable_df = spark.read.parquet(f"{tmp_path}/workbooks/unreadable")
    assert sorted(
        unreadable_df.selectExpr(
            "substring_index(source_file, '/', -1)", "reason"
        ).collect()
    ) == [
        ("city_empty +%20é.xlsx", "empty file"),
        ("city_far_row.xlsx", "damaged file: no sheet has a row 99999999999999999999"),
        ("city_no_string.xlsx", "damaged file: there is no shared string -1"),
    ]


def test_directory_run_overwrites_only_its_own_reports(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", parcels=[parcel(1, "01", box(0, 0, 110, 198))]
    )

    def process_report(subdir: str, permit_line: list, *extra_columns: str) -> list:
        (tmp_path / subdir).mkdir(exist_ok=True)
        report = city_report(
            [*permit_line, *extra_columns], header=[*CITY_HEADER, *extra_columns]
        )
        (tmp_path / subdir / f"city_{subdir}.xlsx").write_bytes(report)
        workbooks.process_city_workbooks(
            spark, data_dir, tmp_path / "out", tmp_path / subdir
        )
        tables = [
            spark.read.parquet(f"{tmp_path}/out/city_workbooks/{table}")
            for table in ("summary", "density")
        ]
        summary_df = tables[0].select("year", "sum_duac")
        density_df = tables[1].select("year", "duac")
        assert sorted(summary_df.collect()) == sorted(density_df.collect())
        return sorted(tables[0].select("year", "tot_dwellings").collect())

    assert process_report("north", line("A")) == [(2016, 1)]
    assert process_report(
        "south", line("A", dwellings="2"), "Area", "Cell", "Values"
    ) == [(2016, 1), (2016, 2)]
    assert process_report("north", line("A", "2015-05-05", "4")) == [
        (2015, 4),
        (2016, 2),
    ]


def test_handles_long_file_names_and_glob_characters(spark, tmp_path):
    names = [
        "city_{draft}.xlsx",
        "city_[1]*?.xlsx",
        *(f"city_{'long ' * 48}{n}.xlsx" for n in (1, 2)),
    ]
    files = [
        upload(name, city_report(line("A", dwellings=str(n))))
        for n, name in enumerate(names, 1)
    ]
    summary_df = workbooks.process_city_workbooks(
        spark, write_tables(tmp_path, workbooks=files)
    )
    expected = [(file["source_file"], n) for n, file in enumerate(files, 1)]
    assert sorted(
        summary_df.select("source_file", "tot_dwellings").collect()
    ) == sorted(expected)


class SampleWorkbooks:
    """Expected results for the sample workbooks, parsed in plain Python and validated per file by the SQL definitions."""

    def __init__(self, sample_dir: str):
        self.session = create_duckdb_session(sample_dir)
        files = pq.read_table(f"{sample_dir}/workbooks.parquet").to_pylist()
        self.sheets = {
            f["source_file"]: brute_force.read_sheet_cells(
                f["source_file"], f["content"]
            )
            for f in files
        }
        self.lines, self.outcomes = {}, {}
        for file_name, rows in self.sheets.items():
            self.outcomes[file_name] = (
                "unreadable" if rows is None else self._judge(file_name, rows)
            )

    def _judge(self, file_name: str, rows: dict) -> str:
        if "/county_" in file_name:
            aliases = dict(zip(COUNTY_HEADER, county.EXPORT_COLUMNS, strict=True))
            columns, self.lines[file_name] = brute_force.parse_sheet_lines(
                rows, 1, lambda cell: aliases.get(cell, "other")
            )
            return (
                "loaded" if columns >= set(county.EXPORT_COLUMNS) else "missing_columns"
            )
        columns, lines = brute_force.parse_sheet_lines(
            rows, 5, lambda cell: cell.lower().replace(" ", "_")
        )
        if not columns >= set(CITY_COLUMNS):
            return "missing_columns"
        overrides = {"source_file": file_name, "valuation": None}
        self.lines[file_name] = [
            row
            | overrides
            | {"permit_issued_date": brute_force.parse_date(row["permit_issued_date"])}
            for row in lines
        ]
        return (
            "loaded"
            if self.of_file(file_name, "check_single_year")["n_years"].to_pylist()
            == [1]
            else "not_one_year"
        )

    def of_file(self, file_name: str, definition_name: str) -> pa.Table:
        table = "county_lines" if "/county_" in file_name else "city_lines"
        self.session.register(
            table,
            pa.Table.from_pylist(
                self.lines[file_name], pa.schema(TABLE_SCHEMAS[table])
            ),
        )
        return self.session.sql(build_definition_sql(definition_name)).to_arrow_table()

    def of_loaded_files(self, jurisdiction: str, definition_name: str) -> pa.Table:
        names = [
            name
            for name, outcome in self.outcomes.items()
            if outcome == "loaded" and f"/{jurisdiction}_" in name
        ]
        results = [self.of_file(name, definition_name) for name in names]
        source_files = [
            name
            for name, rows in zip(names, results, strict=True)
            for _ in range(len(rows))
        ]
        return pa.concat_tables(results).append_column(
            "source_file", pa.array(source_files)
        )


@pytest.fixture(scope="module")
def sample(sample_dir) -> SampleWorkbooks:
    return SampleWorkbooks(sample_dir)


def test_sample_cells(spark, sample_dir, sample):
    expected = [
        (name, row_no, col_no, value)
        for name, rows in sample.sheets.items()
        for row_no, cells in (rows or {}).items()
        for col_no, value in cells.items()
    ]
    assert sorted(workbooks.ingest_workbooks(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_sample_permits_and_log(spark, sample_dir, sample):
    city_rows = sample.of_loaded_files("city", "clean_city_permits")
    actual_df = workbooks.city_workbooks_to_csv(spark, sample_dir)
    assert_same_rows(
        actual_df.toArrow(),
        city_rows.drop_columns(
            ["construction_type", "description", "valuation", "city"]
        ),
    )

    county_rows = sample.of_loaded_files(
        "county", "clean_county_permits"
    ).rename_columns({"line_id": "row_no"})
    assert_same_rows(
        workbooks.county_workbooks_to_csv(spark, sample_dir).toArrow(), county_rows
    )

    n_rows = Counter(
        city_rows["source_file"].to_pylist() + county_rows["source_file"].to_pylist()
    )
    log_df = stream_workbook_inbox(spark, sample_dir).drop("jurisdiction")
    assert sorted(log_df.collect()) == sorted(
        (name, outcome, n_rows[name]) for name, outcome in sample.outcomes.items()
    )


def test_sample_summaries(spark, sample_dir, sample):
    expected = sample.of_loaded_files("city", "city_annual_report").drop_columns(
        "jurisdiction"
    )
    assert_same_rows(
        workbooks.process_city_workbooks(spark, sample_dir).toArrow(), expected
    )


def test_sample_county_summary(spark, sample_dir, sample):
    loaded_files = [
        name
        for name, outcome in sample.outcomes.items()
        if outcome == "loaded" and "/county_" in name
    ]
    session = create_duckdb_session(sample_dir)
    combined_lines = [row for name in loaded_files for row in sample.lines[name]]
    session.register(
        "county_lines",
        pa.Table.from_pylist(combined_lines, pa.schema(TABLE_SCHEMAS["county_lines"])),
    )
    session.register(
        "cleaned", sample.of_loaded_files("county", "clean_county_permits")
    )
    expected = session.sql(f"""
        FROM ({build_definition_sql("county_annual_report")}) JOIN (
            SELECT year, count(DISTINCT source_file) AS n_files FROM cleaned WHERE permit_number IS NOT NULL GROUP BY 1
        ) USING (year)""")
    assert_same_rows(
        workbooks.process_county_workbooks(spark, sample_dir).toArrow(),
        expected.to_arrow_table(),
    )


def test_sample_region_reports(spark, sample_dir, sample):
    session = create_duckdb_session(sample_dir)
    session.register("cleaned", sample.of_loaded_files("city", "clean_city_permits"))
    combined_lines = session.sql(
        f"""
        SELECT *, row_number() OVER () AS line_id, permit_type AS subtype, dwellings::VARCHAR AS number_of_dwellings
        FROM (FROM cleaned JOIN workbooks USING (source_file) UNION ALL BY NAME ({build_definition_sql("clean_city_permits")}))
        QUALIFY rank() OVER (PARTITION BY year, permit_number ORDER BY received_at DESC, source_file DESC) = 1"""
    )
    session.register("pooled", combined_lines := combined_lines.to_arrow_table())
    session.register(
        "city_lines", combined_lines.select(list(TABLE_SCHEMAS["city_lines"]))
    )
    expected = session.sql(
        build_definition_sql("corrected_region_totals")
    ).to_arrow_table()
    assert_same_rows(
        regions.publish_region_reports(spark, sample_dir).toArrow(), expected
    )
