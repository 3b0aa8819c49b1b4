"""Tests for the cleaning rules against hand-computed cases. Malformed values are synthetic."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lotline.functions.addresses import street_keys
from lotline.functions.permits import dwelling_count, repaired_parcel_id, units_per_acre
from lotline.functions.text import report_timestamp, year_in_file_name
from lotline.operators import city, county, overrides
from lotline.rules import DEFAULT_RULES
from lotline.sources.tables import SCHEMAS
from tests.builders import city_line, county_line, override_line

TEXT_CASES = {
    dwelling_count: {
        None: 0,
        "2.9": 2,
        " -1.75 ": -1,
        "007": 7,
        "two": None,
        "": None,
        "1\n": None,
        "1.": None,
    },
    report_timestamp: {
        "2016-03-07": datetime(2016, 3, 7),
        " 2016-03-13 02:30:00 ": datetime(2016, 3, 13, 2, 30),
        "3/07/2016": datetime(2016, 3, 7),
        "42436": datetime(2016, 3, 7),
        **dict.fromkeys(
            [
                "2015-02-29",
                "2016-03-07 24:00:00",
                "2016-3-7",
                "2016",
                "0000-01-01",
                "42436\n",
                None,
            ]
        ),
    },
    street_keys: {
        "12 n Old Mill Rd, Unit 3": (12, "OLD MILL"),
        "7\xa0E. St.": (7, "E"),
        "7 WAY #2": (7, "WAY"),
        "007 LOTUS ST CT": (7, "LOTUS ST"),
        **dict.fromkeys(
            ["LOT 7", "12", "12 APT 3 ELM", "12A ELM", "1234567890 ELM", "", None]
        ),
    },
    repaired_parcel_id: {
        "8000000000000001.0": "08000000000000001",
        " 08-0000-00-0-00-00-0001": "08000000000000001",
        **dict.fromkeys(["800000000000001", "08000000000000001.0.0", "nan", ""]),
    },
    year_in_file_name: {
        "2011/city_2016_q1.xlsx": 2016,
        "2011/q1_2016.xlsx": None,
        "20161.xlsx": None,
        "a": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_parsing_functions(spark, function):
    cases = TEXT_CASES[function]
    text_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(text_df.select("text", function("text")).collect()) == cases


def test_density_divides_by_acres_before_flooring(spark):
    assert spark.range(1).select(units_per_acre("4", "1760 / 43560D")).first()[0] == 98


def clean_city(spark, *lines, rules=DEFAULT_RULES):
    return city.clean_permits(
        spark.createDataFrame(list(lines), SCHEMAS["city_lines"]), rules
    )


def test_city_cleaning_filters_ineligible_lines(spark):
    cleaned_df = clean_city(
        spark,
        city_line("loss", "-1"),
        city_line("lower-case marker", address="1 elm st mstr"),
        city_line("no address or geocode", address=None, geocode=None),
        city_line("no code", subtype=None),
        city_line("indented code", subtype=" BNCOP Offices"),
        city_line("offices", subtype="BNCOP Offices"),
        city_line("master", address="1 ELM ST MSTR"),
        city_line("no dwellings", "0.75"),
        city_line("unreadable", "two"),
        city_line(None),
    )
    permit_numbers = {row.permit_number for row in cleaned_df.collect()}
    assert permit_numbers == {
        "loss",
        "lower-case marker",
        "no address or geocode",
        "no code",
        "indented code",
    }


def test_deduplication_keeps_first_non_null_value_per_column(spark):
    deduplicated_df = clean_city(
        spark,
        city_line("A", "4", description="later", valuation=7),
        city_line("A", "2", description=None, valuation=9),
        city_line("A", "1", address="2 ELM ST", description="last"),
    )
    assert deduplicated_df.select(
        "address", "dwellings", "description", "valuation"
    ).collect() == [("1 ELM ST", 2, "later", 9)]


def test_custom_rules_override_defaults(spark):
    rules = replace(DEFAULT_RULES, residential_codes=("YURT",), city_name="Elsewhere")
    permits_df = clean_city(
        spark, city_line("A"), city_line("B", subtype="YURT"), rules=rules
    )
    assert permits_df.select("permit_number", "city").collect() == [("B", "Elsewhere")]


@pytest.mark.parametrize("whole_words", [False, True])
def test_county_dwelling_count_uses_leftmost_keyword(spark, whole_words):
    expected = {"New SFR": 1, "DUPLEX": 2, "2400 sf duplex": 1, "multi-family": None}
    lines = [county_line(text) for text in [*expected, "transfer shed", "barn", None]]
    rules = replace(DEFAULT_RULES, whole_word_keywords=whole_words)
    permits_df = county.clean_permits(
        spark.createDataFrame(lines, SCHEMAS["county_lines"]), rules
    )
    substring_matches = {} if whole_words else {"transfer shed": 1}
    assert (
        dict(permits_df.select("description", "dwellings").collect())
        == expected | substring_matches
    )


def test_overrides_update_fields_clear_values_and_remove_permits(spark):
    texts = [
        "A,\t5 OAK ST, UNIT 1,\tG5\r",
        "A,\tignored,\tG6",
        "B,\t6 OAK ST,\t",
        "C,\t,\tREMOVE",
        "unknown,\tx,\ty",
    ]
    lines_df = spark.createDataFrame(
        [override_line(text) for text in texts], SCHEMAS["override_lines"]
    )
    corrected_df = overrides.correct_permits(
        clean_city(spark, *map(city_line, "ABCD")), overrides.active_overrides(lines_df)
    )
    assert sorted(
        corrected_df.select(
            "permit_number", "address", "geocode", "overridden"
        ).collect()
    ) == [
        ("A", "5 OAK ST, UNIT 1", "G5", True),
        ("B", "6 OAK ST", None, True),
        ("D", "1 ELM ST", "G1", False),
    ]


def test_formatted_correction_lines_can_be_parsed(spark):
    proposals_df = spark.createDataFrame(
        [("A", "5 OAK ST,\tUNIT 1", None)],
        "number string, street string, parcel string",
    )
    lines_df = proposals_df.select(
        overrides.format_correction_line("number", "street", "parcel").alias(
            "line_text"
        ),
        F.lit(1),
    )
    parsed_df = overrides.parse_lines(lines_df).select(
        "permit_number", "address", "geocode"
    )
    assert parsed_df.collect() == [("A", "5 OAK ST, UNIT 1", None)]
