"""String column expressions for parsing file names and dates and comparing keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 0 for spreadsheet serial dates.
SPREADSHEET_EPOCH = "1899-12-30"


def file_name(path: str) -> Column:
    return F.substring_index(path, "/", -1)


def dataset_name(path: str) -> Column:
    """Return the file name up to its first dot."""
    return F.substring_index(file_name(path), ".", 1)


def year_in_file_name(path: str) -> Column:
    """Return the first digit sequence in the file name as a year, or null unless it has exactly four digits."""
    return F.regexp_extract(
        file_name(path), r"\A[^0-9]*([0-9]{4})(?![0-9])", 1
    ).try_cast("int")


def file_jurisdiction(path: str) -> Column:
    """Return 'city' or 'county' based on the file name prefix, or null if neither matches."""
    return F.nullif(
        F.regexp_extract(file_name(path), r"\A(city|county)_", 1), F.lit("")
    )


def keys_match(left: str, right: str) -> Column:
    """Check whether two string keys are equal, non-null and non-empty. Never returns null."""
    return F.expr(f"coalesce({left} = {right} AND {left} != '', false)")


def report_timestamp(cell: str) -> Column:
    """Parse values like 2016-03-07, 2016-03-07 14:05:00, 3/7/2016 or the serial date 42436; otherwise return null.

    The format is validated first because Spark's cast also accepts partial dates, time zones and trailing text.
    """
    trimmed = f"trim({cell})"
    return F.expr(rf"""
        CASE
          WHEN {trimmed} RLIKE r'\A(?!0000)\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z'
            THEN try_cast({trimmed} AS timestamp_ntz)
          WHEN {trimmed} RLIKE r'\A\d\d?/\d\d?/(?!0000)\d{{4}}\z'
            THEN try_cast(regexp_replace({trimmed}, r'(\d+)/(\d+)/(\d+)', '$3-$1-$2') AS timestamp_ntz)
          WHEN {trimmed} RLIKE r'\A\d{{5}}\z'
            THEN CAST(date_add(DATE '{SPREADSHEET_EPOCH}', try_cast({trimmed} AS int)) AS timestamp_ntz)
        END""")
