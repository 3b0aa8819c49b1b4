"""Tokenize free-text addresses and extract the house number and street name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit designators, street suffixes and directional prefixes.
UNIT_WORDS = "UNIT APT STE LOT".split()
STREET_SUFFIXES = "ST STREET AVE AVENUE RD ROAD DR DRIVE LN LANE CT COURT WAY BLVD BOULEVARD PL PLACE".split()
DIRECTIONS = "N S E W".split()

HOUSE_NUMBER = "[0-9]{1,9}"


def _normalize_address_sql(address: str) -> str:
    """Build SQL to uppercase an address and collapse spaces, tabs, no-break spaces, commas and periods to one space."""
    return rf"trim(regexp_replace(upper({address}), r'[ \t\xA0,.]+', ' '))"


def tokenize_address(address: str) -> Column:
    return F.expr(f"array_remove(split({_normalize_address_sql(address)}, ' '), '')")


def street_keys(address: str) -> Column:
    """Parse an address into a struct of ``addnum`` and ``roadname``, or null if either is missing.

    '12 n Old Mill Rd, Unit 3' gives 12 and 'OLD MILL'. A suffix or direction is kept if it is the only token left.
    """
    unit_pattern = rf"(?s) (?:(?:{'|'.join(UNIT_WORDS)})(?: |\z)|#).*"
    street_pattern = (
        rf"(?s)\A({HOUSE_NUMBER}) (.+?)(?: (?:{'|'.join(STREET_SUFFIXES)}))?\z"
    )
    direction_pattern = rf"\A(?:{'|'.join(DIRECTIONS)}) "
    return F.expr(rf"""
        transform(
          array(regexp_replace({_normalize_address_sql(address)}, r'{unit_pattern}', '')),
          street -> IF(
            street RLIKE r'\A{HOUSE_NUMBER} ',
            named_struct(
              'addnum', try_cast(substring_index(street, ' ', 1) AS int),
              'roadname', regexp_replace(regexp_extract(street, r'{street_pattern}', 2), r'{direction_pattern}', '')),
            NULL))[0]""")
