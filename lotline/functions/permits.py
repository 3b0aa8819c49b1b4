"""Column expressions for permit codes, dwelling counts, parcel IDs, size classes and density."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.rules import PARCEL_ID_DIGITS, SQUARE_FEET_PER_ACRE, Rules


def permit_code(subtype: str) -> Column:
    """Return the subtype up to its first space, or 'None' if the subtype is null. A leading space gives ''."""
    return F.expr(f"coalesce(substring_index({subtype}, ' ', 1), 'None')")


def dwelling_count(cell: str) -> Column:
    """Parse a count from text, truncating decimals. Return 0 for null input and null for unparseable input."""
    return F.expr(rf"""
        CASE
          WHEN {cell} IS NULL THEN 0
          WHEN {cell} RLIKE r'\A *-?\d{{1,9}}(\.\d+)? *\z' THEN try_cast(substring_index({cell}, '.', 1) AS int)
        END""")


def keyword_pattern(rules: Rules, whole_words: bool) -> str:
    """Build an ASCII case-insensitive regex whose group 1 captures the longest housing keyword at a position."""
    keywords = sorted(
        (keyword for keyword, _ in rules.keyword_dwellings), key=len, reverse=True
    )
    keyword_group = "(" + "|".join(map(re.escape, keywords)) + ")"
    return (
        f"(?i)(?<![a-z]){keyword_group}(?![a-z])"
        if whole_words
        else f"(?i){keyword_group}"
    )


def first_housing_keyword(description: str, rules: Rules) -> Column:
    """Return the first housing keyword in a description, lowercased, or '' if there is no match."""
    return F.lower(
        F.regexp_extract(
            description, keyword_pattern(rules, rules.whole_word_keywords), 1
        )
    )


def keyword_dwellings(keyword: Column, rules: Rules) -> Column:
    """Look up the dwelling count for a keyword, returning null if it has none."""
    entries = [
        item
        for word, count in rules.keyword_dwellings
        for item in (F.lit(word), F.lit(count).cast("int"))
    ]
    return F.try_element_at(F.create_map(*entries), keyword)


def size_class(dwellings: str = "dwellings") -> Column:
    """Classify a dwelling count as 'single' (1), 'duplex' (2), 'multi' (3+), 'loss' (below 1) or 'unknown' (null)."""
    return F.expr(f"""
        CASE
          WHEN {dwellings} IS NULL THEN 'unknown'
          WHEN {dwellings} = 1 THEN 'single'
          WHEN {dwellings} = 2 THEN 'duplex'
          WHEN {dwellings} >= 3 THEN 'multi'
          ELSE 'loss'
        END""")


def is_parcel_id(text: Column) -> Column:
    return text.rlike(rf"\A\d{{{PARCEL_ID_DIGITS}}}\z")


def repaired_parcel_id(text: str) -> Column:
    """Normalize a parcel ID, returning null if the result is invalid.

    Strips spaces, dashes and a spreadsheet's trailing '.0', and restores a dropped leading zero.
    """
    stripped_id = F.regexp_replace(F.translate(text, " -", ""), r"\.0\z", "")
    repairable_pattern = rf"\A\d{{{PARCEL_ID_DIGITS - 1},{PARCEL_ID_DIGITS}}}\z"
    return F.when(
        stripped_id.rlike(repairable_pattern),
        F.lpad(stripped_id, PARCEL_ID_DIGITS, "0"),
    )


def acres(square_feet: str) -> Column:
    return F.expr(f"({square_feet}) / {SQUARE_FEET_PER_ACRE}D")


def units_per_acre(dwellings: str, area_in_acres: str) -> Column:
    """Compute dwelling units per acre ("duac"), rounded down.

    Operation order affects rounding: 4 dwellings on 1,760 square feet give 98 when divided by acres, but 99 if
    multiplied by 43,560 first.
    """
    density = f"try_divide({dwellings}, {area_in_acres})"
    # Spark's floor returns a long, which a sliver parcel's density can overflow. Doubles that large are already whole.
    return F.expr(f"IF(abs({density}) < 1E18, double(floor({density})), {density})")


def replace_zero_density(duac: str) -> Column:
    """Replace a density that was rounded down to 0 with 1."""
    return F.expr(f"IF({duac} = 0, 1D, {duac})")
