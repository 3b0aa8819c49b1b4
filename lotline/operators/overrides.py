"""Parse and apply manual corrections, stored as lines of permit number, address and geocode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.lookup import Lookup

FIELD_SEPARATOR = ",\t"
# Sentinel geocode that excludes a permit from the analysis.
REMOVAL_MARKER = "REMOVE"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse correction lines into their three fields. Invalid lines get a ``fault`` of 'blank' or 'malformed'."""
    text = F.regexp_replace("line_text", r"\r\z", "")
    fields = F.split(text, FIELD_SEPARATOR)
    permit_number, address, geocode = (
        F.trim(F.get(fields, position)) for position in range(3)
    )
    is_valid = (F.size(fields) == 3) & (permit_number != "")
    return lines.withColumns(
        {
            "fault": F.when(F.trim(text) == "", "blank").when(~is_valid, "malformed"),
            "permit_number": F.when(is_valid, permit_number),
            "address": F.when(is_valid, address),
            "geocode": F.when(is_valid & (geocode != ""), geocode),
        }
    )


def active_overrides(lines: DataFrame) -> DataFrame:
    """Return the earliest valid line for each permit number. Supports batch and streaming input."""
    valid_lines = parse_lines(lines).filter("permit_number IS NOT NULL")
    earliest = F.expr("min(struct(line_id, address, geocode)) AS earliest")
    return (
        valid_lines.groupBy("permit_number")
        .agg(earliest)
        .select("permit_number", "earliest.*")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and add its ``line_status``: 'blank', 'malformed', 'active' or 'duplicate'."""
    active = Lookup.build(
        active_overrides(lines).selectExpr("permit_number", "line_id AS active_id"),
        "permit_number",
    )
    status = F.expr("coalesce(fault, IF(line_id = active_id, 'active', 'duplicate'))")
    return (
        active.join(parse_lines(lines))
        .withColumn("line_status", status)
        .drop("fault", "active_id")
    )


def is_removed(geocode_col: str = "geocode") -> Column:
    return F.col(geocode_col).eqNullSafe(REMOVAL_MARKER)


def build_correction_lookup(overrides: DataFrame) -> Lookup:
    """Build a lookup keyed by permit number from the output of ``active_overrides``."""
    corrections = overrides.selectExpr(
        "permit_number", "struct(line_id, address, geocode) AS correction"
    )
    return Lookup.build(corrections, "permit_number")


def apply_corrections(permits: DataFrame, corrections: Lookup) -> DataFrame:
    """Overwrite the address and geocode of permits that have an override, even with empty values.

    Clerks clear the geocode to force a match by address. Adds ``old_geocode``, ``override_line_id`` (null
    without an override) and ``removed``.
    """
    joined = corrections.join_sparse(permits)
    corrected = joined.withColumns(
        {
            "old_geocode": joined["geocode"],
            "override_line_id": F.col("correction.line_id"),
            "address": F.expr("IF(correction IS NULL, address, correction.address)"),
            "geocode": F.expr("IF(correction IS NULL, geocode, correction.geocode)"),
        }
    )
    return corrected.select(
        *permits.columns,
        "old_geocode",
        "override_line_id",
        is_removed().alias("removed")
    )


def correct_permits(permits: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply overrides and drop permits marked for removal. Adds ``old_geocode`` and ``overridden``."""
    corrected = apply_corrections(permits, build_correction_lookup(overrides)).filter(
        "NOT removed"
    )
    return corrected.selectExpr(
        *permits.columns, "old_geocode", "override_line_id IS NOT NULL AS overridden"
    )


def format_correction_line(permit_number: str, address: str, geocode: str) -> Column:
    """Format a correction file line. Tabs and line breaks in a field become spaces, as they would break parsing."""
    fields = [
        F.translate(F.coalesce(name, F.lit("")), "\t\r\n", "   ")
        for name in (permit_number, address, geocode)
    ]
    return F.concat_ws(FIELD_SEPARATOR, *fields)


def build_proposal_lines(proposals: DataFrame) -> DataFrame:
    """Format the proposal with the fewest edits per permit number, as correction files allow one line for each."""
    closest = F.expr("min(struct(edits, addr_fid, new_address, new_geocode)) AS best")
    best_proposals = proposals.groupBy("permit_number").agg(closest)
    return best_proposals.select(
        format_correction_line("permit_number", "best.new_address", "best.new_geocode")
    )
