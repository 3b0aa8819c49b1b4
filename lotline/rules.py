"""Business rules that determine which permits are included. Pass a modified copy to override the defaults."""

from dataclasses import dataclass

SQUARE_FEET_PER_ACRE = 43560.0
PARCEL_ID_DIGITS = 17


@dataclass(frozen=True)
class Rules:
    city_name: str = "Missoula"

    # City permit codes. A missing code is treated as residential; mixed use (BNCON) is both residential and commercial.
    residential_codes: tuple[str, ...] = (
        "BNSFR",
        "BNSFT",
        "BNRDX",
        "BNMRA",
        "BNMRB",
        "BNROS",
        "BNCON",
        "BAARC",
        "",
        "None",
    )
    commercial_codes: tuple[str, ...] = (
        "BNCON",
        "BNCOP",
        "BNCSC",
        "BNCSS",
        "BNCID",
        "BNRHM",
        "BO/S/C",
    )
    public_codes: tuple[str, ...] = (
        "BNCCR",
        "BNCHI",
        "BNCPG",
        "BNCPW",
        "BNCSE",
        "BNCSR",
    )

    # Address marker for a master permit, whose dwellings are repeated on its child permits.
    master_marker: str = "MSTR"
    commercial_filing: str = "Commercial Construction"

    # County records qualify as new housing based on work type, town and a keyword in the description.
    county_work_type: str = "New Construction"
    county_towns: tuple[str, ...] = ("missoula", "bonner")
    # Dwelling count implied by each keyword; None means the count requires a manual lookup.
    keyword_dwellings: tuple[tuple[str, int | None], ...] = (
        ("sfr", 1),
        ("sf", 1),
        ("single", 1),
        ("duplex", 2),
        ("multi", None),
    )
    whole_word_keywords: bool = False
    # Placeholders that county clerks enter for missing values.
    missing_marks: tuple[str, ...] = ("na", "n/a", "NA", "N/A", "nan")


DEFAULT_RULES = Rules()
