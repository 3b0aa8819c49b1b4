"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each value is matched by regex, validated, and encoded as an array of bounded integers: digits, letters, address
components, or a day count. A keyed Feistel network then encrypts the array. Each round shifts alternating elements
within their bounds, using a SHA-256 digest of the key and the remaining elements. Pseudonyms are valid in the original
format, equal values map to the same pseudonym across documents, and distinct values never collide.
"""

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.sql import let
from lotline.operators.frames import with_costly_column

_FEISTEL_PASSES = 10


@dataclass(frozen=True)
class PiiFormat:
    """One text format of a PII kind. Fields after ``pattern`` are SQL expressions that can use the match, ``found``.

    They can also use ``plain``, the match's lowercased alphanumeric characters. ``bounds`` gives the inclusive range of
    element ``v`` at index ``i``, and ``written`` formats the ``permuted`` array back into text.
    """

    kind: str
    pattern: str
    is_valid: str
    numbers: str
    bounds: str
    written: str


def _bounds_by_value(*ranges: tuple[int, int]) -> str:
    return f"CASE {' '.join(f'WHEN v <= {high} THEN array({low}, {high})' for low, high in ranges)} END"


def _character_bounds(*char_ranges: str) -> str:
    return _bounds_by_value(*((ord(low), ord(high)) for low, _, high in char_ranges))


_ALPHANUMERIC_BOUNDS = _character_bounds("0-9", "a-z")


def _make_character_format(
    kind: str,
    pattern: str,
    is_valid: str = "true",
    head: str = "0",
    tail: str = "0",
    bounds: str = _ALPHANUMERIC_BOUNDS,
    checked: str = "draft",
) -> PiiFormat:
    """Build a format that encrypts all alphanumeric characters except the first ``head`` and last ``tail``.

    ``checked`` recomputes the check digits of the resulting ``draft``. Punctuation and letter case are preserved.
    """
    body = f"substr(plain, {head} + 1, length(plain) - ({head}) - ({tail}))"
    draft = f"concat(left(plain, {head}), array_join(transform(permuted, v -> chr(v)), ''), right(plain, {tail}))"
    replacement = "substr(final, regexp_count(left(found, i + 1), '[0-9A-Za-z]'), 1)"
    formatted = f"""
        array_join(transform(split(found, ''), (c, i) -> CASE
          WHEN c RLIKE '[A-Z]' THEN upper({replacement}) WHEN c RLIKE '[0-9a-z]' THEN {replacement} ELSE c END), '')"""
    output_sql = let("draft", draft, let("final", checked, formatted))
    return PiiFormat(
        kind,
        pattern,
        is_valid,
        f"transform(split({body}, ''), c -> ascii(c))",
        bounds,
        output_sql,
    )


def _luhn_sum(digits: str) -> str:
    weighted = "(c, i) -> if(i % 2 = 0, int(c), int(c) * 2 - if(c > '4', 9, 0))"
    return f"aggregate(transform(split(reverse({digits}), ''), {weighted}), 0, (total, n) -> total + n)"


def _iban_remainder(iban: str, check_digits: str) -> str:
    rotated = f"split(concat(substr({iban}, 5), left({iban}, 2), {check_digits}), '')"
    return f"aggregate({rotated}, 0, (rest, c) -> (rest * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97)"


def _make_date_format(layout: str) -> PiiFormat:
    """Build a format for dates from 1900 to 2099. That is 17 * 4,297 days, so day counts map exactly onto pairs."""
    pattern = "".join(
        r"\d" if character.isalpha() else f"[{character}]" for character in layout
    )
    parts = (
        f"substr(found, {layout.index(part) + 1}, {len(part)})"
        for part in ("yyyy", "MM", "dd")
    )
    day_offset = f"datediff(try_cast(concat_ws('-', {', '.join(parts)}) AS DATE), DATE '1900-01-01')"
    return PiiFormat(
        "date",
        pattern,
        is_valid=f"{day_offset} BETWEEN 0 AND 17 * 4297 - 1",
        numbers=f"array(int({day_offset} DIV 4297), {day_offset} % 4297)",
        bounds="array(0, if(i = 0, 16, 4296))",
        written=f"date_format(date_add(DATE '1900-01-01', permuted[0] * 4297 + permuted[1]), '{layout}')",
    )


_SECRET_LABEL = r"(?i:password|passwd|secret|token|api[_-]?key)"
# If two formats match at the same position, the one listed first takes precedence.
PII_FORMATS = (
    _make_character_format(
        "email",
        r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        tail="length(substring_index(found, '.', -1))",
    ),
    _make_character_format("secret", r"AKIA[0-9A-Z]{16}", head="4"),
    _make_character_format(
        "secret",
        _SECRET_LABEL + r" ?[=:] ?[\x22\x27]?(?=[\w+/-]{0,255}\d)[\w+/-]{8,256}+",
        head=f"regexp_count(regexp_substr(found, r'{_SECRET_LABEL}'), '[A-Za-z]')",
        bounds=_character_bounds("0-9", "a-f", "g-z"),
    ),
    _make_character_format(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){3,7}(?: \d{1,3})?)",
        is_valid=f"{_iban_remainder('plain', 'substr(plain, 3, 2)')} = 1",
        head="4",
        checked=f"overlay(draft, lpad(98 - {_iban_remainder('draft', repr('00'))}, 2, '0'), 3)",
    ),
    _make_character_format(
        "card",
        r"(?<!\d\.)[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        is_valid=f"{_luhn_sum('plain')} % 10 = 0",
        head="1",
        tail="1",
        checked=f"concat(left(draft, length(draft) - 1), pmod(int(right(draft, 1)) - {_luhn_sum('draft')}, 10))",
    ),
    _make_character_format(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
        is_valid="found LIKE '+%' OR plain >= '2'",
        head="length(plain) - 10",
        bounds=f"if(i IN (0, 3), {_character_bounds('0-1', '2-9')}, {_ALPHANUMERIC_BOUNDS})",
    ),
    _make_character_format("phone", r"\+[2-9](?:[ .()-]{0,2}\d){8,14}", head="3"),
    PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        is_valid="found RLIKE '^(?!000|666|9)...-(?!00)..-(?!0000)'",
        numbers="transform(split(found, '-'), (part, i) -> int(part) - int(i = 0 AND part > '666'))",
        bounds="array(1, array(898, 99, 9999)[i])",
        written="format_string('%03d-%02d-%04d', permuted[0] + int(permuted[0] >= 666), permuted[1], permuted[2])",
    ),
    PiiFormat(
        "ip",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        is_valid="forall(split(found, '[.]'), part -> int(part) <= 255 AND part NOT RLIKE '^0.')",
        numbers="transform(split(found, '[.]'), part -> int(part))",
        bounds=_bounds_by_value((0, 9), (10, 99), (100, 255)),
        written="array_join(permuted, '.')",
    ),
    *map(_make_date_format, ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd.MM.yyyy")),
)
_PII_PATTERN = (
    rf"(?<![0-9A-Za-z])(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)})(?!\d)"
)
# Every match contains one of these, and checking for them is much cheaper than running the full pattern.
_PII_PREFILTER_SQL = "(text RLIKE '[0-9@]' OR contains(text, 'AKIA'))"


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add ``pii_kinds``, the kind of each replaced value in order.

    Covers email addresses, secrets, IBANs, card, phone and social security numbers, IPv4 addresses and dates. Matches
    that fail validation are left unchanged, and text length is preserved. Null text stays null, with no kinds.

    The key reverses the replacement, as does its digest, which appears in the query plan. Protect event logs like the key.
    """
    return _rewrite_pii(docs, key, direction=1)


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Restore the original values that ``pseudonymize`` replaced using the same key."""
    return _rewrite_pii(docs, key, direction=-1)


def _rewrite_pii(docs: DataFrame, key: str, direction: int) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key.")
    when_clauses = " ".join(
        f"""WHEN found RLIKE r'^(?:{fmt.pattern})$' THEN if({fmt.is_valid}, named_struct(
              'kind', '{fmt.kind}', 'value', {let("permuted", _feistel(fmt, key, direction), fmt.written)}), NULL)"""
        for fmt in PII_FORMATS
    )
    pseudonym = let(
        "plain",
        "lower(regexp_replace(found, '[^0-9A-Za-z]', ''))",
        f"CASE {when_clauses} END",
    )
    replacements = "zip_with(matches, pseudonyms, (found, pseudonym) -> coalesce(pseudonym.value, found))"
    rewrite_sql = f"""
        named_struct(
          'text', array_join(zip_with(gaps, {replacements}, (gap, value) -> concat(gap, coalesce(value, ''))), ''),
          'pii_kinds', filter(pseudonyms.kind, kind -> kind IS NOT NULL))"""
    bindings = {
        "matches": f"if({_PII_PREFILTER_SQL}, regexp_extract_all(text, r'{_PII_PATTERN}', 0), array())",
        "gaps": f"if(size(matches) = 0, if(text IS NULL, NULL, array(text)), split(text, r'{_PII_PATTERN}', -1))",
        "pseudonyms": f"transform(matches, found -> {pseudonym})",
    }
    for variable, value in reversed(bindings.items()):
        rewrite_sql = let(variable, value, rewrite_sql)
    rewritten_df = with_costly_column(docs, "pii_kinds", F.expr(rewrite_sql))
    return rewritten_df.withColumns(
        {"text": F.col("pii_kinds.text"), "pii_kinds": F.col("pii_kinds.pii_kinds")}
    )


def _feistel(layout: PiiFormat, key: str, direction: int) -> str:
    derived_key = sha256(f"{layout.kind}:{key}".encode()).hexdigest()
    rounds = (
        f"sequence(1, {_FEISTEL_PASSES})"
        if direction > 0
        else f"sequence({_FEISTEL_PASSES}, 1)"
    )
    fixed_half = "array_join(filter(numbers, (v, i) -> (i + pass) % 2 = 1), ',')"
    digest = (
        f"sha2(concat_ws(':', '{derived_key}', pass, size(numbers), {fixed_half}), 256)"
    )
    modulus = "(ends[1] - ends[0] + 1)"
    shifted = f"int(ends[0] + pmod(v - ends[0] + {direction} * pmod(xxhash64(digest, i), {modulus}), {modulus}))"
    round_output = f"transform(numbers, (v, i) -> if((i + pass) % 2 = 1, v, {let('ends', layout.bounds, shifted)}))"
    return f"aggregate({rounds}, {layout.numbers}, (numbers, pass) -> {let('digest', digest, round_output)})"
