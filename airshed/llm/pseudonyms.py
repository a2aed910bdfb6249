"""Format-preserving pseudonymization of PII using only built-in Spark SQL functions.

Each validated value is parsed into a mixed-radix array of symbols, permuted by a keyed Feistel
network, and rendered in its original format. Dates stay valid and card numbers keep a valid
checksum. Equal values get the same pseudonym across documents regardless of spacing, distinct
values never collide, and there is no mapping table to shuffle or secure.

Anyone with the key can reverse the pseudonyms. A digest equivalent to the key appears in the
query plan, so plans and event logs must be protected like the key itself.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    isnotnull,
    least,
    length,
    lit,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

FEISTEL_ROUNDS = 10
_DIGIT, _ALPHANUMERIC = "[0-9]", "[A-Za-z0-9]"
_FIRST_DAY = "1900-01-01"
# Factors of 73,049, the number of days in the years 1900 to 2099.
_DAY_RADICES = (17, 4297)
_SLASHED_DATE = "[0-9]{2}/[0-9]{2}/[0-9]{4}"
_YEAR = "(?:19|20)[0-9]{2}"
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_COMMON_YEAR = [date(1900, 1, 1) + timedelta(days) for days in range(365)]
_DAYS_PAST_THE_TWELFTH = [f"{day:%d/%m}" for day in _COMMON_YEAR if day.day > 12]


@dataclass(frozen=True)
class PiiFormat:
    """Rules for matching, validating, parsing and rendering one PII format."""

    kind: str
    pattern: str
    symbols: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    render: Callable[[Column, Column], Column]
    """Render replacement symbols in the original value's format."""
    is_valid: Callable[[Column], Column] = isnotnull


def pseudonymize(docs: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text`` and the ``kinds`` replaced, in order.

    Supports email addresses (ASCII letters and digits, excluding the top-level domain), IBANs,
    IPv4 addresses, dates from 1900 to 2099, US social security numbers, phone numbers, and card
    and account numbers of 13 to 19 digits. Matches that fail validation are left unchanged. For
    overlapping matches, the leftmost takes precedence, then the first in ``PII_FORMATS``. Set
    ``reverse`` to restore the original values.

    Dates may be numeric or use English month names. Slash-separated dates are parsed month-first
    where possible. An unambiguously day-first date, such as 25/12/1990, maps to another such date,
    so its pseudonym is consistent only across occurrences in that format.

    Null text stays null, with empty ``kinds``. Rows are processed independently, so null and
    duplicate ids pass through and empty input gives empty output. No shuffle is required.
    """
    if not key:
        raise ValueError("the key must not be empty")
    key_digest = sha256(key.encode()).hexdigest()
    text = col("text").cast("string")
    patterns = dict.fromkeys(fmt.pattern for fmt in PII_FORMATS)
    pii_pattern = f"(?<!{_ALPHANUMERIC})(?:{'|'.join(patterns)})"

    def classify_match(value: Column) -> Column:
        format_checks = [
            when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), index))
            for index, fmt in enumerate(PII_FORMATS)
        ]
        return struct(value.alias("value"), coalesce(*format_checks).alias("format"))

    def dispatch_by_format(
        match: Column, build_expr: Callable[[PiiFormat], Column]
    ) -> Column:
        return coalesce(
            *(
                when(match["format"] == i, build_expr(fmt))
                for i, fmt in enumerate(PII_FORMATS)
            )
        )

    def parse_match(match: Column) -> Column:
        value = match["value"]
        symbols = dispatch_by_format(
            match, lambda fmt: fmt.symbols(value).cast("array<long>")
        )
        return (
            match.withField(
                "kind", dispatch_by_format(match, lambda fmt: lit(fmt.kind))
            )
            .withField("symbols", symbols)
            .withField(
                "radices", dispatch_by_format(match, lambda fmt: fmt.radices(value))
            )
        )

    def permute_match(match: Column) -> Column:
        tweaked_key = concat(lit(key_digest), match["kind"])
        symbols = feistel_permute(
            match["symbols"], match["radices"], tweaked_key, reverse
        )
        return match.withField("symbols", symbols)

    def render_match(match: Column) -> Column:
        value, symbols = match["value"], match["symbols"]
        return coalesce(
            dispatch_by_format(match, lambda fmt: fmt.render(value, symbols)), value
        )

    matches = when(text.rlike("[0-9@]"), regexp_extract_all(text, lit(pii_pattern), 0))
    for step in (classify_match, parse_match, permute_match):
        matches = transform(matches, step)
    with_matches = docs.select(col("doc_id").cast("long"), text, matches.alias("found"))
    pseudonymized = _interleave(
        split("text", pii_pattern), transform("found", render_match)
    )
    return with_matches.select(
        "doc_id",
        when(size("found") > 0, pseudonymized).otherwise(col("text")).alias("text"),
        coalesce(array_compact("found.kind"), array()).alias("kinds"),
    )


def feistel_permute(
    symbols: Column, radices: Column, key: Column, reverse: bool = False
) -> Column:
    """Apply a keyed Feistel permutation to an array of longs, each less than its radix.

    Even and odd indices form the two halves. Rounds alternate between them, adding a keyed hash of
    the other half modulo each radix.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(state, lambda _, i: i % 2 != round_index % 2).cast(
            "string"
        )

        def shift_symbol(symbol: Column, i: Column) -> Column:
            digest = sha2(
                concat_ws("|", key, size(state), round_index, i, other_half), 256
            )
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            shifted = pmod(symbol - shift if reverse else symbol + shift, radices[i])
            return when(i % 2 == round_index % 2, shifted).otherwise(symbol)

        return transform(state, shift_symbol)

    return aggregate(
        lit(sorted(range(FEISTEL_ROUNDS), reverse=reverse)), symbols, apply_round
    )


def _interleave(segments: Column, values: Column) -> Column:
    """Join n + 1 text ``segments`` with the n ``values`` inserted between them."""
    pairs = zip_with(
        segments, values, lambda segment, value: concat_ws("", segment, value)
    )
    return array_join(pairs, "")


def _extract_all(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_all(value, _DIGIT).cast("array<long>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return _interleave(split(value, _DIGIT), digits)


def _decimal_format(kind: str, pattern: str, fixed: str) -> PiiFormat:
    """Build a format that preserves the prefix matching ``fixed`` and permutes the other digits."""

    def strip_prefix(value: Column) -> Column:
        return regexp_replace(value, f"^{fixed}", "")

    def render(value: Column, digits: Column) -> Column:
        return concat(
            regexp_extract(value, f"^{fixed}", 0),
            _replace_digits(strip_prefix(value), digits),
        )

    return PiiFormat(
        kind,
        f"(?:{pattern})(?!{_ALPHANUMERIC})",
        lambda value: _extract_digits(strip_prefix(value)),
        lambda value: array_repeat(lit(10), length(value)),
        render,
    )


def _email_format() -> PiiFormat:
    tld_pattern = r"\.[A-Za-z]+$"

    def extract_chars(value: Column) -> Column:
        return _extract_all(regexp_replace(value, tld_pattern, ""), _ALPHANUMERIC)

    def ascii_base(char: Column) -> Column:
        return when(char < "A", ord("0")).when(char < "a", ord("A")).otherwise(ord("a"))

    def render(value: Column, symbols: Column) -> Column:
        chars = zip_with(
            extract_chars(value), symbols, lambda c, n: F.char(ascii_base(c) + n)
        )
        separators = split(regexp_replace(value, tld_pattern, ""), _ALPHANUMERIC)
        return concat(
            _interleave(separators, chars), regexp_extract(value, tld_pattern, 0)
        )

    return PiiFormat(
        "email",
        r"[\p{L}0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])",
        lambda value: transform(
            extract_chars(value), lambda c: F.ascii(c) - ascii_base(c)
        ),
        lambda value: transform(
            extract_chars(value), lambda c: when(c < "A", 10).otherwise(26)
        ),
        render,
    )


def _iban_format() -> PiiFormat:
    pattern = r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: [0-9]{4}){2,6}(?: [0-9]{1,3})?)"
    base = _decimal_format("iban", pattern, fixed="....")

    def mod97(value: Column) -> Column:
        rotated = _extract_all(
            regexp_replace(value, "^(....)(.*)", "$2$1"), _ALPHANUMERIC
        )
        numbers = transform(rotated, lambda char: conv(char, 36, 10).cast("int"))
        return aggregate(
            numbers, lit(0), lambda acc, n: concat(acc, n).cast("int") % 97
        )

    def render(value: Column, digits: Column) -> Column:
        zeroed_iban = overlay(base.render(value, digits), lit("00"), 3)
        return overlay(zeroed_iban, format_string("%02d", 98 - mod97(zeroed_iban)), 3)

    return PiiFormat(
        "iban",
        base.pattern,
        base.symbols,
        base.radices,
        render,
        lambda v: mod97(v) == 1,
    )


def _ip_address_format() -> PiiFormat:
    octet = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
    return PiiFormat(
        "ip",
        rf"(?<![0-9]\.){octet}(?:\.{octet}){{3}}(?!\.?[0-9])",
        lambda value: split(value, r"\."),
        lambda _: lit([256] * 4),
        lambda _, octets: array_join(octets.cast("array<string>"), "."),
    )


def _date_format(pattern: str, iso_replacement: str, output_format: str) -> PiiFormat:
    (low_radix, high_radix), month_pattern = _DAY_RADICES, "[A-Za-z]+"

    def day_offset(value: Column) -> Column:
        month = array_position(
            split(lit(_MONTHS), r"\|"), regexp_extract(value, month_pattern, 0)
        )
        numeric = regexp_replace(value, month_pattern, month.cast("string"))
        parsed = regexp_replace(
            numeric, r"(\d+)\D+(\d+)\D+(\d+)", iso_replacement
        ).try_cast("date")
        return datediff(parsed, lit(_FIRST_DAY))

    def render(_: Column, symbols: Column) -> Column:
        offset = (symbols[0] + symbols[1] * low_radix).cast("int")
        return date_format(date_add(lit(_FIRST_DAY), offset), output_format)

    return PiiFormat(
        "date",
        f"{pattern}(?![0-9])",
        lambda value: array(
            day_offset(value) % low_radix, floor(day_offset(value) / low_radix)
        ),
        lambda _: lit([low_radix, high_radix]),
        render,
        lambda value: day_offset(value).between(0, low_radix * high_radix - 1),
    )


def _day_first_date_format(days: list[str], years: range, columns: int) -> PiiFormat:
    """Build a ``dd/MM/yyyy`` format restricted to the given days and years.

    ``columns`` is the low-order radix and must evenly divide ``len(days) * len(years)``.
    """

    def days_array() -> Column:
        return split(lit(" ".join(days)), " ")

    def years_array() -> Column:
        return sequence(lit(years[0]), lit(years[-1]), lit(years.step))

    def day_index(value: Column) -> Column:
        return array_position(days_array(), substring(value, 1, 5)) - 1

    def year_index(value: Column) -> Column:
        return array_position(years_array(), substring(value, 7, 4).cast("int")) - 1

    def to_symbols(value: Column) -> Column:
        ordinal = day_index(value) * len(years) + year_index(value)
        return array(ordinal % columns, floor(ordinal / columns))

    def render(_: Column, symbols: Column) -> Column:
        ordinal = symbols[0] + symbols[1] * columns
        parts = (
            days_array()[floor(ordinal / len(years))],
            years_array()[ordinal % len(years)],
        )
        return concat_ws("/", *parts)

    return PiiFormat(
        "date",
        f"{_SLASHED_DATE}(?![0-9])",
        to_symbols,
        lambda _: lit([columns, len(days) * len(years) // columns]),
        render,
        lambda value: least(day_index(value), year_index(value)) >= 0,
    )


def _ssn_format() -> PiiFormat:
    def to_symbols(value: Column) -> Column:
        area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
        return array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def render(_: Column, symbols: Column) -> Column:
        area = symbols[0] + when(symbols[0] >= 665, 2).otherwise(1)
        return format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)

    pattern = r"(?!000|666)[0-8][0-9]{2}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?!-?[0-9])"
    return PiiFormat("ssn", pattern, to_symbols, lambda _: lit([898, 99, 9999]), render)


def _long_number_format(kind: str, passes_luhn: bool) -> PiiFormat:
    """Build a format that preserves the Luhn checksum, keeping cards and other numbers disjoint."""
    pattern = (
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
    )
    base = _decimal_format(kind, pattern, fixed="")

    def luhn_checksum(digits: Column) -> Column:
        weighted = transform(F.reverse(digits), lambda digit, i: digit * (1 + i % 2))
        zero = lit(0).cast("long")
        return aggregate(weighted, zero, lambda acc, n: (acc + n + floor(n / 10)) % 10)

    def render(value: Column, payload: Column) -> Column:
        check_digit = pmod(
            luhn_checksum(_extract_digits(value))
            - luhn_checksum(array_append(payload, 0)),
            lit(10),
        )
        return _replace_digits(value, array_append(payload, check_digit))

    return PiiFormat(
        kind,
        base.pattern,
        lambda value: _extract_digits(regexp_replace(value, ".$", "")),
        base.radices,
        render,
        lambda value: (luhn_checksum(_extract_digits(value)) == 0) == passes_luhn,
    )


PII_FORMATS = (
    _email_format(),
    _iban_format(),
    _ip_address_format(),
    _date_format(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "$1-$2-$3", "yyyy-MM-dd"),
    _date_format(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", "$3-$2-$1", "dd.MM.yyyy"),
    _date_format(_SLASHED_DATE, "$3-$1-$2", "MM/dd/yyyy"),
    _day_first_date_format(_DAYS_PAST_THE_TWELFTH, range(1900, 2100), columns=200),
    _day_first_date_format(["29/02"], range(1904, 2100, 4), columns=7),
    _date_format(f"(?:{_MONTHS}) [1-9][0-9]?, {_YEAR}", "$3-$1-$2", "MMMM d, yyyy"),
    _date_format(f"[1-9][0-9]? (?:{_MONTHS}) {_YEAR}", "$3-$2-$1", "d MMMM yyyy"),
    _ssn_format(),
    _decimal_format(
        "phone",
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\+1[0-9]{10}",
        fixed=r"(?:\+1)?",
    ),
    _decimal_format("phone", r"\+[2-9](?:[ -]?[0-9]){7,14}", fixed=r"\+[0-9]{1,2}"),
    _long_number_format("card", passes_luhn=True),
    _long_number_format("account", passes_luhn=False),
)
