"""PII format definitions: detection, validation, parsing and formatting.

Each value is parsed into mixed-radix symbols such that every combination of symbols encodes a valid
value. Check digits are therefore excluded from the symbols and recomputed on write.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_repeat,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    forall,
    format_string,
    get,
    least,
    lit,
    lpad,
    regexp_extract_all,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from lapsewise.llm.feistel import bind

_DIGIT = "[0-9]"
_LETTER_OR_DIGIT = "[A-Za-z0-9]"

# There are 17 * 4,297 days from 1900 through 2099, so they map one-to-one to pairs of symbols.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

_LOOSE_DATE = r"\d\d?(?:/\d\d?/|\.\d\d?\.|-\d\d?-)\d{4}"
_LEAP_DAY = 229

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Avoid mistaking a year followed by four more digit groups for the first group of a card number.
_YEAR_BEFORE_CARD = r"(?:19|20)\d\d(?:[ -]\d{4}){4}\b"

# Country codes by IBAN length, per ISO 13616.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII.

    ``read`` parses a match of the Java regex ``pattern`` into ``symbols`` and ``radices``, or null
    if it is invalid. ``write`` takes the match and new symbols, and formats them like the match.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def interleave(segments: Column, values: Column) -> Column:
    """Concatenate alternating elements of ``segments`` and ``values``, starting with a segment."""
    return array_join(
        zip_with(segments, values, lambda seg, val: concat_ws("", seg, val)), ""
    )


def _symbols_struct(symbols: Column, radices: Column) -> Column:
    int_arrays = [part.cast("array<int>") for part in (symbols, radices)]
    return struct(int_arrays[0].alias("symbols"), int_arrays[1].alias("radices"))


def _decimal_symbols(digits: Column) -> Column:
    return _symbols_struct(digits, array_repeat(lit(10), size(digits)))


def _extract_all(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_all(value, _DIGIT).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(split(value, _DIGIT), digits.cast("array<string>"))


def _luhn_checksum(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        aggregate(transform(reverse(digits), luhn_term), lit(0), lambda acc, x: acc + x)
        % 10
    )


def _read_card(value: Column) -> Column:
    digits = _extract_digits(value)
    return when(
        _luhn_checksum(digits) == 0,
        _decimal_symbols(F.slice(digits, 3, size(digits) - 3)),
    )


def _write_card(value: Column, symbols: Column) -> Column:
    """Format a card number, preserving the first two digits, which identify the card scheme."""
    payload = concat(F.slice(_extract_digits(value), 1, 2), symbols)
    return _replace_digits(
        value,
        array_append(payload, (10 - _luhn_checksum(array_append(payload, 0))) % 10),
    )


def _iban_pattern() -> str:
    """Build an IBAN regex that uses the country's length, if known, to exclude trailing text."""
    char_class, layouts = r"[A-Z\d]", []
    for length, countries in _IBAN_COUNTRIES.items():
        groups, remainder = divmod(length - 4, 4)
        suffix = f" {char_class}{{{remainder}}}" if remainder else ""
        country = "|".join(countries.split())
        layouts.append(
            rf"(?<=(?:{country})\d\d)(?: {char_class}{{4}}){{{groups}}}{suffix}"
        )
    any_length = r"(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?"
    return rf"[A-Z]{{2}}\d\d(?:{char_class}{{11,30}}|{'|'.join(layouts)}|{any_length})"


def _iban_remainder(value: Column) -> Column:
    def update_remainder(acc: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (acc * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substring(value, 5, 64), substring(value, 1, 4))
    return aggregate(_extract_all(rotated, _LETTER_OR_DIGIT), lit(0), update_remainder)


def _read_iban(value: Column) -> Column:
    is_valid = (_iban_remainder(value) == 1) & substring(value, 3, 2).between(
        "02", "98"
    )
    return when(is_valid, _decimal_symbols(_extract_digits(substring(value, 5, 64))))


def _write_iban(value: Column, symbols: Column) -> Column:
    """Format an IBAN with new check digits, preserving the country code and any other letters."""
    country = substring(value, 1, 2)
    account = _replace_digits(substring(value, 5, 64), symbols)
    check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
    return concat(country, format_string("%02d", check_digits), account)


def _read_ssn(value: Column) -> Column:
    """Parse an SSN. The area must be 1 to 899, excluding 666, and no part may be zero."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = array(area - 1 - (area > 666).cast("int"), serial - 1, group - 1)
    return when(is_valid, _symbols_struct(symbols, lit([898, 9999, 99])))


def _write_ssn(_: Column, symbols: Column) -> Column:
    area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, symbols[2] + 1, symbols[1] + 1)


def _select_by_width(octet: Column, choices: Sequence[int]) -> Column:
    return get(lit(list(choices)), F.length(octet) - 1)


def _min_octet(octet: Column) -> Column:
    return _select_by_width(octet, (0, 10, 100))


def _read_ip(value: Column) -> Column:
    """Parse an IPv4 address, using radices that preserve each octet's digit count."""
    octets = split(value, r"\.")
    is_valid = forall(
        octets, lambda octet: octet.cast("int").between(_min_octet(octet), 255)
    )
    symbols = transform(octets, lambda octet: octet.cast("int") - _min_octet(octet))
    radices = transform(octets, lambda octet: _select_by_width(octet, (10, 90, 156)))
    return when(is_valid, _symbols_struct(symbols, radices))


def _write_ip(value: Column, symbols: Column) -> Column:
    octets = zip_with(
        split(value, r"\."), symbols, lambda octet, offset: _min_octet(octet) + offset
    )
    return array_join(octets.cast("array<string>"), ".")


def _email_local_part(value: Column) -> Column:
    return substring_index(value, "@", 1)


def _char_class_base(char: Column) -> Column:
    return F.ascii(when(char <= "9", "0").when(char <= "Z", "A").otherwise("a"))


def _read_email(value: Column) -> Column:
    chars = _extract_all(_email_local_part(value), _LETTER_OR_DIGIT)
    symbols = transform(chars, lambda char: F.ascii(char) - _char_class_base(char))
    radices = transform(chars, lambda char: when(char <= "9", 10).otherwise(26))
    return when(size(chars) > 0, _symbols_struct(symbols, radices))


def _write_email(value: Column, symbols: Column) -> Column:
    """Format an email address, preserving the domain and character classes (A-Z, a-z, 0-9)."""
    chars = zip_with(
        _extract_all(_email_local_part(value), _LETTER_OR_DIGIT),
        symbols,
        lambda char, offset: F.char(_char_class_base(char) + offset),
    )
    local_part = interleave(split(_email_local_part(value), _LETTER_OR_DIGIT), chars)
    return concat_ws("@", local_part, substring_index(value, "@", -1))


def _phone_format(pattern: str, prefix_len: Callable[[Column], Column]) -> PiiFormat:
    """Build a phone number format that preserves the first ``prefix_len(digit_count)`` digits."""

    def read(value: Column) -> Column:
        return bind(
            _extract_digits(value),
            lambda d: _decimal_symbols(F.slice(d, prefix_len(size(d)) + 1, 16)),
        )

    def write(value: Column, symbols: Column) -> Column:
        prefix = bind(
            _extract_digits(value),
            lambda digits: F.slice(digits, 1, prefix_len(size(digits))),
        )
        return _replace_digits(value, concat(prefix, symbols))

    return PiiFormat("phone", pattern, read, write)


def date_format(pattern: str, layout: str) -> PiiFormat:
    """Build a format for dates from 1900 to 2099 in the Spark datetime pattern ``layout``."""
    high, low = _DAY_RADICES

    def read(value: Column) -> Column:
        def encode(day: Column) -> Column:
            symbols = array(floor(day / low), day % low)
            return when(
                day.between(0, high * low - 1),
                _symbols_struct(symbols, lit([high, low])),
            )

        return bind(datediff(try_to_date(value, layout), lit(_FIRST_DAY)), encode)

    def write(_: Column, symbols: Column) -> Column:
        return F.date_format(
            date_add(lit(_FIRST_DAY), symbols[0] * low + symbols[1]), layout
        )

    return PiiFormat("date", pattern, read, write)


def _month_and_day(value: Column) -> Column:
    """Return ``100 * month + day``, treating the first field as the month unless it exceeds 12."""
    first, second = (
        _extract_all(value, r"\d+")[field].cast("int") for field in range(2)
    )
    return when(first > 12, 100 * second + first).otherwise(100 * first + second)


def _same_format_dates(day: Column) -> Column:
    """Return the candidate ``days`` for replacing ``day`` and the ``years`` in which they occur.

    Candidates have the same field widths and the same day/month order ambiguity as ``day``.
    """

    def format_signature(mmdd: Column) -> Column:
        return array(mmdd >= 1000, mmdd % 100 >= 10, mmdd % 100 > 12, mmdd == _LEAP_DAY)

    leap_year_dates = sequence(lit(date(2000, 1, 1)), lit(date(2000, 12, 31)))
    month_days = transform(leap_year_dates, lambda dt: 100 * F.month(dt) + F.day(dt))
    leap_years = sequence(lit(1904), lit(2096), lit(4))
    years = when(day == _LEAP_DAY, leap_years).otherwise(sequence(lit(1900), lit(2099)))
    days = F.filter(
        month_days, lambda mmdd: format_signature(mmdd) == format_signature(day)
    )
    return struct(days.alias("days"), years.alias("years"))


def _read_loose_date(value: Column) -> Column:
    def encode(candidates: Column) -> Column:
        day = array_position(candidates["days"], _month_and_day(value)) - 1
        year = array_position(candidates["years"], right(value, lit(4)).cast("int")) - 1
        radices = array(size(candidates["days"]), size(candidates["years"]))
        return when(least(day, year) >= 0, _symbols_struct(array(day, year), radices))

    return bind(bind(_month_and_day(value), _same_format_dates), encode)


def _write_loose_date(value: Column, symbols: Column) -> Column:
    """Format a date chosen from the same-format candidates, so that it round-trips when parsed."""

    def decode(candidates: Column) -> Column:
        mmdd = get(candidates["days"], symbols[0])
        year = get(candidates["years"], symbols[1])
        month = floor(mmdd / 100)
        day = mmdd % 100
        old_fields = _extract_all(value, r"\d+")
        day_first = when(old_fields[0].cast("int") > 12, array(day, month, year))
        new_fields = day_first.otherwise(array(month, day, year)).cast("array<string>")
        padded = zip_with(
            old_fields, new_fields, lambda old, new: lpad(new, F.length(old), lit("0"))
        )
        return interleave(split(value, r"\d+"), padded)

    return bind(bind(_month_and_day(value), _same_format_dates), decode)


# Order matters: at each position in the text, the first matching pattern takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\d._%+-]{1,64}+@[\p{L}\d-]{1,63}+(?:\.[\p{L}\d-]{1,63}+){1,8}",
        _read_email,
        _write_email,
    ),
    PiiFormat("iban", _iban_pattern(), _read_iban, _write_iban),
    PiiFormat(
        "card",
        rf"\d{{13,19}}|(?!{_YEAR_BEFORE_CARD})\d{{4}}(?:[ -]\d{{4}}){{3}}"
        r"|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _read_card,
        _write_card,
    ),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _read_ip, _write_ip),
    PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", _read_ssn, _write_ssn),
    _phone_format(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        lambda digit_count: digit_count - 10,
    ),
    _phone_format(r"\+[2-9](?:\)?[ .-]?\(?\d){7,14}", lambda _: lit(2)),
    date_format(r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
    date_format(r"\d{4}/\d{2}/\d{2}", "yyyy/MM/dd"),
    date_format(r"\d{2}/\d{2}/\d{4}", "MM/dd/yyyy"),
    date_format(r"\d{2}\.\d{2}\.\d{4}", "dd.MM.yyyy"),
    date_format(rf"{_MONTH} [1-9]\d?, \d{{4}}", "MMMM d, yyyy"),
    date_format(rf"[1-9]\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
    PiiFormat("date", _LOOSE_DATE, _read_loose_date, _write_loose_date),
)
