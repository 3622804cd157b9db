"""PII formats for pseudonymization: how each type is detected, validated and parsed as a mixed-radix number.

A format parses a valid value into symbols, each with its own radix, and renders replacement symbols in the same
layout. Check digits are excluded from the symbols and recomputed. Patterns are Java regular expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    forall,
    greatest,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    zip_with,
)

from airshed.llm.frames import let

# Each character in an email's local part is replaced with one from the same alphabet, preserving case.
_ALPHABETS = (
    digits,
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
# The 400 years starting in 1800 contain 146,097 days, which factors as 189 * 773.
_FIRST_DAY = date(1800, 1, 1)
_DAY_RADICES = (189, 773)


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one `kind` of PII. Equal values parse to the same symbols in all formats of that kind."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def standard_formats(day_first: bool = False) -> list[PiiFormat]:
    """Return the built-in formats, most specific first. `day_first` disambiguates dates such as 03/04/2021."""
    nanp_pattern = (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
    )
    return [
        PiiFormat(
            "email",
            r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,8}",
            _always_valid,
            _parse_email,
            _format_email,
        ),
        PiiFormat(
            "iban",
            r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d[A-Z\d]{0,2})?",
            _is_valid_iban,
            _parse_iban,
            _format_iban,
        ),
        PiiFormat(
            "card",
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
            _is_valid_card,
            _parse_card,
            _format_card,
        ),
        PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", _is_valid_ssn, _parse_ssn, _format_ssn),
        PiiFormat(
            "phone", nanp_pattern, _is_nanp_phone, _parse_nanp_phone, _format_nanp_phone
        ),
        PiiFormat(
            "phone",
            r"\+[2-9](?:[ .-]?\d){7,14}",
            _always_valid,
            _parse_international_phone,
            _format_international_phone,
        ),
        PiiFormat(
            "ipv4",
            r"\d{1,3}(?:\.\d{1,3}){3}",
            _is_valid_ipv4,
            _parse_ipv4,
            _format_ipv4,
        ),
        _make_date_format(r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
        _make_date_format(r"\d{2}\.\d{2}\.\d{4}", "dd.MM.yyyy"),
        _make_date_format(
            r"\d{2}/\d{2}/\d{4}", "dd/MM/yyyy" if day_first else "MM/dd/yyyy"
        ),
    ]


def _always_valid(_: Column) -> Column:
    return lit(True)


def _make_symbol(value: Column, radix: Column | int) -> Column:
    return struct(
        value.cast("bigint").alias("value"), lit(radix).cast("bigint").alias("radix")
    )


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\D", "")


def _extract_int(text: Column, start: int, length: int) -> Column:
    return substring(text, start, length).try_cast("int")


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


def _to_decimal_symbols(digit_text: Column) -> Column:
    return transform(
        regexp_extract_all(digit_text, lit(r"\d"), 0),
        lambda digit: _make_symbol(digit, 10),
    )


def _concat_values(values: Column) -> Column:
    return array_join(values.cast("array<string>"), "")


def _replace_digits(text: Column, *replacements: Column) -> Column:
    """Replace the digits in `text`, in order, with those of the concatenated `replacements`."""
    separators = split(text, r"\d")
    new_digits = split(concat(*replacements), "")
    return array_join(
        zip_with(separators, new_digits, lambda sep, digit: concat_ws("", sep, digit)),
        "",
    )


def _local_part_chars(address: Column) -> Column:
    return regexp_extract_all(substring_index(address, "@", 1), lit("."), 0)


def _find_alphabet(character: Column) -> Column:
    lowercase = lower(character)
    return coalesce(
        *(when(lit(alphabet).contains(lowercase), alphabet) for alphabet in _ALPHABETS),
        lit(""),
    )


def _parse_email(address: Column) -> Column:
    def parse_character(character: Column) -> Column:
        def to_symbol(alphabet: Column) -> Column:
            position = greatest(F.position(lower(character), alphabet), lit(1))
            return _make_symbol(position - 1, greatest(F.length(alphabet), lit(1)))

        return let(_find_alphabet(character), to_symbol)

    return transform(_local_part_chars(address), parse_character)


def _format_email(address: Column, values: Column) -> Column:
    def replace_character(old: Column, value: Column) -> Column:
        def preserve_case(new: Column) -> Column:
            return (
                when(new == "", old).when(old == lower(old), new).otherwise(upper(new))
            )

        return let(
            substr(_find_alphabet(old), (value + 1).cast("int"), lit(1)), preserve_case
        )

    local_part = array_join(
        zip_with(_local_part_chars(address), values, replace_character), ""
    )
    return concat_ws("@", local_part, substring_index(address, "@", -1))


def _iban_check_digits(iban: Column) -> Column:
    def accumulate_mod97(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = concat(substring(iban, 5, 64), substring(iban, 1, 2), lit("00"))
    return _zero_pad(
        98
        - aggregate(
            regexp_extract_all(rotated, lit(r"\S"), 0), lit(0), accumulate_mod97
        ),
        2,
    )


def _is_valid_iban(iban: Column) -> Column:
    return substring(iban, 3, 2) == _iban_check_digits(iban)


def _parse_iban(iban: Column) -> Column:
    return _to_decimal_symbols(substring(iban, 5, 64))


def _format_iban(iban: Column, values: Column) -> Column:
    return let(
        _replace_digits(iban, lit("00"), _concat_values(values)),
        lambda new: overlay(new, _iban_check_digits(new), 3),
    )


def _append_luhn_digit(payload: Column) -> Column:
    def apply_luhn_weight(symbol: Column, index: Column) -> Column:
        doubled = symbol.value * 2
        return (
            when(index % 2 == 1, symbol.value)
            .when(doubled > 9, doubled - 9)
            .otherwise(doubled)
        )

    terms = transform(_to_decimal_symbols(reverse(payload)), apply_luhn_weight)
    total = aggregate(terms, lit(0).cast("bigint"), lambda acc, term: acc + term)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _is_valid_card(card: Column) -> Column:
    return call_function("luhn_check", _extract_digits(card))


def _parse_card(card: Column) -> Column:
    """Parse all digits except the first (the major industry identifier) and the check digit."""
    return _to_decimal_symbols(substr(card, lit(2), F.length(card) - 2))


def _format_card(card: Column, values: Column) -> Column:
    return _replace_digits(
        card,
        let(concat(substring(card, 1, 1), _concat_values(values)), _append_luhn_digit),
    )


def _is_valid_ssn(ssn: Column) -> Column:
    return ~ssn.rlike("^(000|666|9)|-00-|-0000")


def _parse_ssn(ssn: Column) -> Column:
    area = _extract_int(ssn, 1, 3)
    area_index = area - 1 - (area > 666).cast("int")
    return array(
        _make_symbol(area_index, 898),
        _make_symbol(_extract_int(ssn, 5, 2) - 1, 99),
        _make_symbol(_extract_int(ssn, 8, 4) - 1, 9999),
    )


def _format_ssn(_: Column, values: Column) -> Column:
    area = values[0] + 1 + (values[0] >= 665).cast("int")
    return concat_ws(
        "-",
        _zero_pad(area, 3),
        _zero_pad(values[1] + 1, 2),
        _zero_pad(values[2] + 1, 4),
    )


def _is_nanp_phone(phone: Column) -> Column:
    """Check that the area and exchange codes are at least 200, unless the number starts with `+`.

    An explicit country code identifies a phone number even if the remaining digits are mistyped.
    """
    return phone.startswith("+") | _extract_digits(phone).rlike(r"[2-9]\d\d[2-9]\d{6}$")


def _extract_area_and_exchange(phone: Column) -> Column:
    return array(
        _extract_int(_extract_digits(phone), -10, 3),
        _extract_int(_extract_digits(phone), -7, 3),
    )


def _parse_nanp_phone(phone: Column) -> Column:
    def parse_code(code: Column) -> Column:
        return when(code < 200, _make_symbol(code, 200)).otherwise(
            _make_symbol(code - 200, 800)
        )

    line_number = _make_symbol(_extract_int(_extract_digits(phone), -4, 4), 10_000)
    return array_append(
        transform(_extract_area_and_exchange(phone), parse_code), line_number
    )


def _format_nanp_phone(phone: Column, values: Column) -> Column:
    def format_code(original_code: Column, index: Column) -> Column:
        return _zero_pad(values[index] + when(original_code < 200, 0).otherwise(200), 3)

    country_code = regexp_replace(_extract_digits(phone), r"\d{10}$", "")
    return _replace_digits(
        phone,
        country_code,
        _concat_values(transform(_extract_area_and_exchange(phone), format_code)),
        _zero_pad(values[2], 4),
    )


def _parse_international_phone(phone: Column) -> Column:
    """Parse all digits except the first two, which identify the country or its region."""
    return _to_decimal_symbols(substring(_extract_digits(phone), 3, 13))


def _format_international_phone(phone: Column, values: Column) -> Column:
    return _replace_digits(
        phone, substring(_extract_digits(phone), 1, 2), _concat_values(values)
    )


def _split_octets(address: Column) -> Column:
    return split(address, r"\.")


def _same_width_octet_range(octet: Column) -> tuple[Column, Column]:
    """Return the range `[start, end)` of octet values with the same number of digits as `octet`."""
    bounds = lit([0, 10, 100, 256])
    return bounds[F.length(octet) - 1], bounds[F.length(octet)]


def _is_valid_ipv4(address: Column) -> Column:
    return forall(
        _parse_ipv4(address), lambda symbol: symbol.value.between(0, symbol.radix - 1)
    )


def _parse_ipv4(address: Column) -> Column:
    def parse_octet(octet: Column) -> Column:
        start, end = _same_width_octet_range(octet)
        return _make_symbol(octet.cast("int") - start, end - start)

    return transform(_split_octets(address), parse_octet)


def _format_ipv4(address: Column, values: Column) -> Column:
    octets = zip_with(
        _split_octets(address),
        values,
        lambda octet, value: _same_width_octet_range(octet)[0] + value,
    )
    return array_join(octets.cast("array<string>"), ".")


def _make_date_format(pattern: str, date_format: str) -> PiiFormat:
    high_radix, low_radix = _DAY_RADICES

    def to_day_offset(text: Column) -> Column:
        fields = (
            substring(text, date_format.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        )
        return datediff(concat_ws("-", *fields).try_cast("date"), lit(_FIRST_DAY))

    def is_valid_date(text: Column) -> Column:
        return let(
            to_day_offset(text),
            lambda days: days.between(0, high_radix * low_radix - 1),
        )

    def parse_date(text: Column) -> Column:
        days = to_day_offset(text)
        return array(
            _make_symbol(floor(days / low_radix), high_radix),
            _make_symbol(days % low_radix, low_radix),
        )

    def format_date(_: Column, values: Column) -> Column:
        iso_date = date_add(
            lit(_FIRST_DAY), (values[0] * low_radix + values[1]).cast("int")
        ).cast("string")
        template = (
            date_format.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return regexp_replace(iso_date, "(.*)-(.*)-(.*)", template)

    return PiiFormat("date", pattern, is_valid_date, parse_date, format_date)
