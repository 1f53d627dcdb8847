"""Parsing and validation of raw string fields.

Parsers return null for missing or invalid input and never raise, so one tenant's bad data can't
fail another tenant's load. Each field is parsed independently of all others.
"""

import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    isnull,
    left,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    rint,
    when,
)

from tarebook.columns import DECIMAL_DIGITS, FeedColumn, FieldType
from tarebook.functions.reuse import built_once

# Null markers written by spreadsheet and dataframe tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _full_match_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire field, ignoring leading and trailing spaces."""
    return rf"(?s)\A *+(?:{pattern}) *+\z"


_NUMBER = _full_match_pattern(r"[+-]?(?:\d++[.,]?+\d*+|[.,]\d++)(?:[eE][+-]?\d++)?")
_YEAR = r"(?!0000)\d{4}"
_TIME_SUFFIX = r"(?: \d\d?:\d\d(?::\d\d)?)?"
_DATE = _full_match_pattern(
    rf"\d\d?\.\d\d?\.{_YEAR}{_TIME_SUFFIX}|\d\d?/\d\d?/{_YEAR}|\d\d?-\d\d?-{_YEAR}|{_YEAR}-\d\d-\d\d"
)
_DAY_MONTH_YEAR = _full_match_pattern(r"(\d\d?)\D(\d\d?)\D(\d{4}).*")
_TIME = _full_match_pattern(r"\d++:\d++(?::.*)?")
_PADDED_TIME = _full_match_pattern(r"0*(\d{2,}):0*(\d{2,}).*")
_NORMALIZED_TIME = r"\A\d\d:\d\d(?::|\z)"
_MISSING_TIME = _full_match_pattern("(?i)nan")


@built_once
def _missing_tokens() -> list[Column]:
    return [lit(token) for token in MISSING_TOKENS]


def is_missing(raw: Column) -> Column:
    return isnull(raw) | raw.isin(_missing_tokens())


def is_present(raw: Column) -> Column:
    return ~is_missing(raw)


def is_missing_time(raw: Column) -> Column:
    """Check whether a time field is missing, also treating ``nan`` (case-insensitive) as missing."""
    return is_missing(raw) | raw.rlike(_MISSING_TIME)


def text(raw: Column) -> Column:
    """Return the field unchanged, or null if it is missing."""
    return when(~raw.isin(_missing_tokens()), raw)


def number(raw: Column) -> Column:
    """Parse a finite double, accepting a decimal comma or point and an optional exponent."""
    value = _to_double(_null_unless_matches(raw, _NUMBER))
    return when(F.abs(value) < float("inf"), value)


def decimal(raw: Column, scale: int) -> Column:
    """Parse a number as ``decimal(16, scale)``, returning null on overflow.

    The double is scaled first and then rounded half to even, so ``1,015`` at scale 2 is 1.01.
    """
    return _to_decimal(_null_unless_matches(raw, _NUMBER), scale)


def integer(raw: Column) -> Column:
    """Parse a number as a 64-bit integer, truncating toward zero and returning null on overflow."""
    value = _to_double(_null_unless_matches(raw, _NUMBER))
    return when(value < 2.0**63, value.try_cast("bigint"))


def date(raw: Column) -> Column:
    """Parse a valid calendar date in day-first or ``yyyy-MM-dd`` format, discarding a trailing time."""
    return _to_date(_null_unless_matches(raw, _DATE))


def time(raw: Column) -> Column:
    """Normalize a time to a zero-padded ``HH:mm`` string. Hours and minutes are not range-checked."""
    zero_prefixed = concat(
        lit("0"), replace(ltrim(_null_unless_matches(raw, _TIME)), lit(":"), lit(":0"))
    )
    padded = regexp_replace(zero_prefixed, _PADDED_TIME, "$1:$2")
    return when(raw.rlike(_NORMALIZED_TIME), left(raw, lit(5))).otherwise(padded)


def read(raw: Column, column: FeedColumn) -> Column:
    """Parse the field as its configured type."""
    if column.kind is FieldType.NUMBER:
        return number(raw) if column.decimals is None else decimal(raw, column.decimals)
    return {
        FieldType.TEXT: text,
        FieldType.DATE: date,
        FieldType.TIME: time,
        FieldType.INTEGER: integer,
    }[column.kind](raw)


def parse_validated(raw: Column, column: FeedColumn) -> Column:
    """Parse like :func:`read`, skipping the format check for a field known to have no :func:`validation_error`."""
    if column.kind is FieldType.NUMBER:
        return (
            _to_double(text(raw))
            if column.decimals is None
            else _to_decimal(text(raw), column.decimals)
        )
    return _to_date(text(raw)) if column.kind is FieldType.DATE else read(raw, column)


def is_too_long(value: Column, max_length: int | None) -> Column:
    """Check whether a string exceeds ``max_length`` code points. Most values short-circuit on byte length."""
    if max_length is None:
        return lit(False)
    return (octet_length(value) > max_length) & (length(value) > max_length)


def validation_error(raw: Column, column: FeedColumn) -> Column:
    """Return an error code if the field is invalid for its column, otherwise null.

    Missing values are valid except in integer and non-nullable columns.
    """
    if column.kind is FieldType.TEXT:
        missing_tokens_fit = column.max_length is None or column.max_length >= max(
            map(len, MISSING_TOKENS)
        )
        reason = when(
            is_too_long(raw if missing_tokens_fit else text(raw), column.max_length),
            "too_long",
        )
    elif column.kind is FieldType.TIME:
        reason = when(~raw.rlike(_TIME) & ~is_missing_time(raw), "bad_time")
    elif column.kind is FieldType.INTEGER:
        reason = when(isnull(integer(raw)), "bad_integer")
    else:
        reason = when(
            isnull(read(raw, column)) & is_present(raw), f"bad_{column.kind.value}"
        )
    return (
        reason
        if column.nullable
        else reason.when(isnull(read(raw, column)), "missing_value")
    )


def all_match_fast_path(typed_fields: Sequence[tuple[Column, FeedColumn]]) -> Column:
    """Check whether every number, date and time is either missing or in a common format guaranteed to parse.

    A single regex match on the concatenated fields validates most records without parsing each field.
    """
    missing_pattern = "|".join(map(re.escape, MISSING_TOKENS))
    pattern = ";".join(
        f"(?:{_fast_path_pattern(column)}|{missing_pattern})"
        for _, column in typed_fields
    )
    return concat_ws(";", *(coalesce(raw, lit("")) for raw, _ in typed_fields)).rlike(
        rf"\A{pattern}\z"
    )


def _fast_path_pattern(column: FeedColumn) -> str:
    if column.kind is FieldType.TIME:
        return r"\d++:\d++(?::\d++)?"
    if column.kind is FieldType.DATE:
        day = r"(?:1\d|2[0-8]|0?[1-9])"
        month = r"(?:1[0-2]|0?[1-9])"
        return (
            rf"{day}(?:\.{month}\.{_YEAR}{_TIME_SUFFIX}|/{month}/{_YEAR}|-{month}-{_YEAR})"
            rf"|{_YEAR}-(?=\d\d-\d\d){month}-{day}"
        )
    safe_digits = DECIMAL_DIGITS - 1 - (column.decimals or 0)
    return rf"-?(?=[.,]?\d)\d{{0,{safe_digits}}}+(?:[.,]\d*+)?"


def _null_unless_matches(raw: Column, pattern: str) -> Column:
    return when(raw.rlike(pattern), raw)


def _to_double(number_str: Column) -> Column:
    return replace(number_str, lit(","), lit(".")).try_cast("double")


def _to_decimal(number_str: Column, scale: int) -> Column:
    unscaled_value = rint(_to_double(number_str) * float(10**scale)).try_cast("bigint")
    return (unscaled_value * lit(Decimal(10) ** -scale)).try_cast(
        f"decimal({DECIMAL_DIGITS},{scale})"
    )


def _to_date(date_str: Column) -> Column:
    return regexp_replace(date_str, _DAY_MONTH_YEAR, "$3-$2-$1").try_cast("date")
