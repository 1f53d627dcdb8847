"""Serialization of typed values for CSV and JSON exports.

Every tenant has its own columns, names and decimal scales. Spark's CSV and JSON writers take one schema
per job, so lines are built from expressions instead, which lets a single job export all tenants.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    overlay,
    printf,
    regexp_replace,
    repeat,
    replace,
    rpad,
    sequence,
    substring_index,
    transform,
    when,
)

from tarebook.columns import FeedColumn, FieldType

_CONTROL_ESCAPES = [json.dumps(chr(code))[1:-1] for code in range(0x20)]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark skips subexpression elimination inside branches."""
    return transform(array(value), body)[0]


def plain(value: Column) -> Column:
    """Cast a date, integer, decimal or text value to string. Decimals keep their scale and have no exponent."""
    return value.try_cast("string")


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    decimal_pos = substring_index(scientific, "e", -1).cast("int") + 1
    return (
        when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(
            decimal_pos >= length(digits),
            concat(rpad(digits, decimal_pos, lit("0")), lit(".0")),
        )
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
    )


def _format_double(value: Column) -> Column:
    """Format a double without an exponent, using the fewest digits that round-trip.

    The JVM's string representation is used when it is short and has no exponent. Longer ones may have
    redundant digits, so the fallback finds the lowest round-trip precision and expands the exponent.
    """
    jvm_str = value.cast("string")
    magnitude = F.abs(value)
    candidates = transform(
        lit([f"%.{precision}e" for precision in range(18)]),
        lambda fmt: printf(fmt, magnitude),
    )
    scientific = F.filter(
        candidates, lambda candidate: candidate.cast("double") == magnitude
    )[0]
    expanded = concat(
        when(value < 0, "-").otherwise(""),
        _let(scientific, _expand_scientific_notation),
    )
    return (
        when(value == 0, "0.0")
        .when((length(jvm_str) <= 16) & ~jvm_str.contains("E"), jvm_str)
        .when(value.isNotNull(), expanded)
    )


class RowSerializer(ABC):
    """Base class for serializing a row as one line of an export format."""

    def value(self, typed_value: Column, column: FeedColumn) -> Column:
        """Serialize a value according to its column type, preserving nulls."""
        if column.kind is FieldType.INTEGER:
            return plain(typed_value)
        if column.kind is not FieldType.NUMBER:
            return self.text(plain(typed_value))
        if column.decimals is None:
            return _let(typed_value, _format_double)
        return self.rounded(plain(typed_value), column.decimals)

    @abstractmethod
    def text(self, value: Column) -> Column:
        """Quote and escape a string as the format requires."""

    @abstractmethod
    def rounded(self, decimal_str: Column, scale: int) -> Column:
        """Format a number given as a string with exactly ``scale`` decimal places."""

    @abstractmethod
    def field(self, name: Column, serialized: Column) -> Column:
        """Render a serialized value, or null, as a field of the output line."""

    @abstractmethod
    def line(self, *parts: Column) -> Column:
        """Concatenate fields and arrays of fields. Null parts represent hidden columns and are skipped."""


class CsvSerializer(RowSerializer):
    """Serialize rows as semicolon-delimited CSV with decimal points, minimal quoting and nulls as empty fields."""

    def text(self, value: Column) -> Column:
        quote = lit('"')
        quoted = concat(quote, replace(value, quote, lit('""')), quote)
        needs_quotes = reduce(or_, (value.contains(char) for char in ';"\r\n'))
        return when(needs_quotes, quoted).otherwise(value)

    def rounded(self, decimal_str: Column, scale: int) -> Column:
        return (
            regexp_replace(decimal_str, r"(?<=\d)0+\z", "")
            if scale
            else concat(decimal_str, lit(".0"))
        )

    def field(self, name: Column, serialized: Column) -> Column:
        return coalesce(serialized, lit(""))

    def line(self, *parts: Column) -> Column:
        return concat_ws(";", *parts)

    def header(self, names: Column) -> Column:
        return self.line(transform(names, self.text))


class JsonSerializer(RowSerializer):
    """Serialize rows as compact JSON objects with explicit nulls and fixed-scale numbers. Non-ASCII is not escaped."""

    def text(self, value: Column) -> Column:
        quote = lit('"')
        escaped = replace(replace(value, lit("\\"), lit("\\\\")), quote, lit('\\"'))
        return concat(quote, escaped, quote)

    def rounded(self, decimal_str: Column, scale: int) -> Column:
        return decimal_str

    def field(self, name: Column, serialized: Column) -> Column:
        return concat(self.text(name), lit(":"), coalesce(serialized, lit("null")))

    def line(self, *parts: Column) -> Column:
        return concat(lit("{"), concat_ws(",", *parts), lit("}"))

    @staticmethod
    def escape_controls(line: Column) -> Column:
        """Escape control characters in a complete line. They only occur inside strings, so one check is enough."""
        escapes = lit(_CONTROL_ESCAPES)
        codes = sequence(lit(0), lit(len(_CONTROL_ESCAPES) - 1))
        escaped = aggregate(
            codes, line, lambda acc, code: replace(acc, F.char(code), escapes[code])
        )
        return when(line.rlike(r"[\x00-\x1f]"), escaped).otherwise(line)


CSV = CsvSerializer()
JSON = JsonSerializer()
SERIALIZERS = {"csv": CSV, "json": JSON}
