"""Serialize each row to a line of text using its tenant's column layout.

The layout is stored as columns on each row: ``shown`` has a flag per base column, and ``extras``
has the ``name``, ``source_name`` and ``reading`` (spec key) of each extra column. A single expression
per format can therefore serialize all tenants, regardless of the number of layouts.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    get,
    lit,
    transform,
    when,
)

from tarebook.columns import ADDITIONAL_FIELDS, ColumnList
from tarebook.functions import fields
from tarebook.functions.reuse import built_once
from tarebook.functions.spelling import RowSerializer
from tarebook.registry.tenants import ExtraColumnSpec


@built_once
def extra_values(readings: tuple[ExtraColumnSpec, ...]) -> list[Column]:
    """Parse the tenant's configured extra columns into typed ``extra_<n>`` columns. Additional fields stay raw."""
    configured_keys = col("extras")["reading"]
    values = {
        index: when(
            array_contains(configured_keys, spec.key),
            fields.parse_validated(spec.raw, spec.column),
        )
        for index, spec in enumerate(readings)
        if not spec.is_further
    }
    additional_fields = [col(ADDITIONAL_FIELDS)] if len(values) < len(readings) else []
    return [
        *(value.alias(f"extra_{index}") for index, value in values.items()),
        *additional_fields,
    ]


@built_once
def base_fields(columns: ColumnList, spelling: RowSerializer) -> list[Column]:
    """Serialize each base column of a typed row, returning null where its ``shown`` flag isn't set."""
    serialized_fields = (
        spelling.field(
            lit(column.output_name), spelling.value(col(column.stored), column)
        )
        for column in columns
    )
    return [
        when(get("shown", index), field)
        for index, field in enumerate(serialized_fields)
    ]


@built_once
def full_line(
    columns: ColumnList, readings: tuple[ExtraColumnSpec, ...], spelling: RowSerializer
) -> Column:
    """Serialize a typed row as its base fields followed by its :func:`extra_values`."""

    def get_typed_value(extra: Column, index: int, spec: ExtraColumnSpec) -> Column:
        if spec.is_further:
            return fields.parse_validated(
                spec.raw_of(extra["source_name"]), spec.column
            )
        return col(f"extra_{index}")

    def serialize_extra(extra: Column) -> Column:
        candidates = (
            when(
                extra["reading"] == spec.key,
                spelling.value(get_typed_value(extra, index, spec), spec.column),
            )
            for index, spec in enumerate(readings)
        )
        return spelling.field(
            extra["name"], coalesce(*candidates, lit(None).cast("string"))
        )

    return spelling.line(
        *base_fields(columns, spelling), transform("extras", serialize_extra)
    )
