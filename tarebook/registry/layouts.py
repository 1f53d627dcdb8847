"""Per-tenant column layouts: the base columns with each tenant's extra and excluded columns applied."""

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    col,
    concat,
    exists,
    from_json,
    lit,
    lower,
    posexplode_outer,
    size,
    transform,
    when,
)

from tarebook.columns import ColumnList
from tarebook.functions.spelling import SERIALIZERS
from tarebook.registry.tenants import (
    Registry,
    extra_columns,
    is_exported,
    valid_decimals,
)

_ENTRIES_TYPE = "array<struct<source_name string, output_name string, dtype string, decimals int, max_length int>>"


def base_column_entries(columns: ColumnList) -> Column:
    """Return the base columns as a constant array, which avoids a cross join with the tenants."""
    return from_json(
        lit(json.dumps([asdict(column) for column in columns])), _ENTRIES_TYPE
    )


def is_overridden(source_name: Column) -> Column:
    """Return whether one of the tenant's extra columns overrides the given base column."""
    return array_contains(extra_columns()["source_name"], source_name)


def has_invalid_config(columns: ColumnList) -> Column:
    """Return whether a tenant's configuration is invalid for export.

    It is invalid if the file format is unknown, an extra column renames a base column, or two source
    columns map to the same output name.
    """
    extras = extra_columns()
    sources = lit(columns.source_names)
    outputs = lit([column.output_name for column in columns])
    conflicts_with_base = exists(
        extras,
        lambda extra: array_position(sources, extra.source_name)
        != array_position(outputs, extra.output_name),
    )
    has_duplicate_outputs = size(array_distinct(extras["output_name"])) < size(extras)
    return (
        ~lower("file_format").isin(*SERIALIZERS)
        | conflicts_with_base
        | has_duplicate_outputs
    )


def column_layouts(registry: Registry) -> DataFrame:
    """Return one row per tenant and source column, numbered in export order.

    Base columns come first. An extra column with a base source name fully replaces that entry and is
    placed after the base columns with the other extras. Each layout is computed from the tenant's row alone.
    """

    def to_layout_entry(extra: Column) -> Column:
        return extra.withField("decimals", valid_decimals(extra)).withField(
            "max_length", lit(None).cast("int")
        )

    base_entries = F.filter(
        base_column_entries(registry.columns),
        lambda entry: ~is_overridden(entry.source_name),
    )
    layouts = registry.tenants.withColumn(
        "layout", concat(base_entries, transform(extra_columns(), to_layout_entry))
    )
    entry = col("entry")
    origin = (
        when(~entry.source_name.isin(registry.columns.source_names), "extra")
        .when(is_overridden(entry.source_name), "override")
        .otherwise("base")
    )
    output_name_count = size("layout") - size(
        array_remove("layout.output_name", entry.output_name)
    )
    return layouts.select(
        "*", posexplode_outer("layout").alias("index", "entry")
    ).select(
        "tenant",
        "entry.source_name",
        (col("index") + 1).alias("ordinal"),
        origin.alias("origin"),
        "entry.output_name",
        "entry.dtype",
        "entry.decimals",
        "entry.max_length",
        is_exported(entry.output_name).alias("exported"),
        (output_name_count > 1).alias("name_clash"),
    )
