"""The tenant registry. Its size is unbounded, so it stays a DataFrame and is never collected to the driver."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    explode,
    format_string,
    isnotnull,
    lit,
    regexp_replace,
    url_encode,
    when,
)

from tarebook.columns import (
    ADDITIONAL_FIELDS,
    MAX_DECIMALS,
    ColumnList,
    FeedColumn,
    FieldType,
)
from tarebook.functions import naming
from tarebook.operators.joins import join_null_safe

EXTRAS_TYPE = (
    "array<struct<source_name string, output_name string, dtype string, decimals int>>"
)
TENANT_SCHEMA = (
    "tenant string, enabled boolean, konserni array<bigint>, source_container string, "
    "destination_container string, file_format string, file_encoding string, "
    f"extra_columns {EXTRAS_TYPE}, exclude_columns array<string>"
)

# Matches an empty or ``.`` path segment, as in ``/a``, ``a//b`` or ``a/./b``.
_EMPTY_PATH_SEGMENT = r"(?<![^/])\.?/"


def extra_columns() -> Column:
    """Return a tenant's extra columns in order, treating null as an empty array."""
    return coalesce("extra_columns", array().cast(EXTRAS_TYPE))


def is_exported(output_name: Column) -> Column:
    return ~coalesce(array_contains("exclude_columns", output_name), lit(False))


def valid_decimals(extra: Column) -> Column:
    return when(extra.decimals.between(0, MAX_DECIMALS), extra.decimals)


@dataclass(frozen=True)
class ExtraColumnSpec:
    """Specification for parsing a source column as an extra column, shared by one or more tenants."""

    key: str
    raw_name: str | None
    column: FeedColumn

    @property
    def raw(self) -> Column:
        return col(self.raw_name) if self.raw_name else lit(None).cast("string")

    @property
    def is_further(self) -> bool:
        """Whether this spec applies to all source names in the additional fields map."""
        return self.raw_name == ADDITIONAL_FIELDS

    def raw_of(self, source_name: Column) -> Column:
        return self.raw[source_name] if self.is_further else self.raw


class Registry:
    """Tenant settings (one row per tenant) and the base column list shared by all tenants."""

    def __init__(self, tenants: DataFrame, columns: ColumnList) -> None:
        self.tenants = tenants
        self.columns = columns

    @property
    def enabled(self) -> DataFrame:
        return self.tenants.filter("enabled")

    def reading_key(self, extra: Column) -> Column:
        """Return an extra column's :attr:`ExtraColumnSpec.key`. Sources without a raw column share an empty name."""
        is_float = extra.dtype.startswith("float")
        dtype = (
            when(is_float, "float")
            .when(extra.dtype.startswith("int"), "int")
            .otherwise("string")
        )
        decimals = coalesce(
            when(is_float, valid_decimals(extra)).cast("string"), lit("")
        )
        source = when(
            extra.source_name.isin(list(self.columns.raw_names)), extra.source_name
        ).otherwise("")
        return concat_ws(":", dtype, decimals, source)

    @cached_property
    def readings(self) -> tuple[ExtraColumnSpec, ...]:
        """The distinct extra column specs across all tenants.

        There are at most 19 per raw column, regardless of the number of tenants and names. Each spec
        therefore becomes one static expression, which a tenant's row selects by key.
        """
        extras = self.tenants.select(explode("extra_columns").alias("extra"))
        keys = extras.select(self.reading_key(col("extra"))).distinct().collect()
        return tuple(self._reading(key) for (key,) in sorted(keys))

    @property
    def numeric_readings(self) -> tuple[ExtraColumnSpec, ...]:
        """The numeric specs, which are the only ones for which parsing can fail."""
        return tuple(
            spec
            for spec in self.readings
            if spec.column.kind in (FieldType.NUMBER, FieldType.INTEGER)
        )

    def _reading(self, key: str) -> ExtraColumnSpec:
        dtype, decimals, source = key.split(":", 2)
        output_name = next(
            (
                column.output_name
                for column in self.columns
                if column.source_name == source
            ),
            "",
        )
        column = FeedColumn(
            source, output_name, dtype, decimals=int(decimals) if decimals else None
        )
        fallback_raw_name = ADDITIONAL_FIELDS if self.columns.keeps_further else None
        return ExtraColumnSpec(
            key, self.columns.raw_names.get(source, fallback_raw_name), column
        )

    def with_all_sources(self) -> Registry:
        """Return a copy of this registry that reads every source column used as an extra by any tenant."""
        return Registry(self.tenants, replace(self.columns, keeps_further=True))

    @property
    def recipients(self) -> DataFrame:
        """The enabled tenants, each with its normalized ``container`` and ``destination`` output folder.

        File names don't include the tenant, so tenants that share a container each get a subfolder
        to avoid overwriting each other's exports and reports.
        """
        container = regexp_replace(
            naming.folder("destination_container"), _EMPTY_PATH_SEGMENT, ""
        )
        tenants = self.enabled.withColumn("container", container)
        shared_containers = tenants.groupBy("container").count().filter("count > 1")
        subfolder = when(
            isnotnull("count"), format_string("tenant=%s/", url_encode("tenant"))
        )
        destination = concat_ws("", "container", subfolder).alias("destination")
        return join_null_safe(tenants, shared_containers, ["container"], "left").select(
            *self.tenants.columns, "container", destination
        )
