"""Detailed validation errors that help a sender fix a drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tarebook.columns import ColumnList
from tarebook.feed.drops import Drops, raw_group_no
from tarebook.feed.records import base_faults, has_base_fault
from tarebook.functions import fields
from tarebook.operators.joins import composite_bloom_filter
from tarebook.registry.ownership import is_unauthorized_group, with_owners
from tarebook.registry.tenants import ExtraColumnSpec, Registry, extra_columns
from tarebook.storage.scratch import materialize


def find_invalid_values(drops: Drops, registry: Registry) -> DataFrame:
    """Return each invalid value in the data rows' base or tenant-specific extra columns, with the reason.

    Base checks need no tenant settings, so they run during the scan and only invalid values are joined.
    Extra columns are checked in a second scan, limited to those that some tenant parses as numeric.
    """
    errors_df = _find_base_column_errors(drops, registry.columns).unionByName(
        find_extra_column_errors(drops, registry, registry.numeric_readings)
    )
    return errors_df.select(
        "drop_id", "row_no", "source_name", "reason", "tenant", "raw_value"
    ).distinct()


def _error_struct(source_name: str, reason: Column, raw_value: Column) -> Column:
    return struct(
        lit(source_name).alias("checked"),
        reason.alias("reason"),
        raw_value.alias("raw_value"),
    )


def _find_base_column_errors(drops: Drops, columns: ColumnList) -> DataFrame:
    reasons = base_faults(columns)
    error_structs = [
        _error_struct(column.source_name, reason, col(column.raw))
        for column, reason in zip(columns, reasons)
    ]
    return (
        drops.body.filter(has_base_fault(columns))
        .select("drop_id", "row_no", inline(array(*error_structs)))
        .filter(isnotnull("reason"))
        .withColumnRenamed("checked", "source_name")
        .join(drops.files.select("drop_id", "tenant"), "drop_id")
    )


def find_extra_column_errors(
    drops: Drops, registry: Registry, specs: tuple[ExtraColumnSpec, ...]
) -> DataFrame:
    """Return the values in data rows that fail any of the given specs configured for their tenant."""
    spec_key = col("reading")
    extra = col("extra")
    source_name = col("source_name")
    configured_extras_df = (
        drops.files.join(registry.tenants, "tenant")
        .select(
            "drop_id", "tenant", "header_names", explode(extra_columns()).alias("extra")
        )
        .filter(array_contains("header_names", extra.source_name))
        .select(
            "drop_id",
            "tenant",
            "extra.source_name",
            registry.reading_key(extra).alias("reading"),
        )
        .filter(spec_key.isin([spec.key for spec in specs]))
    )
    null_string = lit(None).cast("string")
    reason = coalesce(
        *(
            when(
                spec_key == spec.key,
                fields.validation_error(spec.raw_of(source_name), spec.column),
            )
            for spec in specs
        ),
        null_string
    )
    raw_value = coalesce(
        *(when(spec_key == spec.key, spec.raw_of(source_name)) for spec in specs),
        null_string
    )
    return (
        drops.body.join(configured_extras_df, "drop_id")
        .select(
            "drop_id",
            "row_no",
            "source_name",
            reason.alias("reason"),
            raw_value.alias("raw_value"),
            "tenant",
        )
        .filter(isnotnull("reason"))
    )


def foreign_groups(drops: Drops, tenants_df: DataFrame) -> DataFrame:
    """Return the unauthorized group numbers in each registered tenant's drops, with their possible owners.

    Missing and unparseable numbers are aggregated into one row per drop with a null ``group_no``.
    """
    unauthorized_df = (
        drops.body.groupBy("drop_id", raw_group_no().alias("group_no"))
        .agg(count("*").alias("records"), F.min("row_no").alias("first_row_no"))
        .join(drops.files.join(tenants_df, "tenant"), "drop_id")
        .filter(is_unauthorized_group(col("group_no")))
        .select("drop_id", "group_no", "tenant", "records", "first_row_no")
    )
    return with_owners(unauthorized_df, tenants_df)


def repeated_keys(drops: Drops, columns: ColumnList) -> DataFrame:
    """Return each event id duplicated within a drop, with the source columns in which its records differ.

    Ids are counted separately first, so only the few duplicate records are shuffled and compared.
    Comparing each column's min and max detects differences without collecting its values.
    """
    key_cols = ["drop_id", columns.event_id.raw]
    records_df = drops.body.filter(fields.is_present(col(columns.event_id.raw)))
    duplicate_keys_df = materialize(
        records_df.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
    )

    def name_if_values_differ(raw_name: str, source_name: str) -> Column:
        value = coalesce(fields.text(col(raw_name)), lit(""))
        return when(F.min(value) != F.max(value), source_name)

    differing_columns = concat_ws(
        ",",
        *(name_if_values_differ(column.raw, column.source_name) for column in columns)
    )
    return (
        records_df.filter(composite_bloom_filter(duplicate_keys_df, key_cols))
        .join(duplicate_keys_df, key_cols, "left_semi")
        .groupBy(*key_cols)
        .agg(
            count("*").alias("copies"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            differing_columns.alias("differing_columns"),
        )
        .join(drops.files.select("drop_id", "tenant"), "drop_id")
        .select(
            *key_cols,
            "tenant",
            "copies",
            "first_row_no",
            "last_row_no",
            "differing_columns"
        )
        .withColumn("identical", col("differing_columns") == "")
    )
