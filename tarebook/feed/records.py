"""Record-level parsing and validation expressions. They are large, so each is built once and cached."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, when

from tarebook.columns import ColumnList, FieldType
from tarebook.functions import fields
from tarebook.functions.reuse import built_once
from tarebook.registry.tenants import ExtraColumnSpec


@built_once
def typed_values(columns: ColumnList) -> list[Column]:
    """Parse the base columns and alias them to their stored names. Assumes a valid record with an event id."""
    values = {
        column: fields.parse_validated(col(column.raw), column) for column in columns
    }
    values[columns.event_id] = col(columns.event_id.raw)
    return [value.alias(column.stored) for column, value in values.items()]


@built_once
def base_faults(columns: ColumnList) -> list[Column]:
    """Return a validation error expression per base column, which is null when the value is valid."""
    return [fields.validation_error(col(column.raw), column) for column in columns]


@built_once
def has_base_fault(columns: ColumnList) -> Column:
    """Check whether any base field is invalid. Only records that miss the fast path have every field parsed."""
    fast_path_columns = [
        column
        for column in columns
        if column.nullable and column.kind not in (FieldType.TEXT, FieldType.INTEGER)
    ]
    errors_by_column = dict(zip(columns, base_faults(columns)))
    reasons = [
        reason
        for column, reason in errors_by_column.items()
        if column not in fast_path_columns
    ]
    if fast_path_columns:
        matches_fast_path = fields.all_match_fast_path(
            [(col(column.raw), column) for column in fast_path_columns]
        )
        reasons.append(
            when(
                ~matches_fast_path,
                coalesce(*(errors_by_column[column] for column in fast_path_columns)),
            )
        )
    return isnotnull(coalesce(*reasons))


@built_once
def failing_readings(readings: tuple[ExtraColumnSpec, ...]) -> dict[str, Column]:
    """Map each numeric extra column spec's key to a predicate that is true when the field fails validation."""
    matches_fast_path = fields.all_match_fast_path(
        [(spec.raw, spec.column) for spec in readings]
    )
    failure_conditions = {}
    for spec in readings:
        fast_path_result = (
            fields.is_missing(spec.raw)
            if spec.column.kind is FieldType.INTEGER
            else False
        )
        failure_conditions[spec.key] = when(
            matches_fast_path, fast_path_result
        ).otherwise(isnotnull(fields.validation_error(spec.raw, spec.column)))
    return failure_conditions
