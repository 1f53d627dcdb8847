"""Export accepted drops using each tenant's column layout, file format and charset."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    count,
    expr,
    lower,
    max_by,
    struct,
    transform,
    when,
)

from tarebook.feed.drops import DROP_ORDER, latest_drop_order
from tarebook.feed.records import typed_values
from tarebook.feed.verdicts import ValidatedDrops
from tarebook.functions import naming
from tarebook.functions.spelling import CSV, JSON, SERIALIZERS
from tarebook.operators.joins import join_null_safe
from tarebook.operators.picks import first_per_key
from tarebook.registry.layouts import base_column_entries, is_overridden
from tarebook.registry.tenants import extra_columns, is_exported
from tarebook.sinks.files import (
    repartition_by_file_part,
    copy_within_root,
    require_written,
    write_lines,
)
from tarebook.sinks.lines import extra_values, full_line
from tarebook.storage.scratch import materialize

_FILE_COLUMNS = ["drop_id", "tenant", "path", "charset", "last_line_no"]


@dataclass(frozen=True)
class Exports:
    """Exports ready to be written: ``plans`` has one row per file and ``lines`` has one row per output line."""

    plans: DataFrame
    lines: DataFrame

    def write(self, root: str) -> DataFrame:
        """Write the files, and return the plans with each file's ``size_bytes`` or ``error``."""
        return self.plans.join(write_lines(self.lines, root), "path")


def plan_exports(
    validated: ValidatedDrops, export_name: Column, details: DataFrame | None = None
) -> DataFrame:
    """Return one row per accepted drop with its export's ``export_name``, ``path``, ``charset`` and layout.

    ``export_name`` may reference columns of the validation result, the tenant and ``details`` (one row per drop).
    """
    registry = validated.registry
    base_entries = base_column_entries(validated.registry.columns)
    drops = validated.accepted.join(
        validated.drops.files.select("drop_id", "header_names"), "drop_id"
    )
    if details is not None:
        drops = drops.join(details, "drop_id")

    def should_export_base(entry: Column) -> Column:
        return is_exported(entry.output_name) & ~is_overridden(entry.source_name)

    def should_export_extra(extra: Column) -> Column:
        return is_exported(extra.output_name) & array_contains(
            "header_names", extra.source_name
        )

    def to_export_field(extra: Column) -> Column:
        names = extra.output_name.alias("name"), extra.source_name.alias("source_name")
        return struct(*names, registry.reading_key(extra).alias("reading"))

    extras = F.filter(extra_columns(), should_export_extra)
    return join_null_safe(drops, registry.recipients, ["tenant"]).select(
        "drop_id",
        "tenant",
        "modified_at",
        "kept_rows",
        export_name.alias("export_name"),
        concat("destination", export_name).alias("path"),
        concat("container", export_name).alias("common_path"),
        lower("file_format").alias("file_format"),
        naming.charset("file_encoding").alias("charset"),
        (col("kept_rows") + 1).alias("last_line_no"),
        transform(base_entries, should_export_base).alias("shown"),
        transform(extras, to_export_field).alias("extras"),
        concat(
            F.filter(base_entries, should_export_base)["output_name"],
            extras["output_name"],
        ).alias("names"),
    )


def render_exports(
    validated: ValidatedDrops,
    plans: DataFrame,
    formats: tuple[str, ...] = tuple(SERIALIZERS),
) -> Exports:
    """Serialize the planned exports whose file format is in ``formats``.

    Records keep their order and are numbered from 1. A CSV file starts with its header as line 0.
    A JSON file is a single array: each record is prefixed with ``[`` or a comma, and the last line is ``]``.
    """
    columns = validated.registry.columns
    extra_specs = validated.registry.readings
    file_format = col("file_format")
    layout_cols = ["file_format", "shown", "extras"]
    is_csv = file_format == "csv"
    plans = materialize(plans.filter(file_format.isin(*formats)))
    header_footer_lines = plans.select(
        *_FILE_COLUMNS,
        when(is_csv, 0).otherwise(col("last_line_no")).alias("line_no"),
        when(is_csv, CSV.header(col("names"))).otherwise("]").alias("frame"),
    )
    records = validated.numbered_records(plans.select(*_FILE_COLUMNS, *layout_cols))

    body_exprs = (
        when(file_format == name, full_line(columns, extra_specs, SERIALIZERS[name]))
        for name in formats
    )
    array_item = concat(
        when(col("line_no") == 1, "[").otherwise(","), JSON.escape_controls(col("body"))
    )
    line = coalesce("frame", when(is_csv, col("body")).otherwise(array_item))
    lines = (
        repartition_by_file_part(
            records.unionByName(header_footer_lines, allowMissingColumns=True)
        )
        .select(
            *_FILE_COLUMNS,
            *layout_cols,
            "line_no",
            "frame",
            *typed_values(columns),
            *extra_values(extra_specs),
        )
        .withColumn("body", coalesce(*body_exprs))
        .select(*_FILE_COLUMNS, "line_no", line.alias("line"))
    )
    return Exports(plans, lines)


def write_drop_files(
    validated: ValidatedDrops, file_format: str, root: str
) -> DataFrame:
    """Write one file per accepted drop of the given format, named by timestamp and drop id, and return the lines."""
    export_name = naming.export_name(
        col("modified_at"), "file_format", tag=col("drop_id")
    )
    lines = materialize(
        render_exports(
            validated, plan_exports(validated, export_name), (file_format,)
        ).lines
    )
    require_written(write_lines(lines, root))
    return lines.select("drop_id", "line_no", "tenant", "line")


def deliver_drops(validated: ValidatedDrops, root: str) -> DataFrame:
    """Export the accepted drops, named by local arrival time to the minute, and return the manifest.

    If several of a tenant's drops map to the same file name, only the latest is rendered, since it would
    overwrite the others. Tenants that share a container each get their file in a subfolder, and the latest
    file of each name is also copied to the container itself.
    """
    plans = plan_exports(
        validated, naming.export_name(col("modified_at"), "file_format")
    )
    latest_plans = plans.groupBy("tenant", "export_name").agg(
        max_by(struct(*plans.columns), struct(*DROP_ORDER)).alias("newest"),
        (count("*") - 1).alias("overwritten"),
    )
    exports = render_exports(validated, latest_plans.select("newest.*", "overwritten"))
    is_shared = expr("path != common_path")
    delivered = require_written(exports.write(root))
    if not exports.plans.filter(is_shared).isEmpty():
        latest_shared = first_per_key(
            exports.plans.filter(is_shared), ["common_path"], latest_drop_order()
        )
        require_written(
            copy_within_root(
                latest_shared.selectExpr("common_path AS path", "path AS original"),
                root,
            )
        )
    trailing_newline_bytes = (col("file_format") == "json").cast("int")
    return delivered.select(
        "tenant",
        "export_name",
        "drop_id",
        "overwritten",
        col("kept_rows").alias("exported_rows"),
        "charset",
        naming.content_type("file_format", "charset").alias("content_type"),
        (col("size_bytes") - trailing_newline_bytes).alias("size_bytes"),
    )
