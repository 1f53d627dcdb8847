"""Re-export full tenant histories as CSV files with a bounded row count."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    format_string,
    lit,
    transform,
)

from tarebook.columns import EVENT_ID
from tarebook.functions import naming
from tarebook.functions.spelling import CSV
from tarebook.functions.sums import total_as_double
from tarebook.operators.windows import with_window_measures, row_number
from tarebook.registry.tenants import Registry, is_exported
from tarebook.sinks.files import require_written, write_lines
from tarebook.sinks.lines import base_fields
from tarebook.storage.scratch import materialize

PIECE_ROWS = 500
PIECE_NAME = "historia_%s_%06d.csv"


def deliver_history(
    history: DataFrame, registry: Registry, root: str, rows_per_piece: int = PIECE_ROWS
) -> DataFrame:
    """Export each enabled tenant's full history in id order, omitting excluded columns; return one row per file.

    File names include the export's UTC timestamp, so they never collide with those of an earlier export.
    """
    if rows_per_piece < 1:
        raise ValueError("A piece must hold at least one row")
    recipients = materialize(_recipient_export_settings(registry))
    rows = _split_into_pieces(history, rows_per_piece)
    piece_stats = rows.groupBy("tenant", "piece_no").agg(
        count("*").alias("row_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        total_as_double("paino").alias("tonnes"),
    )
    pieces = materialize(piece_stats).join(recipients, "tenant")

    timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%fZ")
    path = concat("destination", format_string(PIECE_NAME, lit(timestamp), "piece_no"))
    file_columns = [
        path.alias("path"),
        "charset",
        lit(rows_per_piece).alias("last_line_no"),
    ]
    headers = pieces.select(
        *file_columns, lit(0).alias("line_no"), col("header").alias("line")
    )
    line = CSV.line(*base_fields(registry.columns, CSV))
    records = rows.join(recipients, "tenant").select(
        *file_columns, "line_no", line.alias("line")
    )
    require_written(write_lines(records.unionByName(headers), root))
    return pieces.select(*piece_stats.columns, "header")


def _recipient_export_settings(registry: Registry) -> DataFrame:
    output_names = lit([column.output_name for column in registry.columns])
    return registry.recipients.select(
        "tenant",
        "destination",
        naming.charset("file_encoding").alias("charset"),
        transform(output_names, is_exported).alias("shown"),
        CSV.header(F.filter(output_names, is_exported)).alias("header"),
    )


def _split_into_pieces(history: DataFrame, rows_per_piece: int) -> DataFrame:
    row_offset = col("position") - 1
    return (
        with_window_measures(
            history, ["tenant"], ["id", EVENT_ID], position=row_number()
        )
        .withColumn("piece_no", (floor(row_offset / rows_per_piece) + 1).cast("int"))
        .withColumn("line_no", row_offset % rows_per_piece + 1)
    )
