"""Jobs that deliver exports and report documents to tenant destinations."""

from pyspark.sql import DataFrame, SparkSession

from tarebook.feed.accounting import validate_for_write
from tarebook.feed.verdicts import ValidatedDrops
from tarebook.queries.outputs import output_folder
from tarebook.sinks import exports
from tarebook.sinks.files import require_written
from tarebook.sinks.history_pieces import PIECE_ROWS, deliver_history
from tarebook.sinks.report_documents import publish_reports
from tarebook.sources.tables import Tables


def _validate_backlog(spark: SparkSession, data_dir: str) -> ValidatedDrops:
    tables = Tables(spark, data_dir)
    return validate_for_write(tables.backlog, tables.registry)


def export_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one file per accepted drop for tenants that use CSV, and return the lines."""
    return exports.write_drop_files(
        _validate_backlog(spark, data_dir), "csv", output_folder(spark, output)
    )


def export_json_arrays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one JSON array file per accepted drop for tenants that use JSON, and return the lines."""
    return exports.write_drop_files(
        _validate_backlog(spark, data_dir), "json", output_folder(spark, output)
    )


def deliver_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deliver every accepted drop in its tenant's format and encoding, and return the manifest."""
    return exports.deliver_drops(
        _validate_backlog(spark, data_dir), output_folder(spark, output)
    )


def export_full_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Export each enabled tenant's full history as CSV part files of up to ``piece_rows`` rows, and list them."""
    tables = Tables(spark, data_dir)
    return deliver_history(
        tables.history, tables.registry, output_folder(spark, output), piece_rows
    )


def publish_report_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each enabled tenant's waste report as a JSON document, and return the documents."""
    tables = Tables(spark, data_dir)
    published = publish_reports(
        tables.history, tables.registry.recipients, output_folder(spark, output)
    )
    return require_written(published).drop("path", "error")
