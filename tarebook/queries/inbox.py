"""Jobs that inspect the inbox without ingesting its files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarebook.functions import naming
from tarebook.plans.inbox_run import ClaimedBatch
from tarebook.plans.inbox_state import InboxState
from tarebook.queries.outputs import output_folder
from tarebook.sources import inbox as inboxes
from tarebook.sources.csv_files import CsvFiles, read_csv_files
from tarebook.sources.file_stores import FileStore
from tarebook.sources.tables import Tables
from tarebook.sources.unpacking import UnpackedStore
from tarebook.storage.scratch import materialize, scratch_path
from tarebook.storage.snapshots import SnapshotTable


def _open_inbox_state(tables: Tables, output: str | None) -> InboxState:
    return InboxState(tables.spark, tables.inbox, output_folder(tables.spark, output))


def _read_all_csv_files(store: FileStore, tables: Tables) -> CsvFiles:
    files = materialize(
        inboxes.filter_csv_files(store.files()).withColumn("drop_id", col("file_id"))
    )
    return read_csv_files(store, files, tables.columns)


def list_pending_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each tenant's pending CSV files newest first, and flag the one the next run into ``output`` picks up."""
    tables = Tables(spark, data_dir)
    pending = materialize(_open_inbox_state(tables, output).pending(tables.tenants))
    return inboxes.rank_newest_first(pending).select(
        "tenant",
        "file_id",
        naming.file_name("file_path").alias("file_name"),
        "modified_at",
        "size_bytes",
        "newest_rank",
        (col("enabled") & (col("newest_rank") == 1)).alias("is_next"),
    )


def read_inbox_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack the inbox into a directory tree and read all its CSV files as raw records.

    Malformed files are skipped and listed in ``malformed_files`` in the output directory.
    """
    tables = Tables(spark, data_dir)
    parsed = _read_all_csv_files(
        UnpackedStore(tables.inbox, scratch_path(spark, "inbox")), tables
    )
    malformed = parsed.defective.selectExpr(
        "drop_id AS file_id", "defect", "defect_row_no"
    )
    SnapshotTable(spark, f"{output_folder(spark, output)}/malformed_files").overwrite(
        malformed
    )
    return parsed.sound_rows.withColumnRenamed("drop_id", "file_id")


def list_malformed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each malformed CSV file with its first parse error and the row number where it occurs."""
    tables = Tables(spark, data_dir)
    malformed = _read_all_csv_files(tables.inbox, tables).defective.withColumnRenamed(
        "drop_id", "file_id"
    )
    return (
        tables.inbox.files()
        .join(malformed, "file_id")
        .select("file_id", "file_path", "defect", "defect_row_no")
    )


def audit_inbox_headers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report missing, unmapped and duplicate header columns for each file not yet consumed into ``output``."""
    tables = Tables(spark, data_dir)
    return (
        _open_inbox_state(tables, output)
        .header_findings(tables.registry)
        .drop("file_path")
    )


def reconcile_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare every pending file with the archive, and write the list of files still to be consumed."""
    tables = Tables(spark, data_dir)
    output = output_folder(spark, output)
    states = materialize(
        _open_inbox_state(tables, output).archive_states(tables.tenants)
    )
    to_consume = states.filter(col("state") != "already_archived")
    SnapshotTable(spark, f"{output}/files_to_consume").overwrite(to_consume)
    return states.drop("file_path", "modified_at")


def explain_rejected_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rejection reasons for pending files: missing columns, unauthorized groups and invalid values."""
    tables = Tables(spark, data_dir)
    output = output_folder(spark, output)
    batch = ClaimedBatch.of(
        tables.inbox,
        _open_inbox_state(tables, output).pending(tables.registry.enabled),
        tables.registry,
    )
    written = SnapshotTable(spark, f"{output}/pending_rejections").overwrite(
        batch.reasons()
    )
    return written.drop("file_path", "modified_at")
