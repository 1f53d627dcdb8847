"""List, order and read the pending files in tenant inboxes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    when,
)

from tarebook.columns import ColumnList
from tarebook.feed.drops import Drops
from tarebook.functions import naming
from tarebook.operators.joins import join_null_safe
from tarebook.operators.picks import first_per_key
from tarebook.operators.windows import with_window_measures, row_number
from tarebook.registry.tenants import Registry, extra_columns
from tarebook.session import BLOCK_BYTES
from tarebook.sources.csv_files import read_csv_files, read_headers
from tarebook.sources.file_stores import FILE_COLUMNS, FileStore
from tarebook.storage.scratch import materialize

HEADER_SEVERITIES = {
    "no_header": "error",
    "missing_base": "error",
    "missing_extra": "warning",
    "repeated": "warning",
    "unmapped": "info",
}


def filter_csv_files(files: DataFrame) -> DataFrame:
    return files.filter(naming.has_extension("file_path", "csv"))


def _source_folders(tenants: DataFrame) -> DataFrame:
    return tenants.select(
        "tenant", "enabled", naming.folder("source_container").alias("folder")
    )


def _csv_files_with_folder(files: DataFrame) -> DataFrame:
    return filter_csv_files(files).withColumn(
        "folder", naming.parent_folder("file_path")
    )


def pending_files(inbox: FileStore, tenants: DataFrame) -> DataFrame:
    """List the CSV files directly in each tenant's folder. Files in a shared folder appear once per tenant."""
    folders = _source_folders(tenants)
    return (
        _csv_files_with_folder(inbox.files_in(folders))
        .join(folders, "folder")
        .drop("folder")
    )


def archived_files(inbox: FileStore, tenants: DataFrame) -> DataFrame:
    """List the CSV files directly in each tenant's archive folder."""
    folders = _source_folders(tenants).withColumn(
        "folder", concat("folder", lit(naming.ARCHIVE_FOLDER))
    )
    return (
        _csv_files_with_folder(inbox.files_in(folders))
        .join(folders, "folder")
        .drop("folder")
    )


def newest_files(files: DataFrame, group_key: str = "tenant") -> DataFrame:
    """Return the most recently modified file per tenant or folder, breaking ties by ascending path."""
    return first_per_key(
        files, [group_key], [desc("modified_at"), "file_path", "file_id"]
    )


def newest_pending_files(inbox: FileStore, tenants: DataFrame) -> DataFrame:
    """Return the newest of each tenant's :func:`pending_files`, computed once per folder even if it is shared."""
    folders = _source_folders(tenants)
    return (
        newest_files(_csv_files_with_folder(inbox.files_in(folders)), "folder")
        .join(folders, "folder")
        .drop("folder")
    )


def rank_newest_first(pending: DataFrame) -> DataFrame:
    """Add a 1-based ``newest_rank`` to each tenant's files, in processing order (newest first)."""
    age = lit("2000-01-01").cast("timestamp_ntz") - col("modified_at")
    sort_keys = ["age", "file_path", "file_id"]
    ranked = with_window_measures(
        pending.withColumn("age", age), ["tenant"], sort_keys, newest_rank=row_number()
    )
    return ranked.withColumn("newest_rank", col("newest_rank").cast("int")).drop("age")


def claim(inbox: FileStore, pending: DataFrame) -> tuple[FileStore, DataFrame]:
    """Snapshot the selected pending files, assign a run-scoped ``drop_id`` per tenant and file, and fetch them.

    Selection uses only paths and timestamps. Returns the store to read the files from, and their rows.
    """
    files_with_id = pending.drop(*inbox.costly_columns).withColumn(
        "drop_id", monotonically_increasing_id()
    )
    return inbox.fetch(materialize(files_with_id))


def read_drops(inbox: FileStore, claimed: DataFrame, columns: ColumnList) -> Drops:
    """Parse claimed files into drops. A file that can't be parsed becomes a drop with a ``defect``."""
    parsed = read_csv_files(inbox, claimed, columns)
    return Drops(claimed.join(parsed.files, "drop_id", "left"), parsed.rows)


def header_findings(
    inbox: FileStore, registry: Registry, pending: DataFrame
) -> DataFrame:
    """Validate each pending file's header against its tenant's columns and return one row per finding."""
    pending = materialize(
        pending.select("tenant", *FILE_COLUMNS).drop(*inbox.costly_columns)
    )
    files = pending.drop("tenant").distinct().withColumn("drop_id", col("file_id"))
    headers = read_headers(inbox, files).withColumnRenamed("drop_id", "file_id")
    expected_extras = registry.tenants.select(
        "tenant", extra_columns()["source_name"].alias("extras")
    )

    header = col("header_names")
    base_names = lit(registry.columns.source_names)
    extra_names = col("extras")
    affected_columns = {
        "no_header": when(header.isNull(), array(lit(""))),
        "missing_base": array_except(base_names, header),
        "missing_extra": array_except(extra_names, concat(base_names, header)),
        "repeated": _duplicate_names(header),
        "unmapped": array_except(header, concat(base_names, extra_names)),
    }
    findings = [
        struct(
            lit(finding).alias("finding"),
            affected_columns[finding].alias("names"),
            lit(level).alias("severity"),
        )
        for finding, level in HEADER_SEVERITIES.items()
    ]
    return (
        pending.join(headers, "file_id")
        .join(expected_extras, "tenant")
        .select("tenant", "file_id", "file_path", inline(array(*findings)))
        .select(
            "tenant",
            "file_id",
            "file_path",
            "finding",
            explode("names").alias("column_name"),
            "severity",
        )
    )


def _duplicate_names(names: Column) -> Column:
    return array_distinct(
        F.filter(names, lambda name, index: array_position(names, name) <= index)
    )


def archive_states(
    inbox: FileStore, pending: DataFrame, archive: FileStore
) -> DataFrame:
    """Compare each pending file against its archive folder in the ``archive`` store and add a ``state``.

    ``new``: no archived file has that name. ``already_archived``: same name and content, indicating an
    incomplete move. ``name_reused``: same name, different content. Only files with matching names are read.
    """
    files = pending.withColumn("archive_path", naming.archive_path("file_path"))
    files = materialize(files.drop(*inbox.costly_columns))
    archive_listing = archive.files_in(
        files.select(naming.parent_folder("archive_path").alias("folder")).distinct()
    )
    target_paths = files.select(col("archive_path").alias("file_path")).distinct()
    name_matches = archive_listing.drop(*archive.costly_columns).join(
        target_paths, "file_path", "left_semi"
    )
    name_matches = materialize(first_per_key(name_matches, ["file_path"], ["file_id"]))
    archived = name_matches.selectExpr(
        "file_path AS archive_path", "file_id AS archived_file_id"
    )
    joined = files.join(archived, "archive_path", "left")

    pairs = materialize(
        joined.filter(isnotnull("archived_file_id"))
        .drop("tenant", "enabled")
        .distinct()
    )
    inbox_digests = _block_digests(inbox, pairs)
    archive_digests = _block_digests(archive, name_matches)
    rekeyed_digests = (
        archive_digests.withColumnRenamed("file_id", "archived_file_id")
        .join(pairs, "archived_file_id")
        .select(*inbox_digests.columns)
    )
    digest_counts = (
        inbox_digests.union(rekeyed_digests)
        .groupBy(*inbox_digests.columns)
        .agg(count("digest").alias("copies"))
    )
    comparison = digest_counts.groupBy("file_id").agg(
        (F.min("copies") == 2).alias("same_bytes")
    )
    state = when(isnull("archived_file_id"), "new").when(
        col("same_bytes"), "already_archived"
    )
    return join_null_safe(joined, comparison, ["file_id"], "left").select(
        "tenant",
        "file_id",
        "file_path",
        "modified_at",
        "archive_path",
        "archived_file_id",
        state.otherwise("name_reused").alias("state"),
    )


def _block_digests(store: FileStore, files: DataFrame) -> DataFrame:
    """Compute a SHA-256 ``digest`` per file and ``range_no``. Byte range boundaries are the same in all stores."""
    store, files = store.fetch(files)
    ranges = store.ranges(
        files.select(*FILE_COLUMNS), BLOCK_BYTES.of(files.sparkSession)
    )
    return ranges.select("file_id", "range_no", sha2("content", 256).alias("digest"))
