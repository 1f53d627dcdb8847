"""File stores exposed as DataFrames, backed by a folder tree or by a table with one file per row.

Spark's file sources are unsuitable here: they list all files on one machine, skip empty files and names
starting with ``_`` or ``.``, and take their paths as a Python list. These stores list and read files on
executors, and take the files to read as a DataFrame.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import UTC
from functools import partial
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    decode,
    encode,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    substring,
    transform,
    when,
)
from pyspark.sql.types import BinaryType, StructType

from tarebook.operators.joins import bloom_filter
from tarebook.operators.tasks import Rows, map_rows, repartition_for_io
from tarebook.storage.filesystem import Folder, qualify_path
from tarebook.storage.scratch import materialize

FILE_COLUMNS = ["file_id", "file_path", "size_bytes"]
WHOLE_FILE = 2**31 - 1

# A single-byte encoding, so character offsets in the decoded text equal byte offsets.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"
_ENTRY_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, size_bytes bigint, is_folder boolean"
)


class FileStore(ABC):
    """A collection of files, each with a unique ``file_id``, ``file_path``, ``modified_at`` (UTC) and ``size_bytes``."""

    # Columns that uniquely identify a file across runs. A file resent under the same name has a new timestamp.
    identity = ("file_path", "modified_at")
    # Listing columns that require reading file contents. If dropped during selection, :meth:`fetch` restores them.
    costly_columns: tuple[str, ...] = ()

    @abstractmethod
    def files(self) -> DataFrame:
        """List all files recursively."""

    def files_in(self, folders: DataFrame) -> DataFrame:
        """List the files directly in each ``folder``. May return a superset if filtering is no cheaper."""
        return self.files()

    def fetch(self, files: DataFrame) -> tuple["FileStore", DataFrame]:
        """Return a store suited to repeated reads of the given files, and their rows with ``size_bytes``."""
        return self, files

    @abstractmethod
    def heads(self, files: DataFrame, head_bytes: int) -> DataFrame:
        """Add the first ``head_bytes`` bytes of each file as ``content``, which is null if the read failed."""

    @abstractmethod
    def ranges(self, files: DataFrame, range_bytes: int) -> DataFrame:
        """Split files into fixed-size byte ranges, adding a 0-based ``range_no`` and ``content``."""

    @abstractmethod
    def blocks(self, files: DataFrame, block_bytes: int) -> DataFrame:
        """Split files into line-aligned blocks, adding a 0-based ``block_no`` and ``content``.

        A file no larger than ``block_bytes`` yields a single block. ``content`` is null if the read failed.
        """


class TableStore(FileStore):
    """A file store backed by a table with a ``file_bytes`` column."""

    identity = ("file_id", *FileStore.identity)
    costly_columns = ("size_bytes",)

    def __init__(self, table: DataFrame) -> None:
        self.table = table

    def files(self) -> DataFrame:
        return self._sized().select("file_id", "file_path", "modified_at", "size_bytes")

    def fetch(self, files: DataFrame) -> tuple["TableStore", DataFrame]:
        """Materialize the given files in a single scan, filtering out the rest to avoid shuffling them."""
        fetched = materialize(self._sized().filter(bloom_filter(files, "file_id")))
        files_with_size = files.drop("size_bytes").join(
            fetched.select("file_id", "size_bytes"), "file_id"
        )
        return TableStore(fetched), materialize(files_with_size)

    def heads(self, files: DataFrame, head_bytes: int) -> DataFrame:
        head = substring("file_bytes", 1, head_bytes).alias("content")
        return self.table.select("file_id", head).join(files, "file_id")

    def ranges(self, files: DataFrame, range_bytes: int) -> DataFrame:
        blobs = self.table.select("file_id", "file_bytes").join(files, "file_id")
        ranges = blobs.withColumn(
            "range_no", _numbers(F.length("file_bytes"), range_bytes)
        )
        content = substring(
            "file_bytes", col("range_no") * range_bytes + 1, range_bytes
        )
        return ranges.withColumn("content", content).drop("file_bytes")

    def _sized(self) -> DataFrame:
        if "size_bytes" in self.table.columns:
            return self.table
        return self.table.withColumn(
            "size_bytes", F.length("file_bytes").cast("bigint")
        )

    def blocks(self, files: DataFrame, block_bytes: int) -> DataFrame:
        block_pattern = lit(rf"(?s)(?=.).{{0,{block_bytes - 1}}}+[^\n]*+\n?")
        text_blocks = regexp_extract_all(
            decode("file_bytes", _BYTE_PRESERVING_CHARSET), block_pattern, 0
        )
        blocks = when(col("size_bytes") <= block_bytes, array("file_bytes")).otherwise(
            transform(text_blocks, lambda text: encode(text, _BYTE_PRESERVING_CHARSET))
        )
        return (
            self.table.select("file_id", "file_bytes")
            .join(files, "file_id")
            .select(
                *files.columns, posexplode_outer(blocks).alias("block_no", "content")
            )
            .repartition(*files.columns, "block_no")
        )


class FolderStore(FileStore):
    """A file store backed by a root folder that all executors can access. Paths are relative to the root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = qualify_path(spark, root)

    def require_root(self) -> None:
        """Raise if the root is missing, so a typo isn't mistaken for empty input. Tenant folders may be absent."""
        if not Folder(self.root).exists():
            raise FileNotFoundError(f"There is no folder {self.root}")

    def files(self) -> DataFrame:
        root = self.spark.range(1, numPartitions=1).select(lit("").alias("folder"))
        top_level = materialize(self._entries(root, recursive=False))
        nested = self._entries(
            repartition_for_io(
                top_level.filter("is_folder").selectExpr("file_path AS folder")
            ),
            True,
        )
        return self._numbered(top_level.unionByName(nested))

    def files_in(self, folders: DataFrame) -> DataFrame:
        return self._numbered(
            self._entries(
                repartition_for_io(folders.select("folder")).distinct(), False
            )
        )

    def heads(self, files: DataFrame, head_bytes: int) -> DataFrame:
        return self._with_content(files, lambda source, _: source.read(head_bytes))

    def ranges(self, files: DataFrame, range_bytes: int) -> DataFrame:
        def read_range(source: BinaryIO, row: dict) -> bytes:
            source.seek(row["range_no"] * range_bytes)
            return source.read(range_bytes)

        return self._with_content(
            files.withColumn("range_no", _numbers(col("size_bytes"), range_bytes)),
            read_range,
        )

    def blocks(self, files: DataFrame, block_bytes: int) -> DataFrame:
        ranges = files.withColumn("block_no", _numbers(col("size_bytes"), block_bytes))
        return self._with_content(
            ranges,
            lambda source, row: _read_line_aligned_block(
                source, row["block_no"] * block_bytes, block_bytes
            ),
        )

    def _with_content(
        self, rows: DataFrame, read: Callable[[BinaryIO, dict], bytes]
    ) -> DataFrame:
        with_location = rows.withColumn("location", self._location())
        schema = StructType(list(with_location.schema)).add("content", BinaryType())
        return map_rows(
            repartition_for_io(with_location),
            partial(_read_files, root=self.root, read=read),
            schema,
        ).drop("location")

    def _location(self) -> Column:
        """Return the file's storage path relative to the root."""
        return col("file_path")

    def _entries(self, folders: DataFrame, recursive: bool) -> DataFrame:
        return map_rows(
            folders,
            partial(_list_folders, root=self.root, recursive=recursive),
            _ENTRY_SCHEMA,
        )

    @staticmethod
    def _numbered(entries: DataFrame) -> DataFrame:
        """Assign file ids and materialize the listing, so a job sees a consistent snapshot and stable ids."""
        files = entries.filter(~col("is_folder")).drop("is_folder")
        return materialize(
            files.select(monotonically_increasing_id().alias("file_id"), "*")
        )


def _numbers(size: Column, part_bytes: int) -> Column:
    """Generate one row per 0-based part number of a file. An empty file has one part."""
    return explode(
        sequence(lit(0), floor(greatest(size - 1, lit(0)) / part_bytes).cast("int"))
    )


def _list_folders(folders: Rows, root: str, recursive: bool) -> Rows:
    root_folder = Folder(root)
    for row in folders:
        for path, file_info in root_folder.entries(row["folder"], recursive):
            if file_info.is_file:
                modified_at = file_info.mtime.astimezone(UTC).replace(tzinfo=None)
                yield dict(
                    file_path=path,
                    modified_at=modified_at,
                    size_bytes=file_info.size,
                    is_folder=False,
                )
            elif file_info.type == fs.FileType.Directory:
                yield dict(file_path=path, is_folder=True)


def _read_files(rows: Rows, root: str, read: Callable[[BinaryIO, dict], bytes]) -> Rows:
    root_folder = Folder(root)
    for row in rows:
        try:
            with root_folder.open(row["location"]) as source:
                content = read(source, row)
        except OSError:
            content = None
        yield {**row, "content": content}


def _read_line_aligned_block(source: BinaryIO, start: int, length: int) -> bytes:
    end = min(start + length, source.seek(0, 2))
    source.seek(max(start - 1, 0))
    if start and not source.readline(length).endswith(b"\n"):
        return b""
    block = source.read(max(end - source.tell(), 0))
    return block if block.endswith(b"\n") else block + source.readline()
