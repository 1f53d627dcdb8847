"""Distributed writer for any number of files with exact file names.

Spark's writers generate their own file names and use one charset per job. Here, each row specifies its
output path. A small file is written by a single task. A large file is sorted, encoded and written in
parts by multiple tasks, then concatenated with a streaming copy. Each file is written atomically, so
tasks are safe to retry, and a failure on one file doesn't stop the others.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    sha2,
    when,
)
from pyspark.sql.types import StructType

from tarebook.operators.picks import format_row_sample
from tarebook.operators.tasks import Rows, map_batches, map_rows, repartition_for_io
from tarebook.session import BLOCK_BYTES, PART_LINES
from tarebook.sources.file_stores import FILE_COLUMNS, FileStore
from tarebook.storage.filesystem import Folder, qualify_path
from tarebook.storage.scratch import materialize, scratch_path

_WRITE_RESULT_SCHEMA = "path string, part_name string, size_bytes bigint, error string"


class DeliveryError(OSError):
    """Raised when one or more files could not be written."""


class _FilePart(NamedTuple):
    path: str
    part_name: str | None
    charset: str


def write_lines(lines: DataFrame, root: str) -> DataFrame:
    """Write text files with LF line endings under ``root`` and return one write result per file.

    Each input row holds one ``line`` with its file's ``path`` and ``charset``, its ``line_no`` and the
    file's ``last_line_no`` (or an upper bound on it). Line numbers must be consecutive from 0 or 1.
    Characters the charset can't encode are replaced with ``?``. Each result has ``path``,
    ``size_bytes`` and, if the write failed, an ``error``.
    """
    lines_per_part = PART_LINES.of(lines.sparkSession)
    chunks = lines.select(
        "path",
        "charset",
        _part_no(lines_per_part).alias("part_no"),
        (col("last_line_no") > lines_per_part).alias("in_parts"),
        col("line_no").alias("position"),
        concat("line", lit("\n")).cast("binary").alias("content"),
    )
    return _write_chunks(chunks, root)


def repartition_by_file_part(df: DataFrame) -> DataFrame:
    """Partition rows as :func:`write_lines` does, so lines derived from them need no further shuffle."""
    return df.repartition("path", _part_no(PART_LINES.of(df.sparkSession)))


def copy_files(store: FileStore, files: DataFrame, root: str) -> DataFrame:
    """Copy each file to its ``path`` under ``root`` and return write results like :func:`write_lines`."""
    block_bytes = BLOCK_BYTES.of(files.sparkSession)
    chunks = store.blocks(files.select(*FILE_COLUMNS, "path"), block_bytes).select(
        "path",
        lit("utf-8").alias("charset"),
        col("block_no").alias("part_no"),
        (col("size_bytes") > block_bytes).alias("in_parts"),
        col("block_no").alias("position"),
        "content",
    )
    return _write_chunks(chunks, root)


def copy_within_root(files: DataFrame, root: str) -> DataFrame:
    """Copy each file from ``original`` to ``path``, both relative to ``root``, and return write results."""

    def copy_partition(rows: Rows) -> Rows:
        folder = Folder(qualified_root)
        return (
            {**row, **_try_write(folder, row["path"], folder.stream(row["original"]))}
            for row in rows
        )

    qualified_root = qualify_path(files.sparkSession, root)
    return materialize(
        map_rows(
            repartition_for_io(files.select("path", "original")),
            copy_partition,
            _WRITE_RESULT_SCHEMA,
        )
    )


def find_unwritable_paths(files: DataFrame) -> DataFrame:
    """Return rows whose ``path`` under their qualified ``root`` is not currently writable, with the ``error``."""

    def probe_partition(rows: Rows) -> Rows:
        for root, root_rows in groupby(rows, itemgetter("root")):
            folder = Folder(root)
            for row in root_rows:
                try:
                    folder.probe(row["path"])
                except (OSError, pa.ArrowInvalid) as error:
                    yield {**row, "error": str(error)}

    schema = StructType(list(files.schema)).add("error", "string")
    return map_rows(
        repartition_for_io(files).sortWithinPartitions("root"), probe_partition, schema
    )


def require_written(write_results: DataFrame) -> DataFrame:
    """Return the write results unchanged, or raise :class:`DeliveryError` if any write failed."""
    failed_writes = write_results.filter(isnotnull("error")).select("path", "error")
    if message := format_row_sample(
        failed_writes, "path", lambda failure: f"{failure.path}: {failure.error}"
    ):
        raise DeliveryError(message)
    return write_results


def _part_no(lines_per_part: int) -> Column:
    return floor(greatest(col("line_no") - 1, lit(0)) / lines_per_part)


def _write_chunks(chunks: DataFrame, root: str) -> DataFrame:
    spark = chunks.sparkSession
    roots = {
        "root": qualify_path(spark, root),
        "parts_root": scratch_path(spark, "parts"),
    }
    part_name = when(col("in_parts"), concat_ws("/", sha2("path", 256), "part_no"))
    sorted_chunks = (
        chunks.repartition("path", "part_no")
        .sortWithinPartitions("path", "position")
        .select("path", "part_no", part_name.alias("part_name"), "charset", "content")
    )
    results = materialize(
        map_batches(sorted_chunks, partial(_write_parts, **roots), _WRITE_RESULT_SCHEMA)
    )
    file_results = results.filter(isnull("part_name"))
    part_results = results.filter(isnotnull("part_name"))
    if part_results.count():
        files = (
            repartition_for_io(part_results, "path")
            .groupBy("path")
            .agg(
                sha2("path", 256).alias("parts_folder"),
                count("*").alias("parts"),
                F.max("error").alias("error"),
            )
        )
        file_results = file_results.union(
            materialize(
                map_rows(files, partial(_concat_parts, **roots), _WRITE_RESULT_SCHEMA)
            )
        )
    return file_results.drop("part_name")


def _iter_part_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_FilePart, bytes | None]]:
    """Yield the concatenated content of consecutive rows in the same part, using vectorized operations."""
    for batch in filter(len, batches):
        key_changes = [
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("path", "part_no")
        ]
        part_starts = (
            np.flatnonzero(pc.or_(*key_changes).to_numpy(zero_copy_only=False)) + 1
        )
        for start, end in pairwise([0, *part_starts, len(batch)]):
            content = batch["content"][start:end]
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, len(content)], content),
                pa.scalar(b"", content.type),
            )
            yield _FilePart(
                *(batch[name][start].as_py() for name in _FilePart._fields)
            ), joined[0].as_py()


def _transcode(content: bytes | None, charset: str) -> bytes:
    if content is None:
        raise OSError("The source could not be read")
    return (
        content
        if charset == "utf-8"
        else content.decode().encode(charset, errors="replace")
    )


def _try_write(folder: Folder, name: str, chunks: Iterable[bytes]) -> dict:
    try:
        return {"size_bytes": folder.write(name, chunks)}
    except (OSError, pa.ArrowInvalid) as error:
        return {"error": str(error)}


def _write_parts(batches: Iterator[pa.RecordBatch], root: str, parts_root: str) -> Rows:
    destination = Folder(root)
    parts_folder = Folder(parts_root)
    for part, chunks in groupby(_iter_part_chunks(batches), key=itemgetter(0)):
        folder, name = (
            (parts_folder, part.part_name)
            if part.part_name
            else (destination, part.path)
        )
        yield {
            **part._asdict(),
            **_try_write(
                folder,
                name,
                (_transcode(content, part.charset) for _, content in chunks),
            ),
        }


def _concat_parts(files: Rows, root: str, parts_root: str) -> Rows:
    destination = Folder(root)
    parts_folder = Folder(parts_root)
    for file in files:
        part_names = (
            f"{file['parts_folder']}/{part_no}" for part_no in range(file["parts"])
        )
        chunks = (chunk for name in part_names for chunk in parts_folder.stream(name))
        yield (
            file
            if file["error"]
            else {**file, **_try_write(destination, file["path"], chunks)}
        )
