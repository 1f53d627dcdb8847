"""Convert legacy ARC archives to WARC, deduplicating payloads with revisit records, and read WARC files.

Payloads are never shuffled. The first pass indexes each record's digest, Spark uses the index to select
the original of every duplicated payload, and the second pass streams each ARC file into one WARC file.
Files aren't splittable, because record boundaries can only be found from the declared lengths.
Output names and contents depend only on the input, so task retries are idempotent.
"""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, struct

from tarebook.llm import archive_formats as formats
from tarebook.operators.joins import join_null_safe
from tarebook.operators.schema import require_columns
from tarebook.operators.tasks import Rows, map_rows, repartition_for_io
from tarebook.storage.filesystem import Folder, qualify_path
from tarebook.storage.scratch import materialize

MIN_REVISIT_BYTES = 1000

_CAPTURE_SCHEMA = "record_id string, url string, date string, http_head string, payload_bytes long, payload_digest string"
_CORRUPTION_ERRORS = (
    formats.DamagedArchiveError,
    gzip.BadGzipFile,
    zlib.error,
    EOFError,
)


def list_archives(
    spark: SparkSession, input_dir: str, pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Recursively list the ``path`` of every matching file under ``input_dir``."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(input_dir)
    )
    return files.select("path")


def convert_arcs(
    files: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert the plain or gzipped ARC file at each ``path`` to one WARC file in ``output_dir``.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: one is kept and
    the rest become revisit records. The original is the one with the lowest ``precedence``, an expression
    over ``url``, ``date`` and ``http_head`` (the earliest by default). Ties go to the lowest record id.

    Returns ``source``, the output ``path``, ``n_records``, ``n_revisits`` and ``error``. A corrupt file is
    converted up to the first bad record, with the cause in ``error``. Null paths, duplicate paths and extra
    columns are ignored, empty payloads are kept, and empty input gives an empty result. Only one record
    is held in memory at a time.
    """
    output_dir, paths_df = qualify_path(files.sparkSession, output_dir), _paths(files)
    index_df = materialize(
        map_rows(
            repartition_for_io(paths_df),
            _index_responses,
            f"path string, number long, {_CAPTURE_SCHEMA}",
        )
    )
    candidates_df = index_df.filter(col("payload_bytes") >= min_revisit_bytes)
    rank = col("date") if precedence is None else precedence
    sort_key = struct(rank.alias("rank"), "record_id", "url", "date")
    originals_df = (
        candidates_df.groupBy("payload_digest", "payload_bytes")
        .agg(F.min(sort_key).alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits_df = join_null_safe(
        candidates_df, originals_df, ["payload_digest", "payload_bytes"]
    ).filter("record_id != original.record_id")
    manifest_df = revisits_df.select("path", "number", "original").unionByName(
        paths_df, allowMissingColumns=True
    )
    sorted_df = repartition_for_io(manifest_df, "path").sortWithinPartitions(
        "path", asc_nulls_last("number")
    )

    def convert_partition(rows: Rows) -> Rows:
        return (
            _convert_file(path, file_rows, output_dir)
            for path, file_rows in groupby(rows, itemgetter("path"))
        )

    result_schema = (
        "source string, path string, n_records long, n_revisits long, error string"
    )
    return materialize(map_rows(sorted_df, convert_partition, result_schema))


def read_warcs(files: DataFrame, include_payloads: bool = True) -> DataFrame:
    """Read the WARC file at each ``path`` into one row per record. Corrupt files raise an error.

    Revisit records have ``refers_to`` and the original's digest, but null ``payload`` and ``payload_bytes``.
    If ``include_payloads`` is false, the ``payload`` column is omitted to avoid transferring the bytes.
    """
    schema = (
        f"path string, record_type string, refers_to string, {_CAPTURE_SCHEMA}"
        + ", payload binary" * include_payloads
    )
    return map_rows(repartition_for_io(_paths(files)), _read_warc_rows, schema)


def with_originals(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to; null for other records."""
    originals_df = records_df.filter(
        "record_id IS NOT NULL AND record_type != 'revisit'"
    ).select(col("record_id").alias("refers_to"), struct(*columns).alias("original"))
    revisits_df = join_null_safe(
        records_df.filter("refers_to IS NOT NULL"), originals_df, ["refers_to"], "left"
    )
    return records_df.filter("refers_to IS NULL").unionByName(
        revisits_df, allowMissingColumns=True
    )


def _paths(files: DataFrame) -> DataFrame:
    require_columns(files, ["path"], "A list of archives")
    return files.select("path").dropna().distinct()


@contextmanager
def _open(path: str) -> Iterator[BinaryIO]:
    parent_dir, _, file_name = path.rpartition("/")
    with Folder(parent_dir).open(file_name) as stream:
        yield (
            io.BufferedReader(gzip.GzipFile(fileobj=stream))
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        )


def _read_arc_records(path: str, result: dict) -> Iterator[formats.ArcRecord]:
    """Yield a file's records, stopping at the first corruption error and recording it in ``result``."""
    try:
        with _open(path) as stream:
            yield from formats.read_arc(stream, path.rpartition("/")[2])
    except _CORRUPTION_ERRORS as exc:
        result["error"] = str(exc)


def _index_responses(files: Rows) -> Rows:
    for path in map(itemgetter("path"), files):
        for record in _read_arc_records(path, {}):
            if record.record_type == "response":
                capture = _build_capture(
                    record.record_id,
                    record.url,
                    record.date,
                    record.http_head,
                    record.payload,
                )
                yield {"path": path, "number": record.number, **capture}


def _build_capture(
    record_id: str | None,
    url: str | None,
    date: str | None,
    http_head: bytes,
    payload: bytes,
) -> dict:
    return {
        "record_id": record_id,
        "url": url,
        "date": date,
        "http_head": http_head.decode("latin-1"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
    }


def _convert_file(path: str, revisits: Rows, output_dir: str) -> dict:
    """Convert one ARC file. ``revisits`` must be sorted by ``number`` and end with a null-numbered sentinel row."""
    # The path hash prevents collisions between files with the same name in different directories.
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", path.rpartition("/")[2])
    file_name = f"{stem}-{hashlib.sha1(path.encode()).hexdigest()[:12]}.warc.gz"
    result = {
        "source": path,
        "path": f"{output_dir}/{file_name}",
        "n_records": 0,
        "n_revisits": 0,
    }

    def iter_gzip_members() -> Iterator[bytes]:
        revisit = next(revisits)
        for record in _read_arc_records(path, result):
            original = None
            if record.number == revisit["number"]:
                original = revisit["original"]
                revisit = next(revisits)
            result["n_records"] += 1
            result["n_revisits"] += original is not None
            yield formats.to_warc(record, original)

    Folder(output_dir).write(file_name, iter_gzip_members())
    return result


def _read_warc_rows(files: Rows) -> Rows:
    for path in map(itemgetter("path"), files):
        with _open(path) as stream:
            for headers, block in formats.read_warc(stream):
                is_http = headers.get("content-type", "").startswith("application/http")
                http_head = formats.extract_http_head(block) if is_http else b""
                payload = block[len(http_head) :]
                metadata = (
                    headers.get(f"warc-{name}")
                    for name in ("record-id", "target-uri", "date")
                )
                row = _build_capture(*metadata, http_head, payload) | {
                    "path": path,
                    "record_type": headers.get("warc-type"),
                }
                if row["record_type"] == "revisit":
                    row["payload_digest"] = formats.hex_digest(
                        headers.get("warc-payload-digest")
                    )
                    yield row | {
                        "refers_to": headers.get("warc-refers-to"),
                        "payload_bytes": None,
                    }
                else:
                    yield row | {"payload": payload}
