"""File-level access to the shared file system from both executors and the driver."""

import io
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import BinaryIO
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

_COPY_BYTES = 8 << 20
_READ_AHEAD_BYTES = 64 << 10

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path so that Spark and Arrow resolve it to the same location.

    Without a scheme, Spark uses the cluster's default file system while Arrow uses the local one.
    """
    if "://" not in path and not path.startswith("file:"):
        default_fs = _get_hadoop_conf(spark).get("fs.defaultFS")
        if "://" in default_fs and not default_fs.startswith("file:"):
            if not path.startswith("/"):
                raise ValueError(f"Give an absolute path or a URI instead of {path!r}")
            path = default_fs.rstrip("/") + path
        else:
            path = posixpath.abspath(path)
    return path.rstrip("/")


class Folder:
    """An Arrow-backed folder at a qualified path. Names are relative to it and may contain slashes."""

    def __init__(self, uri: str) -> None:
        self.uri = uri
        self._writable: set[str] = set()
        scheme, _, location = uri.partition(":")
        if uri.startswith("/"):
            self._files = fs.LocalFileSystem()
            self._root = uri
        elif scheme == "file":
            self._files = fs.LocalFileSystem()
            self._root = "/" + location.lstrip("/")
        else:
            arrow_uri = (
                f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
            )
            self._files, self._root = fs.FileSystem.from_uri(arrow_uri)

    def _path(self, name: str) -> str:
        """Resolve a name, escaping ``..`` to prevent path traversal because names come from tenant settings."""
        segments = [
            "%2E%2E" if segment == ".." else segment
            for segment in name.split("/")
            if segment not in ("", ".")
        ]
        return "/".join([self._root, *segments])

    def exists(self, name: str = "") -> bool:
        return self._files.get_file_info(self._path(name)).type != fs.FileType.NotFound

    def entries(
        self, name: str = "", recursive: bool = False
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the name and file info of each entry in a subfolder, or nothing if it doesn't exist."""
        path = self._path(name)
        selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
        for file_info in self._files.get_file_info(selector):
            yield posixpath.join(
                name, file_info.path[len(path) :].lstrip("/")
            ), file_info

    def open(self, name: str) -> BinaryIO:
        """Open a file for random-access reads."""
        return io.BufferedReader(
            self._files.open_input_file(self._path(name)), _READ_AHEAD_BYTES
        )

    def stream(self, name: str) -> Iterator[bytes]:
        with self._files.open_input_stream(
            self._path(name), compression=None
        ) as source:
            while chunk := source.read(_COPY_BYTES):
                yield chunk

    def read(self, name: str) -> bytes:
        return b"".join(self.stream(name))

    def write(self, name: str, chunks: Iterable[bytes]) -> int:
        """Write a file atomically and return its size in bytes.

        Each attempt uses its own temp file, so retried and speculative tasks can't interleave writes.
        """
        target = self._path(name)
        parent = posixpath.dirname(target)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        self._files.create_dir(parent)
        sink = self._files.open_output_stream(temp_path, compression=None)
        try:
            with sink:
                size = sum(sink.write(chunk) for chunk in chunks)
            self._files.move(temp_path, target)
        except BaseException:
            self._files.delete_file(temp_path)
            raise
        return size

    def probe(self, name: str) -> None:
        """Raise if the file isn't writable. Creates no folders and leaves no files below the root.

        Every name is validated, but the test write is skipped for folders already known to be writable.
        """
        if not self._writable:
            self._files.create_dir(self._root)
        path = self._path(name)
        if self._files.get_file_info(path).type == fs.FileType.Directory:
            raise IsADirectoryError(f"{path} is a folder")
        while (
            file_type := self._files.get_file_info(path := posixpath.dirname(path)).type
        ) == fs.FileType.NotFound:
            pass
        if file_type != fs.FileType.Directory:
            raise NotADirectoryError(f"{path} is not a folder")
        if path not in self._writable:
            temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
            self._files.open_output_stream(temp_path, compression=None).close()
            self._files.delete_file(temp_path)
            self._writable.add(path)


class HadoopFolder:
    """A Hadoop-backed folder for driver-side use only. It needs no credentials or endpoints beyond Spark's own."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = uri
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path().getFileSystem(_get_hadoop_conf(spark))

    def _path(self, name: str = "") -> JavaObject:
        return self._new_path(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def names(self, name: str) -> list[str]:
        """List the direct children of a subfolder, or return an empty list if it doesn't exist."""
        statuses = self._files.listStatus(self._path(name)) if self.exists(name) else []
        return sorted(f"{name}/{status.getPath().getName()}" for status in statuses)

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subfolder."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read(self, name: str) -> bytes:
        with closing(self._files.open(self._path(name))) as source:
            return bytes(source.readAllBytes())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        temp_path = self._path(
            posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}.draft")
        )
        try:
            with closing(self._files.create(temp_path)) as sink:
                sink.write(content)
            if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
                raise (FileExistsError if self.exists(name) else OSError)(
                    f"{self.uri}/{name} could not be created"
                )
        finally:
            self._files.delete(temp_path, False)


class TempFolder(HadoopFolder):
    """A uniquely named temporary subfolder that is private to this process and therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(
            spark, f"{qualify_path(spark, parent)}/{prefix}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._path())

    def remove(self) -> None:
        self._files.delete(self._path(), True)


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration from the JVM, since PySpark has no public API for it."""
    return spark.sparkContext._jsc.hadoopConfiguration()
