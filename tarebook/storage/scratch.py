"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tarebook.session import is_single_process
from tarebook.storage.filesystem import TempFolder

# Used for weighing data. Snappy only compresses repeated sequences, so it doesn't shrink the high-cardinality ids.
HIGH_COMPRESSION_CODEC = "zstd"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_single_process(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")


@cache
def _get_process_folder(shared: str) -> str:
    """Return this process's subfolder of the shared folder. It is deleted on exit."""
    temp_folder = TempFolder(SparkSession.active(), shared, "tarebook")
    atexit.register(temp_folder.remove)
    return temp_folder.uri


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when the enclosing scope or the process exits."""
    return f"{_scope_folder.get() or _get_process_folder(_get_shared_folder(spark))}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it doesn't accumulate in long-running streams."""
    temp_folder = TempFolder(
        spark, _get_process_folder(_get_shared_folder(spark)), "scope"
    )
    token = _scope_folder.set(temp_folder.uri)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        temp_folder.remove()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to shared scratch space as Parquet and reading it back.

    The result survives executor loss, downstream reads benefit from column pruning, and the planner
    sees its actual size when deciding whether to broadcast it in a join.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
