"""Run small Python functions in Spark tasks for operations that SQL can't express, such as naming files."""

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterator[dict]
Batches = Iterator[pa.RecordBatch]

_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 << 20
_TASKS_PER_CORE = 2

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def repartition_for_io(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but I/O-heavy rows across all cores, which Spark wouldn't do based on their size."""
    num_partitions = _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions, *(keys or df.columns))


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        if len(batch) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def map_batches(
    df: DataFrame, func: Callable[[Batches], Rows], schema: str | StructType
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``, and pack its output rows into bounded batches.

    ``func`` yields dicts. Keys that aren't in ``schema`` are ignored, and missing keys become null.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for batch in _batch_rows(func(batches)):
            yield pa.RecordBatch.from_pylist(batch, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Rows], Rows], schema: str | StructType
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` receives its input rows as dicts."""
    return map_batches(
        df,
        lambda batches: func(row for batch in batches for row in batch.to_pylist()),
        schema,
    )
