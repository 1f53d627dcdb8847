"""Helpers for processing text with NumPy in size-limited batches inside Spark tasks, and for word splitting."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarebook.llm.arrays import (
    lengths_to_offsets,
    factorize,
    to_binary,
    find_true_spans,
)

BATCH_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\v\f\r"
SPANS_TYPE = "array<struct<start: long, end: long>>"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_utf8_bytes(column: str) -> Column:
    """Convert a text column to valid UTF-8 bytes. Nulls become empty, and invalid sequences become U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).cast("binary")


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield row slices totaling at most ``batch_bytes``. A longer text gets its own batch and is never split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + batch_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def with_text_metrics(
    df: DataFrame,
    metrics_fn: Callable[..., Mapping[str, Sequence]],
    schema: str,
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing existing columns of the same name.

    ``metrics_fn`` takes a batch as one list per input column and returns one sequence per output column.
    Only those inputs are sent to Python; other columns stay in the JVM, where Spark can still prune them.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def compute_metrics(*inputs: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for batch_slice in iter_batch_slices(inputs[0]):
            metrics = metrics_fn(
                *(values[batch_slice].to_pylist() for values in inputs)
            )
            columns = [pa.array(metrics[field.name], field.type) for field in fields]
            results.append(pa.StructArray.from_arrays(columns, fields=fields))
        # Workers are reused across tasks, so release Arrow's pooled memory for the next operator.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    metrics_col = arrow_udf(compute_metrics, result_type)(text, *extra_cols)
    return df.withColumns({name: metrics_col[name] for name in result_type.names})


class BroadcastValue[T]:
    """A bounded-size broadcast object, pickled with its class. Each worker deserializes it once and caches it."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["packed"])
        return cache["value"]

    def release(self) -> None:
        self._broadcast.destroy()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts on ``separators``, which must include a space. ``starts`` are byte offsets within each text."""
        joined = b" ".join(texts)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        starts, ends = find_true_spans(
            np.frombuffer(joined.translate(is_word_byte), np.bool_)
        )
        word_bytes = np.frombuffer(joined.translate(None, separators), np.uint8)
        words = to_binary(
            word_bytes, lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(starts, text_starts)
        relative_starts = starts - np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            bounds,
            relative_starts,
            ends - starts,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def number_windows(
        self, window_starts: np.ndarray, width: int, group_ids: np.ndarray
    ) -> np.ndarray:
        """Assign an id to each ``width``-word window. Windows with the same words and group share an id."""
        window_ids = group_ids.astype(np.int64)
        for offset in range(width):
            window_ids = factorize(
                window_ids * len(self.vocabulary) + self.ids[window_starts + offset]
            )
        return window_ids
