"""Skew-tolerant running sum, lag and lead over groups that may be too large for one task.

A standard window sends each group to a single task. This module counts the groups first, and uses a
standard window for those that aren't skewed. A *skewed* group is range-partitioned into slices: the window
runs within each slice, and a second, small window over one summary row per slice carries sums and
boundary values between slices. The result is identical to that of a standard window.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tarebook.operators.joins import join_null_safe
from tarebook.session import SMALL_GROUP_ROWS, shuffle_partitions
from tarebook.storage.scratch import materialize

_SLICE = "slice_no"
# Slices are hash-partitioned across tasks, which is only balanced with several slices per task.
_SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window function over ``value``, evaluated in three phases."""

    value: Column

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the per-slice aggregate that other slices depend on."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Return the value carried into a slice from the other slices' summaries."""

    @abstractmethod
    def result(self, carry_in: Column, row_window: WindowSpec) -> Column:
        """Return the result for one row. ``carry_in`` is null if no value is carried into the slice."""


class RunningSum(WindowMeasure):
    """The cumulative sum of a non-null value, up to and including the current row."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(self, carry_in: Column, row_window: WindowSpec) -> Column:
        running_sum = F.sum(self.value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return coalesce(carry_in, lit(0)) + running_sum


class Lag(WindowMeasure):
    """The previous row's value, or null for a group's first row."""

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lag(summary).over(summary_window)

    def result(self, carry_in: Column, row_window: WindowSpec) -> Column:
        return when(
            lag(lit(True)).over(row_window), lag(self.value).over(row_window)
        ).otherwise(carry_in)


class Lead(WindowMeasure):
    """The next row's value, or null for a group's last row."""

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)

    def result(self, carry_in: Column, row_window: WindowSpec) -> Column:
        return when(
            lead(lit(True)).over(row_window), lead(self.value).over(row_window)
        ).otherwise(carry_in)


def row_number() -> WindowMeasure:
    return RunningSum(lit(1))


class WindowGroups:
    """Window partitioning by ``keys``. The constructor runs a job to detect skew, reading only the key columns."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.keys = keys
        self._crowded = _find_skewed_keys(rows, keys)

    def over(
        self, rows: DataFrame, order_by: Sequence[str], **measures: WindowMeasure
    ) -> DataFrame:
        """Add a column per measure. Groups in ``rows`` should not be much larger than those originally counted.

        Rows are sorted ascending, nulls first, by ``order_by``, which must be unique within a group.
        """
        if self._crowded is None:
            return _apply_window(rows, self.keys, order_by, measures)
        unskewed, skewed = (
            join_null_safe(rows, self._crowded, self.keys, how)
            for how in ("left_anti", "left_semi")
        )
        skewed_result = _apply_sliced_window(skewed, self.keys, order_by, measures)
        return _apply_window(unskewed, self.keys, order_by, measures).unionByName(
            skewed_result
        )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioned by ``keys`` and sorted ascending by ``order_by``."""
    return WindowGroups(rows, keys).over(rows, order_by, **measures)


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return any keys with more rows than an average shuffle partition. There are fewer such keys than partitions."""
    spark = rows.sparkSession
    group_sizes = rows.groupBy(*keys).count()
    max_group_size, total_rows = group_sizes.agg(F.max("count"), F.sum("count")).first()
    skew_threshold = max(
        SMALL_GROUP_ROWS.of(spark), (total_rows or 0) // shuffle_partitions(spark)
    )
    if max_group_size is None or max_group_size <= skew_threshold:
        return None
    return materialize(group_sizes.filter(col("count") > skew_threshold).select(*keys))


def _apply_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    row_window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {
            name: measure.result(lit(None), row_window)
            for name, measure in measures.items()
        }
    )


def _apply_sliced_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    num_slices = _SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    sliced = materialize(
        rows.repartitionByRange(num_slices, *keys, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE)
    row_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    carry_cols = {f"carried_{name}": measure for name, measure in measures.items()}
    carry_df = (
        sliced.groupBy(*keys, _SLICE)
        .agg(
            *(
                measure.summary(struct(*order_by)).alias(name)
                for name, measure in carry_cols.items()
            )
        )
        .withColumns(
            {
                name: measure.carry(col(name), summary_window)
                for name, measure in carry_cols.items()
            }
        )
    )
    results = {
        name: measure.result(col(f"carried_{name}"), row_window)
        for name, measure in measures.items()
    }
    return (
        join_null_safe(sliced, materialize(carry_df), [*keys, _SLICE])
        .withColumns(results)
        .drop(_SLICE, *carry_cols)
    )
