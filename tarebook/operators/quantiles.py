"""Exact quantiles computed from value counts, without collecting any group's rows."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tarebook.operators.joins import join_null_safe
from tarebook.operators.windows import RunningSum, with_window_measures


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add cumulative counts to a ``count`` per group and distinct non-null value. ``df`` should be materialized.

    ``at_most`` counts the group's rows less than or equal to the value, and ``group_rows`` is the group's total.
    """
    sizes = df.groupBy(*keys).agg(F.sum("count").alias("group_rows"))
    return join_null_safe(
        with_window_measures(df, keys, [value_col], at_most=RunningSum(col("count"))),
        sizes,
        keys,
    )


def median(value_col: str) -> Column:
    """Aggregate a group's :func:`cumulative_counts` to its median, averaging the two middle values if needed."""
    cum_count = col("at_most")
    group_size = col("group_rows")
    middle = when(
        (cum_count * 2 >= group_size) & ((cum_count - col("count")) * 2 <= group_size),
        col(value_col),
    )
    return (F.min(middle) + F.max(middle)) * lit(Decimal("0.5"))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a group's :func:`cumulative_counts` to its nearest-rank percentile."""
    return F.min(
        when(col("at_most") * 100 >= col("group_rows") * percent, col(value_col))
    )
