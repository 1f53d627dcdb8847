"""Select the first or top N rows per group, limiting each group before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``.

    Each input partition emits only its local top rows, so a skewed key shuffles at most ``n`` rows
    per partition. Spark applies this optimization itself (``WindowGroupLimit``) up to a configured
    threshold; above it, the per-partition limit is applied explicitly.
    """

    def rank_and_limit(
        candidates: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("origin", spark_partition_id())
        df = rank_and_limit(with_partition_id, [*keys, "origin"]).drop(
            "origin", rank_col
        )
    return rank_and_limit(df, keys)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row for each key according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "place").drop("place")


def format_row_sample(
    df: DataFrame, order_by: str, format_row: Callable[[Row], str], limit: int = 10
) -> str:
    """Format up to ``limit`` rows for an error message, one per line, adding the total count if truncated."""
    sample = df.orderBy(order_by).take(limit + 1)
    footer = [f"... {df.count()} in all"] if len(sample) > limit else []
    return "\n".join([*map(format_row, sample[:limit]), *footer])
