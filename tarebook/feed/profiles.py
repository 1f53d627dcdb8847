"""Data profiling for the raw feed: column statistics, cardinalities, frequent waste flows and arrival lag."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    posexplode,
    trunc,
    when,
)

from tarebook.columns import EVENT_ID, EVENT_KEY, ColumnList
from tarebook.feed.drops import DROP_ORDER, RAW_EVENT_ID, Drops, in_body, raw_date
from tarebook.functions import fields
from tarebook.functions.sums import total
from tarebook.operators.picks import first_per_key
from tarebook.operators.quantiles import cumulative_counts, percentile
from tarebook.storage.scratch import materialize

# 2^14 registers give a standard error below 1%. Small sets are stored exactly, in a few bytes.
SKETCH_REGISTER_BITS = 14

LATE_AFTER_DAYS = 30


def profile_columns(drops: Drops, columns: ColumnList) -> DataFrame:
    """Count missing, distinct, numeric and over-length values in data rows, per tenant and base column.

    Value counts are pre-aggregated before the shuffle, and each distinct value is evaluated only once.
    """
    raw_names = [column.raw for column in columns]
    value_counts_df = (
        drops.body_with_origin(*raw_names)
        .select("tenant", posexplode(array(*raw_names)).alias("index", "value"))
        .groupBy("tenant", "index", "value")
        .count()
        .withColumn("value", fields.text(col("value")))
    )
    index, value = col("index"), col("value")
    max_length = lit([column.max_length for column in columns]).cast("array<int>")[
        index
    ]
    return value_counts_df.groupBy(
        "tenant", lit(columns.source_names)[index].alias("source_name")
    ).agg(
        total("count").alias("records"),
        total("count", value.isNull()).alias("missing_values"),
        count(value).alias("distinct_values"),
        total("count", fields.number(value).isNotNull()).alias("numeric_values"),
        F.max(length(value)).alias("longest"),
        total("count", length(value) > max_length).alias("over_length"),
    )


def estimate_cardinalities(drops: Drops) -> DataFrame:
    """Count records and estimate distinct events and customer numbers, per tenant, per month and overall.

    A single scan builds HyperLogLog sketches per drop, which are then merged for each aggregation level.
    """
    metric_cols = {"distinct_events": RAW_EVENT_ID, "distinct_customers": "tapasnro"}
    files_df = drops.files.withColumn(
        "month_start", trunc(col("modified_at").cast("date"), "month")
    )
    sketches_df = drops.body.groupBy("drop_id").agg(
        count("*").alias("records"),
        *(
            hll_sketch_agg(fields.text(col(raw_name)), SKETCH_REGISTER_BITS).alias(
                raw_name
            )
            for raw_name in metric_cols.values()
        ),
    )
    level = when(grouping("tenant") == 0, "tenant").when(
        grouping("month_start") == 0, "month"
    )
    return (
        sketches_df.join(files_df, "drop_id")
        .groupingSets([["tenant"], ["month_start"], []], "tenant", "month_start")
        .agg(
            level.otherwise("all").alias("level"),
            F.sum("records").alias("records"),
            *(
                hll_sketch_estimate(hll_union_agg(raw_name)).alias(metric)
                for metric, raw_name in metric_cols.items()
            ),
        )
        .select("level", "tenant", "month_start", "records", *metric_cols)
    )


def find_frequent_flows(records_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return (waste code, receiving site) pairs covering at least ``min_share`` of data rows that have both.

    Each scan task pre-aggregates its pairs before the shuffle, giving exact counts without hot keys.
    """
    flow_cols = ["tapjkoodi", "tapkaatop"]
    flows_df = records_df.filter(
        in_body()
        & fields.is_present(col(flow_cols[0]))
        & fields.is_present(col(flow_cols[1]))
    )
    counts_df = materialize(
        flows_df.groupBy(*flow_cols).agg(count("*").alias("estimated_records"))
    )
    total_records = counts_df.agg(total("estimated_records")).first()[0]
    frequent_df = counts_df.filter(
        col("estimated_records") >= total_records * Decimal(str(min_share))
    )
    return frequent_df.withColumn("total_records", lit(total_records).cast("bigint"))


def compute_arrival_lags(drops: Drops, history_df: DataFrame) -> DataFrame:
    """Summarize days from event date to first arrival, per tenant, for events not yet in the history table."""
    records_df = drops.body_with_origin(col(RAW_EVENT_ID).alias(EVENT_ID), "tappvm")
    first_arrivals_df = first_per_key(
        records_df.filter(fields.is_present(col(EVENT_ID))),
        EVENT_KEY,
        [*DROP_ORDER, "row_no"],
    ).join(history_df, EVENT_KEY, "left_anti")
    days_late = datediff(col("modified_at").cast("date"), raw_date())
    lags_df = materialize(
        first_arrivals_df.groupBy("tenant", days_late.alias("lag")).count()
    )

    lag = col("lag")
    counts_df = lags_df.groupBy("tenant").agg(
        total("count").alias("new_events"),
        total("count", lag.isNull()).alias("undated"),
        total("count", lag < 0).alias("future_dated"),
        total("count", lag > LATE_AFTER_DAYS).alias(f"over_{LATE_AFTER_DAYS}_days"),
    )
    percentiles_df = (
        cumulative_counts(lags_df.filter(lag.isNotNull()), ["tenant"], "lag")
        .groupBy("tenant")
        .agg(
            percentile("lag", 50).alias("median_lag"),
            percentile("lag", 95).alias("p95_lag"),
            F.max(lag).alias("max_lag"),
        )
    )
    return counts_df.join(percentiles_df, "tenant", "left")
