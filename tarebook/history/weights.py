"""Data quality checks for weights: percentiles, outliers, and samples to audit against receipts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, xxhash64

from tarebook.columns import EVENT_ID, EVENT_KEY
from tarebook.functions import waste
from tarebook.operators.joins import join_null_safe
from tarebook.operators.picks import top_n_per_key
from tarebook.operators.quantiles import cumulative_counts, median, percentile
from tarebook.storage.scratch import materialize

OUTLIER_FACTOR = 100
SAMPLE_SIZE = 25

PERCENTILES = (50, 90, 99)


def find_outliers(history_df: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find weighings whose absolute weight is at least ``factor`` times their product group's exact median."""
    nonzero_df = history_df.filter("paino != 0").withColumn("size", F.abs("paino"))
    counts_df = materialize(nonzero_df.groupBy("tuoteryhma", "size").count())
    medians_df = materialize(
        cumulative_counts(counts_df, ["tuoteryhma"], "size")
        .groupBy("tuoteryhma", "group_rows")
        .agg(median("size").alias("median"))
    )
    abs_weight = col("size")
    group_median = col("median")
    return (
        join_null_safe(nonzero_df, medians_df, ["tuoteryhma"])
        .filter(abs_weight >= group_median * lit(Decimal(str(factor))))
        .select(
            *EVENT_KEY,
            "tuoteryhma",
            "paino",
            group_median.cast("double").alias("median_tonnes"),
            "group_rows",
            (abs_weight.cast("double") / group_median.cast("double")).alias("ratio"),
        )
    )


def compute_weight_percentiles(history_df: DataFrame) -> DataFrame:
    """Compute percentiles of positive weights per product group and hazard class.

    Scale readings have low cardinality, so counting them in one scan gives exact percentiles
    at the cost of an approximate quantile sketch.
    """
    group_keys = ["tuoteryhma", "hazardous"]
    positive_df = history_df.filter("paino > 0")
    counts_df = materialize(
        positive_df.groupBy(
            "tuoteryhma", waste.is_hazardous().alias("hazardous"), "paino"
        ).count()
    )
    return (
        cumulative_counts(counts_df, group_keys, "paino")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("weighings"),
            F.min("paino").cast("double").alias("min_tonnes"),
            *(
                percentile("paino", percent).cast("double").alias(f"p{percent}")
                for percent in PERCENTILES
            ),
            F.max("paino").cast("double").alias("max_tonnes"),
        )
    )


def draw_assurance_sample(
    history_df: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of ``sample_size`` weighings per tenant and hazard class, with sampling weights.

    Rows with the smallest seeded key hash are selected, so the sample is deterministic regardless
    of input order or partitioning.
    """
    if sample_size < 1:
        raise ValueError("A sample must hold at least one row")
    stratum_keys = ["tenant", "hazardous"]
    df = history_df.select(
        *EVENT_KEY, waste.is_hazardous().alias("hazardous"), "pvm", "paino"
    )
    counts_df = df.groupBy(*stratum_keys).agg(count("*").alias("stratum_rows"))
    sample_df = top_n_per_key(
        df,
        stratum_keys,
        [xxhash64(lit(seed), *EVENT_KEY), EVENT_ID],
        sample_size,
        "draw_no",
    )
    sample_weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    return sample_df.join(counts_df, stratum_keys).select(
        *df.columns, "stratum_rows", sample_weight.alias("sample_weight")
    )
