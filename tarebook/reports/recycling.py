"""Recycling rate trends and rankings across tenants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    isnotnull,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
    try_divide,
    when,
    year,
)

from tarebook.functions import waste
from tarebook.functions.sums import rounded_ratio, total
from tarebook.operators.joins import join_null_safe
from tarebook.operators.quantiles import cumulative_counts, median
from tarebook.storage.scratch import materialize

TRAILING_MONTHS = 12


def monthly_trend(history: DataFrame) -> DataFrame:
    """Return each tenant's tonnage and trailing recycling rate for every month from its first to its last.

    The windows run over monthly aggregates, so partition size depends on the number of months, not weighings.
    """
    month_window = Window.partitionBy("tenant").orderBy("month_start")
    months_to_next = months_between(
        lead("month_start").over(month_window), "month_start"
    ).cast("int")
    is_observed_month = col("offset") == 0
    monthly_totals = (
        history.filter(isnotnull("pvm"))
        .groupBy("tenant", trunc("pvm", "month").alias("month_start"))
        .agg(
            total("paino").alias("weight"),
            total(waste.masses()["material_mass"]).alias("recycled_mass"),
        )
        .withColumn("span", coalesce(months_to_next, lit(1)))
        .withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "tenant",
            add_months("month_start", col("offset")).alias("month_start"),
            *(
                when(is_observed_month, col(name)).otherwise(0).alias(name)
                for name in ("weight", "recycled_mass")
            ),
        )
    )
    ytd_window = Window.partitionBy("tenant", year("month_start")).orderBy(
        "month_start"
    )
    trailing_window = month_window.rowsBetween(1 - TRAILING_MONTHS, 0)
    trailing_tonnes = F.sum("weight").over(trailing_window).cast("double")
    trailing_pct = try_divide(
        F.sum("recycled_mass").over(trailing_window).cast("double"), trailing_tonnes
    )
    return monthly_totals.select(
        "tenant",
        "month_start",
        col("weight").cast("double").alias("tonnes"),
        waste.exact_tonnes(col("recycled_mass")).alias("recycled"),
        F.sum("weight").over(ytd_window).cast("double").alias("year_to_date_tonnes"),
        trailing_tonnes.alias("trailing_tonnes"),
        trailing_pct.alias("trailing_recycling_pct"),
    )


def yearly_ranks(history: DataFrame) -> DataFrame:
    """Return each tenant's weighted recycling rate per year, with its rank and the peer median.

    Ranks are derived from counts per distinct rate to avoid sorting all of a year's tenants in one task.
    """
    rates = materialize(
        history.filter(
            "paino > 0 AND pvm IS NOT NULL AND materiaalihyotyaste IS NOT NULL"
        )
        .groupBy("tenant", year("pvm").alias("report_year"))
        .agg(
            F.sum("paino").alias("tonnes"),
            F.sum(waste.masses()["material_mass"]).alias("recycled_mass"),
        )
        .withColumn("rate", rounded_ratio(col("recycled_mass"), col("tonnes")))
    )
    rate_counts = cumulative_counts(
        rates.groupBy("report_year", "rate").count(), ["report_year"], "rate"
    )
    medians = rate_counts.groupBy("report_year").agg(
        median("rate").alias("peer_median_pct")
    )
    return join_null_safe(
        rates,
        join_null_safe(rate_counts, medians, ["report_year"]),
        ["report_year", "rate"],
    ).select(
        "tenant",
        "report_year",
        col("tonnes").cast("double"),
        col("rate").cast("double").alias("recycling_pct"),
        col("group_rows").alias("peers"),
        (col("group_rows") - col("at_most") + 1).alias("recycling_rank"),
        col("peer_median_pct").cast("double"),
    )
