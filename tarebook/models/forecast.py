"""Monthly tonnage forecasts from a per-tenant level, a global growth rate and partially pooled seasonality.

A single tenant's monthly totals are noisy, so growth and seasonality are estimated across all tenants.
Each tenant's own seasonality is shrunk towards the global one, more strongly the fewer weighings it has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    make_date,
    month,
    sequence,
    sqrt,
    try_divide,
    when,
    year,
    zeroifnull,
)

from tarebook.functions.sums import total
from tarebook.operators.joins import join_null_safe
from tarebook.storage.scratch import materialize

# Exponential decay factor: the weight of each year relative to the following year.
YEARLY_DISCOUNT = 0.7
# Number of past weighings at which tenant and global seasonality have equal weight.
SEASONALITY_PRIOR_WEIGHINGS = 5000
# Half of the last year's growth is assumed to continue, clamped to these limits.
GROWTH_LIMITS = (0.9, 1.1)


def forecast_tonnage(
    history: DataFrame, first_year: int, years: Sequence[int]
) -> DataFrame:
    """Forecast monthly tonnage per tenant for each of ``years``, using only data from earlier years.

    The latest of ``years`` is the future year. The others are backtests and also include ``actual_tonnes``.
    Only weighings with a positive weight from ``first_year`` onwards are used.
    """
    monthly_totals = materialize(
        history.filter(
            (col("paino") > 0) & year("pvm").between(first_year, max(years) - 1)
        )
        .groupBy(
            "tenant", year("pvm").alias("observed_year"), month("pvm").alias("month")
        )
        .agg(F.sum("paino").alias("tonnes"), count("*").alias("weighings"))
    )
    past_stats = materialize(_aggregate_prior_years(monthly_totals, years))

    tenant_year_window = Window.partitionBy("tenant", "year")
    past_tonnes = F.sum("past_tonnes").over(tenant_year_window)
    past_weighings = F.sum("past_weighings").over(tenant_year_window)
    tenant_weight = past_weighings / (past_weighings + SEASONALITY_PRIOR_WEIGHINGS)
    blended_tonnes = tenant_weight * col("past_tonnes") + (
        1 - tenant_weight
    ) * past_tonnes * col("shared_share")

    # Discounted sum of past tonnage per tonne in the forecast year, assuming constant growth.
    years_observed = col("year") - F.min("first_year").over(tenant_year_window)
    growth = col("growth")
    normalizer = (1 - F.pow(YEARLY_DISCOUNT / growth, years_observed)) / (
        growth - YEARLY_DISCOUNT
    )
    return join_null_safe(
        past_stats,
        materialize(_estimate_global_seasonality(past_stats)),
        ["year", "month"],
    ).select(
        "tenant",
        make_date("year", "month", lit(1)).alias("month_start"),
        when(col("year") < max(years), col("actual_tonnes"))
        .cast("double")
        .alias("actual_tonnes"),
        zeroifnull(blended_tonnes / normalizer).alias("forecast_tonnes"),
    )


def _aggregate_prior_years(
    monthly_totals: DataFrame, years: Sequence[int]
) -> DataFrame:
    """For each tenant, forecast year and month, aggregate the totals of the same month in earlier years."""
    month_spine = (
        monthly_totals.select("tenant")
        .distinct()
        .withColumn("month", explode(sequence(lit(1), lit(12))))
    )
    years_ago = col("year") - col("observed_year")
    return (
        monthly_totals.unionByName(month_spine, allowMissingColumns=True)
        .withColumn("year", explode(lit(list(years))))
        .groupBy("tenant", "year", "month")
        .agg(
            total(
                col("tonnes") * F.pow(lit(YEARLY_DISCOUNT), years_ago - 1),
                years_ago > 0,
            ).alias("past_tonnes"),
            total("weighings", years_ago > 0).alias("past_weighings"),
            F.min(when(years_ago > 0, col("observed_year"))).alias("first_year"),
            total("tonnes", years_ago == 2).alias("two_years_ago"),
            total("tonnes", years_ago == 1).alias("one_year_ago"),
            total("tonnes", years_ago == 0).alias("actual_tonnes"),
        )
    )


def _estimate_global_seasonality(past_stats: DataFrame) -> DataFrame:
    """Return twelve rows per year with its ``growth`` and each month's tonnage share, smoothed over adjacent months."""
    month_window = Window.partitionBy("year").orderBy("month")
    year_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def shift_circular(adjacent: Column, wraparound: Column) -> Column:
        return coalesce(adjacent.over(month_window), wraparound.over(year_window))

    tonnes = col("past_tonnes")
    smoothed = (
        shift_circular(lag(tonnes), last(tonnes))
        + 2 * tonnes
        + shift_circular(lead(tonnes), first(tonnes))
    )
    share = try_divide(smoothed, 4 * F.sum(tonnes).over(year_window))

    yoy_growth = try_divide(
        F.sum("one_year_ago").over(year_window),
        F.sum("two_years_ago").over(year_window),
    )
    min_growth, max_growth = map(lit, GROWTH_LIMITS)
    growth = least(
        greatest(coalesce(sqrt(yoy_growth), lit(1.0)), min_growth), max_growth
    )
    return (
        past_stats.groupBy("year", "month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("past_tonnes", "one_year_ago", "two_years_ago")
            )
        )
        .select("year", "month", share.alias("shared_share"), growth.alias("growth"))
    )
