"""ESRS E5-5 waste metrics per tenant, year or site, and their audit trail.

Every report first pre-aggregates three mass columns per route in the scan stage, so only a few rows per
group are shuffled, regardless of how many weighings a tenant has.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    grouping_id,
    isnull,
    lag,
    lit,
    when,
    year,
    zeroifnull,
)

from tarebook.columns import EVENT_KEY
from tarebook.functions import waste
from tarebook.functions.sums import total
from tarebook.operators.schema import require_columns

SITE_KEY = ["tenant", "konserninumero", "tyhjennyskohde"]


def aggregate_route_masses(weighings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate masses, row counts and the date range per group, hazard class and route."""
    require_columns(weighings, waste.REPORT_INPUTS, "The waste report's input")
    return weighings.groupBy(
        *keys, waste.is_hazardous().alias("hazardous"), waste.route().alias("route")
    ).agg(
        *(total(mass).alias(name) for name, mass in waste.masses().items()),
        count("*").alias("weighings"),
        count_if(isnull("paino")).alias("unweighed"),
        F.min("pvm").alias("first_date"),
        F.max("pvm").alias("last_date"),
    )


def summed_contributions(condition: Column | None = None) -> list[Column]:
    """Return expressions that sum :func:`aggregate_route_masses` output into exact totals for ``waste.figures``."""
    return [
        total(amount, condition).alias(name)
        for name, amount in waste.metric_contributions().items()
    ]


def explode_hazard_classes() -> Column:
    return explode(lit([False, True]))


def _hazard_class_figures(route_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return two zero-filled rows of metrics per group, one for each hazard class.

    A route's masses count only toward its own class, but its dates set the reporting period of both.
    """
    period = concat(
        F.min("first_date").cast("string"),
        lit(" - "),
        F.max("last_date").cast("string"),
    )
    return (
        route_totals.withColumnRenamed("hazardous", "own_class")
        .withColumn("hazardous", explode_hazard_classes())
        .groupBy(*keys, "hazardous")
        .agg(
            *summed_contributions(col("own_class") == col("hazardous")),
            period.alias("reporting_period"),
        )
        .select(*keys, "hazardous", *waste.figures(), "reporting_period")
    )


def tenant_figures(history: DataFrame, tenants: DataFrame | None = None) -> DataFrame:
    """Compute the metrics per tenant and hazard class over the full history.

    If ``tenants`` is given, the result covers exactly those tenants and includes all of that table's
    columns. Tenants without rows are zero-filled.
    """
    route_totals = aggregate_route_masses(history, ["tenant"])
    if tenants is None:
        return _hazard_class_figures(route_totals, ["tenant"])
    return _hazard_class_figures(
        tenants.join(route_totals, "tenant", "left"), tenants.columns
    )


def yearly_figures(history: DataFrame) -> DataFrame:
    """Compute the metrics per tenant, calendar year and hazard class. Undated rows are grouped under a null year."""
    keys = ["tenant", "report_year"]
    return _hazard_class_figures(
        aggregate_route_masses(history.withColumn("report_year", year("pvm")), keys),
        keys,
    )


def with_prior_year_figures(yearly_metrics: DataFrame) -> DataFrame:
    """Add the previous calendar year's non-recycled metrics, or null if the tenant has no data for that year."""
    year_window = Window.partitionBy("tenant", "hazardous").orderBy("report_year")
    is_consecutive = lag("report_year").over(year_window) == col("report_year") - 1
    metric_names = ("non_recycled", "non_recycled_pct")
    return yearly_metrics.withColumns(
        {
            f"prior_{name}": when(is_consecutive, lag(name).over(year_window))
            for name in metric_names
        }
    )


def site_figures(history: DataFrame) -> DataFrame:
    """Roll up the metrics across both hazard classes at each ``level``: site, corporate group, tenant and all."""
    level = lit(["site", "group", "tenant", "all"])[bit_count(grouping_id())]
    totals = (
        aggregate_route_masses(history, SITE_KEY)
        .rollup(*SITE_KEY)
        .agg(
            level.alias("level"),
            F.sum("weighings").alias("weighings"),
            *summed_contributions(),
            waste.exact_tonnes(total("mass", col("hazardous"))).alias(
                "hazardous_tonnes"
            ),
        )
    )
    metrics = waste.figures(
        "recovery", "disposal", "recycling", "non_recycled", "non_recycled_pct"
    )
    return totals.select("level", *SITE_KEY, "weighings", *metrics, "hazardous_tonnes")


def weighing_contributions(history: DataFrame) -> DataFrame:
    """Return each weighing's classifications, recovery fractions and unrounded contribution to every metric."""

    def percent_to_fraction(rate_col: str) -> Column:
        return (col(rate_col) * lit(Decimal("0.01"))).cast("double")

    return history.withColumns({"route": waste.route(), **waste.masses()}).select(
        *EVENT_KEY,
        waste.is_hazardous().alias("hazardous"),
        waste.in_disposal_group().alias("disposal_group"),
        percent_to_fraction("materiaalihyotyaste").alias("material_fraction"),
        percent_to_fraction("energiahyotyaste").alias("energy_fraction"),
        *(
            zeroifnull(waste.exact_tonnes(mass)).alias(name)
            for name, mass in waste.metric_contributions().items()
        ),
    )


def reporting_gaps(history: DataFrame) -> DataFrame:
    """Reconcile each tenant's reported total with its weighed total.

    ``weighed`` always equals ``reported + lost_to_null_rates + unrecovered``.
    """
    mass = col("mass")
    energy_mass = col("energy_mass")
    contributions = waste.metric_contributions()
    gaps = {
        "weighed": total(mass),
        "reported": total(
            coalesce(contributions["recovery"], contributions["disposal"])
        ),
        "lost_to_null_rates": total(mass, waste.on_routes("unrated")),
        "unrecovered": total(mass - contributions["recovery"]),
        "unassigned_disposal": total(mass, waste.on_routes("unassigned")),
        "counted_twice": total(
            energy_mass, waste.on_routes("landfilled", "otherwise_disposed")
        ),
    }
    return (
        aggregate_route_masses(history, ["tenant"])
        .groupBy("tenant")
        .agg(
            *(waste.exact_tonnes(amount).alias(name) for name, amount in gaps.items()),
            F.sum("unweighed").alias("unweighed_rows"),
        )
    )
