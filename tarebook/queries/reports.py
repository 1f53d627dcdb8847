"""Reporting jobs: waste figures, restatements the backlog would cause, and breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from tarebook.feed.verdicts import judge
from tarebook.reports import breakdowns, figures, recycling, revisions
from tarebook.sources.tables import Tables


def waste_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's ESRS E5-5 figures per hazard class over its full history."""
    return figures.tenant_figures(Tables(spark, data_dir).history)


def annual_waste_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the figures per reporting year, alongside the prior year's."""
    return figures.with_prior_year_figures(
        figures.yearly_figures(Tables(spark, data_dir).history)
    )


def site_waste_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the figures by collection site, with corporate group and tenant subtotals and a grand total."""
    return figures.site_figures(Tables(spark, data_dir).history)


def classify_weighings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored weighing and compute its contribution to every figure."""
    return figures.weighing_contributions(Tables(spark, data_dir).history)


def report_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between each tenant's reported totals and weighed tonnes by cause."""
    return figures.reporting_gaps(Tables(spark, data_dir).history)


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly figures that late-arriving and corrected weighings in the backlog would restate."""
    tables = Tables(spark, data_dir)
    return revisions.restated_years(
        tables.history, judge(tables.backlog, tables.registry).storable_rows()
    )


def report_after_each_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time figures after each accepted drop."""
    tables = Tables(spark, data_dir)
    return revisions.figures_after_each_drop(
        tables.history, judge(tables.backlog, tables.registry)
    )


def waste_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each tenant's waste by waste catalogue chapter."""
    return breakdowns.chapter_composition(Tables(spark, data_dir).history)


def top_hazardous_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five collection sites by hazardous waste per tenant and year."""
    return breakdowns.most_hazardous_sites(Tables(spark, data_dir).history)


def receiving_site_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated weighings by receiving site, year and treatment method."""
    return breakdowns.receiving_flows(Tables(spark, data_dir).history)


def waste_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the charges in accepted drops per payer and quarter, including service rows with no weight."""
    tables = Tables(spark, data_dir)
    return breakdowns.quarterly_charges(
        judge(tables.backlog, tables.registry).clean_rows()
    )


def recycling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's monthly tonnage and trailing twelve-month recycling rate, filling in missing months."""
    return recycling.monthly_trend(Tables(spark, data_dir).history)


def tenant_recycling_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tenants by recycling rate for each year."""
    return recycling.yearly_ranks(Tables(spark, data_dir).history)
