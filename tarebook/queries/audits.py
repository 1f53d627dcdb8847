"""Data quality audits of the stored history."""

from pyspark.sql import DataFrame, SparkSession

from tarebook.feed.verdicts import judge
from tarebook.history import audits, sites, versions, weights
from tarebook.sources.tables import Tables


def stale_zeroed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weighings that were corrected to zero weight but still count in the history and report."""
    tables = Tables(spark, data_dir)
    return versions.find_stale_zeroed_events(
        tables.history, judge(tables.backlog, tables.registry).clean_rows()
    )


def loose_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids within a tenant that differ only by case or trailing spaces."""
    tables = Tables(spark, data_dir)
    return audits.find_normalized_id_collisions(tables.history, tables.backlog)


def audit_history_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that their tenant's current allow-list no longer permits."""
    tables = Tables(spark, data_dir)
    return audits.find_unauthorized_rows(tables.history, tables.tenants)


def cross_tenant_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weighings stored under more than one tenant."""
    return audits.find_cross_tenant_events(Tables(spark, data_dir).history)


def suspected_double_weighings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate weighings that have different event ids."""
    return audits.find_duplicate_weighings(Tables(spark, data_dir).history)


def match_site_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a collection site to its canonical name."""
    return sites.resolve_canonical_names(Tables(spark, data_dir).history)


def weight_outliers(
    spark: SparkSession, data_dir: str, factor: float = weights.OUTLIER_FACTOR
) -> DataFrame:
    """Find weighings far above their product group's median weight, such as kilograms entered as tonnes."""
    return weights.find_outliers(Tables(spark, data_dir).history, factor)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate load weight percentiles per product group and hazard class."""
    return weights.compute_weight_percentiles(Tables(spark, data_dir).history)


def sample_for_assurance(
    spark: SparkSession, data_dir: str, size: int = weights.SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of weighings, stratified by tenant and hazard class."""
    return weights.draw_assurance_sample(Tables(spark, data_dir).history, size, seed)
