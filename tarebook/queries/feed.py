"""Jobs that validate, clean and profile the backlog of drops."""

from pyspark.sql import DataFrame, SparkSession

from tarebook.feed import accounting, faults, parsing, profiles
from tarebook.feed.verdicts import judge, verdicts
from tarebook.operators.concurrency import run_concurrently
from tarebook.queries.outputs import output_folder
from tarebook.sources.tables import Tables
from tarebook.storage.scratch import materialize
from tarebook.storage.snapshots import SnapshotTable


def validate_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validation result per drop. Each drop is accepted or rejected as a whole."""
    tables = Tables(spark, data_dir)
    return verdicts(tables.backlog, tables.registry).select(
        "drop_id", "tenant", "records", "verdict"
    )


def clean_drop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all accepted drops with columns cast and renamed, after verifying ids and row counts."""
    tables = Tables(spark, data_dir)
    validated = judge(tables.backlog, tables.registry)
    clean_rows = materialize(validated.clean_rows())
    accounting.verify_clean_rows(validated, clean_rows)
    return clean_rows.drop("modified_at")


def audit_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return integrity check results per accepted drop: expected and actual row counts, null and duplicate ids."""
    tables = Tables(spark, data_dir)
    validated = judge(tables.backlog, tables.registry)
    return accounting.integrity_findings(validated, validated.clean_rows())


def quarantine_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write publishable and quarantined records to separate tables, and return the latter with their reasons."""
    tables, output = Tables(spark, data_dir), output_folder(spark, output)
    validated = accounting.validate_for_write(tables.backlog, tables.registry)
    quarantined, _ = run_concurrently(
        spark,
        lambda: SnapshotTable(spark, f"{output}/withheld_records").overwrite(
            validated.withheld_records()
        ),
        lambda: SnapshotTable(spark, f"{output}/publishable_records").overwrite(
            validated.clean_rows()
        ),
    )
    return quarantined.select(
        "drop_id",
        "row_no",
        "tenant",
        "reason",
        "tapweightguid",
        "parconcern",
        "tappaino",
    )


def find_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that can't be parsed as their column's type or exceed its maximum length."""
    tables = Tables(spark, data_dir)
    return faults.find_invalid_values(tables.backlog, tables.registry)


def ownership_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the group numbers in each drop that don't belong to its tenant, with their possible owners."""
    tables = Tables(spark, data_dir)
    return faults.foreign_groups(tables.backlog, tables.tenants)


def repeated_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether records sharing an event id are exact duplicates and, if not, which columns conflict."""
    tables = Tables(spark, data_dir)
    return faults.repeated_keys(tables.backlog, tables.columns)


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each drop's row counts across key cleaning and the zero-weight filter."""
    return accounting.count_rows_by_cleaning_step(Tables(spark, data_dir).backlog)


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data row's quantities, monetary amounts, weights and rates, and count unparseable values."""
    return parsing.read_amounts(Tables(spark, data_dir).read("drop_rows"))


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data row's date and time of day, and flag unparseable values."""
    return parsing.read_event_times(Tables(spark, data_dir).read("drop_rows"))


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, distinct, numeric and over-length values per tenant and source column."""
    tables = Tables(spark, data_dir)
    return profiles.profile_columns(tables.backlog, tables.columns)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days between event date and arrival for each tenant's new weighings."""
    tables = Tables(spark, data_dir)
    return profiles.compute_arrival_lags(tables.backlog, tables.history)


def approx_feed_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of events and customer numbers per tenant, per month and overall."""
    return profiles.estimate_cardinalities(Tables(spark, data_dir).backlog)


def approx_frequent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (waste code, receiving site) pairs that make up at least 1% of the feed."""
    return profiles.find_frequent_flows(Tables(spark, data_dir).read("drop_rows"))
