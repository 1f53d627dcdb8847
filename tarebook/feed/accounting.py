"""Row count reconciliation for key cleaning, and integrity checks on the resulting clean rows."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    when,
    xxhash64,
)

from tarebook.columns import EVENT_ID
from tarebook.feed.drops import RAW_EVENT_ID, Drops, in_body, raw_weight
from tarebook.feed.verdicts import ValidatedDrops, judge
from tarebook.functions import fields
from tarebook.functions.sums import total
from tarebook.operators.joins import join_null_safe
from tarebook.operators.picks import format_row_sample
from tarebook.registry.tenants import Registry
from tarebook.storage.scratch import materialize

INCONSISTENT = "inconsistent"


class IntegrityError(RuntimeError):
    """Raised when clean rows don't reconcile with their source records."""


def count_rows_by_cleaning_step(
    drops: Drops, event_id_col: str = RAW_EVENT_ID
) -> DataFrame:
    """Count the records removed and retained by each cleaning step, per drop and regardless of verdict."""
    id_counts_df = drops.rows.groupBy(
        "drop_id",
        in_body().alias("in_body"),
        fields.text(col(event_id_col)).alias("event_id"),
    ).agg(count("*").alias("copies"), count_if(raw_weight() == 0).alias("weightless"))

    is_data_row = col("in_body")
    copies = col("copies")
    has_key = is_data_row & isnotnull("event_id")
    is_duplicate = has_key & (copies > 1)
    is_unique = has_key & (copies == 1)
    counts_df = id_counts_df.groupBy("drop_id").agg(
        total(copies).alias("raw_rows"),
        total(copies, ~is_data_row).alias("lead_in_rows"),
        total(copies, is_data_row & ~has_key).alias("blank_key_rows"),
        total(copies, is_duplicate).alias("repeated_key_rows"),
        count_if(is_duplicate).alias("repeated_keys"),
        count_if(is_unique).alias("kept_rows"),
        total("weightless", is_unique).alias("zero_weight_rows"),
        total(copies - col("weightless"), is_unique).alias("storable_rows"),
    )
    return (
        drops.files.select("drop_id", "tenant")
        .join(counts_df, "drop_id", "left")
        .fillna(0, counts_df.columns[1:])
    )


def integrity_findings(judged: ValidatedDrops, clean_rows: DataFrame) -> DataFrame:
    """Return actual and expected clean row counts, plus null and duplicate id counts, per accepted drop."""
    expected_df = judged.accepted.select("drop_id", "tenant", "expected_rows")
    actual_df = clean_rows.groupBy("drop_id").agg(
        count("*").alias("clean_rows"),
        count_if(isnull(EVENT_ID)).alias("null_ids"),
        (count(EVENT_ID) - count_distinct(EVENT_ID)).alias("repeated_ids"),
    )
    return (
        expected_df.join(actual_df, "drop_id", "full")
        .fillna(0, ["expected_rows", *actual_df.columns[1:]])
        .withColumn(
            "sound",
            expr("clean_rows = expected_rows AND null_ids = 0 AND repeated_ids = 0"),
        )
    )


def verify_clean_rows(judged: ValidatedDrops, clean_rows: DataFrame) -> None:
    """Raise on row count mismatches and null or duplicate ids, naming the affected drops and tenants."""
    if error_message := format_row_sample(
        integrity_findings(judged, clean_rows).filter("NOT sound"),
        "drop_id",
        _format_integrity_error,
    ):
        raise IntegrityError(error_message)


def validate_for_write(drops: Drops, registry: Registry) -> ValidatedDrops:
    """Validate drops, marking any that fail integrity checks as ``inconsistent`` without blocking the rest.

    Distinct hashes imply distinct ids, so the full ids are shuffled only to confirm a failure.
    """
    validated = judge(drops, registry)
    clean_df = validated.clean_rows()
    hashed_df = clean_df.withColumn(
        EVENT_ID, when(isnotnull(EVENT_ID), xxhash64(EVENT_ID))
    )
    if not integrity_findings(validated, hashed_df).filter("NOT sound").count():
        return validated
    inconsistent_df = (
        integrity_findings(validated, clean_df)
        .filter("NOT sound")
        .select("drop_id", "sound")
    )
    is_inconsistent = isnotnull("sound")
    pages_df = (
        join_null_safe(validated.pages, inconsistent_df, ["drop_id"], "left")
        .filter(~is_inconsistent | isnull("page_no"))
        .withColumn(
            "verdict", when(is_inconsistent, INCONSISTENT).otherwise(col("verdict"))
        )
        .withColumn("kept_rows", when(is_inconsistent, 0).otherwise(col("kept_rows")))
    )
    return replace(validated, pages=materialize(pages_df.drop("sound")))


def _format_integrity_error(fault: Row) -> str:
    return (
        f"Drop {fault.drop_id} of {fault.tenant}: {fault.clean_rows} rows where {fault.expected_rows} "
        f"were expected, {fault.null_ids} null ids, {fault.repeated_ids} repeated ids"
    )
