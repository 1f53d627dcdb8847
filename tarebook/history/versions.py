"""Version history of weighing events: the stored row, then one version per drop that resends the event."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, isnull, lit, max_by, struct, when

from tarebook.columns import EVENT_ID, EVENT_KEY, ColumnList
from tarebook.feed.drops import DROP_ORDER, latest_drop_order
from tarebook.functions.spelling import plain
from tarebook.operators.joins import duplicate_key_bloom_filter
from tarebook.operators.picks import first_per_key
from tarebook.operators.windows import Lead, WindowGroups, Lag, row_number


def _value_column_names(columns: ColumnList) -> list[str]:
    return [name for name in columns.stored_names if name != EVENT_ID]


def union_versions(
    history_df: DataFrame, incoming_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Union stored and incoming rows. Stored rows get null drop columns, so they sort as the oldest."""
    stored_df = history_df.select(*EVENT_KEY, *value_cols)
    return incoming_df.select(*stored_df.columns, *DROP_ORDER).unionByName(
        stored_df, allowMissingColumns=True
    )


def get_latest_versions(
    versions_df: DataFrame, key_cols: Sequence[str] = EVENT_KEY
) -> DataFrame:
    """Return the row from the latest drop for each tenant and event id, regardless of the event date."""
    return first_per_key(versions_df, key_cols, latest_drop_order())


def build_validity_periods(
    history_df: DataFrame, incoming_df: DataFrame, columns: ColumnList
) -> DataFrame:
    """Build an SCD Type 2 history with version numbers and validity periods, skipping unchanged versions.

    Events that occur only once need no comparison, so they bypass the shuffle.
    """
    content = col("content")
    versions_df = union_versions(
        history_df, incoming_df, _value_column_names(columns)
    ).select(
        *EVENT_KEY, *DROP_ORDER, struct(*_value_column_names(columns)).alias("content")
    )
    is_resent = duplicate_key_bloom_filter(versions_df, EVENT_KEY)
    resent_df = versions_df.filter(is_resent)
    unique_df = versions_df.filter(~is_resent).withColumn("version_no", lit(1))
    event_groups = WindowGroups(resent_df, EVENT_KEY)
    changes_df = event_groups.over(resent_df, DROP_ORDER, earlier=Lag(content)).filter(
        "NOT content <=> earlier"
    )
    periods_df = event_groups.over(
        changes_df.drop("earlier"),
        DROP_ORDER,
        version_no=row_number(),
        valid_to=Lead(col("modified_at")),
    )
    return periods_df.unionByName(unique_df, allowMissingColumns=True).select(
        *EVENT_KEY,
        col("version_no").cast("int"),
        "drop_id",
        col("modified_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "content.*",
    )


def find_changed_values(
    history_df: DataFrame, incoming_df: DataFrame, columns: ColumnList
) -> DataFrame:
    """Return the old and new value of each stored field that merging the incoming rows would fill, erase or alter."""
    value_cols = _value_column_names(columns)
    old_df = history_df.select(*EVENT_KEY, struct(*value_cols).alias("old"))
    new_df = get_latest_versions(incoming_df).select(
        *EVENT_KEY, "drop_id", struct(*value_cols).alias("new")
    )
    value_pairs = [
        struct(
            lit(name).alias("column_name"),
            plain(col(f"old.{name}")).alias("old_value"),
            plain(col(f"new.{name}")).alias("new_value"),
        )
        for name in value_cols
    ]
    change_type = (
        when(isnull("old_value"), "filled")
        .when(isnull("new_value"), "erased")
        .otherwise("altered")
    )
    return (
        old_df.join(new_df, EVENT_KEY)
        .filter("NOT old <=> new")
        .select(*EVENT_KEY, "drop_id", inline(array(*value_pairs)))
        .filter("NOT old_value <=> new_value")
        .select(
            *EVENT_KEY,
            "column_name",
            "drop_id",
            "old_value",
            "new_value",
            change_type.alias("change"),
        )
    )


def find_stale_zeroed_events(history_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Find events whose latest version has zero weight, leaving a stale version in the history."""
    version = struct(*DROP_ORDER, "paino", "pvm")
    drop_order = struct(*DROP_ORDER)
    is_stored = isnull("drop_id") | ~col("paino").eqNullSafe(0)
    return (
        union_versions(history_df, clean_df, ["paino", "pvm"])
        .groupBy(*EVENT_KEY)
        .agg(
            max_by(version, drop_order).alias("newest"),
            max_by(version, when(is_stored, drop_order)).alias("stale"),
        )
        .filter("newest.paino = 0 AND newest.drop_id IS NOT NULL AND stale IS NOT NULL")
        .selectExpr(
            *EVENT_KEY,
            "newest.drop_id AS zeroed_drop_id",
            "newest.modified_at AS zeroed_at",
            "stale.drop_id AS stale_drop_id",
            "stale.paino AS stale_paino",
            "stale.pvm AS stale_pvm",
        )
    )
