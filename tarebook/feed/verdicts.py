"""File-level validation of drops (input files), and extraction of clean rows from accepted drops.

Each drop is accepted or rejected as a whole, without shuffling wide rows. One scan aggregates the
fields into a few flags per drop and group number before tenant settings are joined. A second scan
counts event ids and builds a mask of the records to keep for each page. Extracting clean rows then
takes a single join with those pages, which are broadcast if they are small enough.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)

from tarebook.feed.drops import (
    DROP_ORDER,
    RAW_GROUP_NO,
    Drops,
    in_body,
    latest_drop_order,
    raw_group_no,
)
from tarebook.feed.faults import find_extra_column_errors
from tarebook.feed.pages import (
    is_kept,
    count_kept_after_record,
    build_keep_masks,
    count_kept_on_page,
    build_masks_from_records,
    join_pages,
)
from tarebook.feed.records import failing_readings, has_base_fault, typed_values
from tarebook.functions import fields
from tarebook.operators.joins import join_null_safe, broadcast_if_small
from tarebook.operators.picks import first_per_key
from tarebook.operators.schema import require_columns
from tarebook.operators.windows import RunningSum, with_window_measures
from tarebook.registry.layouts import has_invalid_config
from tarebook.registry.ownership import is_unauthorized_group
from tarebook.registry.tenants import Registry, extra_columns
from tarebook.storage.scratch import materialize

ACCEPTED = "accepted"


def is_accepted() -> Column:
    return col("verdict") == ACCEPTED


@dataclass(frozen=True)
class ValidatedDrops:
    """Drops and their validation results, as returned by :func:`judge`.

    ``pages`` has one row with a null ``page_no`` for every drop, plus one row for each page of an
    accepted drop. Every row includes its drop's verdict.
    """

    drops: Drops
    registry: Registry
    pages: DataFrame

    @property
    def verdicts(self) -> DataFrame:
        """One row per drop. ``kept_rows`` is the clean row count, or 0 if the drop is not accepted.

        ``expected_rows`` is a reconciliation count: all records minus lead-in rows and missing or duplicate ids.
        """
        return self.pages.filter(isnull("page_no")).drop("page_no", "kept_mask")

    @property
    def accepted(self) -> DataFrame:
        return self.verdicts.filter(is_accepted())

    def only(self, selected_drops: DataFrame) -> ValidatedDrops:
        """Filter to the drops whose ``drop_id`` is in ``selected_drops``."""
        return replace(
            self,
            pages=materialize(
                join_null_safe(
                    self.pages,
                    selected_drops.select("drop_id"),
                    ["drop_id"],
                    "left_semi",
                )
            ),
        )

    def newest_accepted(self) -> ValidatedDrops:
        """Filter to the latest accepted drop for each tenant."""
        return self.only(first_per_key(self.accepted, ["tenant"], latest_drop_order()))

    def clean_rows(self) -> DataFrame:
        """Return the typed, renamed records of accepted drops, excluding missing and duplicate event ids."""
        return self._typed(self._kept_records())

    def storable_rows(self) -> DataFrame:
        """Return the clean rows to store in the history, excluding those with a weight of exactly 0."""
        return self._typed(self._storable_records()).drop("row_no")

    def newest_storable_rows(self) -> DataFrame:
        """Return each event's storable row from the latest drop, deduplicating on keys before reading full rows."""
        event_key = ["tenant", self.registry.columns.event_id.raw]
        row_keys = self._storable_records().select(*event_key, *DROP_ORDER, "row_no")
        latest_masks = materialize(
            build_masks_from_records(
                first_per_key(row_keys, event_key, latest_drop_order()),
                "tenant",
                "modified_at",
            )
        )
        return self._typed(self._records_on(latest_masks)).drop("row_no")

    def numbered_records(self, drop_metadata: DataFrame) -> DataFrame:
        """Return the clean rows in raw form, with a 1-based ``line_no`` within each drop.

        ``drop_metadata`` has one row per drop to include. Its columns are joined onto the records.
        """
        cumulative_counts = with_window_measures(
            self._accepted_pages(),
            ["drop_id"],
            ["page_no"],
            kept_so_far=RunningSum(count_kept_on_page()),
        )
        pages = materialize(
            join_null_safe(cumulative_counts, drop_metadata, ["drop_id"])
        )
        return (
            join_pages(
                self.drops.rows, broadcast_if_small(pages, drop_metadata.columns)
            )
            .filter(is_kept())
            .withColumn("line_no", col("kept_so_far") - count_kept_after_record())
            .drop("page_no", "kept_mask", "kept_so_far")
        )

    def withheld_records(self) -> DataFrame:
        """Return the raw records excluded from the clean rows, with ``tenant`` and the first matching ``reason``."""
        rejected = join_pages(
            self.drops.rows, broadcast_if_small(self._accepted_pages()), "left"
        ).filter(~is_kept())
        reason = (
            when(~in_body(), "lead_in")
            .when(~is_accepted(), col("verdict"))
            .when(
                fields.is_missing(col(self.registry.columns.event_id.raw)), "blank_key"
            )
            .otherwise("repeated_key")
        )
        with_verdicts = rejected.join(
            broadcast_if_small(self.verdicts.select("drop_id", "tenant", "verdict")),
            "drop_id",
        )
        return with_verdicts.select(
            *self.drops.rows.columns, "tenant", reason.alias("reason")
        )

    def _accepted_pages(self, *metadata_columns: str) -> DataFrame:
        return self.pages.filter(isnotnull("page_no")).select(
            "drop_id", "page_no", "kept_mask", *metadata_columns
        )

    def _kept_records(self) -> DataFrame:
        return self._records_on(self._accepted_pages("tenant", "modified_at"))

    def _records_on(self, pages: DataFrame) -> DataFrame:
        return join_pages(self.drops.rows, broadcast_if_small(pages)).filter(is_kept())

    def _storable_records(self) -> DataFrame:
        weight = self.registry.columns.weight
        return self._kept_records().filter(
            ~fields.read(col(weight.raw), weight).eqNullSafe(0)
        )

    def _typed(self, records: DataFrame) -> DataFrame:
        return records.select(
            "drop_id",
            "row_no",
            "tenant",
            "modified_at",
            *typed_values(self.registry.columns),
        )


def judge(drops: Drops, registry: Registry) -> ValidatedDrops:
    """Validate the drops and materialize the results for reuse. See :func:`verdicts` for the rules."""
    masks = build_keep_masks(drops, registry.columns.event_id.raw)
    pages = join_null_safe(
        _add_placeholder_rows(drops, masks.drop("repeated_rows")),
        _compute_verdicts(drops, registry, masks),
        ["drop_id"],
    )
    should_keep = isnull("page_no") | is_accepted() & isnotnull("kept_mask")
    return ValidatedDrops(drops, registry, materialize(pages.filter(should_keep)))


def verdicts(drops: Drops, registry: Registry) -> DataFrame:
    """Return one row per drop with its ``records`` count and the first matching ``verdict``.

    ``skipped``: the tenant is unknown or disabled. ``unreadable``, ``malformed``: the file couldn't
    be read or parsed. ``no_data``: it has no records. ``bad_config``: the tenant's export settings are
    invalid. ``missing_column``: the header lacks a base column. ``foreign_group``: a record's group
    isn't authorized for the tenant. ``bad_value``: a field is invalid for its type. ``empty``: no record
    has a usable event id. Otherwise ``accepted``. Lead-in rows are never validated; all other records
    are, including those with a missing or duplicate event id.
    """
    return _compute_verdicts(
        drops, registry, build_keep_masks(drops, registry.columns.event_id.raw)
    )


def _add_placeholder_rows(drops: Drops, df: DataFrame) -> DataFrame:
    """Append a placeholder row per drop so that an inner join retains drops with no rows.

    An outer join would also retain them, but Spark can't split a skewed partition on its nullable side.
    """
    return df.unionByName(drops.files.select("drop_id"), allowMissingColumns=True)


def _required_parse_keys(registry: Registry) -> Column:
    """Return the parse keys of the tenant's extra columns that appear in the drop's header."""
    extras_in_header = F.filter(
        extra_columns(), lambda extra: array_contains("header_names", extra.source_name)
    )
    return transform(extras_in_header, registry.reading_key)


def _summarize_field_errors(drops: Drops, registry: Registry) -> DataFrame:
    """Aggregate base column errors and extra column parse failures per drop and group number."""
    failure_conditions = failing_readings(
        tuple(spec for spec in registry.numeric_readings if not spec.is_further)
    )
    flags = drops.rows.select(
        "drop_id",
        RAW_GROUP_NO,
        in_body().alias("in_body"),
        fields.is_present(col(registry.columns.event_id.raw)).alias("has_id"),
        has_base_fault(registry.columns).alias("bad_base"),
        *(
            condition.alias(f"fails_{index}")
            for index, condition in enumerate(failure_conditions.values())
        ),
    )
    failed_keys = array(
        *(
            when(bool_or(f"fails_{index}"), key)
            for index, key in enumerate(failure_conditions)
        )
    )
    return flags.groupBy("drop_id", "in_body", RAW_GROUP_NO).agg(
        count("*").alias("records"),
        count_if(col("in_body") & col("has_id")).alias("keyed_rows"),
        bool_or("bad_base").alias("bad_base"),
        failed_keys.cast("array<string>").alias("failed_readings"),
    )


def _resolve_drop_settings(drops: Drops, registry: Registry) -> DataFrame:
    """Join each drop to its tenant settings and compute the verdicts that depend only on metadata."""
    columns = registry.columns
    defect = (
        col("defect") if "defect" in drops.files.columns else lit(None).cast("string")
    )
    not_read_reason = (
        when(~coalesce("enabled", lit(False)), "skipped")
        .when(defect == "unreadable", "unreadable")
        .when(defect.isNotNull(), "malformed")
    )
    missing_columns = array_except(lit(columns.source_names), "header_names")
    not_exportable_reason = when(col("bad_config"), "bad_config").when(
        size(missing_columns) > 0, "missing_column"
    )
    tenants = registry.tenants.withColumn("bad_config", has_invalid_config(columns))
    return (
        drops.files.drop("enabled")
        .join(tenants, "tenant", "left")
        .select(
            "drop_id",
            "tenant",
            "modified_at",
            "konserni",
            _required_parse_keys(registry).alias("wanted_readings"),
            not_read_reason.alias("not_read"),
            not_exportable_reason.alias("not_exportable"),
        )
    )


def _compute_verdicts(drops: Drops, registry: Registry, masks: DataFrame) -> DataFrame:
    raw_columns = [RAW_GROUP_NO, *(column.raw for column in registry.columns)]
    require_columns(
        drops.rows, ["drop_id", "row_no", *raw_columns], "The table of raw records"
    )
    stats = _summarize_field_errors(drops, registry).unionByName(
        masks, allowMissingColumns=True
    )
    if additional_specs := tuple(
        spec for spec in registry.numeric_readings if spec.is_further
    ):
        extra_errors = find_extra_column_errors(
            drops, registry, additional_specs
        ).selectExpr("drop_id", "true AS in_body", "true AS bad_base")
        stats = stats.unionByName(extra_errors.distinct(), allowMissingColumns=True)
    stats_with_placeholders = _add_placeholder_rows(drops, stats)
    has_invalid_value = col("bad_base") | arrays_overlap(
        "failed_readings", "wanted_readings"
    )
    drop_summary = (
        _resolve_drop_settings(drops, registry)
        .join(stats_with_placeholders, "drop_id")
        .groupBy("drop_id", "tenant", "modified_at", "not_read", "not_exportable")
        .agg(
            coalesce(F.sum("records"), lit(0)).alias("records"),
            bool_or(col("in_body") & is_unauthorized_group(raw_group_no())).alias(
                "foreign_group"
            ),
            bool_or(col("in_body") & has_invalid_value).alias("bad_value"),
            F.sum(count_kept_on_page()).alias("survivors"),
            (F.sum("keyed_rows") - F.sum("repeated_rows")).alias("expected_rows"),
        )
    )
    verdict = coalesce(
        "not_read",
        when(col("records") == 0, "no_data"),
        "not_exportable",
        when(col("foreign_group"), "foreign_group")
        .when(col("bad_value"), "bad_value")
        .when(isnull("survivors"), "empty")
        .otherwise(ACCEPTED),
    )
    return (
        drop_summary.withColumn("verdict", verdict)
        .withColumn("kept_rows", when(is_accepted(), col("survivors")).otherwise(0))
        .select(
            "drop_id",
            "tenant",
            "modified_at",
            "records",
            "verdict",
            "kept_rows",
            "expected_rows",
        )
    )
