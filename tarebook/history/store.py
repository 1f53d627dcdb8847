"""Typed Parquet table of all tenants' weighings, exposing the latest version of each event."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tarebook.columns import EVENT_ID, EVENT_KEY, ColumnList
from tarebook.feed.drops import DROP_ORDER, latest_drop_order
from tarebook.functions import fields
from tarebook.functions.sums import total_as_double
from tarebook.history.versions import get_latest_versions
from tarebook.operators.concurrency import run_concurrently
from tarebook.operators.joins import (
    join_null_safe,
    broadcast_if_small,
    composite_bloom_filter,
)
from tarebook.operators.schema import require_columns
from tarebook.storage.scratch import HIGH_COMPRESSION_CODEC, materialize
from tarebook.storage.snapshots import BUCKET, SnapshotTable, TenantBucketedTable

# merge_no: the merge that wrote the row (0 for initial rows). replaces: the merge_no of the version it supersedes.
_LINEAGE_COLUMNS = {"merge_no": "int", "replaces": "int"}
_ALREADY_COMPACTED = -1


class HistoryStore:
    """Event history with one row per tenant and event id, bucketed by tenant.

    Each row has the surrogate ``id``, the base columns, and the ``modified_at`` and ``drop_id`` of its
    source drop. The table is merge-on-read: a merge appends only inserted and updated rows, and readers
    filter out superseded versions. Buckets that accumulate superseded versions are compacted.

    ``initial_df`` holds existing rows to migrate. Reads return those rows until the first write,
    which loads them into the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnList,
        initial_df: DataFrame | None = None,
    ) -> None:
        self.columns = columns
        self.table = TenantBucketedTable(spark, path, EVENT_KEY)
        self.refused = SnapshotTable(spark, f"{path}/refused")
        self._opening = (
            spark.createDataFrame([], "tenant string")
            if initial_df is None
            else initial_df
        )

    def read(self, tenants_df: DataFrame | None = None) -> DataFrame:
        """Return the full history, or only the given tenants' history by scanning just their buckets."""
        return self._current(tenants_df).drop(*_LINEAGE_COLUMNS)

    def read_tenant(self, tenant: str) -> DataFrame:
        """Return one tenant's rows. Predicate pushdown also skips other tenants in the same bucket."""
        versions = self._versions({self.table.bucket_of(tenant)}).filter(
            col("tenant") == tenant
        )
        return (
            _filter_current_versions(versions)
            if self.table.snapshot.appends
            else versions
        ).drop(*_LINEAGE_COLUMNS)

    def read_with_actions(self, merge_no: int) -> DataFrame:
        """Return the full history, labelling each row ``inserted``, ``updated`` or ``kept`` by the given merge."""
        action = when(col("merge_no") != merge_no, "kept").when(
            isnull("replaces"), "inserted"
        )
        return (
            self._current()
            .withColumn("action", action.otherwise("updated"))
            .drop(*_LINEAGE_COLUMNS)
        )

    def create(self, enforce_columns: bool = True) -> None:
        """Create the table from the initial rows if it does not exist.

        With ``enforce_columns``, rows that violate a length or not-null constraint are quarantined intact in
        :attr:`refused`, with the failing columns listed in ``refused_for``. Values are never truncated.
        """
        if self.table.exists():
            return
        df = self._current()
        if enforce_columns:
            checked_df = df.withColumn("refused_for", self._violations())
            self.refused.overwrite(
                checked_df.filter("refused_for != ''").drop(*_LINEAGE_COLUMNS)
            )
            df = checked_df.filter("refused_for = ''").drop("refused_for")
        self.table.overwrite(df)

    def widen(self) -> None:
        """Add missing base columns to the table schema. Existing rows are not rewritten and read null for them."""
        if self.table.exists():
            column_defs = (
                f"`{name}` {sql_type}" for name, sql_type in self._types().items()
            )
            self.table.add_columns(StructType.fromDDL(", ".join(column_defs)))

    def merge(
        self,
        incoming_df: DataFrame,
        tenants_df: DataFrame | None = None,
        whatever_age: bool = False,
    ) -> int:
        """Atomically upsert rows by tenant and event id, and return the merge number.

        The latest version of an event overwrites all base columns, nulls included, and keeps the
        stored ``id``. A version older than the stored row is ignored unless ``whatever_age`` is set. New
        events get sequential ids after their tenant's maximum id. Nothing is deleted, so replaying a batch
        changes no values. Only the incoming tenants' keys are read. Pass ``tenants_df`` when that is
        cheaper than deriving the tenants from the incoming rows.

        Full rows are shuffled once, into the table's range partitions, for both key matching and id assignment.
        """
        require_columns(
            incoming_df,
            [*EVENT_KEY, *self.columns.stored_names, *DROP_ORDER],
            "The batch",
        )
        self.widen()
        snapshot = self.table.snapshot
        merge_no = max(snapshot.number, 1) + 1

        def stage_batch() -> DataFrame:
            return materialize(
                self._conformed(incoming_df).drop("id", *_LINEAGE_COLUMNS),
                HIGH_COMPRESSION_CODEC,
            )

        if snapshot.number:
            batch_df = stage_batch()
        else:
            batch_df, _ = run_concurrently(
                self.table.spark,
                stage_batch,
                lambda: self.create(enforce_columns=False),
            )
        stored_df = self._current(batch_df if tenants_df is None else tenants_df)
        candidates_df = batch_df.unionByName(
            materialize(_get_stored_keys(stored_df, batch_df), HIGH_COMPRESSION_CODEC),
            allowMissingColumns=True,
        )
        upserts_df = _select_upsert_rows(
            self.table.in_ranges(candidates_df), whatever_age
        )
        with_ids_df = with_surrogate_ids(
            upserts_df, stored_df, has_id=isnotnull("replaces"), in_ranges=True
        )
        self.table.require_state(replace(snapshot, number=merge_no - 1))
        self.table.append(
            self._conformed(with_ids_df.withColumn("merge_no", lit(merge_no))),
            in_ranges=True,
        )
        self.table.compact(_compact_versions)
        return merge_no

    def replace_tenants(
        self,
        tenants_df: DataFrame,
        replacement_df: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically delete all rows of the given tenants and insert ``replacement_df``, their new rows, if given."""
        buckets = self.table.with_neighbours(self.table.buckets_of(tenants_df))
        output_df = _compact_versions(
            self._versions(buckets).join(tenants_df, "tenant", "left_anti")
        )
        if replacement_df is not None:
            output_df = output_df.unionByName(
                self._conformed(replacement_df.withColumn("merge_no", lit(0))), True
            )
        self.table.replace_buckets(buckets, materialize(output_df), batch_id)

    def _versions(self, buckets: Collection[int]) -> DataFrame:
        """Return all rows in the given buckets, including superseded versions."""
        if self.table.exists():
            return self.table.read_buckets(buckets)
        return self._conformed(self._opening.withColumn("merge_no", lit(0)))

    def _current(self, tenants_df: DataFrame | None = None) -> DataFrame:
        """Return the current row versions, optionally limited to the given tenants."""
        if tenants_df is None:
            versions = self._versions(self.table.buckets)
        else:
            tenant_keys_df = materialize(tenants_df.select("tenant").distinct())
            versions = self._versions(self.table.buckets_of(tenant_keys_df)).join(
                broadcast_if_small(tenant_keys_df), "tenant", "left_semi"
            )
        return (
            _filter_current_versions(versions)
            if self.table.snapshot.appends
            else versions
        )

    def _types(self) -> dict[str, str]:
        """Map column names to SQL types: existing columns first, then any missing expected columns."""
        expected_types = {"tenant": "string", "id": "bigint", EVENT_ID: "string"}
        expected_types |= {column.stored: column.sql_type for column in self.columns}
        expected_types |= {
            "modified_at": "timestamp_ntz",
            "drop_id": "bigint",
            **_LINEAGE_COLUMNS,
        }
        stored_types = {
            column.name: column.dataType.simpleString() for column in self.table.schema
        }
        return stored_types | {
            name: sql_type
            for name, sql_type in expected_types.items()
            if name not in stored_types
        }

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the store's schema, filling missing columns with null."""
        quoted_names = {name.lower(): f"`{name}`" for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({quoted_names.get(name, 'NULL')} AS {sql_type}) AS `{name}`"
                for name, sql_type in self._types().items()
            )
        )

    def _violations(self) -> Column:
        """Return the comma-separated names of a typed row's columns that violate a length or not-null constraint."""
        violations = []
        for column in self.columns:
            value = col(column.stored)
            too_long = fields.is_too_long(
                value, column.max_length if column.sql_type == "string" else None
            )
            violations.append(
                when(
                    too_long if column.nullable else too_long | value.isNull(),
                    column.stored,
                )
            )
        return concat_ws(",", *violations)


def _filter_current_versions(versions: DataFrame) -> DataFrame:
    """Drop rows superseded by a later merge. Only Bloom filter matches are anti-joined; the rest avoid the shuffle."""
    updates_df = versions.filter(col("replaces") > _ALREADY_COMPACTED)
    superseded_df = materialize(
        updates_df.select(*EVENT_KEY, col("replaces").alias("merge_no")),
        HIGH_COMPRESSION_CODEC,
    )
    maybe_superseded = composite_bloom_filter(superseded_df, superseded_df.columns)
    return versions.filter(~maybe_superseded).unionByName(
        versions.filter(maybe_superseded).join(
            superseded_df, superseded_df.columns, "left_anti"
        )
    )


def _compact_versions(versions: DataFrame) -> DataFrame:
    """Drop superseded versions and mark the remaining updates as compacted.

    ``versions`` must contain all rows of each tenant it covers. Updated rows are still identifiable
    as updates, but no longer reference a superseded version.
    """
    return _filter_current_versions(versions).withColumn(
        "replaces", when(isnotnull("replaces"), _ALREADY_COMPACTED)
    )


def _get_stored_keys(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stored keys that may match the batch, each with its id and version in a ``stored_as`` struct."""
    stored_version = struct(
        "id",
        col("merge_no").alias("replaces"),
        struct(*DROP_ORDER).alias("stored_drop"),
    )
    return (
        stored_df.filter(composite_bloom_filter(batch_df, EVENT_KEY))
        .select(*EVENT_KEY, stored_version.alias("stored_as"))
        .dropna()
    )


def _select_upsert_rows(candidates_df: DataFrame, whatever_age: bool) -> DataFrame:
    """Return the latest incoming row for each event, with its stored ``id`` if there is one.

    Rows older than the stored version are dropped unless ``whatever_age`` is set. ``candidates_df`` is the
    union of the incoming rows and :func:`_get_stored_keys`. Its range partitioning is preserved.
    """
    partition_cols = [BUCKET, *EVENT_KEY]
    latest_first_window = Window.partitionBy(*partition_cols).orderBy(
        *latest_drop_order()
    )
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matched_df = candidates_df.withColumn(
        "stored_rows", collect_list("stored_as").over(unbounded_window)
    )
    return (
        get_latest_versions(matched_df.filter(isnull("stored_as")), partition_cols)
        .select("*", inline_outer("stored_rows"))
        .filter(
            lit(whatever_age)
            | isnull("replaces")
            | (struct(*DROP_ORDER) >= col("stored_drop"))
        )
        .drop(BUCKET, "stored_as", "stored_rows", "stored_drop")
    )


def with_surrogate_ids(
    events_df: DataFrame,
    stored_df: DataFrame,
    has_id: Column | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """Assign a sequential ``id`` to deduplicated events, continuing from each tenant's maximum stored id.

    Rows where ``has_id`` is true keep their id. Events are range-partitioned by key unless ``in_ranges``
    indicates that they already are. Each task numbers its own rows and adds an offset from a small lookup
    table keyed by tenant and partition, so a large tenant is never shuffled into a single task.
    """
    is_new = lit(True) if has_id is None else ~has_id
    group_cols = ["tenant", "range_no"]
    partitioned_df = (
        events_df if in_ranges else events_df.repartitionByRange(*EVENT_KEY)
    )
    position_cols = {
        "range_no": spark_partition_id(),
        "place_no": monotonically_increasing_id(),
    }
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions("tenant", is_new, EVENT_ID).withColumns(
            position_cols
        ),
        HIGH_COMPRESSION_CODEC,
    )

    partition_stats_df = (
        indexed_df.filter(is_new)
        .groupBy(*group_cols)
        .agg(count("*").alias("step"), F.max("place_no").alias("last"))
    )
    increments_df = partition_stats_df.unionByName(
        stored_df.groupBy("tenant").agg(F.max("id").alias("step")),
        allowMissingColumns=True,
    )
    last_id = F.sum("step").over(Window.partitionBy("tenant").orderBy("range_no"))
    offsets_df = materialize(
        increments_df.select(
            *group_cols, (last_id - col("last")).alias("id_shift")
        ).filter(isnotnull("range_no"))
    )

    new_id = col("place_no") + col("id_shift")
    return (
        join_null_safe(indexed_df, broadcast_if_small(offsets_df), group_cols, "left")
        .withColumn(
            "id",
            new_id if has_id is None else when(has_id, col("id")).otherwise(new_id),
        )
        .filter(isnotnull(EVENT_ID))
        .drop(*position_cols, "id_shift")
    )


def compute_tenant_totals(history_df: DataFrame) -> DataFrame:
    """Return each tenant's row count, total tonnes, count of null weights, date range and maximum id."""
    return history_df.groupBy("tenant").agg(
        count("*").alias("stored_rows"),
        total_as_double("paino").alias("tonnes"),
        count_if(isnull("paino")).alias("unweighed_rows"),
        F.min("pvm").alias("first_date"),
        F.max("pvm").alias("last_date"),
        F.max("id").alias("max_id"),
    )


def reconcile_store(store: HistoryStore, tenants_df: DataFrame) -> DataFrame:
    """Return stored totals and rejected row counts per registered or stored tenant. The store must already exist."""
    rejected_counts_df = (
        store.refused.read().groupBy("tenant").agg(count("*").alias("refused_rows"))
    )
    metric_cols = ["stored_rows", "refused_rows", "tonnes", "unweighed_rows"]
    return (
        compute_tenant_totals(store.read())
        .join(rejected_counts_df, "tenant", "full")
        .join(tenants_df.select("tenant"), "tenant", "full")
        .fillna(0, metric_cols)
        .select("tenant", *metric_cols, "first_date", "last_date", "max_id")
    )
