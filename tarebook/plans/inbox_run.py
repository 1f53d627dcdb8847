"""Pipeline steps that load, export, report on and archive inbox files for all tenants at once.

The step order makes a run safe to interrupt at any point. Files are validated and their destinations
prechecked before anything is written, and they are stored before anything is delivered. These steps
are idempotent. A file counts as consumed only once it is recorded in the ledger, which is written
last. The inbox is never modified.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tarebook.feed.accounting import validate_for_write
from tarebook.feed.rejections import list_rejection_reasons
from tarebook.feed.verdicts import ValidatedDrops, is_accepted
from tarebook.functions import naming
from tarebook.history.sql_store import SqlHistory
from tarebook.operators.concurrency import run_concurrently
from tarebook.operators.joins import join_null_safe
from tarebook.operators.picks import first_per_key
from tarebook.plans.inbox_state import InboxState
from tarebook.plans.workspace import Workspace
from tarebook.registry.tenants import Registry
from tarebook.sinks.exports import Exports, plan_exports, render_exports
from tarebook.sinks.files import copy_files, find_unwritable_paths
from tarebook.sinks.report_documents import publish_reports
from tarebook.sources import inbox as inboxes
from tarebook.sources.file_stores import FileStore
from tarebook.storage.scratch import materialize

DISABLED = "disabled"
NO_DATA = "no_data"
FAILED = "failed"
SUCCESS = "success"


def file_status() -> Column:
    """Derive the status from a file's ``verdict`` and ``error``. A missing file counts as no data."""
    has_no_data = isnull("verdict") | (col("verdict") == NO_DATA)
    return (
        when(is_accepted() & isnull("error"), SUCCESS)
        .when(has_no_data, NO_DATA)
        .otherwise(FAILED)
    )


@dataclass(frozen=True)
class ClaimedBatch:
    """The files claimed by a run, the store that holds their contents, and their validation results."""

    source: FileStore
    files: DataFrame
    judged: ValidatedDrops

    @classmethod
    def of(
        cls,
        inbox: FileStore,
        files: DataFrame,
        registry: Registry,
        loaded_at: Column | None = None,
    ) -> ClaimedBatch:
        """Read and validate files. Rows are timestamped with ``loaded_at``, or the file's modification time."""
        source, claimed = inboxes.claim(inbox, files)
        files_df = (
            claimed
            if loaded_at is None
            else claimed.withColumn("modified_at", loaded_at)
        )
        return cls(
            source,
            claimed,
            validate_for_write(
                inboxes.read_drops(source, files_df, registry.columns), registry
            ),
        )

    @property
    def verdicts(self) -> DataFrame:
        """Each file with its ``verdict`` and ``kept_rows``."""
        return self.files.join(
            self.judged.verdicts.select("drop_id", "verdict", "kept_rows"), "drop_id"
        )

    def reasons(self) -> DataFrame:
        """Return the files that weren't accepted, with their reasons from :func:`list_rejection_reasons`."""
        files = self.files.select(
            "drop_id", "tenant", "file_id", "file_path", "modified_at"
        )
        return files.join(list_rejection_reasons(self.judged), "drop_id").drop(
            "drop_id"
        )

    def only(self, selected: DataFrame) -> ClaimedBatch:
        return replace(self, judged=self.judged.only(selected))


@dataclass(frozen=True)
class InboxRun:
    """A single run over an inbox. ``run_at`` is used in export names and as the timestamp of stored rows.

    If ``sql_history`` is set, every batch is also merged into that database table.
    """

    inbox: FileStore
    registry: Registry
    workspace: Workspace
    run_at: datetime
    sql_history: SqlHistory | None = None

    @property
    def state(self) -> InboxState:
        return InboxState(
            self.registry.tenants.sparkSession, self.inbox, self.workspace.root
        )

    def pending(self, tenants: DataFrame) -> DataFrame:
        """Return the unconsumed files of the enabled tenants among the given registry rows."""
        return self.state.pending(tenants.filter("enabled")).drop(
            "enabled", *self.inbox.costly_columns
        )

    def take_newest(self, tenants: DataFrame) -> ClaimedBatch:
        """Read and validate each tenant's latest pending file."""
        if self.workspace.consumed_files.exists():
            latest_files = inboxes.newest_files(self.pending(tenants))
        else:
            latest_files = inboxes.newest_pending_files(
                self.inbox, tenants.filter("enabled")
            ).drop("enabled")
        return self.take(latest_files.withColumn("turn", lit(1)))

    def take(self, files: DataFrame) -> ClaimedBatch:
        """Read and validate pending files. Within a tenant, the file with the highest ``turn`` takes precedence."""
        loaded_at = naming.to_utc_timestamp_ntz(self.run_at) + (col("turn") - 1) * expr(
            "INTERVAL 1 MICROSECOND"
        )
        return ClaimedBatch.of(self.inbox, files, self.registry, loaded_at)

    def screen(self, batch: ClaimedBatch) -> DataFrame:
        """Return the batch's verdicts, with an ``error`` where a file's export, report or archive path is unwritable.

        This precheck lets a run skip the affected tenant, and any queued behind it, without side effects.
        """
        paths = join_null_safe(
            batch.verdicts.filter(is_accepted()), self.registry.recipients, ["tenant"]
        )
        report_paths = (
            concat(folder, lit(naming.REPORT_NAME))
            for folder in ("destination", "container")
        )
        export_path = concat("destination", self._export_name())
        targets = [
            (self.workspace.deliveries, path) for path in (export_path, *report_paths)
        ]
        targets.append((self.workspace.archive, naming.archive_path("file_path")))
        target_array = array(
            *(
                struct(lit(root).alias("root"), path.alias("path"))
                for root, path in targets
            )
        )
        unwritable_paths = find_unwritable_paths(
            paths.select("drop_id", inline(array_distinct(target_array)))
        )
        errors = unwritable_paths.groupBy("drop_id").agg(F.min("error").alias("error"))
        return materialize(batch.verdicts.join(errors, "drop_id", "left"))

    def record_rejections(self, batch: ClaimedBatch) -> None:
        """Append this run's rejection reasons to the workspace's ``rejections``, once per file and run."""
        if batch.judged.verdicts.filter(~is_accepted()).isEmpty():
            return
        table = self.workspace.rejections
        reasons = batch.reasons().withColumn(
            "run_at", naming.to_utc_timestamp_ntz(self.run_at)
        )
        table.append(table.unseen(reasons, [*self.state.identity, "run_at"]))

    def publish(self, batch: ClaimedBatch) -> DataFrame:
        """Store, report, export and archive the accepted files.

        Returns each file with its ``export_name`` and ``exported_rows``, or with the ``error`` that leaves it pending.
        """
        return self.consume(self.deliver(batch))

    def deliver(self, batch: ClaimedBatch) -> DataFrame:
        """Run the idempotent steps of :meth:`publish`, and return the accepted files, each with any ``error``."""
        spark = batch.files.sparkSession
        root = self.workspace.deliveries
        _, exports = run_concurrently(
            spark, lambda: self.store(batch), lambda: self.prepare_exports(batch)
        )
        report_results, export_results = run_concurrently(
            spark, lambda: self.report(batch), lambda: exports.write(root)
        )
        exported = batch.files.join(
            export_results.select("drop_id", "export_name", "kept_rows", "error"),
            "drop_id",
        )
        return self.archive(batch, _with_errors(exported, report_results, "tenant"))

    def consume(self, delivered: DataFrame) -> DataFrame:
        """Record the delivered files that have no ``error`` in the ledger, and return the results for all files."""
        succeeded = isnull("error")
        consumed = delivered.filter(succeeded).withColumn(
            "run_at", naming.to_utc_timestamp_ntz(self.run_at)
        )
        entries = consumed.select(
            *self.state.identity, "run_at", "export_name", "kept_rows"
        )
        self.workspace.consumed_files.append(entries)
        return delivered.select(
            "drop_id",
            "error",
            when(succeeded, col("export_name")).alias("export_name"),
            when(succeeded, col("kept_rows")).alias("exported_rows"),
        )

    def store(self, batch: ClaimedBatch) -> None:
        """Upsert the accepted files regardless of the stored rows' age. Drop IDs are run-scoped, so they are nulled."""
        updates = batch.judged.newest_storable_rows().withColumn("drop_id", lit(None))
        if self.sql_history is not None:
            self.sql_history.start_with(self.workspace.history.read())
            self.sql_history.merge(updates)
        self.workspace.history.merge(updates, batch.judged.accepted, whatever_age=True)

    def prepare_exports(self, batch: ClaimedBatch) -> Exports:
        """Render each accepted file's export without delivering it. Names use the run time and any ``turn`` above 1."""
        plans = plan_exports(
            batch.judged, self._export_name(), batch.files.select("drop_id", "turn")
        )
        return render_exports(batch.judged, plans)

    def report(self, batch: ClaimedBatch) -> DataFrame:
        """Overwrite the report of each tenant with an accepted file, and return the write results."""
        history = self.workspace.history
        accepted = batch.judged.accepted
        recipients = self.registry.recipients.join(
            accepted.select("tenant").distinct(), "tenant"
        )
        return publish_reports(
            history.read(accepted), recipients, self.workspace.deliveries
        )

    def archive(self, batch: ClaimedBatch, delivered: DataFrame) -> DataFrame:
        """Copy the files that have no ``error`` to the archive, deduplicated by path, and record any copy errors."""
        files = materialize(
            delivered.withColumn("path", naming.archive_path("file_path"))
        )
        to_copy = first_per_key(files.filter(isnull("error")), ["path"], ["file_id"])
        return _with_errors(
            files, copy_files(batch.source, to_copy, self.workspace.archive), "path"
        )

    def _export_name(self) -> Column:
        sequence_tag = when(col("turn") > 1, col("turn"))
        return naming.export_name(
            naming.to_utc_timestamp_ntz(self.run_at), "file_format", tag=sequence_tag
        )


def with_publish_results(prechecked: DataFrame, published: DataFrame) -> DataFrame:
    """Join prechecked files to their publish results, keeping the first ``error`` from either step."""
    joined = join_null_safe(
        prechecked,
        published.withColumnRenamed("error", "later_error"),
        ["drop_id"],
        "left",
    )
    return joined.withColumn("error", coalesce("error", "later_error")).drop(
        "later_error"
    )


def _with_errors(files: DataFrame, write_results: DataFrame, key: str) -> DataFrame:
    """Fill in each file's ``error``, if it is null, from a later step's write results."""
    joined = join_null_safe(
        files,
        write_results.select(key, col("error").alias("later_error")),
        [key],
        "left",
    )
    return joined.withColumn("error", coalesce("error", "later_error")).drop(
        "later_error"
    )
