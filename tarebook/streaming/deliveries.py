"""Deliver each CSV file as it arrives in the inbox, without waiting for the daily run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from tarebook.feed.accounting import validate_for_write
from tarebook.functions import naming
from tarebook.functions.sums import total_as_double
from tarebook.registry.tenants import Registry
from tarebook.sinks.exports import plan_exports, render_exports
from tarebook.sources import inbox as inboxes
from tarebook.sources.file_stores import TableStore
from tarebook.storage.filesystem import qualify_path
from tarebook.storage.snapshots import SnapshotTable
from tarebook.streaming.landing import start


class InboxDeliveries:
    """Writes one export per accepted file and records the validation result per tenant and file in ``ledger``.

    Exports are named after their source file, so they never collide, and a batch replayed after a
    restart rewrites the same bytes under the same name. The ledger entry is written after the export. A
    file whose export fails gets no entry and doesn't block other files: it is queued in ``held`` and
    retried with every later batch and on every startup.
    """

    def __init__(self, spark: SparkSession, root: str, registry: Registry) -> None:
        self.root = qualify_path(spark, root)
        self.registry = registry
        self.ledger = SnapshotTable(spark, f"{self.root}/ledgers/delivered_files")
        self.held = SnapshotTable(spark, f"{self.root}/held_files")

    def start(self, files: DataFrame, every: str | None = None) -> StreamingQuery:
        if self.held.exists():
            self.handle(self.held.read().limit(0))
        return start(files, f"{self.root}/progress/deliveries", self.handle, every)

    def handle(self, files: DataFrame, batch_id: int | None = None) -> None:
        if self.held.exists():
            files = files.unionByName(
                self.held.read().join(files, "file_id", "left_anti")
            )
        pending_df = inboxes.pending_files(TableStore(files), self.registry.enabled)
        store, claimed_df = inboxes.claim(
            TableStore(files), self.ledger.unseen(pending_df, ["tenant", "file_id"])
        )
        validated = validate_for_write(
            inboxes.read_drops(store, claimed_df, self.registry.columns), self.registry
        )

        file_ids = claimed_df.select("drop_id", "file_id")
        name = naming.export_name(col("modified_at"), "file_format", tag=col("file_id"))
        results_df = render_exports(
            validated, plan_exports(validated, name, file_ids)
        ).write(f"{self.root}/deliveries")
        failed_df = file_ids.join(
            results_df.filter(isnotnull("error")), "drop_id", "left_semi"
        )
        if self.held.exists() or not failed_df.isEmpty():
            self.held.overwrite(
                store.table.join(failed_df, "file_id", "left_semi").select(
                    *files.columns
                )
            )

        tonnes_df = (
            validated.clean_rows()
            .groupBy("drop_id")
            .agg(total_as_double("paino").alias("exported_tonnes"))
        )
        self.ledger.append(
            validated.verdicts.join(file_ids, "drop_id")
            .join(failed_df, "drop_id", "left_anti")
            .join(tonnes_df, "drop_id", "left")
            .selectExpr(
                "tenant",
                "file_id",
                "verdict",
                "kept_rows AS exported_rows",
                "exported_tonnes",
            )
            .fillna(0, ["exported_tonnes"])
        )
