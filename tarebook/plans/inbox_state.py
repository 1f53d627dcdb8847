"""A view of consumed and pending files, shared by runs, the header audit and the archive check.

Runs never modify the inbox. They record each consumed file in a ledger and copy it to an archive, both in
their output folder. Tenants that share a folder consume its files independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarebook.functions import naming
from tarebook.plans.workspace import ARCHIVE, CONSUMED_FILES
from tarebook.registry.tenants import Registry
from tarebook.sources import inbox as inboxes
from tarebook.sources.file_stores import FileStore, FolderStore
from tarebook.storage.scratch import materialize
from tarebook.storage.snapshots import SnapshotTable

_FILE_KEY = ["tenant", "file_id"]


class InboxState:
    """The processing state of an inbox, as recorded by runs in the output folder ``root``."""

    def __init__(self, spark: SparkSession, inbox: FileStore, root: str) -> None:
        self.inbox = inbox
        self.identity = ["tenant", *inbox.identity]
        self._ledger = SnapshotTable(spark, f"{root}/{CONSUMED_FILES}")
        self._archive = FolderStore(spark, f"{root}/{ARCHIVE}")

    def pending(self, tenants: DataFrame) -> DataFrame:
        """Return the files in the tenants' folders that they have not consumed yet."""
        return self._ledger.unseen(
            inboxes.pending_files(self.inbox, tenants), self.identity
        )

    def header_findings(self, registry: Registry) -> DataFrame:
        return inboxes.header_findings(
            self.inbox, registry, self.pending(registry.tenants)
        )

    def archive_states(self, tenants: DataFrame) -> DataFrame:
        return self._archive_states(self.pending(tenants))

    def overview(self, registry: Registry) -> DataFrame:
        """Return every tenant's files with their ``state``, plus header and archive checks for ``pending`` files.

        The other states are ``consumed`` (by a run), ``archived`` (in the inbox) and ``replaced`` (archived
        in the inbox under the same name as a file that a run has since consumed).
        """
        tenants = registry.tenants
        name = naming.file_name("file_path").alias("file_name")
        listed = inboxes.pending_files(self.inbox, tenants)
        pending = self._ledger.unseen(listed, self.identity)
        pending_meta = materialize(pending.drop(*self.inbox.costly_columns))
        consumed = listed.join(pending_meta, _FILE_KEY, "left_anti").select(
            *_FILE_KEY, name, lit("consumed").alias("state")
        )
        consumed_names = consumed.select(
            "tenant", "file_name", lit("replaced").alias("state")
        ).distinct()
        archived = inboxes.archived_files(self.inbox, tenants).select(*_FILE_KEY, name)
        archived = archived.join(
            consumed_names, ["tenant", "file_name"], "left"
        ).fillna("archived", ["state"])

        next_files = inboxes.newest_files(pending_meta.filter("enabled")).select(
            *_FILE_KEY, lit(True).alias("is_next")
        )
        finding_counts = (
            inboxes.header_findings(self.inbox, registry, pending)
            .groupBy(*_FILE_KEY)
            .count()
        )
        return (
            pending_meta.select(*_FILE_KEY, name, lit("pending").alias("state"))
            .join(next_files, _FILE_KEY, "left")
            .join(
                self._archive_states(pending_meta).selectExpr(
                    *_FILE_KEY, "state AS archive_state"
                ),
                _FILE_KEY,
            )
            .join(
                finding_counts.withColumnRenamed("count", "header_findings"),
                _FILE_KEY,
                "left",
            )
            .unionByName(consumed.unionByName(archived), allowMissingColumns=True)
            .fillna({"is_next": False, "header_findings": 0})
        )

    def _archive_states(self, pending: DataFrame) -> DataFrame:
        """Check files against the output archive if a run archived the same tenant and path, else the inbox's."""
        if not self._ledger.exists():
            return inboxes.archive_states(self.inbox, pending, self.inbox)
        join_keys = ["tenant", "file_path"]
        inbox_states = inboxes.archive_states(
            self.inbox, self._ledger.unseen(pending, join_keys), self.inbox
        )
        if (
            resubmitted := pending.join(self._ledger.read(), join_keys, "left_semi")
        ).isEmpty():
            return inbox_states
        output_states = inboxes.archive_states(self.inbox, resubmitted, self._archive)
        return inbox_states.unionByName(
            output_states.drop("archived_file_id"), allowMissingColumns=True
        )
