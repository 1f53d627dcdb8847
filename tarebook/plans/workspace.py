"""Layout of the jobs' output directory: tables, deliveries and processing state."""

from pyspark.sql import DataFrame, SparkSession

from tarebook.columns import EVENT_KEY, ColumnList
from tarebook.feed.quarantine import Quarantine
from tarebook.history.store import HistoryStore
from tarebook.reports.figures import tenant_figures
from tarebook.storage.filesystem import qualify_path
from tarebook.storage.scratch import materialize
from tarebook.storage.snapshots import SnapshotTable, TenantBucketedTable

CONSUMED_FILES = "ledgers/consumed_files"
ARCHIVE = "archive"


class Workspace:
    """All job state, persisted under ``root`` so that a job opening the same root resumes where another stopped.

    ``opening_history`` provides the initial history until this workspace first writes the history table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: ColumnList,
        opening_history: DataFrame | None = None,
    ) -> None:
        self.root = qualify_path(spark, root)
        self.history = HistoryStore(
            spark, f"{self.root}/history", columns, opening_history
        )
        self.quarantine = Quarantine(spark, f"{self.root}/quarantine")
        self.figures = TenantBucketedTable(
            spark, f"{self.root}/figures", ["tenant", "hazardous"]
        )
        self.tenants = SnapshotTable(spark, f"{self.root}/tenants")
        self.consumed_files = SnapshotTable(spark, f"{self.root}/{CONSUMED_FILES}")
        self.loaded_drops = SnapshotTable(spark, f"{self.root}/ledgers/loaded_drops")
        self.rejections = SnapshotTable(spark, f"{self.root}/rejections")
        self.retired = TenantBucketedTable(spark, f"{self.root}/retired", EVENT_KEY)
        self.deliveries = f"{self.root}/deliveries"
        self.archive = f"{self.root}/{ARCHIVE}"

    def refresh_figures(self, affected_tenants: DataFrame) -> None:
        """Recompute report figures for the affected tenants, or for all tenants on the first run.

        Figures are rebuilt from the history rather than updated incrementally, so a replayed batch isn't
        double-counted and a corrected weighing date can shorten the reporting period.
        """
        if self.figures.exists():
            self.figures.replace_tenants(
                affected_tenants, tenant_figures(self.history.read(affected_tenants))
            )
        else:
            self.figures.overwrite(materialize(tenant_figures(self.history.read())))
