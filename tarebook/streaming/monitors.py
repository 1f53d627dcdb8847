"""Streaming aggregates over raw records, updated before their drops are complete or validated."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from tarebook.columns import EVENT_ID, EVENT_KEY
from tarebook.feed.drops import (
    DROP_ORDER,
    RAW_EVENT_ID,
    in_body,
    raw_date,
    raw_group_no,
    raw_weight,
)
from tarebook.functions import fields
from tarebook.functions.sums import total
from tarebook.operators.picks import first_per_key
from tarebook.registry.ownership import is_unauthorized_group
from tarebook.storage.filesystem import qualify_path
from tarebook.storage.scratch import materialize
from tarebook.storage.snapshots import SnapshotTable, TenantBucketedTable
from tarebook.streaming.landing import start

# The subset of record columns that the monitors read.
RECORD_SCHEMA = (
    "drop_id bigint, row_no bigint, tapweightguid string, parconcern string, "
    "tappvm string, tappaino string, tapjkoodi string"
)

# Returns the current contents of a table.
RecordLoader = Callable[[], DataFrame]


class Monitor(ABC):
    """Base class that merges each micro-batch's deltas into a ``totals`` table exactly once.

    The batch ID is committed atomically with the new totals, so a replayed batch is skipped.
    ``drop_files`` is called for every batch, so drops may be registered while the stream runs.
    Records of unregistered drops are buffered in ``held`` and counted in the first batch after registration.
    """

    keys: list[str]
    counter: str

    def __init__(
        self, spark: SparkSession, root: str, drop_files: RecordLoader
    ) -> None:
        self.root = qualify_path(spark, root)
        self.drop_files = drop_files
        self.totals = TenantBucketedTable(spark, f"{self.root}/totals", self.keys)
        self.held = SnapshotTable(spark, f"{self.root}/held")

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        return start(records, f"{self.root}/progress", self.handle, every)

    def handle(self, records: DataFrame, batch_id: int) -> None:
        if batch_id <= self.totals.snapshot.last_batch:
            return
        drops = self.drop_files()
        rows = materialize(
            self.changes(self._with_held(records, drops, batch_id), drops, batch_id)
        )
        affected_buckets = set()
        if self.totals.exists():
            affected_buckets = self.totals.with_neighbours(self.totals.buckets_of(rows))
            rows = rows.unionByName(self.totals.read_buckets(affected_buckets))
        metric_columns = [
            column for column in rows.schema if column.name not in self.keys
        ]
        new_totals = rows.groupBy(*self.keys).agg(
            *(
                F.sum(column.name).cast(column.dataType).alias(column.name)
                for column in metric_columns
            )
        )
        self.totals.replace_buckets(
            affected_buckets,
            materialize(new_totals.filter(col(self.counter) > 0)),
            batch_id,
        )

    @abstractmethod
    def changes(self, records: DataFrame, drops: DataFrame, batch_id: int) -> DataFrame:
        """Return per-key deltas for records of registered drops. Keys whose ``counter`` falls to 0 are deleted."""

    def _with_held(
        self, records: DataFrame, drops: DataFrame, batch_id: int
    ) -> DataFrame:
        """Add the records buffered by the last committed batch, and buffer those whose drop is still unregistered.

        The previously buffered records stay in the table alongside the new ones, in case this batch is replayed.
        """
        buffered = None
        if self.held.exists():
            buffered = self.held.read().filter(
                col("batch_id") == self.totals.snapshot.last_batch
            )
            records = records.unionByName(buffered.drop("batch_id"))
        unregistered_ids = (
            records.select("drop_id").distinct().join(drops, "drop_id", "left_anti")
        )
        pending = records.join(unregistered_ids, "drop_id", "left_semi").withColumn(
            "batch_id", lit(batch_id)
        )
        if buffered is not None:
            self.held.overwrite(buffered.unionByName(pending))
        elif not unregistered_ids.isEmpty():
            self.held.overwrite(pending)
        return records


class FeedQualityMonitor(Monitor):
    """Count records with an unauthorized group or a missing ID, weight or date, per tenant and arrival week."""

    keys = ["tenant", "week_start"]
    counter = "records"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        drop_files: RecordLoader,
        tenants: RecordLoader,
    ) -> None:
        super().__init__(spark, root, drop_files)
        self.tenants = tenants

    def changes(self, records: DataFrame, drops: DataFrame, batch_id: int) -> DataFrame:
        counts = (
            records.filter(in_body())
            .groupBy("drop_id", raw_group_no().alias("group_no"))
            .agg(
                count("*").alias("records"),
                count_if(fields.is_missing(col(RAW_EVENT_ID))).alias("blank_keys"),
                count_if(isnull(raw_weight())).alias("no_weight"),
                count_if(isnull(raw_date())).alias("no_date"),
            )
        )
        week_start = trunc(col("modified_at").cast("date"), "week").alias("week_start")
        drops_with_groups = drops.join(
            self.tenants().select("tenant", "konserni"), "tenant", "left"
        )
        return (
            counts.join(drops_with_groups, "drop_id")
            .groupBy("tenant", week_start)
            .agg(
                total("records").alias("records"),
                total("blank_keys").alias("blank_keys"),
                total("records", is_unauthorized_group(col("group_no"))).alias(
                    "foreign_groups"
                ),
                total("no_weight").alias("no_weight"),
                total("no_date").alias("no_date"),
            )
        )


class DailyTonnage(Monitor):
    """Provisional tonnage per tenant and weighing day, counting only each event's latest record.

    Each new latest version of an event is appended to ``log``, and the previous version's contribution
    is retracted. A batch scans only the log buckets of its tenants and writes only its own records.
    Superseded versions are removed when a bucket is compacted.
    """

    keys = ["tenant", "pvm"]
    counter = "weighings"

    def __init__(
        self, spark: SparkSession, root: str, drop_files: RecordLoader
    ) -> None:
        super().__init__(spark, root, drop_files)
        self.log = TenantBucketedTable(spark, f"{self.root}/log", EVENT_KEY)

    def changes(self, records: DataFrame, drops: DataFrame, batch_id: int) -> DataFrame:
        # Skip compaction on replay: the batch still needs the versions it superseded on its first attempt.
        is_replay = batch_id <= self.log.snapshot.last_batch
        if not is_replay:
            self.log.compact(_get_latest_versions)
        latest = self._with_replaced(
            materialize(self._latest_in(records, drops)), batch_id
        )
        if not is_replay:
            self.log.append(
                latest.select(*EVENT_KEY, "version", lit(batch_id).alias("batch_id")),
                batch_id,
            )

        addition = col("version").withField("sign", lit(1))
        retraction = col("replaced").withField("sign", lit(-1))
        tonnes = col("paino") * col("sign")
        return (
            latest.select("tenant", inline(array(addition, retraction)))
            .dropna(subset=["pvm", "paino"])
            .groupBy(*self.keys)
            .agg(
                total("sign").alias("weighings"),
                total(tonnes).alias("tonnes"),
                total(tonnes, col("hazardous")).alias("hazardous_tonnes"),
            )
        )

    def _latest_in(self, records: DataFrame, drops: DataFrame) -> DataFrame:
        """Return each event's latest ``version`` in the batch. Version structs sort from oldest to newest."""
        parsed = records.filter(in_body()).select(
            "drop_id",
            "row_no",
            fields.text(col(RAW_EVENT_ID)).alias(EVENT_ID),
            raw_date().alias("pvm"),
            raw_weight().alias("paino"),
            col("tapjkoodi").contains("*").alias("hazardous"),
        )
        version = struct(*DROP_ORDER, "row_no", "pvm", "paino", "hazardous").alias(
            "version"
        )
        return _get_latest_versions(
            parsed.dropna(subset=EVENT_ID)
            .join(drops, "drop_id")
            .select(*EVENT_KEY, version)
        )

    def _with_replaced(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return incoming versions newer than those of earlier batches, with the superseded one as ``replaced``."""
        if not self.log.exists():
            return incoming.withColumn(
                "replaced", lit(None).cast(incoming.schema["version"].dataType)
            )
        logged = self.log.read_buckets(self.log.buckets_of(incoming))
        history = logged.filter(col("batch_id") < batch_id).join(
            incoming, EVENT_KEY, "left_semi"
        )
        previous = _get_latest_versions(history).select(
            *EVENT_KEY, col("version").alias("replaced")
        )
        return materialize(
            incoming.join(previous, EVENT_KEY, "left").filter(
                "replaced IS NULL OR version > replaced"
            )
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, EVENT_KEY, [desc("version")])
