"""Parquet tables with atomic commits and snapshot isolation for readers.

Spark's built-in overwrite deletes first and can't replace files that the same job reads. Here every
write is a regular Parquet write to a new folder, committed by a numbered JSON manifest that lists
the table's folders. A failure before the commit leaves the previous snapshot current.
Data is never deleted, so a DataFrame stays pinned to the snapshot it was read from. A table supports
one writer at a time; a writer that detects a concurrent commit fails.
"""

import json
import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StructType

from tarebook.session import APPENDS_PER_REWRITE, BUCKET_ROWS
from tarebook.storage.filesystem import HadoopFolder, qualify_path
from tarebook.storage.scratch import HIGH_COMPRESSION_CODEC, materialize

BUCKET = "tenant_bucket"

# Target number of rows per write task for tenant-bucketed tables.
_TASK_ROWS = 250_000


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since this writer read its snapshot."""


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one version of a table. Number 0 means the table has never been written."""

    number: int = 0
    schema: dict = field(default_factory=StructType().jsonValue)
    folders: Sequence[str] = ()
    appends: int = 0
    last_batch: int = -1
    # Tenant-bucketed tables only: bucket count, row count, and size of each folder in bytes.
    buckets: int = 1
    rows: int = 0
    sizes: Mapping[str, int] = field(default_factory=dict)


class SnapshotTable:
    """A versioned table that supports overwrite and append.

    A write may include its streaming ``batch_id``. The id is committed atomically with the rows, so a
    batch that is replayed after a restart can be detected.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._folder = HadoopFolder(spark, self.path)
        self._known = Snapshot()

    @property
    def snapshot(self) -> Snapshot:
        """The current snapshot. Once cached, a single existence check detects whether it is stale."""
        if not self._known.number or self._folder.exists(
            _snapshot_file(self._known.number + 1)
        ):
            if manifests := [
                name
                for name in self._folder.names("snapshots")
                if name.endswith(".json")
            ]:
                self._known = Snapshot(**json.loads(self._folder.read(max(manifests))))
        return self._known

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.snapshot.schema)

    def exists(self) -> bool:
        return self.snapshot.number > 0

    def is_due_for_rewrite(self) -> bool:
        """Return whether the next write should overwrite the table, because it is new or to limit its file count."""
        return not self.exists() or self.snapshot.appends >= APPENDS_PER_REWRITE.of(
            self.spark
        )

    def read(self) -> DataFrame:
        snapshot = self.snapshot
        return self._read(snapshot, snapshot.folders)

    def overwrite(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written data."""
        earlier = self.snapshot
        self._commit(
            earlier, rows.schema, batch_id, folders=self._write(rows), appends=0
        )
        return self.read()

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        earlier = self.snapshot
        if not earlier.number:
            self.overwrite(rows, batch_id)
        elif self.is_due_for_rewrite():
            self.overwrite(
                self.read().unionByName(rows, allowMissingColumns=True), batch_id
            )
        else:
            folders = [*earlier.folders, *self._write(rows)]
            self._commit(
                earlier,
                self._widened(rows.schema),
                batch_id,
                folders=folders,
                appends=earlier.appends + 1,
            )

    def add_columns(self, schema: StructType) -> None:
        """Add missing columns to the schema without rewriting data. They are null for existing rows."""
        merged_schema = self._widened(schema)
        if len(merged_schema) > len(self.schema):
            self._commit(self.snapshot, merged_schema)

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not already in the table."""
        if not self.exists():
            return rows
        return rows.join(self.read().select(*keys).distinct(), list(keys), "left_anti")

    def unused_folders(self) -> list[str]:
        """List folders left by old snapshots and failed writes. They are safe to delete once no job is running."""
        in_use = {"/".join(name.split("/")[:2]) for name in self.snapshot.folders}
        return [
            f"{self.path}/{name}"
            for name in self._folder.names("data")
            if name not in in_use
        ]

    def require_state(self, expected: Snapshot) -> None:
        if self.snapshot.number != expected.number:
            raise ConcurrentWriteError(
                f"Another job has written {self.path} in the meantime"
            )

    def _widened(self, schema: StructType) -> StructType:
        current_schema = self.schema
        return StructType(
            [
                *current_schema,
                *(
                    column
                    for column in schema
                    if column.name not in current_schema.names
                ),
            ]
        )

    def _read(self, snapshot: Snapshot, folders: Sequence[str]) -> DataFrame:
        if not snapshot.number:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(snapshot.schema))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _write(self, rows: DataFrame) -> list[str]:
        folder = _new_data_folder()
        rows.write.parquet(f"{self.path}/{folder}", compression=HIGH_COMPRESSION_CODEC)
        return [folder]

    def _commit(
        self,
        earlier: Snapshot,
        schema: StructType,
        batch_id: int | None = None,
        **changes: object,
    ) -> None:
        self.require_state(earlier)
        if batch_id is not None:
            changes["last_batch"] = batch_id
        snapshot = replace(
            earlier, number=earlier.number + 1, schema=schema.jsonValue(), **changes
        )
        try:
            self._folder.create(
                _snapshot_file(snapshot.number), json.dumps(asdict(snapshot)).encode()
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another job has written {self.path} at the same moment"
            ) from error


class TenantBucketedTable(SnapshotTable):
    """A table bucketed by tenant, so that reads and rewrites can skip unrelated tenants.

    Partitioning by tenant would create millions of small files. Instead tenants are hashed into bucket
    folders, and files are sorted by tenant so that Parquet statistics allow data skipping. ``keys`` start
    with the tenant; the remaining keys range-partition a large tenant across many files and tasks.

    The bucket count doubles as the table grows, without rewriting data: a folder written as bucket 1
    of 2 serves buckets 1 and 3 of 4. Input rows are counted and sampled before the write, so they should
    be materialized to avoid recomputing an expensive plan.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)

    @property
    def buckets(self) -> range:
        return range(self.snapshot.buckets)

    def bucket_of(self, tenant: str) -> int:
        return zlib.crc32(tenant.encode()) % len(self.buckets)

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the bucket ids of the tenants in ``rows``. The collect is bounded by the bucket count."""
        if len(self.buckets) == 1:
            return {0}
        return {
            bucket
            for (bucket,) in rows.select(_bucket(len(self.buckets)))
            .distinct()
            .collect()
        }

    def with_neighbours(self, buckets: Collection[int]) -> set[int]:
        """Return ``buckets`` plus all buckets that share a folder with them. These must be replaced together."""
        specs = set(map(_parse_bucket_spec, self._folders_of(buckets, self.snapshot)))
        num_buckets = len(self.buckets)
        return {
            *buckets,
            *(
                bucket
                for first, step in specs
                for bucket in range(first, num_buckets, step)
            ),
        }

    def read_buckets(self, buckets: Collection[int]) -> DataFrame:
        snapshot = self.snapshot
        folders = self._folders_of(buckets, snapshot)
        rows = self._read(snapshot, folders)
        bucket_counts_match = all(
            _parse_bucket_spec(name)[1] == snapshot.buckets for name in folders
        )
        return (
            rows
            if bucket_counts_match
            else rows.filter(_bucket(snapshot.buckets).isin(list(buckets)))
        )

    def overwrite(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        self._swap(self.snapshot, self.snapshot.folders, rows, rows.schema, batch_id)
        return self.read()

    def in_ranges(self, rows: DataFrame) -> DataFrame:
        """Add the ``BUCKET`` column and range-partition by it and the keys, as an append would."""
        added_count = rows.count()
        snapshot = self.snapshot
        return self._dealt(
            rows, added_count, self._buckets_for(snapshot.rows + added_count, snapshot)
        )

    def append(
        self, rows: DataFrame, batch_id: int | None = None, in_ranges: bool = False
    ) -> None:
        """Append rows. Set ``in_ranges`` to skip the shuffle for rows materialized from :meth:`in_ranges`."""
        self._swap(
            self.snapshot, [], rows, self._widened(rows.schema), batch_id, in_ranges
        )

    def replace_buckets(
        self, buckets: Collection[int], rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Overwrite ``buckets``, as returned by :meth:`with_neighbours`, with ``rows``, which must hash to them."""
        if self.with_neighbours(buckets) != set(buckets):
            raise ValueError("Buckets that share a folder must be replaced together")
        earlier = self.snapshot
        self._swap(
            earlier,
            self._folders_of(buckets, earlier),
            rows,
            self._widened(rows.schema),
            batch_id,
        )

    def replace_tenants(self, tenants: DataFrame, rows: DataFrame) -> None:
        """Replace all data for the given tenants with ``rows``."""
        buckets = self.with_neighbours(self.buckets_of(tenants))
        retained_df = self.read_buckets(buckets).join(tenants, "tenant", "left_anti")
        self.replace_buckets(buckets, materialize(retained_df.unionByName(rows)))

    def compact(self, drop_obsolete: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the newest writes of buckets that exceed the append limit, leaving other buckets untouched.

        An older write is included only if the newer ones total at least half its size, which keeps write
        amplification logarithmic. ``drop_obsolete`` is applied only to buckets that are rewritten in full.
        """
        full, partial = _select_folders_to_compact(
            self.snapshot, APPENDS_PER_REWRITE.of(self.spark)
        )
        if full or partial:
            earlier = self.snapshot
            rows = drop_obsolete(self._read(earlier, full)).unionByName(
                self._read(earlier, partial)
            )
            self._swap(
                earlier,
                full + partial,
                materialize(rows, HIGH_COMPRESSION_CODEC),
                self.schema,
                None,
            )

    def _folders_of(self, buckets: Collection[int], snapshot: Snapshot) -> list[str]:
        bucket_counts = {_parse_bucket_spec(name)[1] for name in snapshot.folders}
        target_specs = {
            (bucket % count, count) for count in bucket_counts for bucket in buckets
        }
        return [
            name
            for name in snapshot.folders
            if _parse_bucket_spec(name) in target_specs
        ]

    def _buckets_for(self, row_count: int, earlier: Snapshot) -> int:
        buckets = earlier.buckets
        while row_count > buckets * BUCKET_ROWS.of(self.spark):
            buckets *= 2
        return buckets

    def _dealt(self, rows: DataFrame, count: int, buckets: int) -> DataFrame:
        return rows.withColumn(BUCKET, _bucket(buckets)).repartitionByRange(
            count // _TASK_ROWS + 1, BUCKET, *self.keys
        )

    def _swap(
        self,
        earlier: Snapshot,
        removed_folders: Sequence[str],
        rows: DataFrame,
        schema: StructType,
        batch_id: int | None,
        in_ranges: bool = False,
    ) -> None:
        removed = set(removed_folders)
        sizes = {
            name: earlier.sizes[name] for name in earlier.folders if name not in removed
        }
        retained_count = (
            (
                earlier.rows
                - (self._read(earlier, removed_folders).count() if removed else 0)
            )
            if sizes
            else 0
        )
        added_count = rows.count()
        total_count = retained_count + added_count
        appends = earlier.appends + 1 if sizes else 0
        buckets = self._buckets_for(total_count, earlier)

        folder = f"{_new_data_folder()}-{buckets}"
        bucketed_df = (
            rows.withColumn(BUCKET, _bucket(buckets))
            if in_ranges
            else self._dealt(rows, added_count, buckets)
        )
        sorted_df = bucketed_df.sortWithinPartitions(BUCKET, *self.keys)
        sorted_df.write.partitionBy(BUCKET).parquet(
            f"{self.path}/{folder}", compression=HIGH_COMPRESSION_CODEC
        )
        sizes |= {
            name: self._folder.size(name)
            for name in self._folder.names(folder)
            if f"/{BUCKET}=" in name
        }
        changes = {
            "folders": list(sizes),
            "sizes": sizes,
            "rows": total_count,
            "buckets": buckets,
            "appends": appends,
        }
        self._commit(earlier, schema, batch_id, **changes)


def _bucket(buckets: int) -> Column:
    return crc32(col("tenant").cast("binary")) % buckets


def _select_folders_to_compact(
    snapshot: Snapshot, max_appends: int
) -> tuple[list[str], list[str]]:
    """Return the folders for full compaction (entire buckets) and partial compaction (newest writes only)."""
    specs = set(map(_parse_bucket_spec, snapshot.folders))
    groups = defaultdict(lambda: defaultdict(list))
    counts = sorted({count for _, count in specs})
    for name in snapshot.folders:
        coarsest_spec = next(
            spec
            for count in counts
            if (spec := (_parse_bucket_spec(name)[0] % count, count)) in specs
        )
        groups[coarsest_spec][name.rpartition("/")[0]].append(name)

    def get_total_size(folders: list[str]) -> int:
        return sum(snapshot.sizes[name] for name in folders)

    full, partial = [], []
    for writes in (
        list(group.values())
        for group in groups.values()
        if len(group) > max_appends + 1
    ):
        to_merge = writes.pop() + writes.pop()
        while writes and 2 * get_total_size(to_merge) >= get_total_size(writes[-1]):
            to_merge += writes.pop()
        (partial if writes else full).extend(to_merge)
    return full, partial


def _snapshot_file(number: int) -> str:
    return f"snapshots/{number:010d}.json"


def _new_data_folder() -> str:
    return f"data/{uuid.uuid4().hex}"


def _parse_bucket_spec(folder: str) -> tuple[int, int]:
    """Return the bucket id and bucket count that a folder was written with."""
    write_folder, _, bucket = folder.rpartition(f"/{BUCKET}=")
    return int(bucket), int(write_folder.rpartition("-")[2])
