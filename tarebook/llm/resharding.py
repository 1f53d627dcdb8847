"""Store a table in shards and reshard it with minimal data movement.

A shard consists of *blocks*, each a small Parquet file, and a manifest lists the blocks of one version.
Resharding solves a minimum-cost flow on the shard sizes and maps each shard's transfers to byte ranges over
its blocks. Blocks that keep their shard are not read, blocks that move are copied without a shuffle, and only
blocks that span a transfer boundary are split by row. Older versions remain readable.
"""

import uuid
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tarebook.llm import arrays
from tarebook.llm.flows import Transfer, plan_transfers
from tarebook.storage.scratch import materialize

BLOCK_BYTES = 32 << 20
# A minimum block count ensures that the blocks to be split are only a small fraction of a shard.
MIN_BLOCKS = 16

# Groups up to this size are cheap for any task to process, regardless of the block size.
_SMALL_GROUP_BYTES = 1 << 20
_BLOCK_KEY = ["version", "shard", "block"]
_RANGES_SCHEMA = (
    "shard int, stretches array<struct<target: int, start: long, end: long>>"
)


@dataclass(frozen=True)
class ShardSet:
    """One version of the sharded table in ``folder``."""

    spark: SparkSession
    folder: str
    version: str

    @classmethod
    def create(
        cls,
        rows: DataFrame,
        folder: str,
        shard: Column,
        size: Column,
        group: Column,
        block_bytes: int = BLOCK_BYTES,
    ) -> "ShardSet":
        """Write ``rows`` to a new folder, partitioned by ``shard``. ``size`` is each row's size in bytes.

        Rows with the same shard and ``group`` are co-located in one block and stay together when resharding,
        unless they exceed the block size or the remaining capacity. A null shard becomes 0, a size that is
        null or below 1 becomes 1, and null is a valid group key. Duplicate rows, empty tables and arbitrary
        column names are supported.
        """
        keyed = rows.select(
            struct("*").alias("row"),
            greatest(size.cast("long"), lit(1)).alias("size"),
            xxhash64(group).alias("group"),
            coalesce(shard.cast("int"), lit(0)).alias("shard"),
        )
        group_sizes = materialize(
            keyed.groupBy("shard", "group").agg(F.sum("size").alias("size"))
        )
        max_shard_bytes = (
            group_sizes.groupBy("shard")
            .agg(F.sum("size").alias("size"))
            .agg(F.max("size"))
            .first()[0]
            or 0
        )
        n_blocks = max(MIN_BLOCKS, max_shard_bytes // block_bytes + 1)
        max_group_bytes = min(
            block_bytes, max(max_shard_bytes // n_blocks, _SMALL_GROUP_BYTES)
        )
        oversized_groups = materialize(
            group_sizes.filter(col("size") > max_group_bytes).selectExpr(
                "shard", "group", "true AS heavy"
            )
        )
        block_hash = when(col("heavy"), xxhash64(to_json("row"))).otherwise(
            xxhash64("group")
        )
        assigned_rows = (
            keyed.join(oversized_groups, ["shard", "group"], "left")
            .select(
                "row",
                "size",
                "group",
                "shard",
                pmod(block_hash, lit(n_blocks)).alias("block"),
            )
            .withColumn(
                "place",
                row_number().over(Window.partitionBy("shard", "block").orderBy("group"))
                - 1,
            )
        )
        shard_set = cls(rows.sparkSession, folder, _new_version())
        assigned_rows.withColumn("version", lit("")).limit(0).write.parquet(
            f"{folder}/schema"
        )
        shard_set._write(assigned_rows)
        return shard_set

    @property
    def manifest(self) -> DataFrame:
        """One row per block in this version: the ``version`` that wrote it, ``shard``, ``n_rows``, ``n_bytes``, etc."""
        return self.spark.read.parquet(f"{self.folder}/manifests/{self.version}")

    def sizes(self) -> dict[int, int]:
        return dict(self.manifest.groupBy("shard").sum("n_bytes").collect())

    def read(self) -> DataFrame:
        """Read the rows, adding or replacing ``shard`` and ``slot``, a contiguous 0-based index within the shard."""
        row = (
            col("row")
            .withField("shard", col("shard"))
            .withField("slot", col("first_slot") + col("place"))
        )
        return (
            self._stored()
            .join(self.manifest.filter("n_rows > 0"), _BLOCK_KEY)
            .select(row.alias("row"))
            .select("row.*")
        )

    def rebalance(self, n_shards: int) -> "ShardSet":
        """Reshard into ``n_shards`` shards of equal size."""
        return self.reshard([-(-sum(self.sizes().values()) // n_shards)] * n_shards)

    def reshard(
        self, capacities: Sequence[int], sites: Mapping[int, Hashable] | None = None
    ) -> "ShardSet":
        """Write a new version in which shard ``i`` holds at most ``capacities[i]`` bytes; see :func:`plan_transfers`.

        Rows are never split, so a shard may exceed its capacity by less than one row per split block.
        """
        plan = materialize(
            self._shares(plan_transfers(self.sizes(), capacities, sites))
        )
        unsplit_blocks = plan.filter(F.size("shares") == 1).withColumn(
            "target", col("shares")[0]["target"]
        )
        moved_rows = self._stored().join(
            unsplit_blocks.filter("target != shard").select(*_BLOCK_KEY, "target"),
            _BLOCK_KEY,
        )

        rows_to_assign = self._stored().join(
            plan.filter(F.size("shares") > 1).select(*_BLOCK_KEY, "shares"), _BLOCK_KEY
        )
        assignment_schema = "version string, shard int, block long, place int, target int, new_place int"
        assignments = materialize(
            rows_to_assign.drop("row")
            .groupBy(*_BLOCK_KEY)
            .applyInArrow(_distribute_rows, assignment_schema)
        )
        assigned_rows = rows_to_assign.join(
            assignments, [*_BLOCK_KEY, "place"]
        ).withColumn("place", col("new_place"))

        columns = [
            "row",
            "size",
            "group",
            "place",
            col("target").alias("shard"),
            xxhash64(*_BLOCK_KEY).alias("block"),
        ]
        resharded = ShardSet(self.spark, self.folder, _new_version())
        resharded._write(
            moved_rows.select(*columns).union(assigned_rows.select(*columns)),
            unsplit_blocks.filter("target = shard"),
        )
        return resharded

    def _stored(self) -> DataFrame:
        schema = self.spark.read.parquet(f"{self.folder}/schema").schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/blocks")

    def _write(
        self, rows: DataFrame, unchanged_blocks: DataFrame | None = None
    ) -> None:
        """Write the new blocks, then commit them to this version by writing the manifest last."""
        writer = rows.write.partitionBy("shard", "block").option("compression", "zstd")
        writer.parquet(f"{self.folder}/blocks/version={self.version}")
        written_rows = self._stored().filter(col("version") == self.version)
        blocks = written_rows.groupBy(*_BLOCK_KEY).agg(
            count("*").alias("n_rows"), F.sum("size").alias("n_bytes")
        )
        if unchanged_blocks is not None:
            blocks = blocks.union(unchanged_blocks.select(blocks.columns))
        manifest = blocks.withColumns(
            {"first_slot": _before("n_rows"), "first_byte": _before("n_bytes")}
        )
        manifest.write.parquet(f"{self.folder}/manifests/{self.version}")

    def _shares(self, transfers: list[Transfer]) -> DataFrame:
        """Return the manifest with ``shares``: the number of bytes each block contributes to each target shard."""
        byte_ranges = []
        for source, source_transfers in groupby(
            transfers, lambda transfer: transfer.source
        ):
            source_transfers = sorted(
                source_transfers,
                key=lambda transfer: transfer.target != transfer.source,
            )
            offsets = arrays.lengths_to_offsets(
                [transfer.n_bytes for transfer in source_transfers]
            ).tolist()
            byte_ranges.append(
                (
                    source,
                    list(
                        zip(
                            [transfer.target for transfer in source_transfers],
                            offsets,
                            offsets[1:],
                        )
                    ),
                )
            )
        ranges_by_shard = self.spark.createDataFrame(byte_ranges, _RANGES_SCHEMA)

        def compute_overlap(byte_range: Column) -> Column:
            end = least(byte_range["end"], col("first_byte") + col("n_bytes"))
            n_bytes = end - greatest(byte_range["start"], col("first_byte"))
            return struct(
                byte_range["target"].alias("target"), n_bytes.alias("n_bytes")
            )

        shares = F.filter(
            transform("stretches", compute_overlap), lambda share: share["n_bytes"] > 0
        )
        return (
            self.manifest.join(broadcast(ranges_by_shard), "shard")
            .withColumn("shares", shares)
            .drop("stretches")
        )


def _new_version() -> str:
    return f"v{uuid.uuid4().hex}"


def _before(value_col: str) -> Column:
    return F.sum(value_col).over(
        Window.partitionBy("shard").orderBy("n_bytes", "block", "version")
    ) - col(value_col)


def _distribute_rows(rows: pa.Table) -> pa.Table:
    """Assign a block's groups, largest first, to the target shard with the most remaining capacity.

    A group that fits in no target is assigned row by row.
    """
    remaining_bytes = {
        share["target"]: share["n_bytes"] for share in rows["shares"][0].as_py()
    }
    rows, row_counts = rows.sort_by("place"), dict.fromkeys(remaining_bytes, 0)
    row_sizes = rows["size"].to_numpy()
    group_ids = arrays.factorize(rows["group"].to_numpy())
    group_sizes = np.bincount(group_ids, row_sizes)
    targets, positions = np.empty((2, len(rows)), np.int32)
    for group_id, row_indices in groupby(
        np.lexsort((group_ids, -group_sizes[group_ids])), group_ids.__getitem__
    ):
        best_target = max(remaining_bytes, key=remaining_bytes.get)
        group_fits = group_sizes[group_id] <= remaining_bytes[best_target]
        for row_index in row_indices:
            target = (
                best_target
                if group_fits
                else max(remaining_bytes, key=remaining_bytes.get)
            )
            targets[row_index], positions[row_index] = target, row_counts[target]
            remaining_bytes[target] -= row_sizes[row_index]
            row_counts[target] += 1
    return (
        rows.select([*_BLOCK_KEY, "place"])
        .append_column("target", [targets])
        .append_column("new_place", [positions])
    )
