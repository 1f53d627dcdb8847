"""Quarantine for rejected drops, stored in full with their verdicts so they can be revalidated later."""

from pyspark.sql import SparkSession

from tarebook.feed.drops import Drops
from tarebook.feed.verdicts import ValidatedDrops, is_accepted
from tarebook.operators.joins import broadcast_if_small
from tarebook.storage.scratch import materialize
from tarebook.storage.snapshots import SnapshotTable


class Quarantine:
    """Store backed by two tables: currently quarantined drops, and the records of every drop ever rejected."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = SnapshotTable(spark, f"{path}/drops")
        self._rows = SnapshotTable(spark, f"{path}/records")

    def read(self) -> Drops:
        """Return the currently quarantined drops, each with its latest ``verdict``."""
        return Drops(self._files.read(), self._rows.read())

    def update(self, validated: ValidatedDrops) -> None:
        """Quarantine rejected drops and release accepted ones. This operation is idempotent.

        Records are written first, so an interrupted run never leaves a drop listed without its records.
        """
        rejected_df = validated.verdicts.filter(~is_accepted()).select(
            "drop_id", "verdict"
        )
        newly_rejected_df = (
            materialize(self._rows.unseen(rejected_df, ["drop_id"]))
            if self._rows.exists()
            else rejected_df
        )
        self._rows.append(
            validated.drops.rows.join(
                broadcast_if_small(newly_rejected_df.select("drop_id")),
                "drop_id",
                "left_semi",
            )
        )

        quarantined_df = validated.drops.files.drop("verdict").join(
            rejected_df, "drop_id"
        )
        if self._files.exists():
            quarantined_df = quarantined_df.unionByName(
                self._files.read().join(validated.verdicts, "drop_id", "left_anti")
            )
        self._files.overwrite(quarantined_df)
