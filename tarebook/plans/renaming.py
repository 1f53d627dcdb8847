"""Propagate tenant renames to the stored history, settings and report figures.

A rename updates several tables, and applying a name swap twice would undo it. To keep retries idempotent,
the full plan is persisted first and each table commits the plan's snapshot number as a batch id atomically
with its change. A run completes any unfinished plan before creating a new one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    row_number,
)

from tarebook.columns import EVENT_KEY
from tarebook.history.store import with_surrogate_ids
from tarebook.plans.workspace import Workspace
from tarebook.registry.renames import (
    get_affected_tenants,
    plan_renames,
    normalize_renames,
)
from tarebook.storage.scratch import materialize
from tarebook.storage.snapshots import SnapshotTable


class TenantRenamer:
    """Apply and track tenant renames in a workspace.

    ``handled`` lists each processed rename with its ``refusal`` reason, if any. ``moved`` holds the key and
    ``former_tenant`` of each renamed row. ``superseded`` holds the full rows dropped because their key
    already existed under the new name.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self._plan, self.handled, self.moved, self.superseded = (
            SnapshotTable(workspace.tenants.spark, f"{workspace.root}/renames/{name}")
            for name in ("plan", "handled", "moved", "superseded")
        )

    @property
    def refused(self) -> DataFrame:
        return self.handled.read().filter(isnotnull("refusal"))

    def apply(self, renames: DataFrame, tenants: DataFrame) -> None:
        """Apply pending renames, ordered by time and id. ``tenants`` is used until a registry has been persisted.

        Names are trimmed and lower-cased. A rename is rejected if either name is blank, the names are equal,
        or both are registered at that point.
        """
        if self._plan.exists():
            self._carry_out(tenants)
        pending = materialize(
            self.handled.unseen(normalize_renames(renames), ["rename_id"])
        )
        if self.handled.exists() and pending.isEmpty():
            return
        stored = (
            self.workspace.history.read(materialize(get_affected_tenants(pending)))
            .select("tenant")
            .distinct()
        )
        plan = plan_renames(pending, self._registry(tenants), stored)
        self._plan.overwrite(plan.join(pending, "rename_id", "left"))
        self._carry_out(tenants)

    def history(self) -> DataFrame:
        """Return the full history with ``former_tenant``, the name each row was originally stored under."""
        rows = self.workspace.history.read().join(self.moved.read(), EVENT_KEY, "left")
        return rows.withColumn("former_tenant", coalesce("former_tenant", "tenant"))

    def _registry(self, default_tenants: DataFrame) -> DataFrame:
        return (
            self.workspace.tenants.read()
            if self.workspace.tenants.exists()
            else default_tenants
        )

    def _lacks_plan(self, table: SnapshotTable) -> bool:
        return table.snapshot.last_batch < self._plan.snapshot.number

    def _carry_out(self, tenants: DataFrame) -> None:
        if not self._lacks_plan(self.handled):
            return
        plan = self._plan.read()
        batch_id = self._plan.snapshot.number
        workspace = self.workspace
        moves = plan.filter("kind = 'rows'").selectExpr(
            "former_tenant AS tenant", "tenant AS new_name", "precedence"
        )
        affected = materialize(
            moves.select(
                explode(array("tenant", "new_name")).alias("tenant")
            ).distinct()
        )
        if self._lacks_plan(workspace.history.table):
            self._move_rows(moves, affected, batch_id)
        if self._lacks_plan(workspace.tenants):
            new_names = plan.filter("kind = 'settings'").selectExpr(
                "former_tenant AS tenant", "tenant AS new_name"
            )
            registry = self._registry(tenants).join(new_names, "tenant", "left")
            renamed = registry.withColumn(
                "tenant", coalesce("new_name", "tenant")
            ).drop("new_name")
            workspace.tenants.overwrite(renamed, batch_id)
        workspace.refresh_figures(affected)
        outcomes = plan.filter("kind = 'rename'").select(
            "rename_id", "renamed_at", "old_name", "new_name", "refusal"
        )
        self.handled.append(outcomes, batch_id)

    def _move_rows(self, moves: DataFrame, affected: DataFrame, batch_id: int) -> None:
        """Move rows to their new tenant names and deduplicate by event key, keeping the lowest ``precedence``.

        Rows with precedence 0 keep their surrogate ids. The rest get new ids following the highest of those.
        """
        history = self.workspace.history
        empty_df = self.moved.spark.range(0)
        empty_origins = empty_df.select(
            *(lit("").alias(name) for name in [*EVENT_KEY, "former_tenant"])
        )
        origins = self.moved.read() if self.moved.exists() else empty_origins
        rows = materialize(
            history.read(affected)
            .join(origins, EVENT_KEY, "left")
            .join(moves, "tenant")
            .withColumns(
                {
                    "former_tenant": coalesce("former_tenant", "tenant"),
                    "tenant": col("new_name"),
                }
            )
            .withColumn(
                "stays",
                row_number().over(Window.partitionBy(*EVENT_KEY).orderBy("precedence"))
                == 1,
            )
            .drop("new_name")
        )
        deduplicated = rows.filter("stays")
        if self._lacks_plan(self.superseded):
            self.superseded.append(
                rows.filter("NOT stays").drop("stays", "precedence"), batch_id
            )
        if self._lacks_plan(self.moved):
            renamed = deduplicated.filter("tenant != former_tenant").select(
                *origins.columns
            )
            self.moved.overwrite(
                origins.join(affected, "tenant", "left_anti").unionByName(renamed),
                batch_id,
            )
        existing = deduplicated.filter("precedence = 0")
        incoming = deduplicated.filter("precedence > 0")
        history.replace_tenants(
            affected,
            existing.unionByName(with_surrogate_ids(incoming, existing)),
            batch_id,
        )
