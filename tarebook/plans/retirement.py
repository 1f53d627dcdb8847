"""Move deleted tenants' rows from the shared history to a separate table for handover."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tarebook.history.store import compute_tenant_totals
from tarebook.plans.workspace import Workspace
from tarebook.storage.scratch import materialize


def retire_deleted_tenant_rows(tenants: DataFrame, workspace: Workspace) -> None:
    """Move all rows whose tenant isn't in the registry to the workspace's ``retired`` table.

    Rows are appended to ``retired``, skipping any already there, before they are deleted from the history.
    A failure between the two steps therefore causes no data loss or duplicates. Disabled tenants don't
    count as deleted.
    """
    history = workspace.history
    retired = workspace.retired
    deleted = materialize(
        history.read().select("tenant").distinct().join(tenants, "tenant", "left_anti")
    )
    if retired.exists() and history.table.exists() and deleted.isEmpty():
        return
    rows_to_retire = history.read(deleted)
    if retired.exists():
        retired.add_columns(rows_to_retire.schema)
        already_retired = retired.read_buckets(retired.buckets_of(deleted)).join(
            deleted, "tenant", "left_semi"
        )
        rows_to_retire = rows_to_retire.exceptAll(
            already_retired.select(*rows_to_retire.columns)
        )
    retired.append(materialize(rows_to_retire))
    history.replace_tenants(deleted)


def retirement_totals(tenants: DataFrame, workspace: Workspace) -> DataFrame:
    """Return live and retired row counts and tonnes, plus a ``deleted`` flag, for each tenant that has rows."""
    live, retired = (
        compute_tenant_totals(rows).selectExpr(
            "tenant", f"stored_rows AS {name}_rows", f"tonnes AS {name}_tonnes"
        )
        for name, rows in (
            ("live", workspace.history.read()),
            ("retired", workspace.retired.read()),
        )
    )
    return (
        live.join(retired, "tenant", "full")
        .join(tenants.select("tenant", lit(False).alias("deleted")), "tenant", "left")
        .fillna(True, ["deleted"])
        .select(
            "tenant",
            "deleted",
            "live_rows",
            "retired_rows",
            "live_tonnes",
            "retired_tonnes",
        )
        .fillna(0)
    )
