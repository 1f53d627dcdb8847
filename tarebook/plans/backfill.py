"""Backfill a backlog of drops, and replay the rejected ones once their settings are corrected."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tarebook.feed.accounting import validate_for_write
from tarebook.feed.drops import Drops
from tarebook.feed.verdicts import ValidatedDrops
from tarebook.operators.concurrency import run_concurrently
from tarebook.plans.workspace import Workspace
from tarebook.registry.tenants import Registry
from tarebook.sources.settings import apply_documents


def load_drops(
    drops: Drops, registry: Registry, workspace: Workspace
) -> ValidatedDrops:
    """Validate drops, merge the accepted ones into the history and quarantine the rest.

    Every stored row records its source drop, so loading is idempotent and order-independent.
    """
    validated = validate_for_write(drops, registry)
    run_concurrently(
        drops.files.sparkSession,
        lambda: workspace.history.merge(
            validated.newest_storable_rows(), validated.accepted
        ),
        lambda: workspace.quarantine.update(validated),
    )
    return validated


def backfill(drops: Drops, registry: Registry, workspace: Workspace) -> ValidatedDrops:
    """Load the drops that aren't in the ledger yet, then record the accepted ones there as the final step."""
    pending_drops = replace(
        drops, files=workspace.loaded_drops.unseen(drops.files, ["drop_id"])
    )
    validated = load_drops(pending_drops, registry, workspace)
    workspace.loaded_drops.append(
        validated.accepted.select("drop_id", "tenant", "modified_at", "kept_rows")
    )
    return validated


def replay_quarantine(
    registry: Registry, documents: DataFrame, workspace: Workspace
) -> DataFrame:
    """Apply saved settings, revalidate the quarantined drops and load those that now pass.

    Returns each replayed drop with its old and new verdicts, its ``recovered_rows``, and its ``winning_rows``:
    the rows that end up in the history because no newer drop contains the same event.
    """
    new_registry = Registry(
        workspace.tenants.overwrite(apply_documents(registry.tenants, documents)),
        registry.columns,
    )
    quarantined = workspace.quarantine.read()
    new_verdicts = backfill(quarantined, new_registry, workspace).verdicts.selectExpr(
        "drop_id", "verdict AS new_verdict", "kept_rows AS recovered_rows"
    )
    history_counts = (
        workspace.history.read()
        .groupBy("drop_id")
        .agg(count("*").alias("winning_rows"))
    )
    return (
        quarantined.files.selectExpr("drop_id", "tenant", "verdict AS old_verdict")
        .join(new_verdicts, "drop_id")
        .join(history_counts, "drop_id", "left")
        .fillna(0, ["winning_rows"])
    )
