"""Streaming ingestion of drops into the history and the waste metrics derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarebook.plans.backfill import load_drops
from tarebook.plans.workspace import Workspace
from tarebook.registry.tenants import Registry
from tarebook.streaming.landing import DropLandingZone, start


def start_ingest(
    landing_zone: DropLandingZone,
    registry: Registry,
    workspace: Workspace,
    keep_figures: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Load each micro-batch of drops into the history, and quarantine rejected drops.

    Drops may arrive out of order: an older one never overwrites a newer one. If ``keep_figures`` is set,
    the workspace's metrics are refreshed after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = load_drops(landing_zone.drops_of(batch_df), registry, workspace)
        if keep_figures:
            workspace.refresh_figures(validated.accepted)

    return start(
        landing_zone.headers.stream(),
        f"{workspace.root}/progress/ingest",
        process_batch,
        every,
    )
