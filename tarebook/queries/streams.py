"""Streaming jobs, driven by replaying a stored table in ``arrivals`` batches.

Rows are assigned to batches by hash, so they arrive out of time order. The stream is stopped after
each batch and restarted from its checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tarebook.feed.drops import Drops
from tarebook.plans.workspace import Workspace
from tarebook.queries.outputs import open_workspace, output_folder
from tarebook.sources.tables import Tables
from tarebook.streaming.deliveries import InboxDeliveries
from tarebook.streaming.ingest import start_ingest
from tarebook.streaming.landing import (
    FILE_SCHEMA,
    DropLandingZone,
    LandingZone,
    split_into_arrivals,
)
from tarebook.streaming.monitors import (
    RECORD_SCHEMA,
    DailyTonnage,
    FeedQualityMonitor,
    Monitor,
)

NUM_ARRIVALS = 3


def _replay_drops(
    tables: Tables, output: str | None, arrivals: int, keep_figures: bool
) -> Workspace:
    workspace = open_workspace(tables, output)
    backlog = tables.backlog
    landing = DropLandingZone(
        tables.spark, f"{workspace.root}/landing", backlog.rows.schema
    )
    files, rows = (
        split_into_arrivals(table, ["drop_id"], arrivals)
        for table in (backlog.files, backlog.rows)
    )
    for drops in map(Drops, files, rows):
        landing.put(drops)
        start_ingest(
            landing, tables.registry, workspace, keep_figures
        ).awaitTermination()
    return workspace


def _replay_records(tables: Tables, monitor: Monitor, arrivals: int) -> DataFrame:
    landing = LandingZone(tables.spark, f"{monitor.root}/landing", RECORD_SCHEMA)
    records = tables.backlog.rows.select(*StructType.fromDDL(RECORD_SCHEMA).names)
    for batch in split_into_arrivals(records, ["drop_id", "row_no"], arrivals):
        landing.put(batch)
        monitor.start(landing.stream()).awaitTermination()
    return monitor.totals.read()


def stream_ingest_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: int = NUM_ARRIVALS,
) -> DataFrame:
    """Stream the backlog's drops, upsert them into the history, and return the history."""
    tables = Tables(spark, data_dir)
    history = _replay_drops(tables, output, arrivals, keep_figures=False).history
    return history.read().select("tenant", *tables.columns.stored_names, "drop_id")


def stream_waste_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: int = NUM_ARRIVALS,
) -> DataFrame:
    """Stream the backlog's drops, refresh the stored figures after each batch, and return the figures."""
    return _replay_drops(
        Tables(spark, data_dir), output, arrivals, keep_figures=True
    ).figures.read()


def stream_inbox_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: int = NUM_ARRIVALS,
) -> DataFrame:
    """Stream the inbox's files, deliver each accepted one once, and return the ledger."""
    tables = Tables(spark, data_dir)
    deliveries = InboxDeliveries(spark, output_folder(spark, output), tables.registry)
    landing = LandingZone(spark, f"{deliveries.root}/landing", FILE_SCHEMA)
    for batch in split_into_arrivals(tables.inbox.table, ["file_id"], arrivals):
        landing.put(batch)
        deliveries.start(landing.stream()).awaitTermination()
    return deliveries.ledger.read()


def stream_feed_quality(
    spark: SparkSession, data_dir: str, arrivals: int = NUM_ARRIVALS
) -> DataFrame:
    """Stream the backlog's records, and return data quality issue counts per tenant and week."""
    tables = Tables(spark, data_dir)
    read_drop_files = partial(tables.read, "drop_files")
    read_tenants = partial(tables.read, "tenants")
    monitor = FeedQualityMonitor(
        spark, output_folder(spark, None), read_drop_files, read_tenants
    )
    return _replay_records(tables, monitor, arrivals)


def stream_daily_tonnage(
    spark: SparkSession, data_dir: str, arrivals: int = NUM_ARRIVALS
) -> DataFrame:
    """Stream the backlog's records, and return the provisional tonnage per tenant and weighing day."""
    tables = Tables(spark, data_dir)
    monitor = DailyTonnage(
        spark, output_folder(spark, None), partial(tables.read, "drop_files")
    )
    totals = _replay_records(tables, monitor, arrivals)
    return totals.withColumns(
        {name: col(name).cast("double") for name in ("tonnes", "hazardous_tonnes")}
    )
