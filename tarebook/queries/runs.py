"""Inbox ingestion runs: scheduled, on demand, resumed, or repeated until no more files can be loaded."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tarebook.plans.daily import run_daily, with_history_totals
from tarebook.plans.drain import drain
from tarebook.plans.inbox_run import InboxRun
from tarebook.plans.inbox_state import InboxState
from tarebook.plans.manual import run_requests
from tarebook.queries.outputs import open_workspace, output_folder
from tarebook.reports.figures import tenant_figures
from tarebook.sinks.files import require_written
from tarebook.sources.tables import Tables

# Scheduled run time (UTC) on the inbox table's snapshot date.
RUN_AT = datetime(2025, 11, 15, 4, 0)


def _open_run(tables: Tables, output: str | None, run_at: datetime) -> InboxRun:
    return InboxRun(
        tables.inbox, tables.registry, open_workspace(tables, output), run_at
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run the load, export, report and archive steps on each tenant's latest file, and return the outcomes."""
    run = _open_run(Tables(spark, data_dir), output, run_at)
    outcomes = run_daily(run).drop("file_path", "verdict", "error")
    return with_history_totals(outcomes, run.workspace.history.read())


def inbox_to_waste_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load each tenant's latest file, refresh the loaded tenants' reports, and return their figures."""
    run = _open_run(Tables(spark, data_dir), output, run_at)
    batch = run.take_newest(run.registry.tenants)
    run.store(batch)
    require_written(run.report(batch))
    return tenant_figures(
        run.workspace.history.read(batch.judged.accepted),
        batch.judged.accepted.select("tenant"),
    )


def manual_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run the daily job for the tenants named in each request, and return the numbered responses."""
    tables = Tables(spark, data_dir)
    return run_requests(_open_run(tables, output, run_at), tables.read("run_requests"))


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Interrupt a daily run after its merge commits, resume from persisted state only, and return the history."""
    tables = Tables(spark, data_dir)
    output = output_folder(spark, output)
    interrupted_run = _open_run(tables, output, run_at)
    interrupted_run.store(interrupted_run.take_newest(tables.tenants))

    resumed_run = _open_run(tables, output, run_at)
    run_daily(resumed_run)
    return resumed_run.workspace.history.read().select(
        "tenant", "id", *tables.columns.stored_names
    )


def drain_inbox(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load every file that repeated daily runs would load, and report whether each was archived or is stuck."""
    return drain(_open_run(Tables(spark, data_dir), output, run_at)).drop("file_path")


def inbox_state_after_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run the daily job, then report which files are consumed, archived or pending, using only persisted state."""
    tables = Tables(spark, data_dir)
    output = output_folder(spark, output)
    run_daily(_open_run(tables, output, run_at))
    return InboxState(spark, tables.inbox, output).overview(tables.registry)
