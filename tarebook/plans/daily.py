"""The scheduled job: load each tenant's latest inbox file into the history, and publish its export and report."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from tarebook.history.store import compute_tenant_totals
from tarebook.operators.concurrency import run_concurrently
from tarebook.plans.inbox_run import (
    DISABLED,
    InboxRun,
    file_status,
    with_publish_results,
)
from tarebook.storage.scratch import materialize

MAX_RETRIES = 2

logger = logging.getLogger(__name__)


def run_daily(run: InboxRun, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Process each tenant's latest pending file, and return one result per registered tenant.

    Failures are isolated per tenant and include the file's ``verdict`` or the write ``error``.
    A tenant whose file couldn't be read, delivered or archived is retried up to ``max_retries`` times.
    Rejected files aren't retried, as their verdict can't change; the workspace's ``rejections`` hold the reasons.
    """
    tenants = run.registry.tenants
    results = _run_attempt(run, tenants)
    for _ in range(max_retries):
        retryable = results.filter("interrupted")
        if not (retryable_count := retryable.count()):
            break
        logger.warning(
            "Retrying %d tenants whose files could not be read or written",
            retryable_count,
        )
        retry_results = _run_attempt(
            run, tenants.join(retryable, "tenant", "left_semi")
        )
        results = results.filter("NOT interrupted").union(retry_results)
    return results.drop("interrupted")


def with_history_totals(results: DataFrame, history: DataFrame) -> DataFrame:
    """Add each tenant's stored ``history_rows`` and ``history_tonnes``."""
    totals = compute_tenant_totals(history).selectExpr(
        "tenant", "stored_rows AS history_rows", "tonnes AS history_tonnes"
    )
    return results.join(totals, "tenant", "left").fillna(0, totals.columns[1:])


def _run_attempt(run: InboxRun, tenants: DataFrame) -> DataFrame:
    batch = run.take_newest(tenants)

    def publish() -> DataFrame:
        prechecked = run.screen(batch)
        all_writable = prechecked.filter(isnotnull("error")).isEmpty()
        writable_batch = (
            batch if all_writable else batch.only(prechecked.filter(isnull("error")))
        )
        return with_publish_results(prechecked, run.publish(writable_batch))

    files, _ = run_concurrently(
        tenants.sparkSession, publish, lambda: run.record_rejections(batch)
    )
    is_retryable = isnotnull("error") | col("verdict").eqNullSafe("unreadable")
    status = when(~col("enabled"), DISABLED).otherwise(file_status())
    return materialize(
        tenants.join(files, "tenant", "left")
        .fillna(0, ["exported_rows"])
        .select(
            "tenant",
            status.alias("status"),
            "file_id",
            "file_path",
            "verdict",
            "error",
            "export_name",
            "exported_rows",
            is_retryable.alias("interrupted"),
        )
    )
