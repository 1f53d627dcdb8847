"""Drain all pending files, with the same result as rerunning the daily job until it makes no more progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by, when

from tarebook.columns import EVENT_KEY
from tarebook.operators.concurrency import run_concurrently
from tarebook.operators.joins import join_null_safe
from tarebook.plans.inbox_run import (
    SUCCESS,
    InboxRun,
    ClaimedBatch,
    file_status,
    with_publish_results,
)
from tarebook.sources.inbox import rank_newest_first
from tarebook.storage.scratch import materialize


def drain(run: InboxRun) -> DataFrame:
    """Load each tenant's files, newest first, until one doesn't succeed, and return every file's outcome.

    Validation doesn't depend on the history, so all files are validated together and loaded in one
    merge. This takes a single run regardless of queue length. As with repeated runs, the last file
    loaded takes precedence, and a rejected or undeliverable file blocks the older ones.
    """
    queued = rank_newest_first(materialize(run.pending(run.registry.tenants)))
    batch = run.take(queued.withColumnRenamed("newest_rank", "turn"))
    rank = col("turn")
    failed_rank = col("stuck_at")
    prechecked = run.screen(batch)
    files = _with_first_failure(prechecked)

    unblocked_batch = batch.only(
        files.filter(failed_rank.isNull() | (rank < failed_rank))
    )
    history_snapshot = run.workspace.history.read(unblocked_batch.judged.accepted)
    insert_counts = (
        unblocked_batch.judged.storable_rows()
        .groupBy(*EVENT_KEY)
        .agg(min_by("drop_id", "modified_at").alias("drop_id"))
        .join(history_snapshot, EVENT_KEY, "left_anti")
        .groupBy("drop_id")
        .agg(count("*").alias("inserted_rows"))
    )
    published, _ = run_concurrently(
        files.sparkSession,
        lambda: _publish_with_rollback(run, unblocked_batch, history_snapshot),
        lambda: run.record_rejections(batch.only(files.filter(rank == failed_rank))),
    )

    outcome = (
        when(rank > failed_rank, "blocked")
        .when(file_status() == SUCCESS, "archived")
        .otherwise(file_status())
    )
    return (
        _with_first_failure(materialize(with_publish_results(prechecked, published)))
        .join(insert_counts, "drop_id", "left")
        .withColumn("outcome", outcome)
        .withColumn("run_no", when(col("outcome") != "blocked", rank))
        .withColumn(
            "inserted_rows", when(col("outcome") == "archived", col("inserted_rows"))
        )
        .select(
            "tenant",
            "file_id",
            "file_path",
            "run_no",
            "outcome",
            "exported_rows",
            "inserted_rows",
        )
        .fillna(0, ["exported_rows", "inserted_rows"])
    )


def _with_first_failure(files: DataFrame) -> DataFrame:
    """Add ``stuck_at``: the queue position of the tenant's first unsuccessful file, or null if there is none."""
    return join_null_safe(
        files,
        _min_position_per_tenant(files.filter(file_status() != SUCCESS)),
        ["tenant"],
        "left",
    )


def _min_position_per_tenant(files: DataFrame) -> DataFrame:
    return files.groupBy("tenant").agg(F.min("turn").alias("stuck_at"))


def _publish_with_rollback(
    run: InboxRun, batch: ClaimedBatch, history_snapshot: DataFrame
) -> DataFrame:
    """Publish all files at once, and roll back those queued after a write that failed despite passing its precheck.

    Rolled-back files stay pending, and their tenant's history and report revert to the state the preceding files left.
    """
    delivered = run.deliver(batch)
    failed = delivered.filter(isnotnull("error"))
    if failed.isEmpty():
        return run.consume(delivered)
    first_failures = materialize(_min_position_per_tenant(failed))
    files = join_null_safe(delivered, first_failures, ["tenant"], "left")
    run.workspace.history.replace_tenants(
        first_failures, history_snapshot.join(first_failures, "tenant", "left_semi")
    )
    run.store(batch.only(files.filter("turn < stuck_at")))
    run.report(batch.only(files.filter("turn = stuck_at")))
    return run.consume(files.filter("stuck_at IS NULL OR turn <= stuck_at"))
