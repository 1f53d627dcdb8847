"""Command line for the jobs that work on folders of files."""

import argparse
import json
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tarebook.history.sql_store import SqlHistory
from tarebook.plans.daily import run_daily
from tarebook.plans.drain import drain
from tarebook.plans.inbox_run import FAILED, InboxRun, ClaimedBatch
from tarebook.plans.inbox_state import InboxState
from tarebook.plans.manual import NO_SUCH_TENANT, RESPONSES, run_for_names
from tarebook.plans.retirement import retire_deleted_tenant_rows, retirement_totals
from tarebook.plans.workspace import Workspace
from tarebook.session import open_session
from tarebook.sinks.files import require_written
from tarebook.sinks.history_pieces import PIECE_ROWS, deliver_history
from tarebook.sinks.report_documents import publish_reports
from tarebook.sources.file_stores import FolderStore
from tarebook.sources.settings import SettingsError, read_registry
from tarebook.storage.database import Database
from tarebook.storage.snapshots import SnapshotTable

# Maps each command to the status column of its result and the values that indicate failure.
_OUTCOMES = {
    "daily": ("status", {FAILED}),
    "manual": ("response", {RESPONSES[FAILED], NO_SUCH_TENANT}),
    "drain": ("outcome", {FAILED}),
    "headers": ("severity", {"error"}),
    "state": ("state", set()),
    "explain": ("reason", set()),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, save its result as a table and print a summary. Exit code 1 means a tenant failed."""
    args = _parser().parse_args(argv)
    spark = open_session()
    try:
        result_df = _run_command(spark, args)
    except (SettingsError, FileNotFoundError) as error:
        print(f"tarebook: {error}", file=sys.stderr)
        return 2

    table = SnapshotTable(spark, f"{args.output}/results/{args.command}")
    saved_df = table.overwrite(result_df)
    status_col, failure_statuses = _OUTCOMES.get(args.command, (None, set()))
    counts = (
        dict(sorted(saved_df.groupBy(status_col).count().collect()))
        if status_col
        else {"rows": saved_df.count()}
    )
    print(
        json.dumps(
            {"result": f"{table.path}/{table.snapshot.folders[0]}", **counts},
            ensure_ascii=False,
        )
    )
    return 1 if failure_statuses & counts.keys() else 0


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--settings",
        required=True,
        help="folder with the column list and the tenant documents",
    )
    common_parser.add_argument(
        "--output",
        required=True,
        help="folder for history, deliveries, archive and ledgers",
    )
    common_parser.add_argument(
        "--opening-history",
        help="Parquet table with the rows stored before the first run",
    )
    common_parser.add_argument(
        "--lenient",
        action="store_true",
        help="skip unusable tenant documents instead of failing",
    )
    inbox_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    inbox_parser.add_argument(
        "--inbox", required=True, help="folder that holds the tenants' source folders"
    )
    load_parser = argparse.ArgumentParser(add_help=False, parents=[inbox_parser])
    load_parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="run instant, UTC unless it has an offset",
    )
    load_parser.add_argument(
        "--jdbc-url", help="database in which to keep a copy of the history"
    )

    parser = argparse.ArgumentParser(prog="tarebook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "daily", parents=[load_parser], help="load every tenant's newest file"
    )
    manual_parser = subparsers.add_parser(
        "manual",
        parents=[load_parser],
        help="do so for some tenants, up to the first failure",
    )
    manual_parser.add_argument("names", nargs="+", help="tenant names")
    subparsers.add_parser(
        "drain", parents=[load_parser], help="load all pending files, newest first"
    )
    subparsers.add_parser(
        "headers",
        parents=[inbox_parser],
        help="compare pending headers with the configured columns",
    )
    subparsers.add_parser(
        "state",
        parents=[inbox_parser],
        help="list which files are consumed, archived or pending",
    )
    subparsers.add_parser(
        "explain", parents=[inbox_parser], help="say why pending files can't be loaded"
    )
    subparsers.add_parser(
        "retire",
        parents=[common_parser],
        help="move deleted tenants' rows out of the history",
    )
    subparsers.add_parser(
        "reports",
        parents=[common_parser],
        help="rewrite every enabled tenant's waste report",
    )
    history_parser = subparsers.add_parser(
        "export-history",
        parents=[common_parser],
        help="deliver whole histories as CSV pieces",
    )
    history_parser.add_argument("--piece-rows", type=int, default=PIECE_ROWS)
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    registry = read_registry(spark, args.settings, strict=not args.lenient)
    initial_history_df = (
        spark.read.parquet(args.opening_history) if args.opening_history else None
    )
    workspace = Workspace(spark, args.output, registry.columns, initial_history_df)
    if args.command == "reports":
        return require_written(
            publish_reports(
                workspace.history.read(), registry.recipients, workspace.deliveries
            )
        )
    if args.command == "retire":
        if args.lenient:
            raise SettingsError(
                "retire can't be lenient: a tenant with a skipped document would pass for deleted"
            )
        retire_deleted_tenant_rows(registry.tenants, workspace)
        return retirement_totals(registry.tenants, workspace)
    if args.command == "export-history":
        return deliver_history(
            workspace.history.read(), registry, workspace.deliveries, args.piece_rows
        )

    inbox = FolderStore(spark, args.inbox)
    inbox.require_root()
    state = InboxState(spark, inbox, workspace.root)
    if args.command == "headers":
        return state.header_findings(registry)
    if args.command == "state":
        return state.overview(registry)
    if args.command == "explain":
        return ClaimedBatch.of(
            inbox, state.pending(registry.enabled), registry
        ).reasons()
    sql_history = (
        SqlHistory(Database(spark, args.jdbc_url), registry.columns)
        if args.jdbc_url
        else None
    )
    run = InboxRun(
        inbox, registry, workspace, args.at or datetime.now(UTC), sql_history
    )
    if args.command == "manual":
        return run_for_names(run, args.names)
    return drain(run) if args.command == "drain" else run_daily(run)
