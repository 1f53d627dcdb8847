"""End-to-end tests of inbox runs: outputs, pending files and failure recovery."""

import re
from datetime import datetime

import pytest

from tarebook.feed.verdicts import ValidatedDrops
from tarebook.plans.daily import run_daily
from tarebook.plans.drain import drain
from tarebook.plans.inbox_run import InboxRun
from tarebook.queries import inbox, loads, runs
from tarebook.queries.outputs import open_workspace
from tests.builders import (
    block,
    build_csv_bytes,
    drop,
    read_files_recursively,
    build_inbox_file,
    record,
    collect_sorted_rows,
    stored,
    tenant,
)

EXPORT_FILENAME = "tapahtumat_2025-11-15_0600.csv"
OLDER_TIMESTAMP = datetime(2025, 1, 1)


@pytest.fixture
def tables(make_tables):
    return make_tables(
        tenants=[
            tenant("a"),
            tenant("b"),
            tenant("c"),
            tenant("idle"),
            tenant("off", enabled=False),
        ],
        history=[stored("a", 7, "e", paino="9")],
        inbox=[
            build_inbox_file(
                "a/new.csv",
                build_csv_bytes(
                    [record("e", tappaino="2"), record("zero", tappaino="0")]
                ),
            ),
            build_inbox_file(
                "a/old.csv",
                build_csv_bytes([record("e", tappaino="3"), record("f")]),
                OLDER_TIMESTAMP,
            ),
            build_inbox_file(
                "b/foreign.csv", build_csv_bytes([record("e", parconcern="999")])
            ),
            build_inbox_file(
                "b/sound.csv", build_csv_bytes([record("e")]), OLDER_TIMESTAMP
            ),
            build_inbox_file("c/only.csv", build_csv_bytes([record("e")])),
            build_inbox_file("off/only.csv", build_csv_bytes([record("e")])),
        ],
        requests=[" A ,c,b"],
    )


def weights(tables, output_dir):
    return collect_sorted_rows(
        open_workspace(tables, output_dir).history.read(),
        "tenant",
        "tapahtumaid",
        "paino",
    )


def test_resumed_run_delivers_and_archives_once_and_next_run_loads_older_file(
    spark, tables, tmp_path
):
    runs.resume_stopped_run(spark, tables.folder, tmp_path)
    delivered_files = read_files_recursively(tmp_path / "deliveries")
    assert set(delivered_files) == {
        f"{name}-out/{file}"
        for name in "ac"
        for file in (EXPORT_FILENAME, "esrs_report.json")
    }
    assert delivered_files[f"a-out/{EXPORT_FILENAME}"].count(b"\n") == 3
    assert set(read_files_recursively(tmp_path / "archive")) == {
        "a/history/new.csv",
        "c/history/only.csv",
    }
    assert weights(tables, tmp_path) == [("a", "e", 2), ("c", "e", 1.5)]

    next_day_df = runs.daily_run(
        spark, tables.folder, tmp_path, datetime(2025, 11, 16, 4)
    )
    assert collect_sorted_rows(
        next_day_df, "tenant", "status", "file_id", "history_tonnes"
    ) == [
        ("a", "success", 2, 4.5),
        ("b", "failed", 3, 0),
        ("c", "no_data", None, 1.5),
        ("idle", "no_data", None, 0),
        ("off", "disabled", None, 0),
    ]
    assert open_workspace(tables, tmp_path).consumed_files.read().count() == 3


def test_failed_delivery_is_retried_twice_without_blocking_other_tenants(
    tables, tmp_path
):
    (tmp_path / "deliveries").mkdir()
    for name in ("a-out", "c-out"):
        (tmp_path / "deliveries" / name).write_text("a file where the folder should be")
    attempts = []

    class RecoveringInboxRun(InboxRun):
        def take_newest(self, tenants_df):
            attempts.append(sorted(row.tenant for row in tenants_df.collect()))
            if len(attempts) == 2:
                (tmp_path / "deliveries" / "a-out").unlink()
            return super().take_newest(tenants_df)

    workspace = open_workspace(tables, tmp_path)
    outcomes_df = run_daily(
        RecoveringInboxRun(tables.inbox, tables.registry, workspace, runs.RUN_AT)
    )
    assert attempts[1:] == [["a", "c"], ["c"]]
    assert collect_sorted_rows(outcomes_df, "tenant", "status", "exported_rows")[
        :3
    ] == [
        ("a", "success", 2),
        ("b", "failed", 0),
        ("c", "failed", 0),
    ]
    assert "c-out" in outcomes_df.filter("tenant = 'c'").first().error
    assert collect_sorted_rows(workspace.consumed_files.read(), "file_path") == [
        ("a/new.csv",)
    ]
    assert list(read_files_recursively(tmp_path / "archive")) == ["a/history/new.csv"]


def test_nothing_is_delivered_or_consumed_if_history_write_fails(tables, tmp_path):
    class FailingStoreInboxRun(InboxRun):
        def store(self, batch):
            raise OSError("history is full")

    with pytest.raises(OSError, match="history is full"):
        run_daily(
            FailingStoreInboxRun(
                tables.inbox,
                tables.registry,
                open_workspace(tables, tmp_path),
                runs.RUN_AT,
            )
        )
    assert {path.split("/")[0] for path in read_files_recursively(tmp_path)} == {
        "rejections"
    }


def test_manual_run_skips_tenants_after_first_failure(spark, tables, tmp_path):
    responses_df = runs.manual_run(spark, tables.folder, tmp_path)
    assert collect_sorted_rows(responses_df) == [
        (1, 1, "a", "success"),
        (1, 2, "b", "Ajo epäonnistui"),
    ]
    assert set(read_files_recursively(tmp_path / "deliveries")) == {
        f"a-out/{EXPORT_FILENAME}",
        "a-out/esrs_report.json",
    }
    assert weights(tables, tmp_path) == [("a", "e", 2)]


def test_drain_upserts_in_load_order_and_consumes_each_file_once(
    spark, tables, tmp_path
):
    runs.drain_inbox(spark, tables.folder, tmp_path)
    assert weights(tables, tmp_path) == [
        ("a", "e", 3),
        ("a", "f", 1.5),
        ("c", "e", 1.5),
    ]
    assert len(read_files_recursively(tmp_path / "deliveries" / "a-out")) == 3
    rerun_df = runs.drain_inbox(spark, tables.folder, tmp_path)
    assert collect_sorted_rows(rerun_df, "file_id", "run_no", "outcome") == [
        (3, 1, "failed"),
        (4, None, "blocked"),
    ]


@pytest.mark.parametrize(
    ("first_load", "run_at"),
    [
        (runs.drain_inbox, runs.RUN_AT),
        (runs.daily_run, OLDER_TIMESTAMP),
        (loads.backfill_history, runs.RUN_AT),
    ],
    ids=["after a drain", "at an earlier instant", "after a later-dated backfill"],
)
def test_correction_always_overwrites_existing_record(
    spark, make_tables, tmp_path, first_load, run_at
):
    inbox_files = [
        build_inbox_file(
            f"a/{i}.csv", build_csv_bytes([record("e", tappaino="3")]), OLDER_TIMESTAMP
        )
        for i in (1, 2)
    ]
    future_drop = drop(
        1, "a", [record("e", tappaino="3")], modified_at=datetime(2030, 1, 1)
    )
    first_load(
        spark,
        make_tables(
            tenants=[tenant("a")], inbox=inbox_files, drops=[future_drop]
        ).folder,
        tmp_path,
    )
    correction_file = build_inbox_file(
        "a/3.csv", build_csv_bytes([record("e", tappaino="99")])
    )
    tables = make_tables(tenants=[tenant("a")], inbox=[*inbox_files, correction_file])
    outcomes_df = runs.daily_run(spark, tables.folder, tmp_path, run_at)
    assert collect_sorted_rows(outcomes_df, "status", "history_tonnes") == [
        ("success", 99)
    ]


def consumed(tables, output_dir):
    return collect_sorted_rows(
        open_workspace(tables, output_dir).consumed_files.read(), "file_path"
    )


@pytest.mark.parametrize(
    "blocked", ["deliveries/a-out", "archive/a", "deliveries/a-out/esrs_report.json/x"]
)
def test_manual_run_aborts_at_tenant_with_unwritable_output(
    spark, make_tables, tmp_path, blocked
):
    inbox_files = [
        build_inbox_file(f"{name}/1.csv", build_csv_bytes([record("e")]))
        for name in "ab"
    ]
    tables = make_tables(
        tenants=[tenant("a"), tenant("b")], inbox=inbox_files, requests=["a,b"]
    )
    block(tmp_path / blocked)
    assert collect_sorted_rows(runs.manual_run(spark, tables.folder, tmp_path)) == [
        (1, 1, "a", "Ajo epäonnistui")
    ]
    assert [
        path
        for path in read_files_recursively(tmp_path)
        if path.startswith(("deliveries", "archive"))
    ] == [blocked]
    assert weights(tables, tmp_path) == consumed(tables, tmp_path) == []


def test_undeliverable_file_blocks_older_files(spark, tables, tmp_path):
    block(tmp_path / "deliveries/a-out")
    outcomes_df = runs.drain_inbox(spark, tables.folder, tmp_path).filter(
        "tenant = 'a'"
    )
    assert collect_sorted_rows(outcomes_df) == [
        ("a", 1, 1, "failed", 0, 0),
        ("a", 2, None, "blocked", 0, 0),
    ]
    assert weights(tables, tmp_path) == [("a", "e", 9), ("c", "e", 1.5)]
    assert consumed(tables, tmp_path) == [("c/only.csv",)]
    assert list(read_files_recursively(tmp_path / "archive")) == ["c/history/only.csv"]


def test_write_failure_after_successful_probe_blocks_older_files(make_tables, tmp_path):
    inbox_files = [
        build_inbox_file(
            f"a/{n}.csv",
            build_csv_bytes([record("e", tappaino=f"{n}00"), record(f"f{n}")]),
        )
        for n in (1, 2, 3)
    ]
    tables = make_tables(
        tenants=[tenant("a"), tenant("b")],
        history=[stored("a", 7, "e", paino="9"), stored("a", 8, "f3", paino="4")],
        inbox=[
            *inbox_files,
            build_inbox_file("b/1.csv", build_csv_bytes([record("e")])),
        ],
    )
    report_path = tmp_path / "deliveries/a-out/esrs_report.json"
    stale_reports = []

    class FailingArchiveInboxRun(InboxRun):
        def deliver(self, batch):
            block(tmp_path / "archive/a/history/2.csv/x")
            delivered = super().deliver(batch)
            stale_reports.append(report_path.read_text())
            return delivered

    outcomes_df = drain(
        FailingArchiveInboxRun(
            tables.inbox, tables.registry, open_workspace(tables, tmp_path), runs.RUN_AT
        )
    )
    assert collect_sorted_rows(
        outcomes_df, "file_path", "run_no", "outcome", "exported_rows", "inserted_rows"
    ) == [
        ("a/1.csv", 1, "archived", 2, 1),
        ("a/2.csv", 2, "failed", 0, 0),
        ("a/3.csv", None, "blocked", 0, 0),
        ("b/1.csv", 1, "archived", 1, 1),
    ]
    assert weights(tables, tmp_path) == [
        ("a", "e", 100),
        ("a", "f1", 1.5),
        ("a", "f3", 4),
        ("b", "e", 1.5),
    ]
    assert consumed(tables, tmp_path) == [("a/1.csv",), ("b/1.csv",)]
    assert report_path.read_text() not in stale_reports


def test_duplicate_clean_row_fails_only_its_tenant_and_records_rejection_reasons(
    spark, tables, tmp_path, monkeypatch
):
    original_kept_records = ValidatedDrops._kept_records
    monkeypatch.setattr(
        ValidatedDrops,
        "_kept_records",
        lambda self: original_kept_records(self).union(
            original_kept_records(self).filter("tenant = 'a'")
        ),
    )
    outcomes_df = runs.daily_run(spark, tables.folder, tmp_path)
    assert collect_sorted_rows(outcomes_df, "tenant", "status")[:3] == [
        ("a", "failed"),
        ("b", "failed"),
        ("c", "success"),
    ]
    assert weights(tables, tmp_path) == [("a", "e", 9), ("c", "e", 1.5)]
    assert not (tmp_path / "deliveries/a-out").exists()
    rejections_df = open_workspace(tables, tmp_path).rejections.read()
    assert collect_sorted_rows(
        rejections_df, "file_path", "reason", "offending_value", "first_row_no"
    ) == [
        ("a/new.csv", "inconsistent", None, None),
        ("b/foreign.csv", "foreign_group", "999", 2),
    ]


def find_plans_scanning_inbox_bytes(plans):
    return [
        plan
        for plan in plans
        if re.search(r"FileScan parquet \[[^]]*file_bytes.*inbox_files", plan)
    ]


def test_inbox_bytes_are_scanned_once_and_filtered_before_any_shuffle(
    spark, tables, tmp_path, written_plans
):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    isolated_spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    runs.daily_run(isolated_spark, tables.folder, tmp_path)
    (fetch_plan,) = find_plans_scanning_inbox_bytes(written_plans)
    assert "Filter" in fetch_plan and "Exchange" not in fetch_plan

    written_plans.clear()
    inbox.audit_inbox_headers(isolated_spark, tables.folder)
    (header_plan,) = find_plans_scanning_inbox_bytes(written_plans)
    assert (
        "substring(file_bytes" in header_plan
        and "regexp_extract_all" not in header_plan
    )
