"""Tests that streams recover from a failure between a batch's writes and its checkpoint, and retract corrected values."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tarebook.feed.drops import Drops
from tarebook.queries.outputs import open_workspace
from tarebook.streaming import ingest
from tarebook.streaming.deliveries import InboxDeliveries
from tarebook.streaming.landing import DropLandingZone, LandingZone
from tarebook.streaming.monitors import RECORD_SCHEMA, DailyTonnage, FeedQualityMonitor
from tests.builders import (
    block,
    build_csv_bytes,
    drop,
    build_inbox_file,
    record,
    collect_sorted_rows,
    stored,
    tenant,
)


def stop(*_):
    raise RuntimeError("stopped on purpose")


def test_ingest_replays_uncommitted_batch_and_ignores_late_stale_drop(
    spark, make_tables, tmp_path, monkeypatch
):
    tables = make_tables(
        tenants=[tenant("a")],
        history=[
            stored("a", 1, "e", tuoteryhma="KAA"),
            stored("untouched", 1, "e", tuoteryhma="KAA"),
        ],
        drops=[
            drop(1, "a", [record("e", tappaino="5", typtryhma="AS", tapjkoodi="*")]),
            drop(2, "a", [record("e", parconcern="999")]),
            drop(3, "a", [record("e", tappaino="7")], modified_at=datetime(2025, 1, 1)),
        ],
    )
    workspace = open_workspace(tables, tmp_path)
    backlog = tables.backlog
    landing_zone = DropLandingZone(
        spark, str(tmp_path / "landing"), backlog.rows.schema
    )

    def land_and_ingest(condition):
        landing_zone.put(
            Drops(backlog.files.filter(condition), backlog.rows.filter(condition))
        )
        ingest.start_ingest(
            landing_zone, tables.registry, workspace, keep_figures=True
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(workspace, "refresh_figures", stop)
        land_and_ingest("drop_id < 3")
    land_and_ingest("drop_id = 3")

    assert collect_sorted_rows(workspace.history.read(), "tenant", "id", "drop_id") == [
        ("a", 1, 1),
        ("untouched", 1, None),
    ]
    figures_df = workspace.figures.read().filter("disposal != 0")
    assert collect_sorted_rows(
        figures_df, "tenant", "hazardous", "disposal", "reporting_period"
    ) == [
        ("a", True, 5, "2025-01-02 - 2025-01-02"),
        ("untouched", False, 1, "2024-01-01 - 2024-01-01"),
    ]
    quarantined = workspace.quarantine.read()
    assert (
        collect_sorted_rows(quarantined.files, "drop_id", "verdict"),
        quarantined.rows.count(),
    ) == ([(2, "foreign_group")], 2)


def test_correction_retracts_old_daily_total_once_when_batch_is_replayed(
    spark, make_tables, tmp_path, monkeypatch
):
    backlog = make_tables(
        drops=[
            drop(1, "a", [record("e"), record("e", tappvm="3.1.2025", tappaino="4")])
        ]
    ).backlog
    monitor = DailyTonnage(spark, str(tmp_path), lambda: backlog.files)
    monitor.handle(backlog.rows.filter("row_no < 3"), 0)
    assert collect_sorted_rows(monitor.totals.read()) == [
        ("a", date(2025, 1, 2), 1, 1.5, 0)
    ]

    correction_df = backlog.rows.filter("row_no = 3")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(monitor.totals, "replace_buckets", stop)
        monitor.handle(correction_df, 1)
    for _ in range(2):
        monitor.handle(correction_df, 1)
    assert collect_sorted_rows(monitor.totals.read()) == [
        ("a", date(2025, 1, 3), 1, 4, 0)
    ]


def test_quality_monitor_skips_replayed_batch(spark, make_tables, tmp_path):
    tables = make_tables(
        tenants=[tenant("a")],
        drops=[drop(1, "a", [record(None), record("e", parconcern="9")])],
    )
    for _ in range(2):
        monitor = FeedQualityMonitor(
            spark, str(tmp_path), lambda: tables.backlog.files, lambda: tables.tenants
        )
        monitor.handle(tables.backlog.rows, 0)
    assert collect_sorted_rows(monitor.totals.read()) == [
        ("a", date(2025, 5, 26), 2, 1, 1, 0, 0)
    ]


def test_processing_time_trigger_picks_up_new_files(spark, make_tables, tmp_path):
    backlog = make_tables(drops=[drop(1, "a", [record("e"), record("f")])]).backlog
    landing_zone = LandingZone(spark, str(tmp_path / "landing"), RECORD_SCHEMA)
    monitor = DailyTonnage(spark, str(tmp_path / "monitor"), lambda: backlog.files)
    landing_zone.put(backlog.rows.filter("row_no < 3"))
    query = monitor.start(landing_zone.stream(), every="1 second")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(monitor.totals.read(), "weighings") == [(1,)]
        landing_zone.put(backlog.rows.filter("row_no = 3"))
        # The first call may return early if a trigger listed the folder just before the new file landed.
        for _ in range(2):
            query.processAllAvailable()
        assert collect_sorted_rows(monitor.totals.read(), "weighings") == [(2,)]
    finally:
        query.stop()


@pytest.mark.parametrize("kind", [DailyTonnage, FeedQualityMonitor])
def test_early_arriving_records_are_counted_after_drop_is_registered(
    spark, make_tables, tmp_path, monkeypatch, kind
):
    tables = make_tables(
        drops=[drop(drop_id, "a", [record(f"e{drop_id}")]) for drop_id in (1, 2, 3)]
    )
    backlog, registered_ids = tables.backlog, [1]
    extra_args = [lambda: tables.tenants] * (kind is FeedQualityMonitor)
    monitor = kind(
        spark,
        str(tmp_path),
        lambda: backlog.files.filter(backlog.files.drop_id.isin(registered_ids)),
        *extra_args,
    )
    monitor.handle(backlog.rows.filter("drop_id < 3"), 0)
    assert collect_sorted_rows(monitor.totals.read(), kind.counter) == [(1,)]

    registered_ids += [2, 3]
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(monitor.totals, "replace_buckets", stop)
        monitor.handle(backlog.rows.filter("drop_id = 3"), 1)
    monitor.handle(backlog.rows.filter("drop_id = 3"), 1)
    monitor.handle(backlog.rows.limit(0), 2)
    assert collect_sorted_rows(monitor.totals.read(), kind.counter) == [(3,)]


def test_unwritable_destination_defers_its_file_without_blocking_others(
    spark, make_tables, tmp_path
):
    inbox_files = [
        build_inbox_file(f"{name}/1.csv", build_csv_bytes([record("e")]))
        for name in "ab"
    ]
    tables = make_tables(tenants=[tenant("a"), tenant("b")], inbox=inbox_files)
    deliveries = InboxDeliveries(spark, str(tmp_path), tables.registry)
    blocking_file = block(tmp_path / "deliveries/a-out")
    deliveries.handle(tables.inbox.table, 0)
    (delivered_file,) = tmp_path.glob("deliveries/b-out/*")
    initial_mtime = delivered_file.stat().st_mtime_ns
    assert collect_sorted_rows(deliveries.ledger.read(), "tenant") == [("b",)]

    blocking_file.unlink()
    deliveries.handle(tables.inbox.table.limit(0), 1)
    assert collect_sorted_rows(deliveries.ledger.read(), "tenant", "exported_rows") == [
        ("a", 1),
        ("b", 1),
    ]
    assert (
        len(list(tmp_path.glob("deliveries/a-out/*"))) == 1
        and delivered_file.stat().st_mtime_ns == initial_mtime
    )
    assert deliveries.held.read().isEmpty()


def test_file_in_ledger_is_not_redelivered(spark, make_tables, tmp_path):
    content = build_csv_bytes([record("e")])
    tables = make_tables(
        tenants=[tenant("a")],
        inbox=[
            build_inbox_file("a/1.csv", content),
            build_inbox_file("a/2.csv", content),
        ],
    )
    deliveries = InboxDeliveries(spark, str(tmp_path), tables.registry)

    def deliver_and_get_mtimes():
        deliveries.handle(tables.inbox.table, 0)
        return {
            path.name: path.stat().st_mtime_ns
            for path in (tmp_path / "deliveries/a-out").iterdir()
        }

    initial_mtimes = deliver_and_get_mtimes()
    assert len(initial_mtimes) == 2
    assert deliver_and_get_mtimes() == initial_mtimes
    assert deliveries.ledger.read().count() == 2
