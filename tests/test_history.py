"""Tests for history loads: upsert precedence, id assignment and idempotency."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tarebook.columns import ColumnList, FeedColumn
from tarebook.history.store import HistoryStore
from tarebook.operators.schema import MissingColumnsError
from tarebook.queries import loads
from tarebook.queries.outputs import open_workspace
from tarebook.queries.sql import expand_sql_references
from tarebook.session import APPENDS_PER_REWRITE, BUCKET_ROWS
from tarebook.sources.tables import Tables
from tests.builders import assert_same_rows, connect_duckdb, collect_sorted_rows

COLUMNS = ColumnList(
    (FeedColumn("A", "A", "int"), FeedColumn("Key", "TapahtumaId", max_length=3))
)
BATCH_SCHEMA = "tenant string, tapahtumaid string, a bigint, modified_at timestamp_ntz, drop_id bigint"
EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)


@pytest.mark.parametrize("appends_per_rewrite", [0, 1, 30])
def test_out_of_order_merge_keeps_latest_version_and_preserves_id(
    spark, tmp_path, appends_per_rewrite
):
    session = spark.newSession()
    session.conf.set(APPENDS_PER_REWRITE.key, appends_per_rewrite)
    store = HistoryStore(session, str(tmp_path), COLUMNS)

    def merge(*rows):
        merge_no = store.merge(session.createDataFrame(rows, BATCH_SCHEMA))
        return collect_sorted_rows(
            store.read_with_actions(merge_no), "tapahtumaid", "id", "a", "action"
        )

    merge(("t", "1", 10, LATE, 5), ("t", "2", 20, LATE, 5))
    second_batch = [
        ("t", "1", 11, EARLY, 9),
        ("t", "2", None, LATE, 6),
        ("t", "2 ", 30, EARLY, 9),
    ]
    assert merge(*second_batch) == [
        ("1", 1, 10, "kept"),
        ("2 ", 3, 30, "inserted"),
        ("2", 2, None, "updated"),
    ]
    rows_before = collect_sorted_rows(store.read())
    merge(*second_batch)
    assert collect_sorted_rows(store.read()) == rows_before
    assert store.read().columns == [
        "tenant",
        "id",
        "tapahtumaid",
        "a",
        "modified_at",
        "drop_id",
    ]
    assert store.table.read().count() == (6 if appends_per_rewrite == 30 else 3)


def test_small_merge_writes_only_batch_rows(spark, tmp_path):
    initial_df = spark.range(1, 1000).selectExpr(
        "concat('t', id % 7) AS tenant", "id", "string(id) AS tapahtumaid"
    )
    store = HistoryStore(spark, str(tmp_path), COLUMNS, initial_df)
    store.create()
    files_before = set(store.table.read().inputFiles())
    store.merge(
        spark.createDataFrame(
            [("t1", "8", 5, LATE, 1), ("t1", "new", 6, LATE, 1)], BATCH_SCHEMA
        )
    )

    added_files = set(store.table.read().inputFiles()) - files_before
    assert spark.read.parquet(*added_files).count() == 2
    assert store.read().count() == 1000
    assert collect_sorted_rows(store.read_tenant("t1").dropna(), "id", "a") == [
        (8, 5),
        (996, 6),
    ]


def test_single_tenant_merges_read_and_compact_only_its_bucket(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS.key, 500)
    session.conf.set(APPENDS_PER_REWRITE.key, 2)
    initial_df = session.range(4000).selectExpr(
        "concat('t', id % 40) AS tenant", "id", "string(id) AS tapahtumaid"
    )
    store = HistoryStore(session, str(tmp_path), COLUMNS, initial_df)
    store.create(enforce_columns=False)
    bucket = store.table.read_buckets({store.table.bucket_of("t1")})
    bucket_rows = bucket.count()
    other_files = set(store.table.read().inputFiles()) - set(bucket.inputFiles())
    assert len(store.table.buckets) == 8 and bucket_rows <= 1000
    # Truncate the other buckets' files so that reading any of them fails.
    for uri in other_files:
        Path(urlparse(uri).path).write_bytes(b"")

    for value in range(3):
        store.merge(
            session.createDataFrame([("t1", "1", value, LATE, value)], BATCH_SCHEMA)
        )
    active_files = set(store.table.read().inputFiles())
    assert (
        other_files < active_files
        and session.read.parquet(*active_files - other_files).count() == bucket_rows
    )
    assert collect_sorted_rows(store.read_tenant("t1").dropna(), "id", "a") == [(1, 2)]


def test_batch_missing_merge_key_is_rejected_before_any_write(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path), COLUMNS)
    with pytest.raises(MissingColumnsError, match="tapahtumaid"):
        store.merge(spark.createDataFrame([], BATCH_SCHEMA).drop("tapahtumaid"))
    assert not store.table.exists()


def test_table_creation_and_schema_evolution_are_idempotent(spark, tmp_path):
    rows = [("t", 1, "😀😀😀", 5), ("t", 2, "long", 6)]
    initial_df = spark.createDataFrame(
        rows, "tenant string, id int, tapahtumaid string, a int"
    )
    store = HistoryStore(spark, str(tmp_path), COLUMNS, initial_df)
    store.create()
    initial_snapshot = store.table.snapshot

    evolved_store = HistoryStore(
        spark, str(tmp_path), COLUMNS.widened([FeedColumn("C", "C")]), initial_df
    )
    for _ in range(2):
        evolved_store.create()
        evolved_store.widen()
    assert (
        evolved_store.table.snapshot.number,
        evolved_store.table.snapshot.folders,
    ) == (initial_snapshot.number + 1, initial_snapshot.folders)
    assert collect_sorted_rows(evolved_store.read(), "tapahtumaid", "a", "c") == [
        ("😀😀😀", 5, None)
    ]
    assert collect_sorted_rows(store.refused.read(), "tapahtumaid", "refused_for") == [
        ("long", "tapahtumaid")
    ]


def test_replay_loads_drops_accepted_by_corrected_settings_and_quarantines_the_rest(
    spark, awkward_dir, tmp_path
):
    replayed = loads.replay_rejected_drops(spark, awkward_dir, tmp_path).collect()

    def run_reference_validation(connection):
        statuses = connection.sql(
            expand_sql_references(
                "WITH @clean_backlog SELECT drop_id, (tenant, verdict) FROM verdicts"
            )
        )
        rows = connection.sql(
            expand_sql_references("WITH @clean_backlog FROM clean_rows")
        )
        return (
            dict(statuses.fetchall()),
            rows.select(
                "modified_at, drop_id, (tenant, tapahtumaid), paino"
            ).fetchall(),
        )

    workspace = open_workspace(Tables(spark, awkward_dir), tmp_path)
    corrected_conn = connect_duckdb(awkward_dir)
    corrected_conn.from_arrow(workspace.tenants.read().toArrow()).create_view("tenants")
    (old_statuses, old_rows), (new_statuses, new_rows) = run_reference_validation(
        connect_duckdb(awkward_dir)
    ), run_reference_validation(corrected_conn)
    rejected_ids = [
        drop_id for drop_id, (_, status) in old_statuses.items() if status != "accepted"
    ]
    recovered = [row for row in new_rows if row[1] in rejected_ids]
    latest_drop_by_event = {
        event: drop_id
        for _, drop_id, event, weight in sorted(old_rows + recovered)
        if weight != 0
    }
    recovered_counts = Counter(row[1] for row in recovered)
    latest_counts = Counter(latest_drop_by_event.values())

    assert any(row.winning_rows for row in replayed)
    assert_same_rows(
        replayed,
        [
            (
                n,
                *old_statuses[n],
                new_statuses[n][1],
                recovered_counts[n],
                latest_counts[n],
            )
            for n in rejected_ids
        ],
    )
    quarantined = workspace.quarantine.read()
    assert dict(collect_sorted_rows(quarantined.files, "drop_id", "verdict")) == {
        n: new_statuses[n][1] for n in rejected_ids if not recovered_counts[n]
    }
    assert (
        quarantined.rows.count()
        == quarantined.rows.select("drop_id", "row_no").distinct().count()
    )
    assert_same_rows(
        collect_sorted_rows(workspace.loaded_drops.read(), "drop_id"),
        {(row[1],) for row in old_rows + recovered},
    )
