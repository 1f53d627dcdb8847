"""Tests for how many full rows each job shuffles when its tables exceed Spark's auto-broadcast threshold."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tarebook import session
from tarebook.columns import ColumnList, FeedColumn
from tarebook.feed import accounting
from tarebook.feed.pages import build_keep_masks, count_kept_on_page
from tarebook.history.store import HistoryStore
from tarebook.operators import joins
from tarebook.queries import feed, loads, runs, streams
from tarebook.sources.tables import Tables
from tarebook.storage import snapshots
from tests.builders import (
    build_csv_bytes,
    drop,
    build_inbox_file,
    record,
    collect_sorted_rows,
    stored,
    tenant,
    write_tables,
)

STORED, NEW, CORRECTED = 600, 600, 10
# Each row is shuffled once into its history partition. The margin covers corrections and Bloom filter false positives.
SINGLE_PASS_ROW_LIMIT = STORED + NEW + 100


@pytest.fixture(scope="module")
def outgrown(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    isolated_spark.conf.set("spark.sql.shuffle.partitions", 2)
    return session.configure(isolated_spark)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write synthetic weighings: mostly new events, a few corrections, one duplicate ID and one rejected drop."""
    new_records = [record(f"new-{i}") for i in range(NEW)]
    corrections = [record(f"old-{i}") for i in range(CORRECTED)]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        tenants=[tenant("a")],
        history=[stored("a", i + 1, f"old-{i}") for i in range(STORED)],
        drops=[
            drop(1, "a", new_records[:300]),
            drop(2, "a", new_records[295:]),
            drop(
                3, "a", [*corrections, record("twice"), record("twice", tappaino="2")]
            ),
            drop(4, "a", [record("foreign", parconcern="7")]),
        ],
        inbox=[build_inbox_file("a/x.csv", build_csv_bytes(new_records + corrections))],
    )


def find_full_row_shuffles(plan):
    """Return the shuffles in a physical plan that include the address column, which only full rows have."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return find_full_row_shuffles(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return find_full_row_shuffles(plan.plan())
    children = plan.children()
    child_shuffles = [
        shuffle
        for index in range(children.size())
        for shuffle in find_full_row_shuffles(children.apply(index))
    ]
    is_full_row_shuffle = node_type == "ShuffleExchangeExec" and any(
        name in plan.schema().json() for name in ("osoite", "pardname4")
    )
    return [plan, *child_shuffles] if is_full_row_shuffle else child_shuffles


@pytest.fixture
def shuffled(monkeypatch):
    """Record the number of full rows in each shuffle triggered by a test's Parquet writes."""
    counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_shuffled_rows(writer, *args, **kwargs):
        jdf = writer._df._jdf
        if find_full_row_shuffles(plan := jdf.queryExecution().executedPlan()):
            jdf.collectAsList()
            counts.extend(
                [
                    shuffle.metrics().apply("shuffleRecordsWritten").value()
                    for shuffle in find_full_row_shuffles(plan)
                ]
            )
        elif "stored_as" in writer._df.columns:
            # Subtract these key-only rows, since a merge later shuffles them together with the full rows.
            counts.append(-jdf.count())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_shuffled_rows)
    return counts


@pytest.fixture
def run(outgrown, folder, shuffled, tmp_path):
    """Return a helper that runs a job, writes its result to Parquet and reads it back."""

    def run_and_materialize(job, **options):
        job(outgrown, folder, **options).write.parquet(path := str(tmp_path / "result"))
        return outgrown.read.parquet(path)

    return run_and_materialize


def test_streaming_ingest_shuffles_each_full_row_once(run, shuffled):
    assert run(streams.stream_ingest_upsert, arrivals=2).count() == STORED + NEW
    assert STORED + NEW <= sum(shuffled) <= SINGLE_PASS_ROW_LIMIT


@pytest.mark.parametrize(
    "threshold, limit, is_hinted", [(1, 10, True), (1, 9, False), (-1, 10, False)]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, threshold, limit, is_hinted):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    isolated_spark.conf.set(session.LOOKUP_ROWS.key, limit)
    joined_df = isolated_spark.range(100).join(
        joins.broadcast_if_small(isolated_spark.range(10)), "id"
    )
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_hinted
    assert joined_df.count() == 10


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr(
        "id", "nullif(id % 7, 0) AS a", "string(id div 7) AS b"
    )
    filtered_df = df.filter(
        joins.composite_bloom_filter(df.filter("id < 2000"), ["a", "b"])
    )
    assert filtered_df.filter("id < 2000").count() == 2000
    assert filtered_df.count() < 3500


@pytest.mark.parametrize("lookup_rows", [0, 1000])
def test_new_ids_have_no_gaps_across_ranges_and_between_updates(
    spark, tmp_path, monkeypatch, lookup_rows
):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(session.LOOKUP_ROWS.key, lookup_rows)
    isolated_spark.conf.set(session.BUCKET_ROWS.key, 60)
    monkeypatch.setattr(snapshots, "_TASK_ROWS", 40)
    events_df = isolated_spark.range(210).selectExpr(
        "concat('t', id % 3) AS tenant", "id", "string(1000 + id) AS tapahtumaid"
    )
    columns = ColumnList((FeedColumn("Key", "TapahtumaId"),))
    store = HistoryStore(
        isolated_spark, str(tmp_path), columns, events_df.filter("id % 5 = 0")
    )
    store.merge(
        events_df.selectExpr(
            "tenant",
            "tapahtumaid",
            "NULL AS modified_at",
            "explode(array(1, 2)) AS drop_id",
        )
    )

    expected = []
    max_id_by_tenant = {i % 3: i for i in range(0, 210, 5)}
    for i in range(210):
        max_id_by_tenant[i % 3] += i % 5 > 0
        expected.append(
            (f"t{i % 3}", str(1000 + i), max_id_by_tenant[i % 3] if i % 5 else i, 2)
        )
    assert collect_sorted_rows(
        store.read(), "tenant", "tapahtumaid", "id", "drop_id"
    ) == sorted(expected)


def test_streaming_waste_report_shuffles_each_full_row_once(run, shuffled):
    assert run(streams.stream_waste_report, arrivals=2).count() == 2
    assert sum(shuffled) <= SINGLE_PASS_ROW_LIMIT


def test_backfill_shuffles_each_full_row_once(run, shuffled):
    assert sorted(row.id for row in run(loads.backfill_history).collect()) == list(
        range(1, STORED + NEW + 1)
    )
    assert sum(shuffled) <= SINGLE_PASS_ROW_LIMIT


def test_quarantining_records_shuffles_no_full_rows(run, shuffled):
    reason_counts_df = run(feed.quarantine_records).groupBy("reason").count()
    assert collect_sorted_rows(reason_counts_df) == [
        ("foreign_group", 1),
        ("lead_in", 4),
        ("repeated_key", 2),
    ]
    assert sum(shuffled) == 0


def test_replay_shuffles_each_full_row_once(run, shuffled):
    assert collect_sorted_rows(run(loads.replay_rejected_drops)) == [
        (4, "a", "foreign_group", "foreign_group", 0, 0)
    ]
    assert sum(shuffled) <= SINGLE_PASS_ROW_LIMIT


def test_schema_evolution_shuffles_each_full_row_once(run, shuffled):
    history_df = run(loads.evolve_history_schema)
    assert (history_df.count(), history_df.columns[-2:]) == (
        STORED + NEW,
        ["ajoneuvo", "matka"],
    )
    assert sum(shuffled) <= SINGLE_PASS_ROW_LIMIT


def test_event_versioning_shuffles_only_resent_events(run, shuffled):
    version_counts_df = (
        run(loads.event_versions).groupBy("version_no", "is_current").count()
    )
    assert collect_sorted_rows(version_counts_df) == [
        (1, False, CORRECTED),
        (1, True, STORED + NEW - CORRECTED),
        (2, True, CORRECTED),
    ]
    assert sum(shuffled) <= 50


def test_conflict_detection_shuffles_only_records_with_duplicate_keys(run, shuffled):
    conflicts_df = run(feed.repeated_key_conflicts)
    assert collect_sorted_rows(
        conflicts_df, "tapweightguid", "copies", "differing_columns"
    ) == [("twice", 2, "TAPPaino")]
    assert sum(shuffled) <= 10


def test_resumed_run_shuffles_file_rows_once_per_merge_and_export(run, shuffled):
    assert run(runs.resume_stopped_run).count() == STORED + NEW
    # Two merges, one export, and the versions superseded by the second merge.
    assert sum(shuffled) <= STORED + 4 * (NEW + CORRECTED) + 100


@pytest.mark.parametrize("length, is_hinted", [(10, True), (1000, False)])
def test_wide_columns_count_toward_broadcast_limit(spark, length, is_hinted):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    isolated_spark.conf.set(session.LOOKUP_ROWS.key, 20)
    layouts_df = isolated_spark.range(10).selectExpr(
        "id", f"repeat(string(id), {length}) AS layout"
    )
    joined_df = isolated_spark.range(100).join(
        joins.broadcast_if_small(layouts_df, ["layout"]), "id"
    )
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_hinted


def test_stream_compresses_all_weighing_files_with_zstd(outgrown, folder, monkeypatch):
    codecs = []
    original_write = DataFrameWriter.parquet

    def write_and_record_codecs(writer, path, **options):
        original_write(writer, path, **options)
        if {"tapahtumaid", "tapweightguid"} & set(writer._df.columns):
            footers = map(
                pq.read_metadata, Path(urlparse(path).path).rglob("*.parquet")
            )
            codecs.extend(
                [
                    footer.row_group(0).column(0).compression
                    for footer in footers
                    if footer.num_rows
                ]
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_codecs)
    assert streams.stream_waste_report(outgrown, folder, arrivals=1).count() == 2
    assert set(codecs) == {"ZSTD"}


def count_shuffled_text_rows(plan):
    """Count the rows written by an executed plan's shuffles that include a string column."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return count_shuffled_text_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_shuffled_text_rows(plan.plan())
    children = plan.children()
    child_row_count = sum(
        count_shuffled_text_rows(children.apply(index))
        for index in range(children.size())
    )
    shuffles_strings = (
        node_type == "ShuffleExchangeExec" and '"string"' in plan.schema().json()
    )
    return child_row_count + (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_strings else 0
    )


def test_deduplication_shuffles_only_candidate_duplicate_ids(outgrown, folder):
    masks_df = build_keep_masks(
        Tables(outgrown, folder).backlog, "tapweightguid"
    ).withColumn("kept", count_kept_on_page())
    pages = masks_df.collect()
    assert sum(page.kept for page in pages) == NEW + 5 + CORRECTED + 1
    assert [
        (page.drop_id, page.repeated_rows) for page in pages if page.repeated_rows
    ] == [(3, 2)]
    assert (
        0
        < count_shuffled_text_rows(masks_df._jdf.queryExecution().executedPlan())
        <= 30
    )


def test_deduplication_keeps_distinct_ids_on_hash_collision(
    outgrown, folder, monkeypatch
):
    backlog = Tables(outgrown, folder).backlog
    expected = collect_sorted_rows(build_keep_masks(backlog, "tapweightguid"))
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(7).cast("bigint"))
    assert collect_sorted_rows(build_keep_masks(backlog, "tapweightguid")) == expected


def test_integrity_check_does_not_shuffle_ids_of_valid_rows(
    outgrown, folder, monkeypatch
):
    tables = Tables(outgrown, folder)
    counts = []
    original_check = accounting.integrity_findings

    def check_and_count_shuffled_rows(validated, clean_df):
        findings_df = original_check(validated, clean_df)
        findings_df.collect()
        counts.append(
            count_shuffled_text_rows(findings_df._jdf.queryExecution().executedPlan())
        )
        return findings_df

    monkeypatch.setattr(accounting, "integrity_findings", check_and_count_shuffled_rows)
    assert (
        accounting.validate_for_write(tables.backlog, tables.registry).accepted.count()
        == 3
    )
    assert counts and sum(counts) <= 30


def test_hash_collisions_do_not_mark_drops_inconsistent(outgrown, folder, monkeypatch):
    tables = Tables(outgrown, folder)
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(7).cast("bigint"))
    validated = accounting.validate_for_write(tables.backlog, tables.registry)
    assert collect_sorted_rows(validated.accepted, "drop_id", "kept_rows") == [
        (1, 300),
        (2, 305),
        (3, CORRECTED),
    ]


def test_bloom_filter_at_max_size_has_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MAX_PAGES", 2)
    df = spark.range(100_000).selectExpr(
        "id", "nullif(id % 7, 0) AS a", "string(id div 7) AS b"
    )
    filtered_df = df.filter(
        joins.composite_bloom_filter(df.filter("id < 2500"), ["a", "b"])
    )
    assert filtered_df.filter("id < 2500").count() == 2500
    assert filtered_df.count() < 2500 + 600
