"""Tests for renaming and retiring tenants: equivalence with a sequential replay, and failure recovery."""

import random
from collections import defaultdict

import pytest

from tarebook.history.store import HistoryStore
from tarebook.plans.renaming import TenantRenamer
from tarebook.plans.workspace import Workspace
from tarebook.queries import loads
from tarebook.queries.outputs import open_workspace
from tarebook.registry.renames import plan_renames
from tarebook.reports.figures import tenant_figures
from tarebook.sources.tables import Tables
from tests.builders import (
    connect_duckdb,
    collect_sorted_rows,
    stored,
    tenant,
    write_tables,
)


def stop(*_):
    raise RuntimeError("stopped on purpose")


def replay_tenant_changes(input_dir):
    """Apply renames sequentially and return the expected registry and each row's former tenant and ID.

    The ID is None if the row must be assigned a new one.
    """
    connection = connect_duckdb(input_dir)
    rows_by_tenant = defaultdict(dict)
    registry = dict(
        connection.sql("SELECT tenant, source_container FROM tenants").fetchall()
    )
    for name, event_id, row_id in connection.sql(
        "SELECT tenant, tapahtumaid, id FROM weighing_history"
    ).fetchall():
        rows_by_tenant[name][event_id] = name, row_id
    renames = connection.sql(
        "SELECT old_name, new_name FROM tenant_renames ORDER BY renamed_at, rename_id"
    )
    for names in renames.fetchall():
        old_name, new_name = ((name or "").strip().lower() for name in names)
        if (
            old_name
            and new_name
            and old_name != new_name
            and not (old_name in registry and new_name in registry)
        ):
            if old_name in registry:
                registry[new_name] = registry.pop(old_name)
            moved_rows = {
                event_id: (row[0], None if rows_by_tenant[new_name] else row[1])
                for event_id, row in rows_by_tenant.pop(old_name, {}).items()
            }
            rows_by_tenant[new_name] = moved_rows | rows_by_tenant[new_name]
    return registry, {
        (name, event_id): row
        for name, tenant_rows in rows_by_tenant.items()
        for event_id, row in tenant_rows.items()
    }


@pytest.mark.parametrize("inputs", ["sample", "random"])
def test_renames_match_sequential_replay(spark, sample_dir, tmp_path, inputs):
    rng = random.Random(3)
    names = [f"ö{number}" for number in range(30)]
    input_dir = (
        sample_dir
        if inputs == "sample"
        else write_tables(
            tmp_path,
            tenants=map(tenant, names[:12]),
            history=[
                stored(name, 3 * n, f"e{n}")
                for name in names[6:20]
                for n in rng.sample(range(9), 3)
            ],
            renames=[
                rng.choices([*names, None, " ", " Ö1\t"], k=2) for _ in range(120)
            ],
        )
    )
    expected_registry, expected = replay_tenant_changes(input_dir)
    actual = {
        row[0:3:2]: row
        for row in loads.rename_tenant_history(
            spark, input_dir, tmp_path / "out"
        ).collect()
    }
    assert {key: row.former_tenant for key, row in actual.items()} == {
        key: row[0] for key, row in expected.items()
    }
    assert len({row[:2] for row in actual.values()}) == len(actual)
    max_id_by_tenant = defaultdict(int)
    for (name, _), (_, row_id) in expected.items():
        max_id_by_tenant[name] = max(max_id_by_tenant[name], row_id or 0)
    for key, (_, row_id) in expected.items():
        assert (
            actual[key].id > max_id_by_tenant[key[0]]
            if row_id is None
            else actual[key].id == row_id
        )
    workspace = open_workspace(Tables(spark, input_dir), tmp_path / "out")
    assert (
        dict(
            collect_sorted_rows(workspace.tenants.read(), "tenant", "source_container")
        )
        == expected_registry
    )
    assert collect_sorted_rows(workspace.figures.read()) == collect_sorted_rows(
        tenant_figures(workspace.history.read())
    )


def test_conflict_free_connected_component_is_resolved_without_replay(
    spark, make_tables, monkeypatch
):
    def fail_if_called(_):
        raise AssertionError("the family went to one task")

    monkeypatch.setattr("tarebook.registry.renames._replay", fail_if_called)
    rng = random.Random(4)
    names = [f"n{number}" for number in range(16)]
    rename_pairs = [rng.sample(names, 2) for _ in range(30)] + list(
        zip(names[:8], names[8:])
    )
    sources_by_tenant = {name: [name] for name in names[:12]}
    for old_name, new_name in rename_pairs:
        sources_by_tenant[new_name] = sources_by_tenant.get(
            new_name, []
        ) + sources_by_tenant.pop(old_name, [])
    expected = sorted(
        (source, name, rank)
        for name, sources in sources_by_tenant.items()
        for rank, source in enumerate(sources)
    )

    renames_df = spark.read.parquet(
        f"{make_tables(renames=rename_pairs).folder}/tenant_renames.parquet"
    )
    registered_tenants_df, history_tenants_df = (
        spark.range(count).selectExpr("concat('n', id) AS tenant") for count in (1, 12)
    )
    plan = plan_renames(renames_df, registered_tenants_df, history_tenants_df).collect()
    assert [row.refusal for row in plan if row.kind == "rename"] == [None] * len(
        rename_pairs
    )
    assert [row[3:5] for row in plan if row.kind == "settings"] == [expected[0][:2]]
    expected_moves = [
        (source, name, rank)
        for source, name, rank in expected
        if sources_by_tenant[name] != [name]
    ]
    assert sorted(row[3:] for row in plan if row.kind == "rows") == expected_moves


def test_name_swap_recovers_from_failures_and_is_idempotent(
    spark, make_tables, tmp_path, monkeypatch
):
    tables = make_tables(
        tenants=[tenant("a"), tenant("b")],
        history=[stored("a", 1, "e"), stored("b", 5, "e"), stored("gone", 9, "e")],
        renames=[
            ("a", "b"),
            ("a", "x"),
            ("b", "a"),
            ("x", "b"),
            ("gone", "a"),
            ("", "a"),
        ],
    )
    for target_class, method_name in (
        (HistoryStore, "replace_tenants"),
        (Workspace, "refresh_figures"),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="on purpose"
        ):
            patch.setattr(target_class, method_name, stop)
            loads.rename_tenant_history(spark, tables.folder, tmp_path)
    for _ in range(2):
        history_df = loads.rename_tenant_history(spark, tables.folder, tmp_path)
        assert collect_sorted_rows(history_df, "tenant", "id", "former_tenant") == [
            ("a", 5, "b"),
            ("b", 1, "a"),
        ]
    renamer = TenantRenamer(open_workspace(tables, tmp_path))
    assert collect_sorted_rows(renamer.refused, "rename_id", "refusal") == [
        (1, "both_registered"),
        (6, "blank_name"),
    ]
    assert collect_sorted_rows(renamer.superseded.read(), "former_tenant", "id") == [
        ("gone", 9)
    ]


def test_empty_renames_and_history_return_no_rows(spark, make_tables):
    assert loads.rename_tenant_history(spark, make_tables().folder).collect() == []


def test_retiring_tenants_recovers_from_failure_without_data_loss_or_duplicates(
    spark, make_tables, tmp_path, monkeypatch
):
    history = [stored(name, 1, "e", paino="2") for name in ("a-b", "a_b", "off")]
    tables = make_tables(
        tenants=[tenant("a-b"), tenant("off", enabled=False)], history=history
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(HistoryStore, "replace_tenants", stop)
        loads.retire_deleted_tenants(spark, tables.folder, tmp_path)
    for _ in range(2):
        assert collect_sorted_rows(
            loads.retire_deleted_tenants(spark, tables.folder, tmp_path)
        ) == [
            ("a-b", False, 1, 0, 2, 0),
            ("a_b", True, 0, 1, 0, 2),
            ("off", False, 1, 0, 2, 0),
        ]
