"""Tests for the column list and tenant settings documents. The malformed documents are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, when

from tarebook.columns import ColumnList, FeedColumn
from tarebook.queries.settings import preview_settings_changes, read_tenant_documents
from tarebook.sources.settings import SettingsError, apply_documents, read_documents
from tests.builders import (
    build_settings_json,
    connect_duckdb,
    collect_sorted_rows,
    tenant,
)

VALID_DOCUMENT = build_settings_json("a")
DOCUMENTS_BY_STATUS = {
    "ok": [
        VALID_DOCUMENT,
        f"\n {VALID_DOCUMENT}\n",
        build_settings_json("a", exclude_columns=None),
        VALID_DOCUMENT.replace("{", '{"enabled": 1, ', 1),
    ],
    "corrupt": [
        "",
        VALID_DOCUMENT[:-1],
        VALID_DOCUMENT + VALID_DOCUMENT,
        f"[{VALID_DOCUMENT}]",
        "null",
        VALID_DOCUMENT.replace("100", "NaN"),
        "[" * 100_000,
    ],
    "invalid": [
        "{}",
        build_settings_json("a", note="x"),
        VALID_DOCUMENT.replace('"extra_columns": null, ', ""),
        *(
            build_settings_json("a", konserni=group_ids)
            for group_ids in ("100", [1.0], [True], [None], [2**63], None)
        ),
        *(
            build_settings_json("a", extra_columns=extra_columns)
            for extra_columns in ([], {"A": None}, {"A": {"name": "B"}})
        ),
        build_settings_json(
            "a", extra_columns={"A": {"name": "B", "dtype": "float", "decimals": "2"}}
        ),
        build_settings_json("a", enabled="true"),
        build_settings_json("a", exclude_columns=[1]),
    ],
}


def test_malformed_documents_are_flagged_and_raise_only_in_strict_mode(
    spark, make_tables
):
    texts_by_path = {
        f"customer_config/{status}/{i}.JSON": text
        for status, examples in DOCUMENTS_BY_STATUS.items()
        for i, text in enumerate(examples)
    }
    tables = make_tables(
        documents=[
            *texts_by_path.items(),
            ("other/a.json", VALID_DOCUMENT),
            ("customer_config/a.json.bak", VALID_DOCUMENT),
        ]
    )
    rows = read_tenant_documents(spark, tables.folder).collect()
    assert {row.doc_path: row.status for row in rows} == {
        path: path.split("/")[1] for path in texts_by_path
    }
    assert all(set(row[2:]) == {None} for row in rows if row.status != "ok")
    assert all(row[-3:] == ([], [], []) for row in rows if row.status == "ok")
    with pytest.raises(SettingsError, match="corrupt/0.JSON is corrupt"):
        read_tenant_documents(spark, tables.folder, strict=True)


def test_parsing_sample_documents_preserves_values_and_order(spark, sample_dir):
    texts_by_path = dict(
        connect_duckdb(sample_dir)
        .sql("SELECT doc_path, doc_text FROM tenant_documents")
        .fetchall()
    )
    valid_rows = (
        read_tenant_documents(spark, sample_dir).filter("status = 'ok'").collect()
    )
    assert any(len(row.extra_sources) > 1 for row in valid_rows)
    for row in valid_rows:
        settings = json.loads(texts_by_path[row.doc_path])
        extra_columns = settings["extra_columns"] or {}
        assert (row.tenant, row.enabled, row.konserni) == (
            settings["name"],
            settings["enabled"],
            settings["konserni"],
        )
        assert (row.extra_sources, row.extra_names) == (
            list(extra_columns),
            [entry["name"] for entry in extra_columns.values()],
        )


def test_latest_valid_document_upserts_its_tenant(make_tables):
    texts_by_name = {
        "1": build_settings_json("a", konserni=[1]),
        "2": build_settings_json("a", konserni=[2]),
        "3": "{",
    }
    texts_by_name |= {
        "4": build_settings_json("new", konserni=[4]),
        "5": build_settings_json("new", konserni=[5]),
    }
    tables = make_tables(
        tenants=[tenant("a", exclude_columns=["Hinta"]), tenant("b")],
        documents=[
            (f"customer_config/{name}.json", text)
            for name, text in texts_by_name.items()
        ],
    )
    saved_at_override = when(
        col("doc_path").contains("1"), lit(datetime(2030, 1, 1)).cast("timestamp_ntz")
    )
    documents_df = read_documents(tables.settings).withColumn(
        "saved_at", saved_at_override.otherwise(col("saved_at"))
    )
    updated_tenants = collect_sorted_rows(
        apply_documents(tables.tenants, documents_df),
        "tenant",
        "konserni",
        "exclude_columns",
    )
    assert updated_tenants == [("a", [1], []), ("b", [100], None), ("new", [5], [])]


def test_preview_lists_only_changed_settings(spark, make_tables):
    extra_columns = {"A": {"name": "Ä", "dtype": "int"}}
    texts_by_name = {
        "same": build_settings_json("same", exclude_columns=[]),
        "edited": build_settings_json(
            "edited", enabled=False, konserni=[100, 7], extra_columns=extra_columns
        ),
        "broken": build_settings_json("broken", enabled="no"),
        "new": build_settings_json("new"),
    }
    tables = make_tables(
        tenants=[tenant(name) for name in ("same", "edited", "broken", "unsaved")],
        documents=[
            (f"customer_config/{name}.json", text)
            for name, text in texts_by_name.items()
        ],
    )
    changes = collect_sorted_rows(preview_settings_changes(spark, tables.folder))
    assert changes[:3] == [
        ("edited", "enabled", "true", "false"),
        (
            "edited",
            "extra_columns",
            "[]",
            '[{"source_name":"A","output_name":"Ä","dtype":"int"}]',
        ),
        ("edited", "konserni", "[100]", "[100,7]"),
    ]
    assert [(name, old_value) for name, _, old_value, _ in changes[3:]] == [
        ("new", None)
    ] * 8


def test_column_list_preserves_document_order_and_appends_only_new_columns():
    base_columns = {
        "B": {"name": "TapahtumaId", "dtype": "string", "length": 9},
        "A": {"name": "W.kg", "dtype": "float"},
    }
    columns = ColumnList.from_document(json.dumps({"base_columns": base_columns}))
    extended_columns = columns.widened(
        [FeedColumn("A", "Other"), FeedColumn("C", "C", "int")]
    )
    assert [(column.stored, column.sql_type) for column in extended_columns] == [
        ("tapahtumaid", "string"),
        ("w_kg", "double"),
        ("c", "bigint"),
    ]
    assert columns.event_id.max_length == 9


@pytest.mark.parametrize("text", ["", "{}", '{"base_columns": {}}'])
def test_empty_column_list_raises(text):
    with pytest.raises(ValueError, match="empty"):
        ColumnList.from_document(text)
