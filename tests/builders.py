"""Builders for small test input tables. All names, sites and numbers are synthetic."""

import json
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

TABLE_NAMES = (
    "base_columns",
    "tenants",
    "tenant_documents",
    "run_requests",
    "inbox_files",
    "drop_files",
    "drop_rows",
    "weighing_history",
    "tenant_renames",
)
NOON = datetime(2025, 6, 1, 12)


def _get_sample_path(name):
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{name}.parquet"


@cache
def base_columns():
    return sorted(
        pq.read_table(_get_sample_path("base_columns")).to_pylist(),
        key=lambda column: column["ordinal"],
    )


def build_full_header():
    return [
        *(column["source_name"] for column in base_columns()),
        "TAPAuto",
        "TAPAstiat",
        "TAPMatka",
    ]


def extra(source_name, output_name, dtype="string", decimals=None):
    return dict(
        source_name=source_name, output_name=output_name, dtype=dtype, decimals=decimals
    )


def tenant(name, **settings):
    defaults = dict(
        enabled=True, konserni=[100], file_format="csv", file_encoding="utf-8"
    )
    containers = dict(source_container=f"{name}/", destination_container=f"{name}-out/")
    return {"tenant": name, **defaults, **containers, **settings}


def build_settings_json(name, **settings):
    """Serialize a tenant's settings to a JSON string."""
    fields = {"extra_columns": None, **tenant(name, **settings)}
    return json.dumps({"name": fields.pop("tenant"), **fields})


def record(event_id, **fields):
    return {
        "tapweightguid": event_id,
        "parconcern": "100",
        "tappvm": "2.1.2025",
        "tappaino": "1,5",
        **fields,
    }


def drop(drop_id, name, body, **overrides):
    """Build a drop with a separator row of dashes followed by ``body``, or no records if ``body`` is ``None``."""
    separator_row = {source.lower(): "---" for source in build_full_header()}
    metadata = dict(
        drop_id=drop_id,
        tenant=name,
        file_name="x.csv",
        modified_at=NOON,
        header_names=build_full_header(),
    )
    return {
        **metadata,
        **overrides,
        "records": [] if body is None else [separator_row, *body],
    }


def build_csv_bytes(body, header=None, line_end="\n"):
    """Return CSV bytes containing a header, a separator row and the records."""

    def quote_field(field):
        return (
            '"' + field.replace('"', '""') + '"'
            if set(field) & set(';"\r\n')
            else field
        )

    header = build_full_header() if header is None else header
    lines = [
        header,
        ["---"] * len(header),
        *([fields.get(name.lower()) or "" for name in header] for fields in body),
    ]
    return "".join(
        ";".join(map(quote_field, line)) + line_end for line in lines
    ).encode("iso-8859-1", "replace")


def build_inbox_file(path, content, modified_at=NOON):
    return dict(file_path=path, modified_at=modified_at, file_bytes=content)


def stored(name, row_id, event_id, **values):
    """Build a weighing history row. Numeric values may be passed as strings."""
    row = {
        "tenant": name,
        "id": row_id,
        "tapahtumaid": event_id,
        "pvm": date(2024, 1, 1),
        "paino": "1",
        **values,
    }
    decimal_columns = {
        column["output_name"].lower()
        for column in base_columns()
        if column["dtype"] == "float"
    }
    return {
        key: Decimal(value) if key in decimal_columns and value is not None else value
        for key, value in row.items()
    }


def write_tables(
    folder,
    tenants=(),
    drops=(),
    history=(),
    inbox=(),
    documents=(),
    requests=(),
    renames=(),
):
    """Write all input tables using the sample tables' schemas and return the folder path."""
    rows_by_table = {
        "base_columns": base_columns(),
        "tenants": tenants,
        "tenant_documents": [
            dict(doc_path=path, saved_at=NOON, doc_text=text)
            for path, text in documents
        ],
        "run_requests": [
            dict(request_id=request_id, requested_at=NOON, name_list=names)
            for request_id, names in enumerate(requests, 1)
        ],
        "inbox_files": [
            {"file_id": file_id, **file} for file_id, file in enumerate(inbox, 1)
        ],
        "drop_files": drops,
        "drop_rows": [
            {"drop_id": drop_file["drop_id"], "row_no": row_no, **fields}
            for drop_file in drops
            for row_no, fields in enumerate(drop_file["records"], 1)
        ],
        "weighing_history": history,
        "tenant_renames": [
            dict(rename_id=rename_id, renamed_at=NOON, old_name=old, new_name=new)
            for rename_id, (old, new) in enumerate(renames, 1)
        ],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), pq.read_schema(_get_sample_path(name))),
            folder / f"{name}.parquet",
        )
    return str(folder)


def connect_duckdb(folder):
    """Return a DuckDB connection with each input table in the folder registered as a view."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted by ``repr`` for a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def assert_same_rows(actual, expected):
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    unexpected = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:2]}\n{len(missing)} lacking: {missing[:2]}"


def read_files_recursively(folder):
    """Return the bytes of every file under a folder, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def block(path):
    """Create a file where a directory is expected, so that writes under that path fail."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("a file where the folder should be")
    return path
