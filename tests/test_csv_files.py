"""Test CSV parsing against Python's csv module across file stores and block sizes."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, isnotnull

from tarebook.columns import ColumnList, FeedColumn
from tarebook.session import BLOCK_BYTES
from tarebook.sinks.files import copy_files
from tarebook.sources.csv_files import read_csv_files, read_headers
from tarebook.sources.file_stores import FolderStore, TableStore
from tarebook.sources.unpacking import UnpackedStore
from tarebook.streaming.landing import FILE_SCHEMA
from tests.builders import (
    NOON,
    assert_same_rows,
    read_files_recursively,
    collect_sorted_rows,
)

COLUMNS = ColumnList(tuple(FeedColumn(name, name) for name in "ABC"))
RAW_NAMES = COLUMNS.raw_names


def generate_random_files():
    """Generate random CSV contents keyed by path, with many files deliberately malformed."""
    rng = random.Random(1)
    headers = ["A;B;C;D;E\n", '\r\nC;"A";A;"x\ny";;\r\n', "B\n", ""]
    fragments = [
        "x",
        "ä",
        " ",
        ";",
        ";",
        "\n",
        "\n",
        "\r\n",
        '"',
        '""',
        '"a\nb"',
        ';"\n\n\n\n\n\n\n\n\n;"',
    ]
    texts = (
        rng.choice(headers) + "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        for _ in range(300)
    )
    return {
        f"{i % 7}/_f{i}.csv": text.encode("iso-8859-1") for i, text in enumerate(texts)
    }


def parse_with_python_csv(content):
    """Return the records parsed by Python's csv module, or None if the file is malformed."""
    *rows, sentinel = filter(
        None,
        csv.reader(
            io.StringIO(content.decode("iso-8859-1") + "\nEND", ""), delimiter=";"
        ),
    )
    if sentinel != ["END"] or not rows or any(len(row) > len(rows[0]) for row in rows):
        return None
    padded_rows = (row + [""] * len(rows[0]) for row in rows[1:])
    return [
        [
            (row[rows[0].index(name)] if name in rows[0] else "") or None
            for name in RAW_NAMES
        ]
        for row in padded_rows
    ]


def table_store(spark, files, folder):
    rows = [(file_id, path, NOON, files[path]) for file_id, path in enumerate(files)]
    return TableStore(spark.createDataFrame(rows, FILE_SCHEMA))


def folder_store(spark, files, folder):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return FolderStore(spark, str(folder))


@pytest.mark.parametrize("block_bytes", [5, 1 << 20])
@pytest.mark.parametrize("make_store", [table_store, folder_store])
def test_random_files_are_parsed_and_copied_exactly(
    spark, tmp_path, make_store, block_bytes
):
    session = spark.newSession()
    files = generate_random_files()
    session.conf.set(BLOCK_BYTES.key, block_bytes)
    store = make_store(session, files, tmp_path / "in")
    files_df = store.files().withColumns(
        {"drop_id": col("file_path"), "path": col("file_path")}
    )
    parsed = read_csv_files(store, files_df, COLUMNS)

    expected = {path: parse_with_python_csv(content) for path, content in files.items()}
    assert 50 < sum(records is None for records in expected.values()) < 250
    assert_same_rows(
        parsed.files.select("drop_id", isnotnull("defect")).collect(),
        [(path, records is None) for path, records in expected.items()],
    )
    assert_same_rows(
        parsed.sound_rows.collect(),
        [
            (path, row_no, *row)
            for path, rows in expected.items()
            for row_no, row in enumerate(rows or [], 1)
        ],
    )
    copy_files(store, files_df, str(tmp_path / "out"))
    assert read_files_recursively(tmp_path / "out") == files


def test_file_deleted_after_listing_does_not_affect_other_files(finely_cut, tmp_path):
    store = folder_store(
        finely_cut,
        {"small": b"A\n1", "large": b"A\n" * 2000, "kept": b"A\n1"},
        tmp_path,
    )
    files_df = store.files().withColumn("drop_id", col("file_path"))
    (tmp_path / "small").unlink()
    (tmp_path / "large").unlink()
    defects = collect_sorted_rows(
        read_csv_files(store, files_df, COLUMNS).files, "drop_id", "defect"
    )
    assert defects == [("kept", None), ("large", "unreadable"), ("small", "unreadable")]


def test_unpacking_avoids_file_path_collisions(spark, tmp_path):
    paths = [
        "a/x.csv",
        "a/x.csv",
        "a//x.csv",
        "a/x.csv/y.csv",
        "../x.csv",
        "\0/" + "ä" * 300 + "/x.csv",
    ]
    rows = [
        (file_id, path, NOON, str(file_id).encode())
        for file_id, path in enumerate(paths)
    ]
    store = UnpackedStore(
        TableStore(spark.createDataFrame(rows, FILE_SCHEMA)), str(tmp_path / "tree")
    )
    assert (
        collect_sorted_rows(
            store.blocks(store.files(), 100),
            "file_id",
            "file_path",
            "modified_at",
            "content",
        )
        == rows
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["tree"]


@pytest.mark.parametrize("make_store", [table_store, folder_store])
def test_header_extending_past_initial_read_is_not_truncated(
    spark, tmp_path, make_store
):
    long_name = "x\n" * 3000
    files = {
        "late": b"\n" * 5000 + b"A;B\n1",
        "long": f'A;"{long_name}"\n1'.encode(),
        "short": b"A\r\n" + b"1\n" * 5000,
    }
    store = make_store(spark, files, tmp_path)
    headers_df = read_headers(
        store, store.files().withColumn("drop_id", col("file_path"))
    )
    assert collect_sorted_rows(headers_df) == [
        ("late", ["A", "B"]),
        ("long", ["A", long_name]),
        ("short", ["A"]),
    ]
