"""Tests for the contents of files delivered to tenant destinations."""

import csv
import io
import json
import re
from collections import Counter

import pytest

from tarebook.queries import deliveries
from tarebook.queries.sql import expand_sql_references, load_sql
from tarebook.sinks.files import DeliveryError
from tests.builders import (
    base_columns,
    drop,
    connect_duckdb,
    read_files_recursively,
    record,
    stored,
    tenant,
)


def get_columns_except(*names):
    return [
        column["output_name"]
        for column in base_columns()
        if column["output_name"] not in names
    ]


def test_multipart_exports_match_reference_sql(finely_cut, awkward_dir, tmp_path):
    manifest = deliveries.deliver_exports(finely_cut, awkward_dir, tmp_path).collect()
    reference_sql = """WITH @clean_backlog, @export_lines
        SELECT drop_id, string_agg(line || chr(10), '' ORDER BY line_no) FROM export_lines GROUP BY drop_id"""
    texts = dict(
        connect_duckdb(awkward_dir).sql(expand_sql_references(reference_sql)).fetchall()
    )

    shared_drops_sql = """SELECT drop_id, rtrim(destination_container, '/') AS container FROM drop_files
        JOIN (FROM tenants WHERE enabled QUALIFY count(*) OVER (PARTITION BY rtrim(destination_container, '/')) > 1)
        USING (tenant) ORDER BY modified_at, drop_id"""
    by_drop = {row.drop_id: row for row in manifest}
    shared_drops = connect_duckdb(awkward_dir).sql(shared_drops_sql).fetchall()
    shared_exports = {
        (container, by_drop[n].export_name): by_drop[n]
        for n, container in shared_drops
        if n in by_drop
    }
    files = [*manifest, *shared_exports.values()]
    expected = [
        (row.export_name, texts[row.drop_id].encode(row.charset, "replace"))
        for row in files
    ]
    assert sorted(
        (path.split("/")[-1], content)
        for path, content in read_files_recursively(tmp_path).items()
    ) == sorted(expected)
    for row in manifest:
        if row.export_name.endswith(".json"):
            assert len(json.loads(texts[row.drop_id])) == row.exported_rows


def test_charsets_quoting_and_shared_destinations(spark, make_tables, tmp_path):
    settings = dict(
        destination_container="out",
        exclude_columns=get_columns_except("Paino", "Viite"),
    )
    tables = make_tables(
        tenants=[
            tenant("latin", file_encoding="ISO-8859-1", **settings),
            tenant(
                "windows", file_encoding="windows-1252", file_format="json", **settings
            ),
            tenant("unknown", file_encoding="ebcdic", **settings)
            | {"destination_container": "/./out//"},
        ],
        drops=[
            drop(
                drop_id,
                name,
                [record("z", parmark='ä€😀;"'), record("a", tappaino="3")],
            )
            for drop_id, name in enumerate(["latin", "windows", "unknown"])
        ],
    )
    deliveries.deliver_exports(spark, tables.folder, tmp_path)
    name = "tapahtumat_2025-06-01_1500"
    assert read_files_recursively(tmp_path / "out") == {
        f"{name}.csv": 'Paino;Viite\n1.5;"ä€😀;"""\n3.0;\n'.encode(),
        f"{name}.json": b'[{"Paino":1.500,"Viite":"\xe4\x80?;\\""}\n,{"Paino":3.000,"Viite":null}\n]\n',
        f"tenant=latin/{name}.csv": b'Paino;Viite\n1.5;"\xe4??;"""\n3.0;\n',
        f"tenant=unknown/{name}.csv": 'Paino;Viite\n1.5;"ä€😀;"""\n3.0;\n'.encode(),
        f"tenant=windows/{name}.json": b'[{"Paino":1.500,"Viite":"\xe4\x80?;\\""}\n,{"Paino":3.000,"Viite":null}\n]\n',
    }


def test_chunked_history_export_round_trips(finely_cut, make_tables, tmp_path):
    notes = [f'note;"{number}"\n' for number in range(25)]
    tables = make_tables(
        tenants=[
            tenant("a", exclude_columns=get_columns_except("Pvm", "Paino", "Viite")),
            tenant("off", enabled=False),
        ],
        history=[
            stored(name, 10 * n, f"e{-n}", viite=note)
            for name in ("a", "off")
            for n, note in enumerate(notes)
        ],
    )
    deliveries.export_full_history(finely_cut, tables.folder, tmp_path, piece_rows=10)
    chunks = {
        re.sub(r"_\d+T\d+Z", "", path): list(
            csv.reader(io.StringIO(content.decode()), delimiter=";")
        )
        for path, content in read_files_recursively(tmp_path).items()
    }
    rows = [["2024-01-01", "1.0", note] for note in notes]
    assert chunks == {
        f"a-out/historia_00000{n + 1}.csv": [
            ["Pvm", "Paino", "Viite"],
            *rows[10 * n : 10 * n + 10],
        ]
        for n in range(3)
    }


def test_published_reports_match_reference_sql_and_overwrite_only_old_report(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "a-out").mkdir()
    for name in ("esrs_report.json", "other.txt"):
        (tmp_path / "a-out" / name).write_text("old")
    documents = {
        row.tenant: row
        for row in deliveries.publish_report_documents(
            spark, awkward_dir, tmp_path
        ).collect()
    }

    written_files = read_files_recursively(tmp_path)
    assert written_files.pop("a-out/other.txt") == b"old"
    shared_path_tenants = [
        name
        for name, row in documents.items()
        if row.report_path == "shared/esrs_report.json"
    ]
    last_tenant = max(shared_path_tenants, key=lambda name: f"{name}.json")
    assert (
        written_files.pop("shared/esrs_report.json")
        == f"{documents[last_tenant].report_json}\n".encode()
    )
    assert sorted(written_files.values()) == sorted(
        f"{row.report_json}\n".encode() for row in documents.values()
    )
    assert documents["extras"].report_path == "shared/esrs_report.json"
    assert "off" not in documents
    assert json.loads(documents["xml"].report_json)["reportingPeriod"] is None
    for name, hazardous, *metrics, period in (
        connect_duckdb(awkward_dir).sql(load_sql("waste_report")).fetchall()
    ):
        if name in documents:
            report = json.loads(documents[name].report_json)
            sections = report["wasteByHazardousness"][
                "hazardous" if hazardous else "nonHazardous"
            ]
            assert [
                value for section in sections.values() for value in section.values()
            ] == metrics
            assert (
                documents[name]["hazardous_pct" if hazardous else "non_hazardous_pct"]
                == metrics[-1]
            )
            assert (
                report["reportingPeriod"] == documents[name].reporting_period == period
            )


def test_unwritable_destination_raises_after_other_deliveries_complete(
    spark, make_tables, tmp_path
):
    (tmp_path / "a-out").write_text("a file where the folder should be")
    with pytest.raises(DeliveryError, match="a-out/esrs_report.json"):
        deliveries.publish_report_documents(
            spark, make_tables(tenants=[tenant("a"), tenant("b")]).folder, tmp_path
        )
    assert "b-out/esrs_report.json" in read_files_recursively(tmp_path)


def test_repeated_history_exports_use_distinct_file_prefixes(
    spark, make_tables, tmp_path
):
    tables = make_tables(
        tenants=[tenant("a")], history=[stored("a", n, f"e{n}") for n in range(10)]
    )
    for rows_per_file in (3, 10):
        deliveries.export_full_history(spark, tables.folder, tmp_path, rows_per_file)
    rows_by_delivery = Counter()
    for path, content in read_files_recursively(tmp_path).items():
        rows_by_delivery[path.rpartition("_")[0]] += content.count(b"\n") - 1
    assert list(rows_by_delivery.values()) == [10, 10]


def test_newly_shared_report_path_is_overwritten(spark, make_tables, tmp_path):
    def read_disposal_tonnes(path):
        report = json.loads((tmp_path / path / "esrs_report.json").read_text())
        return report["wasteByHazardousness"]["nonHazardous"]["totalWasteGenerated"][
            "disposal"
        ]

    for names, tonnes in ((["a"], "1"), (["a", "a-b"], "7")):
        tenants = [tenant(name, destination_container="out") for name in names]
        tables = make_tables(
            tenants=tenants,
            history=[stored("a", 1, "e", paino=tonnes, tuoteryhma="KAA")],
        )
        deliveries.publish_report_documents(spark, tables.folder, tmp_path)
    assert list(
        map(read_disposal_tonnes, ["out", "out/tenant=a", "out/tenant=a-b"])
    ) == [7, 7, 0]
