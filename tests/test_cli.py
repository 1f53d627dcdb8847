"""Test the CLI on local directories with custom base columns and a customer-specific extra column."""

import json
import os

import pytest

from tarebook import cli
from tests.builders import build_csv_bytes, build_settings_json, collect_sorted_rows

TEXT_COLUMNS = {
    "Key": "TapahtumaId",
    "PARConcern": "Konserni",
    "Day": "Pvm",
    "Group": "Tuoteryhma",
    "Code": "EWCkoodi",
}
NUMERIC_COLUMNS = {
    "Weight": "Paino",
    "Material": "Materiaalihyotyaste",
    "Energy": "Energiahyotyaste",
}
SOURCE_RECORD = {
    "key": "e",
    "parconcern": "100",
    "day": "2.1.2025",
    "weight": "2,5",
    "material": "40",
    "route no.": "07",
}
DROP_CSV = build_csv_bytes(
    [SOURCE_RECORD], ["Route no.", *TEXT_COLUMNS, *NUMERIC_COLUMNS]
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Create the settings and inbox files, and return a function that runs a CLI command against them."""
    columns = {
        source: {"name": name, "dtype": "string"}
        for source, name in TEXT_COLUMNS.items()
    }
    columns |= {
        source: {"name": name, "dtype": "float", "decimals": 2}
        for source, name in NUMERIC_COLUMNS.items()
    }
    settings = build_settings_json(
        "öljy",
        file_format="json",
        extra_columns={"Route no.": {"name": "Reitti", "dtype": "int"}},
        exclude_columns=[
            "Konserni",
            "Tuoteryhma",
            "EWCkoodi",
            "Materiaalihyotyaste",
            "Energiahyotyaste",
        ],
    )
    files_oldest_first = {
        "settings/main_config.json": json.dumps({"base_columns": columns}).encode(),
        "settings/customer_config/öljy.json": settings.encode(),
        "inbox/öljy/empty.csv": b"",
        "inbox/öljy/jäte 1.CSV": DROP_CSV,
    }
    for mtime_offset, (path, content) in enumerate(files_oldest_first.items()):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
        os.utime(tmp_path / path, (0, 1e9 + mtime_offset))

    def run_command(*args, inbox="inbox"):
        folders = {"settings": "settings", "output": "output", "inbox": inbox}
        exit_code = cli.main(
            [
                *args,
                *(
                    f"--{option}={tmp_path / name}"
                    for option, name in folders.items()
                    if name
                ),
            ]
        )
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_command


def test_invalid_settings_or_missing_inbox_fail_before_writing(run, tmp_path):
    assert run("daily", inbox="inbxo") == (
        2,
        f"tarebook: There is no folder {tmp_path}/inbxo\n",
    )
    (tmp_path / "settings/customer_config/cut-off.json").write_text("{")
    assert run("reports", inbox=None) == (
        2,
        "tarebook: customer_config/cut-off.json is corrupt\n",
    )
    assert not (tmp_path / "output").exists()
    assert run("reports", "--lenient", inbox=None)[0] == 0


def test_reads_and_validates_files_with_many_extra_columns_configured(run, tmp_path):
    extra_columns = {
        f"Extra {i}": {"name": f"E{i}", "dtype": "float"} for i in range(10_001)
    }
    (tmp_path / "settings/customer_config/wide.json").write_text(
        build_settings_json("wide", extra_columns=extra_columns)
    )
    (tmp_path / "inbox/wide").mkdir()
    (tmp_path / "inbox/wide/1.csv").write_bytes(
        build_csv_bytes(
            [SOURCE_RECORD | {"extra 7": "x"}],
            ["Extra 7", *TEXT_COLUMNS, *NUMERIC_COLUMNS],
        )
    )
    exit_code, output = run("daily")
    assert (exit_code, json.loads(output)["success"], json.loads(output)["failed"]) == (
        1,
        1,
        1,
    )
    assert json.loads(run("explain")[1]).keys() == {"result", "bad_number", "malformed"}


def test_check_commands_account_for_processed_and_archived_files(spark, run, tmp_path):
    def run_and_collect(command, *columns):
        return collect_sorted_rows(
            spark.read.parquet(json.loads(run(command)[1])["result"]), *columns
        )

    input_file = tmp_path / "inbox/öljy/jäte 1.CSV"
    input_file.write_bytes(DROP_CSV.replace(b"Route no.", b"Unknown"))
    run("daily")
    assert run_and_collect("headers", "file_path") == [("öljy/empty.csv",)]
    os.utime(input_file, (0, 2e9))
    assert ("jäte 1.CSV", "already_archived") in run_and_collect(
        "state", "file_name", "archive_state"
    )
    input_file.write_bytes(DROP_CSV)
    assert ("jäte 1.CSV", "name_reused") in run_and_collect(
        "state", "file_name", "archive_state"
    )
