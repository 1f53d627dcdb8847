"""Tests for waste report metrics against hand-computed values, and for the main jobs' query plans."""

import json
import re
from datetime import date

import pytest

from tarebook.operators.schema import MissingColumnsError
from tarebook.queries import audits, feed, reports, settings
from tarebook.reports.figures import tenant_figures
from tarebook.sinks.report_documents import report_documents
from tests.builders import stored, tenant

# Day of January 2024, product group, waste code, tonnes, material %, energy %.
WEIGHINGS = [
    (1, "MET", "20 01 40", "10", "60", "40"),
    (2, "KAA", "20 03 01", "4", "0", "0"),
    (3, "VI", "17 06 04", "2", "25", "25"),
    (4, "KAA", "20 03 01", "1", "80", "40"),
    (5, None, None, "2", "50", "0"),
    (6, "MET", "20 01 40", "8", "50", None),
    (None, "MET", "20 01 40", None, "100", "0"),
    (8, "MET", "20 01 40", "-1", "100", "0"),
    (9, "AS", "17 06 05*", "3", "0", "100"),
]
EXPECTED_REPORT = {
    "reportingPeriod": "2024-01-01 - 2024-01-09",
    "unit": "tonnes",
    "wasteByHazardousness": {
        "nonHazardous": {
            "totalWasteGenerated": {"recovery": 10.0, "disposal": 7.0},
            "recovery": {
                "preparationForReuse": 0.0,
                "recycling": 11.3,
                "otherRecoveryOperations": 4.9,
            },
            "disposal": {
                "incineration": 0.0,
                "landfilling": 4.0,
                "otherDisposalOperations": 2.0,
            },
            "nonRecycled": {"weight": 10.9, "percentage": 64.12},
        },
        "hazardous": {
            "totalWasteGenerated": {"recovery": 0.0, "disposal": 3.0},
            "recovery": {
                "preparationForReuse": 0.0,
                "recycling": 0.0,
                "otherRecoveryOperations": 3.0,
            },
            "disposal": {
                "incineration": 0.0,
                "landfilling": 3.0,
                "otherDisposalOperations": 0.0,
            },
            "nonRecycled": {"weight": 6.0, "percentage": 200.0},
        },
    },
}


def test_report_json_matches_hand_computed_report(make_tables):
    column_names = (
        "tuoteryhma",
        "ewckoodi",
        "paino",
        "materiaalihyotyaste",
        "energiahyotyaste",
    )
    history = [
        stored(
            "a",
            number,
            f"e{number}",
            pvm=day and date(2024, 1, day),
            **dict(zip(column_names, values)),
        )
        for number, (day, *values) in enumerate(WEIGHINGS)
    ]
    tables = make_tables(tenants=[tenant("a")], history=history)
    report_json = (
        report_documents(tables.history, tables.registry.recipients).first().report_json
    )
    assert report_json == json.dumps(EXPECTED_REPORT, separators=(",", ":"))


def test_error_lists_missing_input_columns(make_tables):
    with pytest.raises(MissingColumnsError, match="pvm, paino"):
        tenant_figures(make_tables().history.drop("paino", "pvm"))


def capture_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_report_uses_single_scan_pruned_to_seven_columns(spark, sample_dir, capsys):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        capture_query_plan(reports.waste_report(spark, sample_dir), capsys),
    )
    assert read_schema.count(":") == 7


def test_sample_applies_window_group_limit_before_shuffle(spark, sample_dir, capsys):
    assert "row_number(), 25, Partial" in capture_query_plan(
        audits.sample_for_assurance(spark, sample_dir), capsys
    )


@pytest.mark.parametrize(
    "job",
    [
        feed.validate_drops,
        feed.find_bad_values,
        settings.tenant_column_layouts,
        reports.tenant_recycling_ranks,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    finely_cut, sample_dir, capsys, job
):
    plan = capture_query_plan(job(finely_cut, sample_dir), capsys)
    assert not re.findall(r"Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)
