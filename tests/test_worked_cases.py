"""Tests for historical and cross-tenant reports, using small hand-checkable inputs."""

from datetime import date, datetime

import pytest

from tarebook.queries import audits, feed, loads, reports
from tests.builders import drop, record, collect_sorted_rows, stored, tenant

MARCH, APRIL, MAY = (datetime(2025, month, 1) for month in (3, 4, 5))


@pytest.fixture
def corrected(make_tables):
    """Build tables where a stored 2 t landfill event is corrected to 5 t hazardous, resent unchanged, then zeroed."""
    correction = record(
        "e", tappaino="5", tappvm="1.1.2024", typtryhma="KAA", tapjkoodi="*"
    )
    batches = {
        MARCH: [correction],
        APRIL: [correction, record("f")],
        MAY: [correction | {"tappaino": "0"}],
    }
    drops = [
        drop(9 - timestamp.month, "a", records, modified_at=timestamp)
        for timestamp, records in batches.items()
    ]
    history = [stored("a", 1, "e", paino="2", tuoteryhma="KAA")]
    return make_tables(tenants=[tenant("a")], history=history, drops=drops).folder


def test_correction_restates_hazardous_and_non_hazardous_annual_totals(
    spark, corrected
):
    result_df = reports.report_restatements(spark, corrected)
    assert collect_sorted_rows(
        result_df, "report_year", "hazardous", "disposal_before", "disposal_after"
    ) == [
        (2024, False, 2, 0),
        (2024, True, 0, 5),
    ]


def test_report_after_each_drop_retracts_superseded_rows(spark, corrected):
    result_df = reports.report_after_each_drop(spark, corrected)
    assert collect_sorted_rows(
        result_df, "drop_id", "hazardous", "weighings", "disposal"
    ) == [
        (4, False, 1, 0),
        (4, True, 1, 5),
        (5, False, 1, 0),
        (5, True, 1, 5),
        (6, False, 0, 0),
        (6, True, 1, 5),
    ]


def test_event_versions_adds_version_only_on_change(spark, corrected):
    result_df = loads.event_versions(spark, corrected)
    assert collect_sorted_rows(
        result_df,
        "tapahtumaid",
        "version_no",
        "valid_from",
        "valid_to",
        "is_current",
        "paino",
    ) == [
        ("e", 1, None, MARCH, False, 2),
        ("e", 2, MARCH, None, True, 5),
        ("f", 1, APRIL, None, True, 1.5),
    ]


def test_late_arrival_profile_counts_first_arrival_of_new_events(spark, make_tables):
    dates = {
        "stored": "1.1.2020",
        "early": "3.3.2025",
        "prompt": "28.2.2025",
        "late": "29.1.2025",
        "undated": "x",
    }
    first_drop = drop(
        2,
        "a",
        [record(event_id, tappvm=day) for event_id, day in dates.items()],
        modified_at=MARCH,
    )
    second_drop = drop(1, "a", [record("prompt", tappvm="1.1.2020")], modified_at=APRIL)
    tables = make_tables(
        drops=[first_drop, second_drop], history=[stored("a", 1, "stored")]
    )
    assert collect_sorted_rows(feed.late_arrival_profile(spark, tables.folder)) == [
        ("a", 4, 1, 1, 1, 1, 31, 31)
    ]


def test_recycling_trend_fills_missing_months_and_uses_rolling_12_month_window(
    spark, make_tables
):
    history = [
        stored(
            "a", 1, "e", pvm=date(2023, 12, 31), paino="4", materiaalihyotyaste="50"
        ),
        stored(
            "a", 2, "f", pvm=date(2024, 12, 1), paino="1", materiaalihyotyaste="100"
        ),
    ]
    actual = sorted(
        row[1:]
        for row in reports.recycling_trend(
            spark, make_tables(history=history).folder
        ).collect()
    )
    assert actual == [
        (date(2023, 12, 1), 4, 2, 4, 4, 50),
        *((date(2024, month, 1), 0, 0, 0, 4, 50) for month in range(1, 12)),
        (date(2024, 12, 1), 1, 1, 1, 1, 100),
    ]


def test_receiving_site_flows_deduplicates_weighings_across_tenants(spark, make_tables):
    history = [
        stored(
            "a", 1, "e", vopkoodi="07", paino="2", ewckoodi="*", vastaanottopaikka="Pit"
        ),
        stored("b", 1, "e", vopkoodi="07", paino="100", vastaanottopaikka="Pit"),
        stored(
            "b",
            2,
            "f",
            vopkoodi="07",
            paino="3",
            tuoteryhma="VI",
            vastaanottopaikka="Heap",
        ),
        stored("b", 3, "g", vopkoodi="7", paino=None),
    ]
    assert collect_sorted_rows(
        reports.receiving_site_flows(spark, make_tables(history=history).folder)
    ) == [
        ("07", None, 2024, "Heap", 2, 2, 5, 2, 3),
        ("7", None, 2024, None, 1, 1, 0, 0, 0),
    ]


def test_site_spellings_match_transitively_within_same_address(spark, make_tables):
    sites = [
        ("Mill", "x"),
        (" MILLS ", "x"),
        ("Hills", "x"),
        ("Hills", "x"),
        ("Mole", "x"),
        ("Mill", "y"),
    ]
    history = [
        stored("a", n, f"e{n}", tyhjennyskohde=name, osoite=address)
        for n, (name, address) in enumerate(sites)
    ]
    result_df = audits.match_site_spellings(spark, make_tables(history=history).folder)
    assert collect_sorted_rows(
        result_df, "osoite", "tyhjennyskohde", "canonical_name", "site_weighings"
    ) == [
        ("x", " MILLS ", "Hills", 4),
        ("x", "Hills", "Hills", 4),
        ("x", "Mill", "Hills", 4),
        ("x", "Mole", "Mole", 1),
        ("y", "Mill", "Mill", 1),
    ]
