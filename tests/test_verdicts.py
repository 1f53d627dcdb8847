"""Tests for drop verdicts and event ID cleaning, using small hand-checkable inputs."""

from datetime import date
from decimal import Decimal

import pytest

from tarebook.feed.accounting import IntegrityError, verify_clean_rows
from tarebook.feed.drops import Drops
from tarebook.feed.verdicts import judge, verdicts
from tarebook.operators.schema import MissingColumnsError
from tests.builders import (
    drop,
    extra,
    build_full_header,
    record,
    collect_sorted_rows,
    tenant,
)


def test_verdicts_follow_rule_precedence(make_tables):
    invalid_records = [record(None, parconcern="999", tappaino="x")]
    cases = [
        ("skipped", "unknown", None, {}),
        ("skipped", "off", [record("e")], {}),
        ("no_data", "xml", None, {}),
        ("bad_config", "xml", invalid_records, {"header_names": []}),
        ("missing_column", "a", invalid_records, {"header_names": []}),
        ("foreign_group", "a", invalid_records, {}),
        ("foreign_group", "a", [record("e"), record("f", parconcern=None)], {}),
        ("bad_value", "a", [record("e"), record(None, tappaino="x")], {}),
        ("bad_value", "bins", [record("e")], {}),
        ("empty", "a", [], {}),
        ("empty", "a", [record("e"), record("e"), record("NULL")], {}),
        (
            "accepted",
            "a",
            [
                record(
                    "e",
                    parconcern="0100,0",
                    tapastiat="junk that this tenant doesn't ask for",
                )
            ],
            {},
        ),
    ]
    tables = make_tables(
        tenants=[
            *(
                tenant("a"),
                tenant("off", enabled=False),
                tenant("xml", file_format="xml"),
            ),
            tenant("bins", extra_columns=[extra("TAPAstiat", "Astiat", "int")]),
        ],
        drops=[
            drop(drop_id, name, records, **overrides)
            for drop_id, (_, name, records, overrides) in enumerate(cases)
        ],
    )
    actual = dict(
        collect_sorted_rows(
            verdicts(tables.backlog, tables.registry), "drop_id", "verdict"
        )
    )
    assert actual == {drop_id: case[0] for drop_id, case in enumerate(cases)}


@pytest.fixture
def judged(make_tables):
    records = [
        record("x", tappaino="2,5", tappvm="02.12.2023", tapklo="8:5"),
        *(record("twice"), record(""), record("twice")),
        record(" ", tappaino="0,0004", tappvm=None, tapklo="16:30"),
    ]
    drops = [drop(1, "a", records), drop(2, "a", [record("twice", tappaino="NA")])]
    tables = make_tables(tenants=[tenant("a")], drops=drops)
    return judge(tables.backlog, tables.registry)


def test_clean_rows_removes_leading_rows_empty_ids_and_all_rows_with_duplicate_ids(
    judged,
):
    assert collect_sorted_rows(
        judged.clean_rows(), "drop_id", "row_no", "tapahtumaid", "paino", "pvm", "kello"
    ) == [
        (1, 2, "x", Decimal("2.5"), date(2023, 12, 2), "08:05"),
        (1, 6, " ", 0, None, "16:30"),
        (2, 2, "twice", None, date(2025, 1, 2), None),
    ]
    assert collect_sorted_rows(judged.storable_rows(), "tapahtumaid") == [
        ("twice",),
        ("x",),
    ]


def test_verify_clean_rows_reports_drops_with_missing_or_duplicate_rows(judged):
    clean_df = judged.clean_rows()
    verify_clean_rows(judged, clean_df)
    with pytest.raises(
        IntegrityError,
        match="(?s)Drop 1 of a: 4 rows where 2.*2 repeated ids.*Drop 2 of a: 0 rows",
    ):
        verify_clean_rows(judged, clean_df.union(clean_df).filter("drop_id = 1"))


def test_skipped_leading_rows_and_optional_columns_are_configurable(make_tables):
    header = [name for name in build_full_header() if name != "PARMark"]
    raw_drop = drop(1, "a", [], header_names=header) | {
        "records": [record("first"), record("second"), record("third")]
    }
    tables = make_tables(tenants=[tenant("a")], drops=[raw_drop])

    def collect_clean_rows(drops):
        return collect_sorted_rows(
            judge(drops, tables.registry).clean_rows(), "tapahtumaid", "viite"
        )

    lenient_drops = tables.backlog.tolerating_absent("PARMark")
    assert collect_clean_rows(tables.backlog) == []
    assert collect_clean_rows(lenient_drops.with_lead_in(0)) == [
        ("first", None),
        ("second", None),
        ("third", None),
    ]
    assert collect_clean_rows(lenient_drops.with_lead_in(2)) == [("third", None)]


def test_missing_base_column_in_raw_records_raises(make_tables):
    tables = make_tables()
    with pytest.raises(MissingColumnsError, match="tappaino"):
        judge(
            Drops(tables.backlog.files, tables.backlog.rows.drop("tappaino")),
            tables.registry,
        )
