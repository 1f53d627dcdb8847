"""Tests for field parsing, validation and serialization."""

import json
import random
import struct
from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import array, col, isnull, lit

from tarebook.columns import FeedColumn
from tarebook.functions import fields, naming
from tarebook.functions.spelling import CSV, JSON
from tests import awkward

PRICE = FeedColumn("TAPHinta", "Hinta", "float", decimals=2)
DISTANCE = FeedColumn("TAPMatka", "Matka", "float")
BINS = FeedColumn("TAPAstiat", "Astiat", "int64")
DAY = FeedColumn("TAPPvm", "Pvm")
CLOCK = FeedColumn("TAPKlo", "Kello")
CODE = FeedColumn("TAPOJHK", "Kasittelytapa", max_length=3)

PARSING_CASES = {
    PRICE: {
        "1,5": Decimal("1.5"),
        " -1.5 ": Decimal("-1.5"),
        ",5": Decimal("0.5"),
        "12E-3": Decimal("0.01"),
        "0,125": Decimal("0.12"),
        "1,015": Decimal("1.01"),
        "2,675": Decimal("2.68"),
        "-0,004": 0,
        "1e13": 10**13,
        "1e14": None,
        "1 234,5": None,
        "1.234,5": None,
        "1f": None,
        "NULL": None,
        None: None,
    },
    DISTANCE: {
        "0,1": 0.1,
        "1e308": 1e308,
        "1e309": None,
        "Infinity": None,
        "0x1p3": None,
    },
    BINS: {
        "7": 7,
        "-1,9": -1,
        "01000": 1000,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
    },
    DAY: {
        "02.12.2023": date(2023, 12, 2),
        "2.12.2023 8:05": date(2023, 12, 2),
        "2/12/2023": date(2023, 12, 2),
        "2-12-2023": date(2023, 12, 2),
        " 2023-12-02": date(2023, 12, 2),
        "1.1.0001": date(1, 1, 1),
        "31.02.2023": None,
        "2023": None,
        "2023-12-02 08:00": None,
        "1.1.0000": None,
    },
    CLOCK: {
        "8:5": "08:05",
        "08:05:59": "08:05",
        "25:61": "25:61",
        "123:004": "123:04",
        "NaN": None,
        "8": None,
    },
    CODE: {"007": "007", " ": " ", "": None, "N/A": None, "N/A ": "N/A "},
}

VALIDATION_CASES = {
    PRICE: {"1": None, "NA": None, " ": "bad_number", "1e14": "bad_number"},
    BINS: {"1,5": None, None: "bad_integer", "NA": "bad_integer", "x": "bad_integer"},
    DAY: {"29.2.2024": None, "": None, "29.2.2023": "bad_date"},
    CLOCK: {"nAn": None, "8": "bad_time"},
    CODE: {"😀😀😀": None, "abcd": "too_long", "#N/A N/A": None},
    FeedColumn("A", "A", nullable=False): {"x": None, "NULL": "missing_value"},
}


def apply(spark, transform, values, sql_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return dict(df.select("value", transform(col("value"))).collect())


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("column", PARSING_CASES, ids=lambda column: column.output_name)
def test_fields_are_parsed_by_column_type(spark, column, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert (
        apply(session, lambda raw: fields.read(raw, column), PARSING_CASES[column])
        == PARSING_CASES[column]
    )


@pytest.mark.parametrize(
    "column", VALIDATION_CASES, ids=lambda column: column.output_name
)
def test_validation_returns_expected_error_codes(spark, column):
    assert (
        apply(
            spark,
            lambda raw: fields.validation_error(raw, column),
            VALIDATION_CASES[column],
        )
        == VALIDATION_CASES[column]
    )


@pytest.mark.parametrize(
    "column", [PRICE, DISTANCE, FeedColumn("A", "A", "float", decimals=15), DAY, CLOCK]
)
def test_fast_paths_match_full_parsing_and_validation(spark, column):
    rng = random.Random(0)
    tokens = [
        "0",
        "1",
        "02",
        "13",
        "29",
        "31",
        "2023",
        "0000",
        "9" * 13,
        *"..,,--//::; e",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(20_000)}
    texts |= {f"{day}.{month}.2023" for day in range(33) for month in range(14)}
    texts |= {
        *awkward.VALID_NUMBERS,
        *awkward.INVALID_NUMBERS,
        *awkward.VALID_DATES,
        *awkward.INVALID_DATES,
        *awkward.INVALID_TIMES,
    }

    def build_checks(raw):
        parsers_agree = fields.parse_validated(raw, column).eqNullSafe(
            fields.read(raw, column)
        )
        return array(
            fields.all_match_fast_path([(raw, column)]),
            isnull(fields.validation_error(raw, column)),
            parsers_agree,
        )

    results = apply(spark, build_checks, texts)
    assert any(is_fast_path for is_fast_path, _, _ in results.values())
    assert not [
        text
        for text, (is_fast_path, is_valid, _) in results.items()
        if is_fast_path and not is_valid
    ]
    assert not [
        text
        for text, (_, is_valid, parsers_agree) in results.items()
        if is_valid and not parsers_agree
    ]


def test_doubles_are_formatted_with_fewest_digits_and_no_exponent(spark):
    rng = random.Random(0)
    values = [2e23, 1e-7, 1e7, 0.001, 0.1 + 0.2, 5e-324, -1.5, 123456789.0]
    values += [
        value
        for value in struct.unpack("500d", rng.randbytes(4000))
        if np.isfinite(value)
    ]
    expected = {value: np.format_float_positional(value, trim="0") for value in values}
    formatted = apply(
        spark, lambda value: CSV.value(value, DISTANCE), [*values, -0.0, None], "double"
    )
    assert formatted == {**expected, 0.0: "0.0", None: None}


@pytest.mark.parametrize(
    ("decimals", "raw", "in_csv", "in_json"),
    [
        (3, "2,5", "2.5", "2.500"),
        (2, "100", "100.0", "100.00"),
        (0, "20", "20.0", "20"),
        (8, "-0", "0.0", "0.00000000"),
    ],
)
def test_decimals_are_trimmed_in_csv_and_fixed_scale_in_json(
    spark, decimals, raw, in_csv, in_json
):
    column = FeedColumn("A", "A", "float", decimals=decimals)
    formatted = apply(
        spark,
        lambda text: array(
            *(fmt.value(fields.read(text, column), column) for fmt in (CSV, JSON))
        ),
        [raw],
    )
    assert formatted[raw] == [in_csv, in_json]


def test_strings_are_escaped_for_json_and_csv(spark):
    texts = [*filter(None, awkward.TEXT_VALUES), "".join(map(chr, range(0x30)))]
    escaped = apply(spark, lambda text: JSON.escape_controls(JSON.text(text)), texts)
    assert escaped == {text: json.dumps(text, ensure_ascii=False) for text in texts}
    quoted = {'a;"b': '"a;""b"', "a\rb": '"a\rb"', " a,\t": " a,\t"}
    assert apply(spark, CSV.text, quoted) == quoted


def test_export_names_use_helsinki_time_regardless_of_session_timezone(finely_cut):
    timestamps = [
        datetime(2025, 11, 15, 4),
        datetime(2025, 10, 26, 0, 30, tzinfo=UTC),
        datetime(2025, 10, 26, 1, 30, 59),
    ]
    names = finely_cut.range(1).select(
        *(
            naming.export_name(naming.to_utc_timestamp_ntz(ts), lit("CSV"))
            for ts in timestamps
        )
    )
    assert list(names.first()) == [
        "tapahtumat_2025-11-15_0600.csv",
        *["tapahtumat_2025-10-26_0330.csv"] * 2,
    ]
