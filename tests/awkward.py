"""Seeded generator for input tables in which nearly every value is an edge case.

All data, including the malformed files and strings, is synthetic.
"""

import random
from datetime import date, datetime, timedelta

from tests.builders import (
    build_csv_bytes,
    build_settings_json,
    drop,
    extra,
    build_full_header,
    build_inbox_file,
    stored,
    tenant,
    write_tables,
)

NULL_VALUES = [None, "", "NA", "#N/A N/A", "nan", "-1.#IND"]
TEXT_VALUES = [
    *NULL_VALUES,
    " ",
    " NA",
    "007",
    "ä€😀",
    'say "hi"',
    '"',
    '""',
    "a;b",
    ";",
    "two\nlines",
    '\r\n";\n"',
    "cr\r",
    "back\\slash",
    "\\u001F",
    "\t\x00\x08\x0b\x1f\x7f",
    "\x81\x85 ",
    "long\n" * 9,
]
VALID_NUMBERS = [
    *NULL_VALUES,
    "0",
    "-0",
    "-0,0004",
    "0,0005",
    "0,125",
    "1,015",
    "2,675",
    "1.5",
    ",5",
    "5,",
    " +7 ",
    "12E-3",
    "1e2",
    "-3,25",
    "100",
    "60",
    "40",
    "33,333333333333336",
    "1e-400",
    "123456,789",
    "0,00001",
]
DISTANCES = [
    *VALID_NUMBERS,
    "2e23",
    "1e-7",
    "12345678,9",
    "0,30000000000000004",
    "-1e21",
    "5e-324",
]
INVALID_NUMBERS = [
    " ",
    "1 000",
    "1.234,5",
    "1d",
    "0x10",
    "inf",
    "1e999",
    "1e14",
    "١",
    "1\n",
    "\t1",
    ".",
    "1;2",
    " NA",
]
VALID_DATES = [
    *NULL_VALUES,
    "2.1.2024",
    "29.02.2024 7:05",
    "31/12/2023",
    "1-1-2025",
    "2022-06-30",
    " 3.3.2025 23:59:59 ",
]
INVALID_DATES = [
    "29.2.2023",
    "31.4.2024",
    "1.13.2024",
    "2024-1-1",
    "1/1/2024 0:00",
    "1.1.24",
    "1.1-2024",
    "0.1.2024",
]
VALID_TIMES = [
    *NULL_VALUES,
    "NAN",
    "8:5",
    "08:05:59",
    "25:61",
    "123:4",
    "000:007",
    " 0:0 ",
    "12:3:x\ny",
    "12:34 ",
]
INVALID_TIMES = ["8", "8:", ":5", "8.05", "8:5x", "-1:00", "12:34\n"]
PRODUCT_GROUPS = [None, "AS", "KAA", "VI", "kaa", "KAA ", "MET", "BIO"]
EWC_CODES = [
    None,
    "20 03 01",
    "200301",
    "17 06 05*",
    "*170605",
    "17 06 04",
    "2003",
    "20 03 01\n",
]
SITES = [
    None,
    "",
    "a",
    "Ab",
    "ab ",
    "abc",
    "A  B",
    "a b",
    "xbc",
    "xbcd",
    "äbc",
    "😀bc",
    "bca",
    "far away",
    "ÄBC",
]
EVENT_IDS = [
    *(f"e{number}" for number in range(60)),
    "E1",
    "e1 ",
    "e1  ",
    " e1",
    " ",
    "ä",
    "Ä",
]

# The same local minute occurs twice when daylight saving time ends in Helsinki.
SENT_TIMESTAMPS = [
    datetime(2025, 10, 26, 0, 30),
    datetime(2025, 10, 26, 1, 30, 59),
    datetime(2025, 3, 30, 1, 0),
]

TENANTS = [
    tenant("norvelma-ketju", konserni=[100, 100, 101]),
    tenant(
        "a-b",
        file_format="JSON",
        file_encoding="Windows-1252",
        konserni=[100, 102],
        source_container="ab//",
    ),
    tenant(
        "a b",
        file_format="json",
        source_container="ab",
        exclude_columns=["Hinta", "osoite", "Nothing"],
    ),
    tenant(
        "a",
        file_encoding="iso-8859-1",
        extra_columns=[extra("TAPMatka", 'K;"m', "float64")],
    ),
    tenant(
        "extras",
        file_format="json",
        file_encoding="utf-16",
        destination_container="shared",
        exclude_columns=["Hidden"],
        extra_columns=[
            extra("TAPMatka", "Mat\\ka\n", "float", 99),
            extra("TAPHinta", "Hinta", "float", 0),
            extra("TAPKasit", "Jkmaksu", "float", 9),
            extra("TAPMaara", "Maara", "string", 2),
            extra("TAPPvm", "Pvm"),
            extra("TAPAuto", "Hidden"),
            extra("tapauto", "Lower"),
        ],
    ),
    tenant(
        "öljy",
        destination_container="shared/",
        extra_columns=[
            extra("TAPAstiat", "Astiat", "int"),
            extra("TAPYht", "Yhteensa", "float", 0),
        ],
    ),
    tenant("Upper", konserni=[100, 7]),
    tenant("off", enabled=False, konserni=[7, 8]),
    tenant("xml", file_format="xml", konserni=[8, 9]),
    tenant(
        "renames", konserni=[20], extra_columns=[extra("TAPPaino", "Massa", "float", 2)]
    ),
    tenant("clashes", konserni=[20, 21], extra_columns=[extra("TAPAuto", "Viite")]),
    tenant(
        "twice",
        konserni=[30],
        extra_columns=[extra("TAPAuto", "X"), extra("TAPMatka", "X")],
    ),
    tenant("unsent", extra_columns=[extra("tapauto", "Count", "int")]),
    tenant("nobody's", konserni=[]),
]
TENANT_NAMES = [settings["tenant"] for settings in TENANTS]


def _generate_record(rng):
    fields = {source.lower(): rng.choice(TEXT_VALUES) for source in build_full_header()}
    for name in (
        "tapmaara",
        "taphinta",
        "tapkasit",
        "tappaino",
        "tapyht",
        "tapkierpros",
        "taphyopros",
    ):
        fields[name] = rng.choice(VALID_NUMBERS)
    return fields | {
        "tapweightguid": rng.choice([*EVENT_IDS, *NULL_VALUES]),
        "parconcern": rng.choice(["100", "0100", "100,9", " 1e2"]),
        "tappvm": rng.choice(VALID_DATES),
        "tapklo": rng.choice(VALID_TIMES),
        "typtryhma": rng.choice(PRODUCT_GROUPS),
        "tapjkoodi": rng.choice(EWC_CODES),
        "tapmatka": rng.choice(DISTANCES),
        "tapastiat": rng.choice(["3", "-1,9", "-0,5", "9e18"]),
    }


def _generate_body(rng, size):
    body = [_generate_record(rng) for _ in range(size)]
    if body and rng.random() < 0.3:
        invalid_values = {
            "tappaino": INVALID_NUMBERS,
            "taphinta": INVALID_NUMBERS,
            "tapmatka": INVALID_NUMBERS,
            "tappvm": INVALID_DATES,
            "tapklo": INVALID_TIMES,
            "tapastiat": [None, "x", "1e19"],
            "parconcern": [None, "7", "x", "999"],
            "taptyyppi": ["x" * 51, "😀" * 50, "ä" * 51],
        }
        column = rng.choice(sorted(invalid_values))
        rng.choice(body)[column] = rng.choice(invalid_values[column])
    return body


def _generate_header(rng):
    header = [
        *build_full_header(),
        *rng.choice([[], ["tapauto"], ["Surplus", "TAPAuto"]]),
    ]
    missing_column = rng.choice([None] * 12 + ["TAPMatka", "TAPAstiat", "TAPNimi"])
    return [name for name in rng.sample(header, len(header)) if name != missing_column]


def _generate_sent_timestamp(rng):
    return rng.choice(
        [
            *SENT_TIMESTAMPS,
            *(
                datetime(2025, 1, 1) + timedelta(hours=rng.randrange(7000))
                for _ in range(5)
            ),
        ]
    )


def generate_edge_case_drops(rng):
    names = [
        *TENANT_NAMES[:1] * 20,
        *TENANT_NAMES[:7] * 7,
        *TENANT_NAMES,
        "unregistered",
    ]
    drops = [
        drop(
            drop_id,
            name,
            _generate_body(rng, rng.choice([0, 2, 9, 25])),
            modified_at=_generate_sent_timestamp(rng),
            header_names=_generate_header(rng),
        )
        for drop_id, name in enumerate(rng.sample(names, len(names)), -3)
    ]
    for offset, name in enumerate(TENANT_NAMES[:2]):
        skewed_body = [
            _generate_record(rng)
            | {"tapweightguid": f"n{index}" if index % 3 else "hot"}
            for index in range(600)
        ]
        skewed_body[-1] |= {"row_no": 2**40 + 63}
        drops.append(drop(1000 + offset, name, skewed_body))
    invalid_body = [
        {"tappaino": text, "tappvm": text, "tapklo": text}
        for text in INVALID_NUMBERS + INVALID_DATES + INVALID_TIMES
    ]
    return [*drops, drop(2000, "a", None), drop(2001, "a", invalid_body)]


def _generate_inbox_files(rng):
    folders = [settings["source_container"].rstrip("/") for settings in TENANTS]
    files = []
    for index, folder in enumerate(
        [*folders[:1] * 8, *folders[:7] * 3, *folders, "stray"]
    ):
        content = build_csv_bytes(
            _generate_body(rng, rng.choice([3, 12])),
            _generate_header(rng),
            rng.choice(["\n", "\r\n", "\n\r\n"]),
        )
        name = rng.choice([f"_{index}.csv", f"jäte {index}.CSV"])
        files.append(
            build_inbox_file(f"{folder}/{name}", content, _generate_sent_timestamp(rng))
        )
        if index % 4 == 0:
            archived = rng.choice([content, content[:-1] + b"x", b""])
            files.append(build_inbox_file(f"{folder}/history/{name}", archived))
    valid_csv = build_csv_bytes(_generate_body(rng, 8))
    modified_at = datetime(2025, 2, 1)
    malformed_csvs = [
        b"",
        b"\n\r\n" * 400,
        b'"never closed;A\n1\n',
        b"A;B",
        b"A;;A\n1\n;\n",
        b'A;B\n"x"y"z;"q""\n" r"\n""\n \n',
        valid_csv + b"x;" * 40,
        valid_csv + b'x;"open\n' + b"more\n" * 400,
        b"\n" * 2000 + valid_csv.rstrip(b"\n"),
    ]
    files += [
        build_inbox_file(f"{folders[n % 7]}/odd{n}.csv", content, modified_at)
        for n, content in enumerate(malformed_csvs)
    ]
    return [
        *files,
        build_inbox_file("a/deep/x.csv", valid_csv),
        build_inbox_file("a/x.csv.bak", valid_csv),
        build_inbox_file("top.csv", valid_csv),
    ]


def _generate_history(rng):
    rates = [None, "0", "100", "60", "40", "0.01", "99.99", "-5", "12.5", "250"]
    rows = []
    for name in [*TENANT_NAMES[:8], "renames", "clashes", "gone"]:
        extra_ids = (
            [f"n{number}" for number in range(550)] if name == TENANT_NAMES[0] else []
        )
        for position, event_id in enumerate([*rng.sample(EVENT_IDS, 30), *extra_ids]):
            dates = [
                None,
                date(2022, 1, 31),
                date(2024, 2, 29),
                date(2024, 12, 31),
                date(2025, 1, 1),
            ]
            values = {
                "pvm": None if name == "gone" else rng.choice(dates),
                "paino": rng.choice(
                    [
                        None,
                        "0",
                        "0.001",
                        "0.005",
                        "0.125",
                        "0.125",
                        "-0.125",
                        "1",
                        "12.5",
                        "9000",
                    ]
                ),
                "materiaalihyotyaste": rng.choice(rates),
                "energiahyotyaste": rng.choice(rates),
                "tuoteryhma": rng.choice(PRODUCT_GROUPS),
                "ewckoodi": rng.choice(EWC_CODES),
                "konserninumero": rng.choice([None, "100", "0100", "7", "x", "20,5"]),
                "tyhjennyskohde": rng.choice(SITES),
                "osoite": rng.choice([None, "Tie 1", "tie 1"]),
                "viite": rng.choice([*TEXT_VALUES, "😀" * 255, "x" * 256]),
            }
            for column in (
                "asiakasnro",
                "kello",
                "nimike",
                "vopkoodi",
                "kasittelytapa",
                "vastaanottopaikka",
            ):
                values[column] = rng.choice([None, "01", "01", "01", "1"])
            rows.append(stored(name, 3 * position + 2, event_id, **values))
    return rng.sample(rows, len(rows))


def write_edge_case_tables(folder, seed=0):
    rng = random.Random(seed)
    requests = [
        None,
        "",
        " , ",
        "Upper",
        "nobody",
        "ÖLJY,\ta  ,a,a b,a-b",
        "off,xml,öljy",
        ",".join(TENANT_NAMES),
    ]
    documents = [
        ("customer_config/xml.json", build_settings_json("xml")),
        ("customer_config/new/unregistered.JSON", build_settings_json("unregistered")),
        ("customer_config/a.json", build_settings_json("a", konserni=[100, 7, 999])),
        ("customer_config/off.json", build_settings_json("off")[:-9]),
        (
            "customer_config/norvelma-ketju.json",
            build_settings_json("norvelma-ketju", enabled=False),
        ),
    ]
    return write_tables(
        folder,
        TENANTS,
        generate_edge_case_drops(rng),
        _generate_history(rng),
        _generate_inbox_files(rng),
        documents,
        requests,
    )
