"""Small tables of edge-case values. All names, numbers and malformed strings are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from seasonvar.sources.layout import CENSUS_FIELDS, REPORT_COLUMNS, WEATHER_FIELDS


def _string_fields(names) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


_LINE_FIELDS = [
    ("file_id", pa.int64()),
    ("line_no", pa.int64()),
    ("line_text", pa.string()),
]
SCHEMAS = {
    "weather_obs": _string_fields(WEATHER_FIELDS.values()),
    "census_towns": _string_fields(CENSUS_FIELDS.values()),
    "weather_csv": _LINE_FIELDS,
    "census_csv": _LINE_FIELDS,
    "weather_feed": [
        ("delivery_id", pa.int64()),
        ("received_at", pa.timestamp("us")),
        ("withdrawn", pa.bool_()),
        *_string_fields(REPORT_COLUMNS),
    ],
    "census_revisions": [
        ("revision_id", pa.int64()),
        ("codgeo", pa.string()),
        ("census_year", pa.int32()),
        ("population", pa.string()),
    ],
    "lineitem": [
        ("l_suppkey", pa.int64()),
        ("l_quantity", pa.float64()),
        ("l_shipdate", pa.timestamp("us")),
    ],
    "supplier": [
        ("s_suppkey", pa.int64()),
        ("s_name", pa.string()),
        ("s_acctbal", pa.float64()),
    ],
}

EDGE_CASE_NAMES = [
    "",
    " ",
    " Padded ",
    "padded",
    "\tTabbed",
    "Café",
    "Café",
    "Semi;colon",
    "Com,ma",
    "Back\\slash\\",
    "#hash",
    "\U0001f30d Globe",
    "～ Wave",
    "null",
    "Carriage\rreturn",
    "\x01Bell\x07",
]
UNEXPORTABLE_NAMES = ['Quo"te', '"', "Two\nlines", "Two\r\nlines"]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "-.5",
    "5.",
    "+7",
    " 281.5\t",
    "-3.9",
    "0",
    "999.9",
    "285,65",
    "1e3",
    "NaN",
    "mq",
    "1 200",
    "1.2.3",
    "12 .5",
    "-",
    "2147483648",
    "\x01281",
    "٢٨١",
    " 281",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2016",
    "2017-3",
    "2018-3-4",
    " 2019-03-04 05:00 ",
    "2018-02-30",
    "31/01/2018",
    "2018-13-01",
    "12018-01-01",
    "+2018-01-01",
    "2018-01T00",
    "2018-01-011",
    "1500-03-01",
    "9999-12-31T23:59",
    "2019-01-01T00:00:00+14:00",
    "2018-01-01\x01",
]
EDGE_CASE_CODES = [
    None,
    "",
    "2A004",
    " 1001 ",
    "1001.0",
    "+01001",
    "99999",
    "99999999999",
    "-5",
    ".",
]


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to the named Parquet table, filling missing trailing values with null."""
    schema = pa.schema(SCHEMAS[name])
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def _make_towns() -> list[tuple[str, str]]:
    regular = [(f"Town {index:02d}", f"{1001 + index:05d}") for index in range(14)]
    edge_cases = [
        (name, f"{2001 + i:05d}")
        for i, name in enumerate(EDGE_CASE_NAMES + UNEXPORTABLE_NAMES)
    ]
    key_collisions = [
        ("Town 00", "01005"),
        ("Twin", "03001"),
        ("Twin", "03002"),
        ("Renamed", "03002"),
    ]
    chain = [(f"Link {i // 2}", f"{4020 - (i + 1) // 2:05d}") for i in range(24)]
    return regular + edge_cases + key_collisions + chain


def _make_reports(rng: random.Random) -> list[tuple]:
    def maybe_corrupt(edge_cases: list, default: str):
        return rng.choice(edge_cases) if rng.random() < 0.06 else default

    rows = []
    for station, (name, code) in enumerate(_make_towns()):
        density = 2.5 if station < 14 else 0.25
        for _ in range(int(96 * density)):
            day = f"{rng.randint(2013, 2020)}-{rng.randint(1, 12):02d}-{rng.randint(1, 3):02d}"
            rows.append(
                (
                    maybe_corrupt([None, ""], f"{station:05d}"),
                    maybe_corrupt(EDGE_CASE_DATES, f"{day}T23:00:00-05:00"),
                    maybe_corrupt([None], name),
                    maybe_corrupt(EDGE_CASE_CODES, code),
                    maybe_corrupt(
                        EDGE_CASE_NUMBERS, f"{rng.gauss(283, 2 + station % 5):.2f}"
                    ),
                    maybe_corrupt(EDGE_CASE_NUMBERS, str(rng.randint(40, 100))),
                    maybe_corrupt(EDGE_CASE_NUMBERS, "101325.1"),
                    maybe_corrupt(EDGE_CASE_NUMBERS, f"{rng.uniform(0, 20):.1f}"),
                    *rng.choice(
                        [("1", None, None), (None, "1", None), (None, None, None)]
                    ),
                    rng.choice(["North", "South", "", None]),
                    None,
                )
            )
    # Simulate stuck sensors, which produce many identical points.
    for index in range(9):
        for year in (2014, 2015, 2018, 2019):
            report = (f"s{index}", f"{year}-01-15", f"Stuck {index}", "01002", "280")
            rows.append((*report, *[None] * 8))
    rows += [rows[0]] * (len(rows) // 3) + rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _make_census(rng: random.Random) -> list[tuple]:
    codes = sorted({code for _, code in _make_towns()})
    rows = [
        (code.lstrip("0"), "x", "01", str(rng.choice([1000, 5000, 250000])))
        for code in codes
    ]
    rejected_populations = ["999.9", "nd", None, "0"]
    rows[-4:] = [
        (row[0], "x", "01", population)
        for row, population in zip(rows[-4:], rejected_populations)
    ]
    rows += [
        ("01001", "x", "01", "20000.7"),
        ("1001", "x", "01", "12"),
        rows[5],
        rows[5],
        rows[-3],
    ]
    rows += [(code, "x", "01", "3000") for code in EDGE_CASE_CODES if code != "99999"]
    return [(*row, None, None, None) for row in rows]


def _make_export_lines(
    rng: random.Random, fields: dict[str, str], rows: list[tuple]
) -> list[tuple]:
    def to_csv_line(row: tuple) -> str:
        values = ["" if value is None else value for value in row]
        return ";".join(
            f'"{v}"' if ";" in v or rng.random() < 0.05 else v for v in values
        )

    header = ";".join(fields)
    texts = [to_csv_line(row) for row in rows if not set(row) & set(UNEXPORTABLE_NAMES)]
    texts += [
        "",
        " \t",
        header,
        ";",
        '""',
        "lonely",
        "\x1a",
        texts[0] + ";one;too many",
    ] * 3
    rng.shuffle(texts)
    third = len(texts) // 3
    files = {
        7: [header, *texts[:third]],
        -2: [" ", *texts[third : third + 5]],
        3: [header],
        9: [header, *texts[third + 5 : -5]],
    }
    lines = [
        (file_id, n, text)
        for file_id, file in files.items()
        for n, text in enumerate(file, 1)
    ]
    lines += [(11, 10**12 + n, text) for n, text in enumerate(texts[-5:])]
    rng.shuffle(lines)
    return lines


def _make_feed(rng: random.Random, reports: list[tuple]) -> list[tuple]:
    base_reports = rng.sample(reports, 150)
    base_reports += [
        (row[0], f"2021-0{1 + i % 3}-01", *row[2:])
        for i, row in enumerate(base_reports[:60])
    ]
    rows = []
    for delivery_id in rng.sample(range(-100, 10_000), 700):
        station, day, name, code, *_ = rng.choice(base_reports)
        if rng.random() < 0.3:
            name, code = rng.choice([*_make_towns(), (None, None)])
        received_at = datetime(2021, 3, 10) + timedelta(days=rng.randint(0, 9))
        temperature = (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.1
            else f"{rng.gauss(283, 9):.2f}"
        )
        rows.append(
            (
                delivery_id,
                received_at,
                rng.random() < 0.2,
                station,
                day,
                name,
                code,
                temperature,
            )
        )
    rows += [rows[0]] * 300 + rng.sample(rows, 100)
    rng.shuffle(rows)
    return rows


def _make_revisions(rng: random.Random) -> list[tuple]:
    codes = [code for _, code in _make_towns()] + EDGE_CASE_CODES + ["77777"]
    years = [-(2**31), -7, *range(2012, 2022), 2**31 - 1]
    populations = ["999", "1000", "1000.9", "40000", "nd", None]
    ids = rng.sample(range(1000), 160)
    return [
        (revision_id, rng.choice(codes), rng.choice(years), rng.choice(populations))
        for revision_id in ids
    ]


def _make_shipments(rng: random.Random) -> list[tuple]:
    quantities = [None, float("nan"), float("inf"), 3e9, -3.9, 1e7, 0.99, *range(1, 30)]
    ship_dates = [
        None,
        *[datetime(1995 + i % 4, 1 + i % 3, 1, 0, 30) for i in range(12)],
    ]
    suppliers = [None, *range(9)]
    return [
        (rng.choice(suppliers), rng.choice(quantities), rng.choice(ship_dates))
        for _ in range(600)
    ]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    reports = _make_reports(rng)
    census = _make_census(rng)
    balances = [
        1000.0,
        999.99,
        float("nan"),
        None,
        5000.0,
        5000.0,
        5000.0,
        float("inf"),
    ]
    tables = {
        "weather_obs": reports,
        "census_towns": census,
        "weather_csv": _make_export_lines(rng, WEATHER_FIELDS, reports),
        "census_csv": _make_export_lines(rng, CENSUS_FIELDS, census),
        "weather_feed": _make_feed(rng, reports),
        "census_revisions": _make_revisions(rng),
        "lineitem": _make_shipments(rng),
        "supplier": list(
            zip(range(8), ["a", "b", "c", "d", "twin", "twin", None, ""], balances)
        ),
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name in SCHEMAS:
        write_table(folder, name, [])
    return str(folder)
