"""Synthetic city dataset consisting mostly of edge cases. All values, including malformed ones, are test data."""

import csv
import io
import json
import random
from datetime import date, timedelta

from kerbline.schema import COLUMNS
from tests.support import parse_datetime

BOROUGHS = ["BRAMMOCK", "KELDWICK", "TULLEN ISLE", "QUIET END"]
EDGE_CASE_STRINGS = [
    "NA",
    "a,b",
    'say "hi"',
    "back\\",
    "a\nb",
    "cr\r\nlf",
    " pad ",
    "\t",
    "\xa0",
    '"',
    "é😀",
    "",
    None,
]
EDGE_CASE_STRINGS += ["a\x00b", "a\rb", "\N{LINE SEPARATOR}", "'"]
TEXT_VALUES_BY_COLUMN = {
    "agency": ["HSGB", "HSGB", "CWRD", "cwrd", "", None],
    "complaint_type": ["HEAT/HOT WATER"] * 8
    + ["Noise - Venue", "Noise - A - B", " - x", "～", "😀", "", None],
    "descriptor": EDGE_CASE_STRINGS,
    "location_type": ["Flat Block", "#1", "NA", "", None],
    "borough": ["BRAMMOCK"] * 8
    + ["KELDWICK", "TULLEN ISLE", "Keldwick", "Unspecified", "UNSPECIFIED", "", None],
    "incident_zip": [
        "00412",
        "00412",
        "00413",
        "0041",
        "00412\n",
        "٠٠٤١٢",
        "Closed",
        "KELDWICK",
        "",
        None,
    ],
    "status": [
        "Open",
        "Closed",
        "Closed",
        "closed",
        "In Progress",
        "Unspecified",
        "",
        None,
    ],
}
COORDINATES = [
    (31.1, -44.1),
    (31.1005, -44.1),
    (31.1012, -44.1001),
    (31.26, -44.24),
    (31.19, -44.03),
    (-0.0, 5.0),
    (0.0, 5.0),
    (10.0, 179.9998),
    (10.0, -179.9999),
    (89.9999, 0.0),
    (90.0, 120.0),
    (0.0, 0.0),
    (91.0, 1.0),
    (1e300, float("-inf")),
    (float("nan"), 1.0),
    (31.1, None),
    (None, None),
]
# Month and year ends, a leap day, and hours that daylight saving skips or repeats.
BASE_TIMESTAMPS = [
    "2022-12-31 23:00",
    "2023-01-31 23:59:59",
    "2023-03-12 01:30",
    "2023-11-05 00:30",
]
BASE_TIMESTAMPS += ["2024-01-15", "2024-02-29"]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 1e-6, 0.5, 18, 3600, 7200, 7200.000001, 86400, 7 * 86400)
]
DURATIONS = [
    *TIME_OFFSETS,
    timedelta(days=30),
    timedelta(days=30, microseconds=-1),
    timedelta(days=900),
    timedelta(hours=-1),
]
RAW_KEYS = [
    "",
    " ",
    "NA",
    "R-7",
    "7.5",
    "007",
    " 7 ",
    "+7.00",
    "7\n",
    "\t7",
    "-3",
    "1e3",
    "٧",
]
RAW_KEYS += [str(2**63), str(2**63 - 1)]
RAW_TIMES = [
    "2024-01-01T00:00:00.000",
    "2024-01-15 00:00:00",
    " 2024-03-10T02:30:00.123456 ",
    "2024-03-31T23:59:59",
    "2024-03-31T23:59:59.5",
    "2023-12-31T23:59:59.999",
    "2024-02-30T00:00:00",
    "2024-01-05T24:00:00",
    "2024-01-05T10:00:00Z",
    "2024-01-05T10:00:00.1234567",
    "2024-01-05T1",
    "",
]
RAW_NUMBERS = [
    "31.1",
    " -44.1 ",
    "3.12e+01",
    ".5",
    "5.",
    "NaN",
    "inf",
    "1e999",
    "31,2",
    "1d",
    "0x10",
    "",
]
MALFORMED_BODIES = [
    "",
    None,
    "null",
    "<html>",
    '{"unique_key":"1"}',
    '[{"unique_key":"1"},{"uni',
    "[null]",
    "[1]",
    "[{}] x",
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    requests = [_make_request(rng, key) for key in range(-10, 3000)]
    return {
        "service_requests": requests,
        "api_pages": [
            _make_page(rng, page_id)
            for page_id in rng.sample(range(-(2**50), 2**50), 90)
        ],
        "csv_files": [_make_csv_file(rng, file_id) for file_id in range(-20, 200, 7)],
        "staged_rows": [
            {"row_no": row_no, **_make_raw_record(rng)}
            for row_no in rng.sample(range(-50, 5000), 400)
        ],
        "request_feed": _make_feed(rng, requests),
        "boroughs": [
            {"borough": name, "population": 1000 * index}
            for index, name in enumerate(BOROUGHS)
        ],
        "zip_areas": [
            _make_zip_area(
                "00412",
                100,
                [(31, -44.3), (31, -44), (31.3, -44), (31.15, -44.15), (31.3, -44.3)],
            ),
            _make_zip_area(
                "00400", 0, [(31.18, -44.04), (31.18, -44.02), (31.2, -44.03)]
            ),
            _make_zip_area("00413", None, [(31, -44.3), (31.3, -44)]),
            _make_zip_area(
                "00001", 5, [(31, -44.3), (31, None), (31.3, -44), (31.3, -44.3)]
            ),
            _make_zip_area("00002", 5, []),
            _make_zip_area("99999", -1, [(-20, 1), (-20, 200), (20, 200), (20, 1)]),
        ],
    }


def _make_request(rng: random.Random, key: int | None) -> dict:
    created_date = parse_datetime(rng.choice(BASE_TIMESTAMPS)) + rng.choice(
        TIME_OFFSETS
    ) * rng.randrange(3)
    latitude, longitude = rng.choice(COORDINATES)
    return {
        "unique_key": key,
        "created_date": created_date if rng.random() < 0.95 else None,
        "closed_date": (
            created_date + rng.choice(DURATIONS) if rng.random() < 0.85 else None
        ),
        **{name: rng.choice(values) for name, values in TEXT_VALUES_BY_COLUMN.items()},
        "latitude": latitude,
        "longitude": longitude,
    }


def _make_raw_record(rng: random.Random) -> dict:
    return {
        "unique_key": (
            rng.choice(RAW_KEYS)
            if rng.random() < 0.3
            else str(rng.randrange(2950, 3100))
        ),
        **{name: rng.choice(RAW_TIMES) for name in ("created_date", "closed_date")},
        **{name: rng.choice(values) for name, values in TEXT_VALUES_BY_COLUMN.items()},
        **{name: rng.choice(RAW_NUMBERS) for name in ("latitude", "longitude")},
    }


def _make_page(rng: random.Random, page_id: int) -> dict:
    def make_record() -> dict:
        extra_fields = {
            "Agency": "X",
            "location": {"borough": "nested"},
            "note": None,
            "unique_key": 3050,
        }
        fields = {
            **_make_raw_record(rng),
            **dict(rng.sample(list(extra_fields.items()), rng.randrange(2))),
        }
        return dict(
            rng.sample(list(fields.items()), rng.choice([0, 10, 12, len(fields)]))
        )

    records = [make_record() for _ in range(rng.choice([0, 3, 12]))]
    return {
        "page_id": page_id,
        "run_id": rng.choice([1, 1, 1, 2, 2, page_id]),
        "fetched_at": parse_datetime("2024-04-01"),
        "start_date": date(2024, 1, 1),
        "end_date": date(2024, 3, 31),
        "page_offset": 10 * rng.randrange(15),
        "page_limit": 10,
        "http_status": rng.choice([200] * 8 + [429, None]),
        "body": (
            json.dumps(records, indent=1)
            if rng.random() < 0.7
            else rng.choice(MALFORMED_BODIES)
        ),
    }


def _make_csv_file(rng: random.Random, file_id: int) -> dict:
    headers = [
        COLUMNS,
        COLUMNS,
        rng.sample(COLUMNS, 12),
        ["x,y", *COLUMNS, "status", "", "x,y"],
        COLUMNS[1:],
        [],
    ]
    header = headers[file_id % len(headers)]
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerows([[]] * rng.randrange(2) + [header])
    for _ in range(rng.choice([0, 5, 30]) if header else 0):
        raw_record = _make_raw_record(rng)
        fields = [raw_record.get(name) or "" for name in header]
        writer.writerow(
            rng.choice(
                [fields] * 8 + [fields[:4], [*fields, ""], header, [], [""], [" "]]
            )
        )
    content = buffer.getvalue().removesuffix(rng.choice([line_ending, ""]))
    return {
        "file_id": file_id,
        "file_name": "download.csv",
        "landed_at": parse_datetime("2024-04-01") + timedelta(hours=rng.randrange(72)),
        "content": rng.choice(["", "", "\ufeff"]) + content,
    }


def _make_feed(rng: random.Random, requests: list[dict]) -> list[dict]:
    rows = []
    for arrival_id in rng.sample(range(10**12), 600):
        observed_at = parse_datetime("2024-03-10 02:00") + rng.choice(
            DURATIONS[:-2]
        ) * rng.randrange(3)
        key = rng.choice(
            [None, 3100, 3100, rng.randrange(2980, 3020), rng.randrange(3000, 3400)]
        )
        request = (
            rng.choice(requests) if rng.random() < 0.05 else _make_request(rng, key)
        )
        if rng.random() < 0.5 and key == 3100:
            request = {**request, "status": "Open", "agency": None}
        landed_at = observed_at + rng.choice([*TIME_OFFSETS, timedelta(hours=-1)])
        feed_row = {
            "arrival_id": arrival_id,
            "landed_at": landed_at,
            "observed_at": observed_at,
            **request,
        }
        rows += [feed_row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _make_zip_area(
    zip_code: str, population: int | None, vertices: list[tuple]
) -> dict:
    boundary = [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in vertices
    ]
    return {
        "zip": zip_code,
        "borough": BOROUGHS[len(vertices) % 2 - 1],
        "population": population,
        "boundary": boundary,
    }
