"""Edge-case tables for tests. All data is synthetic and deliberately corrupted."""

import json
import random
from datetime import timedelta
from pathlib import Path

from kerbline.records import FIELDS, RECORD_COLUMNS
from tests.builders import HEADER, at, make_csv_line, write_tables

WEATHER_TEXTS = [
    *["Fair", "Clear", "Rain", "Brume légère"] * 12,
    *[
        None,
        "",
        " ",
        "Light",
        "Rain and ",
        "N/A",
        "\tFog\u00a0",
        "Fog\u200b",
        "Mist\x1f",
    ],
    *[
        "Light Rain and Heavy Rain",
        "Rain and Snow with Thunder",
        "Sand / Dust and Hail",
    ],
    *[
        "Heavy T-Storm / Windy",
        "HeLightavy Rain",
        "Rain with Hail with Thunder",
        "🌧️ rain",
        "ｚone",
    ],
    *[
        "RAIN",
        "Rainn",
        "Rin",
        "Rair",
        "Fai",
        "Brume légere",
        "Brume LÉgère",
        "xClear",
        "Celar",
    ],
    *[None] * 8,
]

# The antimeridian, the map bounds, the (0, 0) placeholder, and positive and negative values.
COORDINATES = [
    (39.0, -105.0),
    (52.0, 180.0),
    (85.0, 20.0),
    (-85.0, -180.0),
    (0.0, 0.0),
    (-105.0, 39.0),
]

# DST transitions, a leap day, year boundaries, and the Unix epoch (to produce pre-1970 times).
EDGE_CASE_TIMESTAMPS = [
    "2022-03-13 02:00",
    "2022-11-06 01:30",
    "2020-02-29 12:00",
    "2021-01-01 00:00",
    "2023-01-01 00:00",
    "1970-01-01 00:00",
]

INVALID_CELLS = {
    "bigint": ["1.0", "9223372036854775808", " 1", "٣", "+"],
    "double": ["n/a", "NaN", "Infinity", "1e999", "1d", "0x10", "1 ", ".", "1e"],
    "timestamp_ntz": [
        "2021-02-30 00:00:00",
        "2016-02-08",
        "2016-02-08T05:46:00",
        "2016-2-8 5:46:00",
    ],
    "boolean": ["yes", "t", " true", "2"],
}

VALID_CELLS = {
    "bigint": ["2", "+3", "-0", "007", "9223372036854775807", '"4"'],
    "double": ["1.5", "-.5", "5.", "1E-3", "+2e10", "12345678901234567890", '"3"'],
    "timestamp_ntz": [
        "2022-03-13 02:30:00",
        "2022-12-31 23:59:59.999999999",
        "2023-02-01 00:00:00.5",
    ],
    "boolean": ["True", "FALSE", "tRuE", "1", "0", '"false"'],
    "string": [
        "CA",
        "02134",
        " padded ",
        '"a, ""b"""',
        '""""',
        "C:\\dir\\",
        '"\\"',
        "Light Rain",
    ],
}

JSON_VALUES = [
    *["1", "-7", "2020.0", "1e3", "0.25", "9223372036854775807", "9223372036854775808"],
    *[
        '"2020"',
        '""',
        '" a\\u00e9\\"\\\\ "',
        '"true"',
        "true",
        "false",
        "null",
        "[2020]",
        "{}",
    ],
    *[
        '{"$date":"2022-03-13T02:30:00Z"}',
        '{"$date":"2021-02-30T00:00:00Z"}',
        '{"$date":null}',
    ],
    *[
        '{"$date":"2020-05-17T08:30:00Z","x":1}',
        '{"$date":"2020-05-17"}',
        '"2020-05-17T08:30:00Z"',
    ],
]

INVALID_JSON_DOCS = [
    "",
    "null",
    "7",
    '"text"',
    '[{"year":2020,"count":1}]',
    '{"year":2020',
    "{'year':1}",
]
INVALID_JSON_DOCS += ['{"year":2020,"count":1} trailing', '{"year":2020,"count":1},{}']


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write the edge-case input tables to ``data_dir`` and return its path."""
    rng = random.Random(seed)
    accidents = [_random_record(rng) for _ in range(1200)]
    accidents += (
        [rng.choice(accidents) for _ in range(40)]
        + _generate_dense_clusters(rng)
        + _generate_accident_chain()
    )
    rng.shuffle(accidents)
    updates = [
        {
            "update_id": update_id,
            "received_at": at("2022-03-13 02:15:00.5"),
            **_random_record(rng),
        }
        for update_id in range(300)
    ]
    updates += [rng.choice(updates) for _ in range(40)]
    rng.shuffle(updates)
    return write_tables(
        data_dir,
        accidents=accidents,
        accident_updates=updates,
        accident_lines=_generate_export_lines(rng),
        accident_docs=[
            {"doc": doc}
            for doc in INVALID_JSON_DOCS + [_random_document(rng) for _ in range(150)]
        ],
        summary_offers=[_random_offer(rng) for _ in range(600)],
    )


def _random_record(rng: random.Random) -> dict:
    lat, lng = rng.choice(COORDINATES)
    spread = rng.choice([0, 0.002, 0.01, 0.05])
    lng += rng.uniform(-spread, spread)
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 500_000]))
    days = rng.choice([0, 0, rng.randrange(-60, 60)])
    start = (
        at(rng.choice(EDGE_CASE_TIMESTAMPS))
        + timedelta(days, minutes=10 * rng.randrange(-20, 20))
        + jitter
    )
    choices_by_type = {
        "string": ["Day", "Night", "night", ""],
        "double": [0.0, -0.0, 1.5, -40.0, rng.random()],
        "boolean": [False, False, False, False, True],
    }
    values = {
        name: rng.choice(choices_by_type.get(dtype, [None]))
        for name, dtype in RECORD_COLUMNS.items()
    }
    values.update(
        id=rng.choice([f"A-{rng.randrange(4000)}"] * 30 + ["", "A-1", "a-1", "A-1 "]),
        source=rng.choice(["FeedA", "FeedA", "FeedB", "feedb", ""]),
        severity=rng.choice([1, 2, 2, 3, 4, 0, 9]),
        start_time=start,
        end_time=start
        + timedelta(minutes=rng.choice([-5, 0, 10, 20, 60, 90, 10**6]))
        - jitter,
        start_lat=lat + rng.uniform(-spread, spread),
        start_lng=lng - 360 if lng > 180 else lng,
        street=rng.choice(
            ["Main St", " MAIN ST ", "Route 7 N", "École", "école", " ", "\tElm"]
        ),
        city=rng.choice(["Ash", "ASH", "Birch ", ""]),
        county=rng.choice(["North", "north", ""]),
        state=rng.choice(["CO", "CO", "CO", "CA", "TX", " co", "\tCO", "ZZ", ""]),
        timezone=rng.choice(
            ["US/Eastern", "US/Central", "US/Mountain", "US/Pacific", "UTC", ""]
        ),
        airport_code=rng.choice(["QAAA", "QAAA", "qaaa", ""]),
        weather_timestamp=start
        + timedelta(minutes=rng.choice([-180, -10, 0, 10, 180, 5000])),
        weather_condition=rng.choice(WEATHER_TEXTS),
    )
    return {
        name: None if rng.random() < 0.03 else value for name, value in values.items()
    }


def _generate_dense_clusters(rng: random.Random) -> list[dict]:
    """Generate two dense clusters of reports, separated by roughly the distance threshold."""
    return [
        {
            "source": rng.choice(["FeedA", "FeedA", "FeedB"]),
            "start_time": at("2019-06-01 08:00")
            + timedelta(seconds=rng.randrange(1500)),
            "end_time": at("2019-06-01 08:20") + timedelta(seconds=rng.randrange(900)),
            "start_lat": rng.choice([40.0, 40.0021]) + rng.uniform(0, 0.0003),
            "start_lng": -100.0,
        }
        for _ in range(150)
    ]


def _generate_accident_chain() -> list[dict]:
    """Generate a long chain of accidents, each starting near the previous one before it ends."""
    return [
        {
            "start_time": at("2018-01-01") + timedelta(minutes=20 * step),
            "end_time": at("2018-01-01") + timedelta(minutes=20 * step + 30),
            "start_lat": 30 + step * 0.005,
            "start_lng": -90.0,
        }
        for step in range(20)
    ]


def _generate_export_lines(rng: random.Random) -> list[dict]:
    def random_line() -> str:
        cells = {f.name: rng.choice([*VALID_CELLS[f.type], "", '""']) for f in FIELDS}
        for field in rng.sample(FIELDS, rng.choice([0, 0, 0, 1, 3])):
            cells[field.name] = rng.choice(
                INVALID_CELLS.get(field.type, ['a"b', '"a"b', '"open'])
            )
        line = make_csv_line(**cells)
        return rng.choice(
            [line] * 20 + ["", " ", line + ",", line[:40], HEADER, make_csv_line()]
        )

    long_text = '"' + 'a,""b"" ' * 4000 + '"'
    files = {
        "plain.csv": [
            HEADER,
            *[random_line() for _ in range(200)],
            make_csv_line(description=long_text),
        ],
        "_odd name=1 é.csv": [
            make_csv_line(id="looks like a record"),
            *[random_line() for _ in range(100)],
        ],
        "blank_header.csv": ["", make_csv_line(id="A-1")],
        "only_header.csv": [HEADER, ""],
        "only_faults.csv": [HEADER, "a,b"],
    }
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _json_object(fields: dict[str, str]) -> str:
    return (
        "{"
        + ", ".join(
            f"{json.dumps(name)}: {raw_value}" for name, raw_value in fields.items()
        )
        + "}"
    )


def _random_document(rng: random.Random) -> str:
    names = [field.export_name for field in FIELDS] + ["id", "START_TIME", "a.b", ""]
    return _json_object(
        {name: rng.choice(JSON_VALUES) for name in rng.sample(names, 35)}
    )


def _random_offer(rng: random.Random) -> dict:
    fields = {
        "year": rng.choice(["2020", "2021", "-1"]),
        "count": rng.choice(["5", "-3", "9223372036854775807"]),
        "lat": rng.choice(["1.5", "1.50", "15e-1", "0.0", "-0.0", "-0e0"]),
        "lon": "-2.25",
        "condition": rng.choice(['"Rain"', '"rain"', '""']),
        "location": rng.choice(
            ['"Stop"'] * 5 + ['"Give_Way"', '"stop"', '"Bump"', '""']
        ),
        "perc": rng.choice(["0.5", "0.5", "1e-2", "null"]),
        "Year": "true",
    }
    if rng.random() < 0.15:
        fields[rng.choice(list(fields))] = rng.choice(JSON_VALUES)
    if rng.random() < 0.1:
        del fields[rng.choice(list(fields))]
    targets = ["totals", "states", "weather", "location"] * 9 + ["Totals", ""]
    return {
        "batch_id": rng.randrange(250),
        "target_name": rng.choice(targets),
        "doc": (
            rng.choice(INVALID_JSON_DOCS)
            if rng.random() < 0.05
            else _json_object(fields)
        ),
    }
