"""Small synthetic versions of every table, with about as many edge-case rows as normal ones.

The data is skewed: one geohash holds a third of the rows. Malformed CSV lines and invalid strings are intentional.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanetide.sources.schemas import OBSERVATIONS, REQUESTS
from lanetide.sources.tables import TABLES

HOT_CELL = "w283fw2"
GEOHASHES = [
    "w283fw3",
    "w283f",
    "w2",
    "w286bcdefghj",
    "w2839" * 8,
    "ezs42",
    "6",
    "W283FW2",
    " w283fw2",
    "",
    "ail",
    "😀w2",
    "ｗ2",
]
CLOCK_TIMES = [
    "0:00",
    "7",
    "7:0",
    "07:05",
    "9:00",
    "10:00",
    "17:45",
    "23:59",
    "24:00",
    "7:75",
    "9:",
    "",
    "7:00\n",
    "٧:00",
    "+7",
    "007",
]
TEMPERATURES = [
    None,
    nan,
    -40.0,
    0.0,
    5.0,
    15.0,
    25.0,
    32.0,
    35.0,
    35.5,
    38.0,
    60.0,
    85.0,
]
ROAD_TYPES = [
    None,
    "",
    " ",
    "Highway",
    "\xa0Highway\t",
    "highway",
    "HIGHWAY",
    "Residential",
    "Primary",
    "Unknown",
    "Échangeur",
    'a,"b"',
]
WEATHER = [
    None,
    "Sunny",
    " Rainy　",
    "rainy",
    "Foggy",
    "Snowy",
    "TERRAIN, fog",
    "two\nlines",
]
PREDICTIONS = [None, nan, inf, -inf, -0.3, 0.0, 1.4]

VALID_LINE_TEMPLATE = "{},w283fw2,3,7:15,0.25,Highway,2,Allowed,Yes,21.5,Sunny"
EDGE_CASE_LINES = [
    "",
    " ",
    OBSERVATIONS.header,
    "900,w283fw2,3",
    VALID_LINE_TEMPLATE.format(901) + ",extra",
    VALID_LINE_TEMPLATE.format(902).replace("Sunny", '"Sunny, then'),
    VALID_LINE_TEMPLATE.format(903).replace("Sunny", '"Haze, ""light"""'),
    VALID_LINE_TEMPLATE.format(904).replace("21.5", '"21,5"'),
    VALID_LINE_TEMPLATE.format(905).replace("21.5", "NaN").replace("Highway", '""'),
    VALID_LINE_TEMPLATE.format(906).replace("0.25", "NaN"),
    VALID_LINE_TEMPLATE.format(907).replace(",2,", ",2.5,"),
    VALID_LINE_TEMPLATE.format(908).replace(",3,", ",99999999999,"),
    VALID_LINE_TEMPLATE.format(" +909 ")
    .replace("21.5", " 2e1")
    .replace("Highway", " NaN "),
    VALID_LINE_TEMPLATE.format(910).replace("21.5", "1d").replace("w283fw2", ""),
    VALID_LINE_TEMPLATE.format(""),
    VALID_LINE_TEMPLATE.format(2**63),
]


def write_edge_case_tables(output_dir: Path) -> str:
    for name, rows in _generate_tables(random.Random(7)).items():
        schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_geohash(*unseen: str) -> str:
        return HOT_CELL if rng.random() < 1 / 3 else choice([*GEOHASHES, *unseen])

    def random_road_features() -> tuple:
        permit = choice([None, "Allowed", " Allowed", "Not Allowed"])
        near_landmark = choice([None, "Yes", "yes", "No"])
        return (
            choice(ROAD_TYPES),
            choice([None, 1, 2, 6]),
            permit,
            near_landmark,
            choice(TEMPERATURES),
            choice(WEATHER),
        )

    def random_hourly_features(*unseen: str) -> tuple:
        return (
            choice(WEATHER),
            choice(TEMPERATURES),
            choice([*ROAD_TYPES, *unseen]),
            choice([None, 1, 4]),
        )

    def random_timestamp() -> datetime:
        return datetime(2025, 2, 27) + timedelta(
            hours=rng.randrange(280), microseconds=choice([0, 0, 1, 1_805_000_250])
        )

    def random_predictions(target: float) -> list[float | None]:
        return [
            choice(PREDICTIONS) if rng.random() < 0.1 else target + rng.gauss(0, stddev)
            for stddev in (0.1, 0.15, 0.2)
        ]

    ids = [*range(0, 1400, 2), 2**31, 2**31 + 3, 2**40 + 1]
    demands = [choice([0.0, 0.25, 1.0, rng.random(), rng.random()]) for _ in ids]
    hourly_requests = [
        (
            n,
            random_geohash("w22p"),
            random_timestamp(),
            *random_hourly_features("ferry"),
        )
        for n in range(60)
    ]
    sites = [
        (3.1579, 101.7116, "mall"),
        (3.1579, 101.7116, "transit"),
        (3.13, 101.68, "stadium"),
        (42.0, 120.0, "airport"),
    ]
    trials = [
        (
            study,
            n,
            choice([None, nan, -2.0, 0.5, 0.9, n / 200]),
            300,
            0.1,
            None,
            5,
            None,
        )
        for study in "aA"
        for n in range(150)
    ]
    return {
        "road_obs": [
            (
                n,
                random_geohash(),
                choice([1, 2, 3, 4, 5]),
                choice(CLOCK_TIMES),
                y,
                *random_road_features(),
            )
            for n, y in zip(ids, demands, strict=True)
        ],
        "road_requests": [
            (
                n,
                random_geohash("w22p"),
                choice([3, 5, 9]),
                choice(CLOCK_TIMES),
                *random_road_features(),
            )
            for n in range(150)
        ],
        "landmark_sites": [
            (9 - n, "site", *site) for n, site in enumerate([*sites, sites[2]])
        ],
        "obs_csv_lines": _make_delivery_lines(),
        "hourly_counts": [
            (
                n,
                random_geohash(),
                random_timestamp(),
                rng.randrange(-20, 300),
                *random_hourly_features(),
            )
            for n in ids
        ],
        "hourly_requests": hourly_requests,
        "hourly_template": [
            (n + 5, geohash, ts, choice([None, 0.0]))
            for n, geohash, ts, *_ in hourly_requests
        ],
        "member_oof": [
            (n, choice([0, 1, 2, 7]), y, *random_predictions(y))
            for n, y in zip(ids, demands, strict=True)
        ],
        "member_scores": [
            (n, *random_predictions(rng.random()))
            for n in rng.sample(range(1100), 1100)
        ],
        "submission_lines": _make_submission_lines(rng),
        "tuning_trials": [
            *trials,
            *trials[::9],
            ("failed", 0, nan, 300, 0.1, 4, 5, 1.0),
        ],
    }


def _make_delivery_lines() -> list[tuple]:
    duplicates = [
        VALID_LINE_TEMPLATE.format(4),
        VALID_LINE_TEMPLATE.format(4).replace("Sunny", ""),
        VALID_LINE_TEMPLATE.format(5),
        VALID_LINE_TEMPLATE.format(5),
    ]
    files = {
        ("dirty.csv", "train"): [OBSERVATIONS.header, *EDGE_CASE_LINES, *duplicates],
        ("clean.csv", "train"): [
            OBSERVATIONS.header,
            *map(VALID_LINE_TEMPLATE.format, range(20, 30)),
        ],
        ("header only.csv", "train"): [OBSERVATIONS.header],
        ("requests.csv", "score"): [
            REQUESTS.header,
            VALID_LINE_TEMPLATE.format(1),
            *(line.replace("0.25,", "") for line in EDGE_CASE_LINES + duplicates),
        ],
    }
    lines = [
        (*file, line_no, text)
        for file, texts in files.items()
        for line_no, text in enumerate(texts)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _make_submission_lines(rng: random.Random) -> list[tuple]:
    files = {
        "good.csv": [(n, rng.random()) for n in range(1100)],
        "shuffled.csv": [
            (n, rng.choice([-inf, -0.0, 0.25, 1.5, inf]))
            for n in rng.sample(range(1100), 1100)
        ],
        "one gap.csv": [(n, nan if n == 7 else 0.5) for n in range(1100)],
        "short.csv": [(n, 0.25) for n in range(3)],
        "late start.csv": [(n, rng.random()) for n in range(1090, 1130)],
        "long.csv": [(n, 0.1) for n in [*range(1100), 4, None, -1, 2**62]],
        "blank.csv": [(None, None), (None, nan)],
    }
    return [
        (name, 3 * index + 1, *line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
