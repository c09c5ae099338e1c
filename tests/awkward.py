"""Generators for small edge-case tables. All rows, malformed values and paths are synthetic."""

import random
from datetime import datetime, timedelta

from skyledger.schema import MEASURES
from tests.building import (
    make_raw_line,
    make_raw_line_rows,
    make_observation,
    make_station,
)

MALFORMED_VALUES = [
    *(None, "", " ", "-", "+", "21.0", "1e2", "7L", "0x2a", "1 2", "NaN", "−18", "٣"),
    *(
        "007",
        "+45",
        "-0",
        "\t12 ",
        "\x0012",
        "12\x7f",
        "12 ",
        "12\u0085",
        "-09999",
        "-9999",
    ),
    *("2147483647", "-2147483648", "2147483648", "0" * 30 + "5"),
]

STATIONS = [
    "010010-99999",
    "10010-99999",
    "A0001a-00001",
    "999999-00001",
    "999999-00002",
]
STATIONS += ["a/b=%41 -x", "-", "\U0001f321-￮"]

START_TIMES = [
    datetime(1901, 1, 1),
    datetime(1969, 12, 25),
    datetime(2015, 12, 20),
    datetime(2016, 2, 20),
    datetime(2016, 12, 20),
    datetime(2017, 12, 20),
    datetime(2018, 3, 5),
    datetime(2100, 12, 25),
]

IMPOSSIBLE_TIMES = [
    *(
        (2018, 2, 31, 3),
        (2017, 2, 29, 0),
        (2100, 2, 29, 0),
        (2018, 13, 1, 0),
        (2018, 0, 1, 0),
    ),
    *(
        (2018, 1, 0, 0),
        (2018, 1, 32, 0),
        (2018, 1, 1, 24),
        (2018, 1, 1, -1),
        (1900, 12, 31, 23),
    ),
    *(
        (-1, 1, 1, 0),
        (0, 1, 1, 0),
        (9999, 1, 1, 0),
        (2**31 - 1, 1, 1, 0),
        (-(2**31), 1, 1, 0),
    ),
]

PATHS = [
    *("2016/010010-99999-2016", "2017/010010-99999-2017", "2018/010010-99999-2018"),
    *("2018/999999-00001-2018", "2017/A0001a-00001-2017", "2015/10010-99999-2015"),
    *(
        "2018/010010-99999-2018.bak",
        "2018/010010-99999-2018 copy",
        "2018/x/010010-99999-2018",
    ),
    *(
        "2018/010010_99999_2018",
        "2018/-2018",
        "2018/5--2018",
        "2018/777777-2018",
        "top-level",
    ),
    *(
        "2018/_hidden-1-2018",
        "2018/.hidden-1-2018",
        "2018/a:b-1-2018",
        "2018/[a]*{b}?-1-2018",
    ),
    *("2018/a%41+b-1-2018", "2018/é–x-1-2018", "../out-1-2018", "/abs-1-2018"),
    *(
        "2018/part-00001",
        "2018/010010-99999-2018.gz",
        "2018/a\\b-1-2018",
        "2018/a=b/c-1-2018",
    ),
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    path_station_ids = [
        path.removeprefix("2018/").removesuffix("-2018") for path in PATHS
    ]
    modification_times = [datetime(2019, 1, 1), datetime(2019, 1, 2)]
    return {
        "observations": generate_observations(rng)
        + generate_long_series(random.Random(seed)),
        "raw_lines": make_raw_line_rows(
            {path: generate_raw_file(rng) for path in PATHS}
        ),
        "raw_files": [
            dict(file_path=path, modified_at=rng.choice(modification_times))
            for path in [*PATHS[1:], "2017/999999-00001-2017", "2016/unlisted-1-2016"]
        ],
        "station_list": [
            dict(station_id=station)
            for station in [
                *path_station_ids,
                *STATIONS,
                None,
                None,
                "",
                "010010-99999 ",
                "x" * 300,
            ]
        ],
        "stations": [
            *stations(rng),
            make_station("LONG-1", 0.0, 179.8),
            make_station("LONG-2", 0.0, -179.8),
        ],
        "year_requests": [
            dict(request_id=i, args=args) for i, args in enumerate(generate_requests())
        ],
    }


def generate_observations(rng: random.Random) -> list[dict]:
    rows = [
        row
        for station in STATIONS
        for start in START_TIMES
        for row in generate_station_series(rng, station, start)
    ]
    rows += [
        make_observation(time, rng.randrange(99), station)
        for time in IMPOSSIBLE_TIMES
        for station in STATIONS
    ]
    rows += [
        row | {"usaf": "TWIN"}
        for row in rows
        if row["usaf"] == "010010" and row["day"] % 9
    ]
    for row in rng.sample(rows, len(rows) // 10):
        reloaded_at = row["loaded_at"] + rng.choice(
            [timedelta(0), timedelta.resolution, timedelta(400)]
        )
        revision = {rng.choice(MEASURES): rng.choice([*MALFORMED_VALUES, "99", "121"])}
        rows += [row, row | revision | {"loaded_at": reloaded_at}]
    rng.shuffle(rows)
    return rows


def generate_long_series(rng: random.Random) -> list[dict]:
    """Generate full winters of daily readings, with many ties and high winds around New Year."""
    return [
        make_observation(
            datetime(year, 12, 1) + timedelta(days=day),
            rng.choice([0, 10, 10, 20, -9999]),
            station,
            wind_speed=(
                rng.randrange(200, 400) if abs(day - 31) < 3 else rng.randrange(50)
            ),
        )
        for station in ("LONG-1", "LONG-2", "LONG-3")
        for year in (2014, 2015, 2016)
        for day in range(95)
    ]


def generate_station_series(
    rng: random.Random, station: str, observed_at: datetime
) -> list[dict]:
    rows = []
    temperature = rng.randrange(-60, 260)
    pressure = 10100
    stuck_readings_left = 0
    for _ in range(150):
        stuck_readings_left = (
            30 if rng.random() < 0.005 else max(stuck_readings_left - 1, 0)
        )
        temperature += 0 if stuck_readings_left else rng.randrange(-9, 10)
        pressure = min(max(pressure + rng.choice([-50, 0, 50]), 9800), 10400)
        load_delay = timedelta(
            days=rng.choices([1, 7, 13, 14, 15, 200, -3], [30, 9, 1, 1, 1, 1, 1])[0]
        )
        row = make_observation(
            observed_at,
            temperature + rng.choices([0, 150, 160, -170], [60, 1, 1, 1])[0],
            station,
            observed_at.replace(hour=0) + load_delay,
            dew=temperature - rng.randrange(-3, 80),
            sea_level=pressure,
            wind_direction=rng.choice([0, 1, 14, 15, 180, 344, 345, 360, 361, -9999]),
            wind_speed=rng.choice([0, 1, 29, 30, 59, 60, 99, 100, 900, 901, -1, -9999]),
            sky_coverage=rng.choice([0, 4, 8, 9, 19, 20, -9999]),
            one_hr_prep=rng.choice([0, 0, -1, 3, 10, -9999, -9999]),
            six_hr_prep=rng.choice([0, -1, 9, -9999, -9999, -9999]),
        )
        rows.append(
            row
            | {
                name: rng.choice(MALFORMED_VALUES)
                for name in MEASURES
                if rng.random() < 0.03
            }
        )
        (step_hours,) = rng.choices(
            [1, 2, 6, 7, 23, 24, 25, 80], [80, 9, 3, 2, 1, 1, 1, 1]
        )
        observed_at += timedelta(hours=step_hours)
    return rows


def generate_raw_file(rng: random.Random) -> list[str]:
    def maybe_corrupt(line: str) -> str:
        index = rng.randrange(len(line))
        replacement = rng.choice("\t\x00\x1f\x7f \u0085 \U0001f321٣x+-.09 ")
        corrupted = line[:index] + replacement + line[index + 1 :]
        variants = [line, corrupted, line[:54], line[:55], "", line * 3, f" {line}"]
        return rng.choices(variants, [10, 12, 1, 1, 1, 1, 1])[0]

    def generate_line() -> str:
        year = rng.choices(
            [2018, 2017, 2016, "-001", "+018", "YEAR"], [9, 5, 3, 1, 1, 1]
        )[0]
        month = rng.choices([1, "01", "+2", 12, 0, 13], [9, 3, 1, 3, 1, 1])[0]
        day = rng.choices([1, "02", 31, 0, 32], [9, 3, 3, 1, 1])[0]
        hour = rng.choices([0, "-0", 1, 2, 23, 24, -1], [5, 1, 5, 5, 3, 1, 1])[0]
        return make_raw_line(
            year,
            month,
            day,
            hour,
            rng.choice([99, 121, -52, -9999, "-09999", "", "12.5"]),
        )

    return [
        rng.choice(["", "﻿"]) + generate_line(),
        *(maybe_corrupt(generate_line()) for _ in range(60)),
    ]


def stations(rng: random.Random) -> list[dict]:
    countries = ["XA", " xa\t", "XB", "", " ", None, "unknown"]
    known_stations = [
        make_station(
            station,
            -16 + rng.uniform(-0.2, 0.2),
            rng.choice([179.9, -179.8, 180.0]),
            country,
        )
        for station, country in zip(STATIONS, countries)
    ]
    positions = [
        (90.0, 0.0),
        (90.0, 120.0),
        (-90.0, 5.0),
        (89.9, -170.0),
        (89.85, 11.0),
    ]
    positions += [
        (0.0, 180.0),
        (-0.0, -180.0),
        (0.0, 0.0),
        (-0.0, -0.0),
        *[(12.5, 45.0)] * 9,
    ]
    positions += [
        (None, 5.0),
        (5.0, None),
        (90.01, 0.0),
        (0.0, 180.01),
        (float("nan"), 0.0),
    ]
    positions += [(12.5 + rng.gauss(0, 0.5), 45 + rng.gauss(0, 0.5)) for _ in range(40)]
    return known_stations + [
        make_station(f"S{rng.random():.5f}-{i}", *coords)
        for i, coords in enumerate(positions)
    ]


def generate_requests() -> list[list[str | None] | None]:
    return [
        *(
            None,
            [],
            ["2018"],
            ["2018", None],
            ["", ""],
            [" 2016", "2018"],
            ["2016", "2018\n"],
        ),
        *(
            ["2018", "2018"],
            ["2018", "2018", "x"],
            ["+2016", "02017"],
            ["2018", "2016"],
        ),
        *(
            ["-2147483648", "2147483647"],
            ["1", "2147483648"],
            ["3000", "4000"],
            ["٣", "2018"],
        ),
    ]
