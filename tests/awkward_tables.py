"""A full set of small input tables covering as many edge cases as possible.

All names, counts, malformed lines and failed responses are synthetic test data.
"""

from __future__ import annotations

import datetime
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import box, day

DAYS = 62
DAYS_WITHOUT_REPORTS = {0, 20, 21, 57}
NOON = datetime.time(12, tzinfo=datetime.timezone.utc)
TIMESTAMP = pa.timestamp("us", tz="UTC")
POLYGON = pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))

# State, county, FIPS code, first day and last day of every reporting place.
PLACES = [
    ("Ash", "North", 1001.0, 1, 61),
    ("Ash", "north", 1001.0, 1, 61),
    ("Ash", "Late, East", 1002.5, 40, 61),
    ("Ash", "Stopped", 1003.0, 1, 15),
    ("Ash", "Once", 1004.0, 30, 30),
    ("Ash", "Big City", None, 2, 61),
    ("Ash", "Member", 1005.0, 5, 61),
    ("Ash", "Metro", math.nan, 3, 61),
    ("Ash", "Miscoded", -7.0, 4, 61),
    ("Élm", 'The "Old" Town', 22001.0, 1, 61),
    ("Élm", "No People", 22002.0, 1, 61),
    ("Élm", "No Land", 22003.0, 8, 59),
    ("Élm", "Taken", 1e16, 1, 61),
    ("Élm", "\U0001f333 Grove", 22004.0, 1, 61),
    ("Élm", "～ Grove", 22999.0, 1, 61),
    ("Élm", "Upper, Fork", 22005.0, 1, 45),
    ("Élm, Upper", "Fork", 22005.0, 35, 61),
    ("Far Isles", "Reef", 99001.0, 0, 61),
    (None, "Stray", 1001.0, 0, 10),
    ("Ash", None, 1001.0, 0, 10),
]
STATES = [
    ("Ash", None, 1.0, 1, 61),
    ("Élm", None, 22.0, 4, 58),
    ("Oak", None, 33.0, 1, 61),
    (None, None, 5.0, 0, 9),
]
STATE_SHAPES = [
    ("01", "Ash", 900, [box(-100, 30, -90, 40)]),
    ("22", "Élm", 0, []),
    ("44", "Fir", 5, None),
]
REDRAWN_POLYGONS = [
    (1, "01001", [box(0, 10, 2, 12)]),
    (2, "01001", [box(1, 11, 3, 13)[::-1]]),
    (3, "01001", [box(5, 10, 6, 11)[:-1]]),
    (4, "01007", [box(1, 0, 3, 1)]),
    (5, "22001", None),
]
STATE_RESPONSES = [("", '[["state","POP"],["1","5000"],["22","800"]]'), ("", "[[")]


def write_edge_case_tables(folder: Path, days: int = DAYS) -> str:
    tables = {
        "county_reports": _make_reports(PLACES, days),
        "state_reports": _make_reports(
            [*STATES, ("Far Isles", None, 99.0, 0, 61)], days
        ).drop_columns("county"),
        "county_archive": _make_reports(PLACES[:2], days),
        "feed_lines": _make_feed_lines(),
        "county_shapes": _make_county_shapes(),
        "county_polygons": _make_table(
            REDRAWN_POLYGONS, polygon_id="int64", geoid="string", geometry=POLYGON
        ),
        "state_shapes": _shapes(STATE_SHAPES),
        "county_census": _make_county_responses(),
        "state_census": _make_responses(STATE_RESPONSES).drop_columns("state_code"),
        "reporting_units": _make_units(),
        "ignored_territories": pa.table({"state": ["Far Isles", "Far Isles", "ash"]}),
        "forecast_requests": _make_requests(),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _make_table(rows: list[tuple], **column_types: pa.DataType | str) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows],
        pa.schema(column_types),
    )


def _make_reports(places: list[tuple], days: int) -> pa.Table:
    rng, rows = random.Random(7), []
    for scale, (state, county, fips, first_day, last_day) in enumerate(places, start=1):
        cases = 0
        for offset in sorted(
            set(range(first_day, min(last_day + 1, days)))
            - (DAYS_WITHOUT_REPORTS if first_day else set())
        ):
            cases = max(cases + rng.randint(-1, 3 * scale) + offset % 7, 0)
            if offset > first_day and rng.random() < 0.08:
                continue
            deaths = None if rng.random() < 0.1 else cases // 9
            rows.append(
                (
                    day(offset),
                    county,
                    state,
                    None if rng.random() < 0.1 else fips,
                    cases,
                    deaths,
                    1,
                )
            )
            if rng.random() < 0.1:
                rows.append(
                    (
                        day(offset),
                        county,
                        state,
                        fips,
                        cases + rng.randint(0, 1),
                        None,
                        30,
                    )
                )
    # A report with an overlong FIPS code is superseded by a revision with a negative count.
    state, county, fips, first_day, _ = places[0]
    rows += [
        (day(first_day), county, state, 123456789.0, 1, 0, 40),
        (day(first_day), county, state, fips, -3, 0, 41),
    ]
    published = [
        (
            report_id,
            *row,
            datetime.datetime.combine(
                row[0] + datetime.timedelta(days=delay), NOON
            ).replace(hour=3),
        )
        for report_id, (*row, delay) in enumerate(rows)
    ]
    with_duplicates = published + rng.sample(published, len(published) // 10)
    rng.shuffle(with_duplicates)
    string_fields = {"county": "string", "state": "string"}
    numeric_fields = {"fips": "double", "cases": "int64", "deaths": "int64"}
    return _make_table(
        with_duplicates,
        report_id="int64",
        date="date32",
        **string_fields,
        **numeric_fields,
        published_at=TIMESTAMP,
    )


def _make_feed_lines() -> pa.Table:
    lines = [
        "date,county,state,fips,cases,deaths",
        f"{day(62)},North,Ash,1001,700,",
        f"{day(62)},North,Ash,1001.0,701,70",
        f"{day(62)},North,Ash,1001,many,70",
        f'{day(20)},"Late, East",Ash,1002,1,0',
        f'{day(45)},"The ""Old"" Town",Élm,22001,5,""',
        f"{day(-5)},Newcomer,Ash,123456789012345,3,1",
        f"{day(1)},North,Ash,,999999999999999999,0",
        f"{day(62)},Reef,Far Isles,99001,1,0",
        f"{day(62)},,Ash,1001,1,0",
        "",
        f'{day(62)},"Open,Ash,1001,1,0',
        "2022-02-30,North,Ash,1001,1,0",
        f"{day(62)},North,Ash,1001,1,0,extra",
    ]
    landed_at = datetime.datetime.combine(day(63), NOON)
    rows = [
        (line_id, f"feed_{line_id // 8}.csv", landed_at, line)
        for line_id, line in enumerate(lines)
    ]
    return _make_table(
        rows[::-1],
        line_id="int64",
        file_name="string",
        landed_at=TIMESTAMP,
        line="string",
    )


def _make_county_shapes() -> pa.Table:
    return _shapes(
        [
            ("01001", "North", 500, [box(-100, 30, -99, 31)]),
            ("01002", "Late, East", 70, [box(-99, 30, -98, 31)[:-1]]),
            ("01003", "Stopped", 80, None),
            ("01004", "Once", 90, []),
            ("01005", "Member", 10, [box(-1, 0, 0, 1), box(-0.75, 0.25, -0.25, 0.75)]),
            ("01006", "Other Member", 20, [box(-0.0, 0, 1, 1)[::-1]]),
            ("01007", "Corner Member", 30, [[(1.0, 1.0), *box(1, 1, 2, 2)]]),
            ("01008", "Quiet", 40, [box(-97, 30, -96, 31)]),
            ("01009", "Quiet", 41, [box(-96, 30, -95, 31), None]),
            (
                "01010",
                "Miscoded",
                42,
                [[(-95.0, 30.0), (None, 30.0), None, (-95.0, 31.0), (-95.0, 30.0)]],
            ),
            ("01011", "North", 43, [box(-190, 30, -94, 31)]),
            ("22001", 'The "Old" Town', 60, [box(-80, 40, -79, 41)]),
            ("22002", "No People", 61, [box(-79, 40, -78, 41)]),
            ("22003", "No Land", 0, [box(-78, 40, -77, math.inf)]),
            ("22004", "Grove", 63, [box(-70, 40, -69, 41)]),
            ("22005", "Fork", 64, [box(-69, 40, -68, 41), []]),
            ("22006", "Quiet", 65, [box(-68, 40, -67, 41)]),
            ("44001", "Nameless State", 66, [box(-60, 40, -59, 41)]),
            ("55001", "Unasked State", 67, [box(-59, 40, -58, 41)]),
        ]
    )


def _shapes(shapes: list[tuple]) -> pa.Table:
    points = [
        ("+35.0000000", "-095.5"),
        ("+50.0", "-066.0"),
        ("n/a", "-080.0"),
        ("+61.2", "NaN"),
        ("023", "-127"),
    ]
    rows = [
        (geoid, geoid[:2], name, land_area, 3, *points[index % len(points)], rings)
        for index, (geoid, name, land_area, rings) in enumerate(shapes)
    ]
    id_fields = {"geoid": "string", "statefp": "string", "name": "string"}
    return _make_table(
        rows,
        **id_fields,
        aland="int64",
        awater="int64",
        intptlat="string",
        intptlon="string",
        geometry=POLYGON,
    )


def _make_county_responses() -> pa.Table:
    ash = [
        ["POP", "state", "county"],
        *([str(100 * county), "1", str(county)] for county in range(1, 11)),
    ]
    revised = [
        ["county", "NAME", "state", "POP"],
        ["001", "x", "01", "111"],
        ["001", "x", "01", "112"],
        ["002"],
        [],
    ]
    elm_populations = ["9", "0", "7", None, "5", "-5"]
    elm = [
        ["state", "county", "POP"],
        *(["22", str(county), pop] for county, pop in enumerate(elm_populations, 1)),
    ]
    return _make_responses(
        [
            ("01", json.dumps(ash)),
            ("01", json.dumps(revised, indent=1)),
            ("01", json.dumps(ash)[:-9]),
            ("01", '[["POP","state","county"],["1","1","3"]] and more'),
            ("01", '[["pop","state","county"],["1","1","4"]]'),
            ("22", json.dumps(elm)),
            ("22", '[["POP","state","county"]]'),
            ("44", None),
            ("44", ""),
            ("44", '{"error": "busy"}'),
            ("77", "<html></html>"),
        ]
    )


def _make_responses(responses: list[tuple]) -> pa.Table:
    fetched_at = datetime.datetime.combine(day(60), NOON)
    rows = [
        (response_id, state, fetched_at, body)
        for response_id, (state, body) in enumerate(responses)
    ]
    return _make_table(
        rows,
        response_id="int64",
        state_code="string",
        fetched_at=TIMESTAMP,
        body="string",
    )


def _make_units() -> pa.Table:
    rows = [
        ("00u01", "Ash, Big City", True, ["01005", "01006"]),
        (
            "00u02",
            "Ash, Big City",
            True,
            ["01005", "01006", "01006", "01007", None, "77777"],
        ),
        ("00u03", "Ash, Metro", False, ["01001", "01002", "01003", "01008"]),
        ("22001", "Élm, Taken", False, ["22001", "22002", "22003"]),
        ("00u05", "Élm, Nowhere", True, ["88888"]),
        ("00u06", "Élm, Nobody", True, []),
    ]
    return _make_table(
        rows,
        unit_fips="string",
        unit_geoid="string",
        replaces_members="bool",
        members=pa.list_(pa.string()),
    )


def _make_requests() -> pa.Table:
    requests = [
        ("county", "cases", None, None, 9, ["dropna", "seasonal"]),
        (
            "county",
            "deaths",
            True,
            False,
            3,
            ["logtrans", "dropna", "first_diff", "naive"],
        ),
        ("county", "cases", False, True, 2, ["first_diff", "first_diff", "seasonal"]),
        (
            "state",
            "cases",
            False,
            False,
            4,
            ["logtrans", "first_diff", "dropna", "naive"],
        ),
        (
            "state",
            "deaths",
            True,
            False,
            8,
            ["first_diff", "logtrans", "dropna", "first_diff", "seasonal"],
        ),
        ("County", "cases", True, True, 7, ["naive"]),
        ("state", None, True, True, None, None),
        ("state", "cases", True, True, 0, ["naive"]),
        ("state", "cases", True, True, 1, [None, "naive"]),
        ("state", "cases", True, True, 1, ["additive"]),
        ("state", "cases", True, True, 1, None),
        ("state", "cases", True, True, 1, ["rate", "naive", "naive"]),
        ("state", "cases", True, True, 1, ["rate", "naive"]),
    ]
    rows = [(request_id, *request) for request_id, request in enumerate(requests)]
    option_fields = {
        "geo_level": "string",
        "target": "string",
        "get_diff": "bool",
        "scale_data": "bool",
    }
    return _make_table(
        rows,
        request_id="int64",
        **option_fields,
        n_forecast="int32",
        ts_steps=pa.list_(pa.string()),
    )
