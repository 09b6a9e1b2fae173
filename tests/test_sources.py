"""Tests for source readers and cleaning steps. All malformed lines and responses here are synthetic."""

from __future__ import annotations

import datetime
import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import concat

from tallycast.operators.dissolve import dissolve_units
from tallycast.operators.panel import dense_panel, panel_from_reports, to_cells
from tallycast.plans.features import load_level_reports
from tallycast.sources import reports
from tallycast.sources.boundaries import load_shapes, read_geojson
from tallycast.sources.feed import FEED_COLUMNS, FEED_HEADER, parse_feed
from tallycast.sources.inputs import Inputs
from tallycast.sources.population import (
    load_population,
    parse_responses,
    read_answer_files,
)
from tests.support import assert_same_rows, box

EXPECTED_REJECTION_REASONS = {
    "2024-02-29,a,b,1.0,2,3": None,
    '"2024-02-29","",,"",0,': None,
    "2024-02-29," + '"' + 'long "" name, ' * 5_000 + '",b,1,2,3': None,
    "2024-02-29,a,b,1,2": "fields",
    "2024-02-29,a,b,1,2,3,": "fields",
    '2024-02-29,a,b,1,2,"3': "fields",
    " ": "fields",
    "2023-02-29,a,b,1,2,3": "date",
    "2024-2-9,a,b,x,y,z": "date",
    "0000-01-01,a,b,1,2,3": "date",
    ",a,b,1,2,3": "date",
    FEED_HEADER + " ": "date",
    "2024-02-29,a,b,1.5,2,3": "fips",
    "2024-02-29,a,b,1234567890123456,2,3": "fips",
    "2024-02-29,a,b,1,,3": "cases",
    "2024-02-29,a,b,1, 2,3": "cases",
    "2024-02-29,a,b,1,٣,3": "cases",
    "2024-02-29,a,b,1,1234567890123456789,3": "cases",
    "2024-02-29,a,b,1,2,-3": "deaths",
    "2024-02-29,a,b,1,2,3\n": "deaths",
}


def test_feed_rejection_reason_is_first_failed_check(spark):
    lines = spark.createDataFrame(
        [(line,) for line in [*EXPECTED_REJECTION_REASONS, "", FEED_HEADER]],
        "line string",
    )
    rows = parse_feed(lines).collect()
    assert {row.line: row.reason for row in rows} == EXPECTED_REJECTION_REASONS
    assert all(row[name] is None for row in rows if row.reason for name in FEED_COLUMNS)


def test_feed_fields_are_unquoted_but_not_trimmed(spark):
    lines = spark.createDataFrame(
        [('2024-02-29,"a, ""b""", c ,007.0,"12",',)], "line string"
    )
    row = parse_feed(lines).select(FEED_COLUMNS).first()
    assert row == (datetime.date(2024, 2, 29), 'a, "b"', " c ", 7.0, 12, None)


def test_parse_responses_requires_well_formed_table_with_full_header(spark):
    header = '["POP","state"]'
    valid = [f"[{header}]", f' [{header},["1"],[null,"2"]]\n']
    invalid = [f"[{header}]]", f"[{header}],[]", f"[{header},null]", f"[{header},1]"]
    invalid += ["[['POP','state']]", "[]", header]
    responses = spark.createDataFrame(
        [(body,) for body in valid + invalid], "body string"
    )
    assert {
        row.body
        for row in parse_responses(responses, "state")
        .filter("cells IS NOT NULL")
        .collect()
    } == set(valid)


def test_response_files_are_read_in_arrival_order_for_any_variable(spark, tmp_path):
    for name, homes, mtime in [("07_b.json", "10", 1_000), ("07_a.json", "20", 2_000)]:
        (tmp_path / name).write_text(
            json.dumps([["HOMES", "state"], [homes, "07"]], indent=1)
        )
        os.utime(tmp_path / name, (mtime, mtime))
    responses = read_answer_files(spark, str(tmp_path))
    assert {row.state_code for row in responses.collect()} == {"07"}
    assert load_population(responses, "state", "HOMES").collect() == [("07", 20, 2)]


def test_geojson_preserves_codes_text_and_point_order(spark, tmp_path):
    ring = [[0, 0], [2.5, 0], [0, 1], [0, 0]]
    properties = {"GEOID": "007", "NAME": 'É "x"', "ALAND": 5, "INTPTLAT": "+01.5"}
    features = [
        {
            "type": "Feature",
            "properties": properties,
            "geometry": {"type": "Polygon", "coordinates": [ring]},
        },
        {
            "type": "Feature",
            "properties": {"GEOID": "008", "OTHER": 1},
            "geometry": None,
        },
    ]
    (tmp_path / "a.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    shapes = load_shapes(read_geojson(spark, str(tmp_path))).select(
        "fips", "name", "lat", "geometry"
    )
    assert shapes.collect() == [
        ("007", 'É "x"', 1.5, [list(map(tuple, ring))]),
        ("008", None, None, None),
    ]


def write_feature(folder, geometry: dict) -> str:
    feature = {"type": "Feature", "properties": {"GEOID": "007"}, "geometry": geometry}
    (folder / "a.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": [feature]}, indent=1)
    )
    return str(folder)


def test_multipolygon_islands_are_not_treated_as_holes(spark, tmp_path):
    mainland = [box(0, 0, 3, 3), box(1, 1, 2, 2)]
    island = [box(5, 0, 6, 0.5)]
    folder = write_feature(
        tmp_path, {"type": "MultiPolygon", "coordinates": [mainland, island]}
    )
    shapes = load_shapes(read_geojson(spark, folder))
    assert shapes.select("geometry", "outer_rings").collect() == [
        (mainland + island, [0, 2])
    ]
    units = spark.createDataFrame(
        [("unit", ["007"])], "unit_fips string, members array<string>"
    )
    assert dissolve_units(shapes, units).select(
        "n_polygons", "n_holes", "area"
    ).collect() == [(2, 1, 8.5)]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16"])
def test_geojson_file_is_read_only_once(spark, tmp_path, encoding):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    feature = {
        "properties": {"NAME": "É"},
        "geometry": {"type": "Polygon", "coordinates": [box(0, 0, 1, 0.1)]},
    }
    (path := tmp_path / "a.geojson").write_text(
        json.dumps({"features": [feature] * 500}, ensure_ascii=False), encoding
    )
    bytes_before = get_bytes_read()
    shapes = read_geojson(spark, str(tmp_path)).select("name", "geometry").collect()
    assert get_bytes_read() - bytes_before < 2 * path.stat().st_size
    assert shapes == [("É", [box(0, 0, 1, 0.1)])] * 500


@pytest.mark.parametrize(
    ("kind", "message"),
    [("LineString", "Not a boundary"), ("Polygon", "MALFORMED_RECORD")],
)
def test_read_geojson_raises_on_invalid_boundary(spark, tmp_path, kind, message):
    with pytest.raises(Exception, match=message):
        read_geojson(
            spark,
            write_feature(tmp_path, {"type": kind, "coordinates": box(0, 0, 1, 1)}),
        ).collect()


def test_csv_history_matches_table_history(spark, awkward, awkward_sql, output):
    awkward["county_reports"].repartition(3).write.csv(output, header=True, escape='"')
    csv_inputs = Inputs(
        spark, awkward.folder, county_reports=reports.read_report_files(spark, output)
    )
    assert_same_rows(
        load_level_reports(csv_inputs, "county").clean(),
        awkward_sql["load_county_reports"],
    )


def test_csv_deduplication_keeps_last_line_without_report_ids(spark, awkward, tmp_path):
    header = "date,state,fips,cases,deaths\n"
    (tmp_path / "b.csv").write_text(
        header + "2024-01-01,Ash,1,3,\n2024-01-01,Ash,1,2,\n"
    )
    (tmp_path / "a.csv").write_text(
        header + "2024-01-01,Ash,1,9,9\n" * 5 + "2024-01-01,Oak,33,1,0\n"
    )
    loaded = reports.load_reports(
        reports.read_report_files(spark, str(tmp_path)), awkward["ignored_territories"]
    )
    assert loaded.level == "state"
    rows = loaded.clean().select("geoid", "fips", "cases", "deaths").collect()
    assert sorted(rows) == [("Ash", "01", 2, None), ("Oak", "33", 1, 0)]


def test_join_fallback_for_long_territory_list_returns_same_result(
    awkward, awkward_sql, monkeypatch
):
    monkeypatch.setattr(reports, "MAX_LISTED_TERRITORIES", 1)
    loaded = load_level_reports(awkward, "county")
    assert_same_rows(loaded.clean(), awkward_sql["load_county_reports"])
    assert loaded.unkeyed.filter("state IS NULL").count() > 0


def test_panel_can_be_built_from_clean_reports(awkward, awkward_sql):
    cells = to_cells(
        panel_from_reports(load_level_reports(awkward, "county").clean()),
        ["geoid"],
        "cases",
        "new_deaths",
    )
    assert_same_rows(cells, awkward_sql["dense_panel"].select(cells.columns))


def test_panel_rejects_duplicate_keys(awkward):
    loaded = load_level_reports(awkward, "county")
    duplicated = loaded.histories().withColumn(
        "report_dates", concat("report_dates", F.slice("report_dates", 1, 1))
    )
    for panel in (
        panel_from_reports(loaded.keyed),
        dense_panel(duplicated, loaded.calendar),
    ):
        with pytest.raises(PySparkException, match="More than one report"):
            panel.collect()
