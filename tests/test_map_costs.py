"""Test that map jobs avoid redundant history scans and region recomputation."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tallycast.plans.drawable import publish_maps
from tallycast.schema import SCHEMAS
from tallycast.sources.reports import load_reports
from tests.support import assert_same_rows, day, physical_plan


def build_reports_from_codes(inputs, codes):
    """Build synthetic reports, each duplicated, from every county's (day, FIPS code) pairs in arrival order."""
    entries = [(county, *pair) for county, pairs in codes.items() for pair in pairs]
    rows = [
        (i, day(offset), county, "Ash", code, 1, 1, None)
        for i, (county, offset, code) in enumerate(entries)
    ]
    raw_df = inputs.spark.createDataFrame(rows * 2, SCHEMAS["county_reports"])
    return load_reports(raw_df, inputs["ignored_territories"])


def test_unambiguous_fips_codes_need_no_extra_history_scan(awkward):
    codes = {
        "lost": [(0, 11.0), (1, None), (5, None)],
        "stopped": [(0, 22.0), (1, 22.0), (1, None)],
        "changed": [(0, 33.0), (5, 44.0), (6, None)],
        "never": [(0, None), (6, None)],
    }
    regions = build_reports_from_codes(awkward, codes).regions(["cases"], since=day(5))
    assert physical_plan(regions).count("Scan ExistingRDD") == 1
    expected = {"lost": "11", "stopped": "22", "changed": "44", "never": None}
    assert dict(regions.select("county", "own_fips").collect()) == expected


@pytest.mark.parametrize("since", [None, 1, 2])
def test_latest_fips_codes_match_full_history_for_all_revision_patterns(awkward, since):
    days = (0, 1, 2, 0, 1, 2)
    patterns = itertools.product([None, 11.0, 22.0, "absent"], repeat=6)
    codes = {
        str(row): [pair for pair in zip(days, row, strict=True) if pair[1] != "absent"]
        for row in patterns
    }
    history = build_reports_from_codes(awkward, codes | {None: [(0, 11.0)]})
    regions = history.regions(["cases"], day(since)) if since else history.regions()
    columns = "geoid", "state", "county", "own_fips"
    assert_same_rows(
        regions.select(*columns), history.regions(["cases"]).select(*columns)
    )


def test_publish_maps_computes_regions_once_and_ignores_null_geoid_polygons(
    awkward, output, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    polygons = awkward["county_polygons"]
    null_geoid_df = polygons.withColumn("geoid", lit(None).cast("string"))
    geometries, maps = publish_maps(
        awkward.replacing(county_polygons=polygons.union(null_geoid_df)), output
    )
    assert sum("min_by(struct(state" in plan for plan in plans) == 1
    assert sum("n_rings" in plan for plan in plans) == 1
    assert (
        maps.read().count()
        == 6 * geometries.read().select("geo_level", "geoid").distinct().count()
    )
    shapes = {
        row.geoid: (row.is_unit, row.n_polygons) for row in geometries.read().collect()
    }
    assert [shapes[f"Ash, {name}"] for name in ("North", "Big City", "Miscoded")] == [
        (False, 2),
        (True, 1),
        (False, 0),
    ]
