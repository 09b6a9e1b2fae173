"""Test report tables on synthetic regions, including hooks for custom measures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit

from tallycast.operators.panel import to_cells
from tallycast.operators.units import merge_shapes
from tallycast.plans.features import build_features
from tallycast.reporting.weekly import top_region_series
from tallycast.sources.boundaries import load_shapes
from tests.support import assert_same_rows, make_series_df


def get_top_ranked(series, **options) -> dict[str, list[str]]:
    ranked = (
        top_region_series(series, **options)
        .select("measure", "rank", "geoid")
        .distinct()
        .orderBy("rank")
    )
    geoids_by_measure: dict[str, list[str]] = {}
    for measure, _, geoid in ranked.collect():
        geoids_by_measure.setdefault(measure, []).append(geoid)
    return geoids_by_measure


@pytest.fixture
def regions(spark):
    daily = {
        "steady": [9, 9, 9, 9],
        "rising": [1, 1, 4, 4],
        "twin": [1, 1, 4, 4],
        "spike": [50, None, 0, 0],
    }
    return make_series_df(spark, daily).withColumn("pop", lit(1_000))


def test_top_regions_break_ties_by_name(regions):
    assert get_top_ranked(regions, count=2, window=2) == {
        "week_sum": ["steady", "rising"],
        "week_growth": ["rising", "twin"],
    }


def test_top_regions_support_custom_scores(regions):
    assert get_top_ranked(regions, count=1, scores={"peak": array_max("values")}) == {
        "peak": ["spike"]
    }


def test_merge_shapes_supports_custom_aggregations(awkward):
    merged = merge_shapes(
        load_shapes(awkward["county_shapes"]),
        awkward["reporting_units"],
        {"aland": F.max},
    )
    assert dict(merged.filter("n_members > 0").select("fips", "aland").collect()) == {
        "00u01": 20,
        "00u02": 30,
    }


def test_last_dates_limits_panel_but_preserves_full_dimension(
    spark, awkward, awkward_sql
):
    recent = build_features(awkward, "county", ["deaths"], last_dates=4)
    assert_same_rows(recent.dimension, awkward_sql["county_dimension"])
    cells = (
        to_cells(recent.panel, ["geoid"], "new_deaths").filter("pos > 0").drop("pos")
    )
    full_df = spark.createDataFrame(awkward_sql["county_features"])
    assert_same_rows(
        cells,
        full_df.filter(col("date").isin(*recent.reports.calendar[-3:])).select(
            cells.columns
        ),
    )
    with pytest.raises(ValueError):
        build_features(awkward, "county", fill="forward", last_dates=4)
