"""Reporting job: publish the datasets for twelve maps, two national series and four top-10 charts."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit
from pyspark.sql.types import StructType

from tallycast.forecasting.chain import ForecastPipeline
from tallycast.forecasting.series import to_series
from tallycast.operators.natural_breaks import with_natural_breaks
from tallycast.operators.scaling import Scaler
from tallycast.plans.features import Features, build_levels
from tallycast.reporting.charts import ALL_REGIONS, mean_series
from tallycast.reporting.maps import (
    MAP_KEY,
    MAP_MEASURES,
    PEOPLE_PER_RATE,
    forecast_map_values,
    map_values,
)
from tallycast.reporting.weekly import (
    PER_CAPITA_SCALERS,
    WEEK,
    Measure,
    top_region_series,
)
from tallycast.schema import TARGETS
from tallycast.session import run_in_parallel
from tallycast.sources.inputs import Inputs
from tallycast.storage.scratch import materialize
from tallycast.storage.table import Table, write_table

TOP_COUNT = 10
REPORT_SCHEMA = "report string, geoid string, date date, value double, moving_avg double, rank int, map_class int, class_max double"


def get_panels_by_level(
    features_by_level: Mapping[str, Features],
) -> dict[str, DataFrame]:
    """Return the panel for each geographic level."""
    return {level: features.panel for level, features in features_by_level.items()}


def build_all_maps(
    panels: Mapping[str, DataFrame], measures: Mapping[str, Measure] = MAP_MEASURES
) -> DataFrame:
    """Union the ``map_values`` output of every level."""
    map_dfs = (
        map_values(panel_df, level, measures).drop("score")
        for level, panel_df in panels.items()
    )
    return functools.reduce(DataFrame.unionByName, map_dfs)


def build_classified_maps(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Build all maps and bin each map's values into five natural-breaks classes."""
    return with_natural_breaks(
        materialize(build_all_maps(panels), "maps"), "value", MAP_KEY
    )


def build_forecast_maps(
    features_by_level: Mapping[str, Features], pipeline: ForecastPipeline
) -> DataFrame:
    """Build classified weekly maps for every level from the pipeline's week-ahead forecast."""

    def forecast_level(level: str, features: Features) -> DataFrame:
        daily_df = features.series(*TARGETS, keep=["pop", "has_geometry"])
        return forecast_map_values(pipeline.extend(daily_df, WEEK), level)

    maps_df = functools.reduce(
        DataFrame.unionByName,
        (forecast_level(*entry) for entry in features_by_level.items()),
    )
    return with_natural_breaks(materialize(maps_df, "forecast-maps"), "value", MAP_KEY)


def publish_reports(
    inputs: Inputs,
    output_dir: str,
    features_by_level: Mapping[str, Features] | None = None,
) -> Table:
    """Atomically overwrite the ``reports`` table, with one partition for each of the 18 datasets.

    ``table.read([name])`` reads a single dataset, and ``table.properties["titles"]`` holds the
    titles. Pass ``features_by_level`` to reuse features already built from these inputs.
    """
    features_by_level = features_by_level or build_levels(inputs)
    # Maps and charts share one materialized county panel. They need only the last value of each cumulative array.
    count_exprs = (
        sql
        for name in TARGETS
        for sql in (f"new_{name}", f"slice(raw_{name}, -1, 1) AS raw_{name}")
    )
    county_df = materialize(
        features_by_level["county"].panel.selectExpr(
            "geoid", "pop", "has_geometry", "dates", *count_exprs
        ),
        "panel",
    )
    panels = get_panels_by_level(features_by_level) | {"county": county_df}
    table = Table(inputs.spark, f"{output_dir}/reports")
    schema = StructType.fromDDL(REPORT_SCHEMA)

    def stage_reports(df: DataFrame, name_sql: str) -> dict[str, str]:
        return table.stage(
            df.withColumn("report", expr(f"concat_ws('_', {name_sql})")).to(schema),
            col("report"),
        )

    def stage_maps() -> dict[str, str]:
        return stage_reports(
            build_classified_maps(panels).withColumnRenamed("as_of", "date"),
            "geo_level, target, measure",
        )

    def stage_charts() -> dict[str, str]:
        daily_df = to_series(county_df, *TARGETS, keep=["pop"])
        means_df = mean_series(daily_df).withColumn("geoid", lit(ALL_REGIONS))
        top_regions_df = top_region_series(daily_df, TOP_COUNT)
        return stage_reports(means_df, "'mean', target") | stage_reports(
            top_regions_df, "'top', target, measure"
        )

    staged_maps, staged_charts = run_in_parallel(inputs.spark, stage_maps, stage_charts)
    return table.commit(
        staged_maps | staged_charts,
        schema,
        drop=table.parts,
        titles=build_report_titles(features_by_level),
    )


def publish_measures(
    features: Features,
    output_dir: str,
    measures: Mapping[str, Measure],
    window: int = WEEK,
    map_scalers: Sequence[Scaler] = PER_CAPITA_SCALERS,
    top_count: int = TOP_COUNT,
    top_scalers: Sequence[Scaler] = PER_CAPITA_SCALERS,
) -> Table:
    """Overwrite ``<level>_measures`` with a titled, classified map and top-N ranking per target and custom measure.

    Maps apply scaling after scoring; rankings apply it before. With no scalers, raw counts are used.
    """
    level = features.reports.level
    panel_df = materialize(features.panel, "panel")
    map_values_df = materialize(
        map_values(panel_df, level, measures, window, map_scalers), "maps"
    )
    maps_df = (
        with_natural_breaks(map_values_df, "value", MAP_KEY)
        .withColumnRenamed("as_of", "date")
        .drop("geo_level")
    )
    daily_df = to_series(panel_df, *TARGETS, scalers=top_scalers)
    scores = {
        name: measure.score(col("values"), window) for name, measure in measures.items()
    }
    top_regions_df = top_region_series(daily_df, top_count, window, scores, scalers=())
    report_dfs = maps_df.withColumn("report", lit("map")), top_regions_df.withColumn(
        "report", lit("top")
    )

    titles = {}
    for target, name in itertools.product(TARGETS, measures):
        for report_type, title_prefix, scalers in (
            ("map", "Map of", map_scalers),
            ("top", f"Top {top_count} by", top_scalers),
        ):
            units = "".join(
                f" per {per:,} of {divisor}"
                for divisor, per in scalers
                if measures[name].is_count
            )
            titles[f"{report_type}_{target}_{name}"] = (
                f"{title_prefix} {name} of daily {target}{units}, last {window} dates"
            )
    output_df = DataFrame.unionByName(*report_dfs, True)
    partition_col = concat_ws("_", "report", "target", "measure")
    return write_table(
        output_df, f"{output_dir}/{level}_measures", partition_col, titles=titles
    )


def build_report_titles(features_by_level: Mapping[str, Features]) -> dict[str, str]:
    """Return the titles of the 18 datasets, keyed by dataset name."""
    as_of_dates = {
        level: max(features.calendar, default=None)
        for level, features in features_by_level.items()
    }
    titles = {}
    for target in TARGETS:
        weekly_label = f"{target} in the last {WEEK} days"
        growth_label = f"{target}, week-on-week change in %"
        for level, day in as_of_dates.items():
            rate_label = f"per {PEOPLE_PER_RATE[level]:,} people"
            titles[f"{level}_{target}_total"] = (
                f"All {target} {rate_label}, by {level}, as of {day}"
            )
            titles[f"{level}_{target}_week_sum"] = (
                f"New {weekly_label} {rate_label}, by {level}"
            )
            titles[f"{level}_{target}_week_growth"] = f"New {growth_label}, by {level}"
        titles[f"mean_{target}"] = f"Daily {target}, mean over all counties"
        titles[f"top_{target}_week_sum"] = (
            f"Top {TOP_COUNT} counties by new {weekly_label} per 1,000 people"
        )
        titles[f"top_{target}_week_growth"] = (
            f"Top {TOP_COUNT} counties by new {growth_label}"
        )
    return titles
