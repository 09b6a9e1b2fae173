"""Select the regions shown on a map and compute their values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tallycast.functions.arithmetic import growth_percent, not_below_zero
from tallycast.functions.windows import moving_average
from tallycast.operators.scaling import Scaler, scale
from tallycast.reporting.weekly import WEEK, Measure, window_sums
from tallycast.schema import TARGETS

MAP_KEY = ["geo_level", "target", "measure"]
WEEKLY_MEASURES = {
    "week_sum": Measure(lambda daily, window: window_sums(daily, window)["week_sum"]),
    "week_growth": Measure(
        lambda daily, window: growth_percent(*window_sums(daily, window).values()),
        is_count=False,
    ),
}
TOTAL_MEASURE = {"total": Measure(lambda _daily, _window: col("reported_total"))}
MAP_MEASURES = TOTAL_MEASURE | WEEKLY_MEASURES
# Number of cumulative values needed to derive two weeks of daily counts by differencing.
MAP_DATES = 2 * WEEK + 1
# Maps show counts per this many people.
PEOPLE_PER_RATE = {"county": 1_000, "state": 100_000}


class Viewport(NamedTuple):
    """A map's bounding box, in degrees."""

    west: float
    east: float
    south: float
    north: float


# The contiguous United States.
MAINLAND = Viewport(west=-127, east=-66, south=23, north=50)


def in_viewport(dimension: DataFrame, viewport: Viewport = MAINLAND) -> DataFrame:
    """Filter to regions that have a geometry and an internal point within the viewport, bounds inclusive."""
    in_bounds = col("lon").between(viewport.west, viewport.east) & col("lat").between(
        viewport.south, viewport.north
    )
    return dimension.filter(col("has_geometry") & in_bounds)


def map_values(
    panel: DataFrame,
    level: str,
    measures: Mapping[str, Measure] = MAP_MEASURES,
    window: int = WEEK,
    scalers: Sequence[Scaler] | None = None,
) -> DataFrame:
    """Compute a ``score`` and scaled ``value`` per target, measure and region with a geometry, as of the last date.

    'total' is the cumulative count, if reported on that exact date. 'week_sum' is the last window's count,
    and 'week_growth' is its percent change from the previous window. Counts are scaled per capita by default.
    """
    stack_args = ", ".join(
        f"'{target}', try_element_at(raw_{target}, -1), new_{target}"
        for target in TARGETS
    )
    counts = panel.selectExpr(
        "*",
        "try_element_at(dates, -1) AS as_of",
        f"stack({len(TARGETS)}, {stack_args}) AS (target, reported_total, daily)",
    )
    return _unpivot_measures(counts, level, measures, window, scalers)


def forecast_map_values(
    forecasts: DataFrame, level: str, window: int = WEEK
) -> DataFrame:
    """Compute 'week_sum' and 'week_growth' as in ``map_values`` for the first ``window`` days of daily forecasts.

    ``forecasts`` comes from ``Chain.extend`` and must include ``pop`` and ``has_geometry``.
    """
    forecast_sum = not_below_zero(
        moving_average(col("forecast"), lit(window - 1), window) * window
    )
    prev_sum = WEEKLY_MEASURES["week_sum"].score(col("values"), window)
    measures = {
        "week_sum": Measure(lambda *_: forecast_sum),
        "week_growth": Measure(
            lambda *_: growth_percent(forecast_sum, prev_sum), is_count=False
        ),
    }
    return _unpivot_measures(
        forecasts.withColumnRenamed("origin", "as_of"), level, measures, window, None
    ).drop("score")


def _unpivot_measures(
    counts: DataFrame,
    level: str,
    measures: Mapping[str, Measure],
    window: int,
    scalers: Sequence[Scaler] | None,
) -> DataFrame:
    """Return one row per measure for each target and region with a geometry."""
    scalers = [Scaler("pop", PEOPLE_PER_RATE[level])] if scalers is None else scalers
    structs = []
    for name, measure in measures.items():
        score = measure.score(col("daily"), window)
        value = (
            scale(score, scalers if measure.is_count else ())
            .cast("double")
            .alias("value")
        )
        structs.append(
            struct(
                lit(name).alias("measure"),
                "geoid",
                "as_of",
                value,
                score.alias("score"),
            )
        )
    return counts.filter("has_geometry").select(
        lit(level).alias("geo_level"), "target", inline(array(*structs))
    )
