"""Weekly counts, week-over-week growth and top-N region rankings. A week is seven panel dates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, size, when

from tallycast.functions.arithmetic import growth_percent, per_unit
from tallycast.functions.windows import moving_average, moving_total
from tallycast.operators.panel import to_cells
from tallycast.operators.ranking import top_n_per_group
from tallycast.operators.scaling import Scaler, scale
from tallycast.storage.scratch import materialize

WEEK = 7
# Rankings compare counts per this many people.
RANKING_PEOPLE = 1_000
PER_CAPITA_SCALERS = (Scaler("pop", RANKING_PEOPLE),)


class Measure(NamedTuple):
    """A region metric. ``score`` takes daily counts and a trailing window size; maps scale it if ``is_count``."""

    score: Callable[[Column, int], Column]
    is_count: bool = True


def window_sums(
    daily: Column, window: int = WEEK, end: Column | None = None
) -> dict[str, Column]:
    """Return ``week_sum`` for the window ending at index ``end`` (default: last) and ``prev_sum`` for the one before."""
    end = size(daily) - 1 if end is None else end
    return {
        "week_sum": moving_total(daily, end, window),
        "prev_sum": moving_total(daily, end - window, window),
    }


def growth_history(series: DataFrame, window: int = WEEK) -> DataFrame:
    """Compute the weekly sums, rate per 1,000 people and percent growth as of each date."""
    cells = to_cells(
        series,
        ["target", "geoid", "pop"],
        **window_sums(col("values"), window, col("pos")),
    )
    week_sum = col("week_sum")
    prev_sum = col("prev_sum")
    return cells.withColumns(
        {
            "week_per_1000": _per_capita(week_sum),
            "growth": growth_percent(week_sum, prev_sum),
        }
    )


def weekly_scores() -> dict[str, Column]:
    """Return the 'week_sum' and 'week_growth' expressions for the per-capita series.

    Growth from a zero baseline is therefore also a per-capita rate. Regions with a null or zero population score 0.
    """
    week_sum = col("week_sum")
    prev_sum = col("prev_sum")
    pop = col("pop")
    growth_from_zero = per_unit(week_sum, pop, 100 * RANKING_PEOPLE)
    growth = when(prev_sum == 0, growth_from_zero).otherwise(
        growth_percent(week_sum, prev_sum)
    )
    scores = {"week_sum": _per_capita(week_sum), "week_growth": growth}
    return {
        name: when(pop != 0, score).otherwise(0.0) for name, score in scores.items()
    }


def top_region_series(
    series: DataFrame,
    count: int = 10,
    window: int = WEEK,
    scores: Mapping[str, Column] | None = None,
    scalers: Sequence[Scaler] = PER_CAPITA_SCALERS,
) -> DataFrame:
    """Return the full series of the top ``count`` regions for each score, scaled per capita by default.

    ``scores`` defaults to ``weekly_scores``. Each score may reference the series' columns, ``week_sum``
    and ``prev_sum``. ``series`` is read twice, so it should be a materialized table.
    """
    scores = weekly_scores() if scores is None else scores
    scored = (
        series.withColumns(window_sums(col("values"), window))
        .withColumns(dict(scores))
        .unpivot(["target", "geoid"], list(scores), "measure", "score")
    )
    # Adding 0 normalizes -0.0 to 0.0, so that the two tie.
    top_regions = top_n_per_group(
        scored,
        count,
        ["target", "measure"],
        [(col("score") + 0.0).desc(), desc("score"), "geoid"],
    )
    daily, pos = col("values"), col("pos")
    cells = to_cells(
        series.join(broadcast(top_regions), ["target", "geoid"]),
        ["target", "measure", "geoid", "rank", "score"],
        value=scale(daily[pos].cast("double"), scalers),
        moving_avg=scale(moving_average(daily, pos, window), scalers),
    )
    return cells.drop("pos")


def top_per_state(series: DataFrame, count: int = 10, window: int = WEEK) -> DataFrame:
    """Return each state's top regions by weekly rate, with the statewide rate. Only populated regions count."""
    week_sum = moving_total(col("values"), size("values") - 1, window).alias("week_sum")
    regions = materialize(
        series.filter("pop <> 0").select("target", "state", "geoid", "pop", week_sum),
        "week-sums",
    )
    state_rates = regions.groupBy("target", "state").agg(
        per_unit(F.sum("week_sum"), F.sum("pop"), RANKING_PEOPLE).alias(
            "state_per_1000"
        )
    )
    region_rates = regions.withColumn("week_per_1000", _per_capita(col("week_sum")))
    top_regions = top_n_per_group(
        region_rates, count, ["target", "state"], [desc("week_per_1000"), "geoid"]
    )
    return top_regions.join(state_rates, ["target", "state"])


def _per_capita(count: Column) -> Column:
    return per_unit(count, col("pop"), RANKING_PEOPLE)
