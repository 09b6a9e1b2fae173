"""Region-by-date panels, stored as one row per region with one array per measure.

All arrays in a row are aligned by index with ``dates``. The row count depends on the number of
regions and the row size only on the number of dates, so reports are shuffled once and every later
time series operation is a projection. ``to_cells`` returns long format: one row per region and date.

A panel has the following arrays, using the target ``cases`` as an example:

``has_report``
    whether the region reported on the date
``raw_cases``
    the cumulative count as reported; null where missing
``cases``
    the cumulative count with missing values filled
``new_cases``
    the difference from the previous panel date; null on the first date
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    sort_array,
    struct,
    transform,
)

from tallycast.functions.expressions import array_literal
from tallycast.functions.series import difference, forward_filled, zero_filled
from tallycast.operators.partitioning import (
    REGION_CLUSTER_KEYS,
    cluster_by_region,
    prepare_region_join,
)
from tallycast.schema import TARGETS

Calendar = Sequence[datetime.date]

# Strategies for filling missing values. With 'zero', a missing day shows as a drop followed by a spike.
FILL_STRATEGIES = {"zero": zero_filled, "forward": forward_filled}

_DUPLICATE_ERROR_SQL = "raise_error('More than one report for one day of ' || geoid)"


def dense_panel(
    histories: DataFrame, calendar: Calendar, fill: str = "zero"
) -> DataFrame:
    """Expand each region in ``Reports.histories`` to all calendar dates. Fails if a region has duplicate dates."""
    targets = _get_available_targets(histories, prefix="report_")
    with_dates = histories.withColumn("dates", array_literal(calendar, "date"))
    # Append the missing dates to the reported ones. arrays_zip pads the counts with nulls for
    # those dates, and sorting restores chronological order.
    all_dates = expr("report_dates || array_except(dates, report_dates) AS date")
    padded = with_dates.withColumn(
        "_cells", sort_array(arrays_zip(all_dates, *_get_history_columns(histories)))
    )
    validated = padded.withColumn(
        "_cells",
        expr(f"if(size(_cells) = size(dates), _cells, {_DUPLICATE_ERROR_SQL})"),
    )
    panel = (
        validated.withColumn("has_report", transform("_cells.report_dates", isnotnull))
        .withColumns(
            {f"raw_{target}": col(f"_cells.report_{target}") for target in targets}
        )
        .withColumns(
            {target: FILL_STRATEGIES[fill](col(f"raw_{target}")) for target in targets}
        )
    )
    return with_differences(panel).drop("_cells", *_get_history_columns(histories))


def build_aligned_panel(
    histories: DataFrame, calendar: Calendar, dimension: DataFrame, fill: str = "zero"
) -> DataFrame:
    """Build a dense panel for exactly the regions in ``dimension``, including their attributes.

    A region with no reports is flagged ``silent`` and all its values are 0, including the first
    difference. ``histories`` should be materialized.
    """
    history_cols = _get_history_columns(histories)
    joined = dimension.join(
        prepare_region_join(histories.select("geoid", *history_cols)), "geoid", "left"
    )
    coalesced_cols = {name: expr(f"coalesce({name}, array())") for name in history_cols}
    panel = dense_panel(
        joined.withColumns({"silent": expr("report_dates IS NULL"), **coalesced_cols}),
        calendar,
        fill,
    )
    differences = {
        f"new_{target}": expr(f"if(silent, {target}, new_{target})")
        for target in _get_available_targets(panel)
    }
    return panel.withColumns(differences)


def collect_calendar(histories: DataFrame) -> Calendar:
    """Collect the distinct report dates in ``histories``, in ascending order."""
    dates_df = histories.select(explode("report_dates").alias("date")).distinct()
    return tuple(sorted(row.date for row in dates_df.collect()))


def panel_from_reports(clean_reports: DataFrame, fill: str = "zero") -> DataFrame:
    """Build a dense panel from long-format ``geoid, date, cases, deaths`` rows. Fails on duplicate keys."""
    calendar = sorted(
        row.date for row in clean_reports.select("date").distinct().collect()
    )
    agg_exprs = [
        expr(f"if(count(*) = 1, max({target}), {_DUPLICATE_ERROR_SQL}) AS {target}")
        for target in TARGETS
    ]
    histories = (
        cluster_by_region(clean_reports.groupBy("geoid", "date").agg(*agg_exprs))
        .groupBy(*REGION_CLUSTER_KEYS)
        .agg(collect_list(struct("date", *TARGETS)).alias("reports"))
        .selectExpr(
            "geoid",
            "reports.date AS report_dates",
            *(f"reports.{name} AS report_{name}" for name in TARGETS),
        )
    )
    return dense_panel(histories, calendar, fill)


def with_differences(panel: DataFrame) -> DataFrame:
    """Add the first differences of each cumulative array as ``new_<target>``."""
    return panel.withColumns(
        {
            f"new_{target}": difference(col(target))
            for target in _get_available_targets(panel)
        }
    )


def to_cells(
    df: DataFrame, keep: Sequence[str], *array_cols: str, **derived_cols: Column
) -> DataFrame:
    """Explode to long format: the ``keep`` columns, ``date``, its index ``pos`` and each array's element at ``pos``.

    ``derived_cols`` may reference ``pos`` and the full arrays; see ``functions.windows``.
    """
    element_exprs = (expr(f"get({name}, pos) AS {name}") for name in array_cols)
    derived_exprs = (column.alias(name) for name, column in derived_cols.items())
    return df.selectExpr("*", "posexplode(dates) AS (pos, date)").select(
        *keep, "date", "pos", *element_exprs, *derived_exprs
    )


def to_wide(panel: DataFrame, calendar: Calendar, array_col: str) -> DataFrame:
    """Pivot an array column to wide format, with one column per date named yyyy-MM-dd."""
    return panel.selectExpr(
        "geoid", *(f"{array_col}[{pos}] AS `{day}`" for pos, day in enumerate(calendar))
    )


def from_wide(
    wide_df: DataFrame, array_col: str, value_type: str = "bigint"
) -> DataFrame:
    """Invert ``to_wide``, parsing the dates from the column names."""
    calendar = sorted(
        datetime.date.fromisoformat(name) for name in wide_df.columns if name != "geoid"
    )
    array_expr = expr(f"array({', '.join(f'`{day}`' for day in calendar)})").cast(
        f"array<{value_type}>"
    )
    return wide_df.select(
        "geoid",
        array_literal(calendar, "date").alias("dates"),
        array_expr.alias(array_col),
    )


def _get_available_targets(df: DataFrame, prefix: str = "") -> list[str]:
    return [target for target in TARGETS if f"{prefix}{target}" in df.columns]


def _get_history_columns(histories: DataFrame) -> list[str]:
    return [
        f"report_{name}"
        for name in ("dates", *_get_available_targets(histories, prefix="report_"))
    ]
