"""Incrementally update the stored county history and panel from the daily feed, without reading the raw history."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    struct,
)

from tallycast.functions.arithmetic import zero_pad
from tallycast.functions.expressions import array_literal
from tallycast.functions.windows import rate
from tallycast.operators.latest import keep_latest
from tallycast.operators.matching import semi_join
from tallycast.operators.panel import Calendar, to_cells, with_differences
from tallycast.operators.partitioning import prepare_region_join
from tallycast.schema import REPORT_KEY, TARGETS
from tallycast.sources.feed import line_order, filter_valid_rows
from tallycast.sources.reports import region_names, filter_region_rows, state_length
from tallycast.storage.scratch import materialize
from tallycast.storage.table import Table, write_table
from tallycast.storage.upsert import month_partition, get_affected_partitions, upsert


def get_latest_feed_changes(parsed_df: DataFrame, ignored_df: DataFrame) -> DataFrame:
    """Return the latest valid feed line per region and date, materialized because every merge rereads it."""
    valid_df = filter_region_rows(filter_valid_rows(parsed_df), ignored_df).select(
        "*", state_length()
    )
    latest_df = keep_latest(valid_df, REPORT_KEY, line_order())
    return materialize(
        latest_df.select(*REPORT_KEY, *region_names(), "fips", *TARGETS), "feed-changes"
    )


def merge_changes(history: Table, changes_df: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_feed_changes`` into a table from ``write_reports``, in one commit.

    Returns each change's key and ``action``: 'inserted', 'updated' or, if it equals the stored
    row, 'confirmed'. Only inserts and updates are written, so a repeated merge writes nothing.
    Rows from the feed have a null ``report_id``.
    """
    stored_df = history.read(
        get_affected_partitions(changes_df, month_partition("date"))
    )
    fips = zero_pad(col("fips").cast("bigint"), history.properties["code_width"])
    action_sql = """CASE WHEN stored IS NULL THEN 'inserted'
                     WHEN stored = struct(fips, cases, deaths) THEN 'confirmed' ELSE 'updated' END"""
    matched_df = semi_join(stored_df, changes_df, REPORT_KEY)
    classified_df = (
        changes_df.withColumns({"fips": fips, "report_id": lit(None).cast("bigint")})
        .join(
            matched_df.selectExpr(*REPORT_KEY, "struct(fips, cases, deaths) AS stored"),
            REPORT_KEY,
            "left",
        )
        .selectExpr(*stored_df.columns, f"{action_sql} AS action")
    )
    classified_df = materialize(classified_df, "judged-changes")
    n_rows = history.properties.get("n_rows")
    if n_rows is not None:
        n_rows += classified_df.filter("action = 'inserted'").count()
    upsert(
        history,
        classified_df.filter("action <> 'confirmed'").drop("action"),
        REPORT_KEY,
        month_partition("date"),
        n_rows=n_rows,
    )
    return classified_df.select(*REPORT_KEY, "action")


def write_panel(panel_df: DataFrame, calendar: Calendar, path: str) -> Table:
    """Write a zero-filled panel's cumulative arrays, storing the calendar once as a table property to save space."""
    return write_table(
        panel_df.select("geoid", *TARGETS),
        path,
        calendar=[str(day) for day in calendar],
    )


def read_panel(table: Table) -> DataFrame:
    """Read a panel written by ``write_panel``, adding its dates and daily differences."""
    return with_differences(
        table.read().withColumn(
            "dates", array_literal(table.properties["calendar"], "date")
        )
    )


def refresh_panel(table: Table, changes_df: DataFrame) -> DataFrame:
    """Apply the output of ``get_latest_feed_changes`` to a stored panel; return the 'added' or 'changed' cells.

    New regions and dates extend the panel, and a revised count also changes the next date's
    difference. The result matches a full rebuild. If there are no new dates, only the regions in
    the feed are joined, and only those that changed are written.
    """
    old_calendar = [
        datetime.date.fromisoformat(day) for day in table.properties["calendar"]
    ]
    calendar = sorted(
        {
            *old_calendar,
            *(row.date for row in changes_df.select("date").distinct().collect()),
        }
    )
    has_new_dates = calendar != old_calendar
    stored_df = (
        prepare_region_join(table.read())
        if has_new_dates
        else table.read().join(changes_df, "geoid", "left_semi")
    )
    updates_df = (
        changes_df.fillna(0, TARGETS)
        .groupBy("geoid")
        .agg(
            map_from_entries(collect_list(struct("date", struct(*TARGETS)))).alias(
                "feed"
            )
        )
    )
    merged_df = _build_old_and_new_arrays(
        materialize(stored_df.join(updates_df, "geoid", "full"), "fed-panel"),
        old_calendar,
        calendar,
    )
    if has_new_dates:
        table.replace(
            merged_df.select("geoid", *TARGETS), calendar=[str(day) for day in calendar]
        )
    else:
        merged_df = merged_df.filter(
            " OR ".join(f"{target} IS DISTINCT FROM old_{target}" for target in TARGETS)
        )
        upsert(table, merged_df.select("geoid", *TARGETS), ["geoid"])
    return _find_changed_cells(merged_df)


def _build_old_and_new_arrays(
    joined_df: DataFrame, old_calendar: Calendar, calendar: Calendar
) -> DataFrame:
    """Return each region's refreshed and stored (``old_*``) arrays, with each date's old index (-1 if new)."""
    old_index_by_date = {day: index for index, day in enumerate(old_calendar)}
    old_indexes = array_literal(
        (old_index_by_date.get(day, -1) for day in calendar), "int"
    )
    refreshed_cols = {
        name: expr(
            f"zip_with(dates, old_indexes, (day, i) -> coalesce(feed[day].{name}, get(old_{name}, i), 0))"
        )
        for name in TARGETS
    }
    return (
        joined_df.withColumnsRenamed({target: f"old_{target}" for target in TARGETS})
        .withColumns(
            {"dates": array_literal(calendar, "date"), "old_indexes": old_indexes}
        )
        .withColumns(refreshed_cols)
    )


def _find_changed_cells(merged_df: DataFrame) -> DataFrame:
    def build_counts_struct(prefix: str, index: Column) -> Column:
        arrays = {target: col(f"{prefix}{target}") for target in TARGETS}
        totals = (get(values, index).alias(target) for target, values in arrays.items())
        return struct(
            *totals,
            *(
                rate(values, index).alias(f"new_{target}")
                for target, values in arrays.items()
            ),
        )

    cells_df = to_cells(
        merged_df,
        ["geoid"],
        new=build_counts_struct("", col("pos")),
        old=build_counts_struct("old_", expr("old_indexes[pos]")),
    )
    change_sql = "if(old.cases IS NULL, 'added', 'changed') AS change"
    return cells_df.filter("new IS DISTINCT FROM old").selectExpr(
        *REPORT_KEY, "new.*", change_sql
    )
