"""Ingestion jobs that each clean one raw input and quarantine the rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallycast.session import run_in_parallel
from tallycast.sources.boundaries import load_shapes, with_geometry_checks
from tallycast.sources.feed import (
    line_order,
    parse_feed,
    filter_rejected_lines,
    filter_valid_rows,
)
from tallycast.sources.population import (
    parse_population_records,
    latest_population,
    population_rejects,
)
from tallycast.sources.reports import Reports
from tallycast.storage.scratch import materialize
from tallycast.storage.table import Table, write_table
from tallycast.storage.upsert import append_new, month_partition


def write_reports(reports: Reports, output_dir: str) -> Table:
    """Write ``<level>_reports``, partitioned by month, and quarantine rows without a region key."""
    path = f"{output_dir}/{reports.level}_reports"
    n_rows = reports.n_rows
    table, _ = run_in_parallel(
        reports.keyed.sparkSession,
        lambda: write_table(
            reports.clean(),
            path,
            month_partition("date"),
            code_width=reports.code_width,
            n_rows=n_rows,
        ),
        lambda: write_table(reports.unkeyed, f"{path}_quarantine"),
    )
    return table


def write_population(responses_df: DataFrame, level: str, output_dir: str) -> Table:
    """Write ``<level>_population`` and quarantine invalid census responses and records."""
    path = f"{output_dir}/{level}_population"
    records_df = materialize(
        parse_population_records(responses_df, level), f"{level}-census-records"
    )
    table, _ = run_in_parallel(
        responses_df.sparkSession,
        lambda: write_table(latest_population(records_df, level), path),
        lambda: write_table(population_rejects(records_df), f"{path}_quarantine"),
    )
    return table


def write_shapes(raw_shapes_df: DataFrame, level: str, output_dir: str) -> Table:
    """Write ``<level>_shapes`` with each geometry and its validation results."""
    return write_table(
        with_geometry_checks(load_shapes(raw_shapes_df)), f"{output_dir}/{level}_shapes"
    )


def ingest_feed(lines_df: DataFrame, output_dir: str) -> tuple[Table, Table]:
    """Append valid lines to ``feed_rows`` and rejected lines to ``feed_quarantine``; return both tables.

    Lines already in a table are skipped, so repeated or resumed runs are idempotent.
    To ingest files from a directory, use ``streaming.feed.ingest_landing_folder``.
    """
    parsed_df = parse_feed(lines_df)
    valid_table, quarantine_table = run_in_parallel(
        lines_df.sparkSession,
        lambda: append_new(
            Table(lines_df.sparkSession, f"{output_dir}/feed_rows"),
            filter_valid_rows(parsed_df),
            line_order(),
        ),
        lambda: quarantine_feed(parsed_df, output_dir),
    )
    return valid_table, quarantine_table


def quarantine_feed(parsed_df: DataFrame, output_dir: str) -> Table:
    """Append rejected lines to ``feed_quarantine``, skipping those already present."""
    return append_new(
        Table(parsed_df.sparkSession, f"{output_dir}/feed_quarantine"),
        filter_rejected_lines(parsed_df),
        line_order(),
    )
