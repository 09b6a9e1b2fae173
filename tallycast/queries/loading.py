"""Queries that ingest raw inputs and update the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators.matching import split_by_bloom_filter
from tallycast.plans import loading, maintenance
from tallycast.plans.features import load_level_reports, build_observed_panel
from tallycast.queries.common import county_reports, create_job_output_path
from tallycast.reporting import audits
from tallycast.schema import REPORT_KEY
from tallycast.session import run_in_parallel
from tallycast.sources.feed import parse_feed
from tallycast.sources.inputs import Inputs
from tallycast.sources.population import parse_population_records, population_rejects
from tallycast.sources.reports import filter_region_rows
from tallycast.storage.table import Table


def ingest_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed and return valid lines as typed rows and invalid lines with a rejection reason.

    Malformed lines must not fail the daily load or affect the counts. Valid rows and quarantined
    lines are written to separate tables, and both writes are idempotent.
    """
    valid_table, quarantine_table = loading.ingest_feed(
        Inputs(spark, folder)["feed_lines"], create_job_output_path(spark)
    )
    return (
        valid_table.read()
        .unionByName(quarantine_table.read().drop("line"), allowMissingColumns=True)
        .drop("file_time")
    )


def load_county_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest report for each county and date.

    Revisions and redeliveries are deduplicated by keeping the highest ``report_id``. Ignored territories
    are excluded, and rows without a state or county are quarantined.
    """
    return loading.write_reports(
        county_reports(spark, folder), create_job_output_path(spark)
    ).read()


def load_state_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest report for each state and date.

    This reuses the county loader, which keys regions by state only when the input has no county column.
    """
    return loading.write_reports(
        load_level_reports(Inputs(spark, folder), "state"),
        create_job_output_path(spark),
    ).read()


def load_county_population(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest valid population for each county FIPS code.

    Requests to the population service can fail and be retried. Failed responses are quarantined and
    never overwrite an earlier value.
    """
    return loading.write_population(
        Inputs(spark, folder)["county_census"], "county", create_job_output_path(spark)
    ).read()


def rejected_population_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected county population responses and records with their raw text."""
    return population_rejects(
        parse_population_records(Inputs(spark, folder)["county_census"], "county")
    )


def load_county_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Load county boundaries and return their attributes and ring validation results.

    No shapes are dropped, because a county without valid geometry still has an area and counts.
    """
    table = loading.write_shapes(
        Inputs(spark, folder)["county_shapes"], "county", create_job_output_path(spark)
    )
    return table.read().drop("geometry", "outer_rings", "has_geometry")


def duplicate_report_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (county, date) keys in the raw history.

    ``conflicting`` distinguishes revisions that changed a count from harmless redeliveries.
    """
    inputs = Inputs(spark, folder)
    return audits.find_duplicate_keys(
        filter_region_rows(inputs["county_reports"], inputs["ignored_territories"])
    )


def settling_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many days county counts take to become final in each state.

    This indicates how many recent dates should be treated as provisional.
    """
    inputs = Inputs(spark, folder)
    return audits.settling_times(
        filter_region_rows(inputs["county_reports"], inputs["ignored_territories"])
    )


def state_county_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each state's reported totals against the sum of its counties on each date.

    They come from separate sources, so a sudden increase in the discrepancy suggests missing county reports.
    """
    inputs = Inputs(spark, folder)
    return audits.reconcile_state_totals(
        load_level_reports(inputs, "county").clean(),
        load_level_reports(inputs, "state").clean(),
    )


def upsert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into the county history and return every row with its merge action.

    The history is written first and then updated in a single commit. ``action`` is 'inserted', 'updated',
    'confirmed' (the feed row equals the stored row) or 'kept' (no matching feed row).
    """
    inputs = Inputs(spark, folder)
    output_path = create_job_output_path(spark)
    parsed_df = parse_feed(inputs["feed_lines"])
    history_table, changes_df, _ = run_in_parallel(
        spark,
        lambda: loading.write_reports(county_reports(spark, folder), output_path),
        lambda: maintenance.get_latest_feed_changes(
            parsed_df, inputs["ignored_territories"]
        ),
        lambda: loading.quarantine_feed(parsed_df, output_path),
    )
    actions_df = maintenance.merge_changes(history_table, changes_df)
    candidates_df, unmatched_df = split_by_bloom_filter(
        history_table.read(), actions_df, REPORT_KEY
    )
    merged_df = candidates_df.join(actions_df, REPORT_KEY, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return merged_df.selectExpr(
        *REPORT_KEY, "fips", "cases", "deaths", "coalesce(action, 'kept') AS action"
    )


def refresh_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the stored county panel from the feed and return the new or changed cells.

    The refresh matches a full rebuild without rereading the raw history. The result is the change set
    to apply to downstream copies of the panel.
    """
    inputs = Inputs(spark, folder)

    def write_initial_panel() -> Table:
        reports = county_reports(spark, folder)
        return maintenance.write_panel(
            build_observed_panel(reports),
            reports.calendar,
            create_job_output_path(spark),
        )

    def load_changes() -> DataFrame:
        return maintenance.get_latest_feed_changes(
            parse_feed(inputs["feed_lines"]), inputs["ignored_territories"]
        )

    return maintenance.refresh_panel(
        *run_in_parallel(spark, write_initial_panel, load_changes)
    )
