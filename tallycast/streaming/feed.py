"""Tables updated incrementally from CSV files arriving in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.schema import REPORT_KEY
from tallycast.session import run_in_parallel
from tallycast.sources.feed import (
    with_file_metadata,
    line_order,
    number_lines,
    parse_feed,
    filter_rejected_lines,
    filter_valid_rows,
)
from tallycast.sources.reports import filter_region_rows
from tallycast.storage.scratch import cached
from tallycast.storage.table import Table
from tallycast.storage.upsert import append_batch, month_partition, upsert
from tallycast.streaming.runner import TableStream, create_file_stream_reader

_LINEAGE_SCHEMA = "line_id bigint, file_name string, file_time timestamp"
_COUNTS_SCHEMA = "fips double, cases bigint, deaths bigint"
FEED_ROWS_SCHEMA = (
    f"{_LINEAGE_SCHEMA}, date date, county string, state string, {_COUNTS_SCHEMA}"
)
FEED_REPORTS_SCHEMA = f"geoid string, date date, {_LINEAGE_SCHEMA}, {_COUNTS_SCHEMA}"


def read_landing_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the CSV files in ``folder``, regardless of file age. Files must not change after landing."""
    return with_file_metadata(
        create_file_stream_reader(spark, files_per_batch).text(folder)
    )


def ingest_landing_folder(spark: SparkSession, folder: str, output: str) -> Table:
    """Incremental version of ``plans.loading.ingest_feed`` that reads only the CSV files added since the last run."""

    def process_batch(table: Table, batch_df: DataFrame, batch_id: int) -> None:
        quarantine = Table(batch_df.sparkSession, f"{output}/feed_quarantine")
        with cached(_parse_batch(batch_df)) as parsed_df:
            append_batch(table, filter_valid_rows(parsed_df), batch_id)
            append_batch(quarantine, filter_rejected_lines(parsed_df), batch_id)

    return TableStream(
        read_landing_stream(spark, folder),
        f"{output}/feed_rows",
        FEED_ROWS_SCHEMA,
        process_batch,
    ).catch_up()


def feed_reports(lines: DataFrame, ignored: DataFrame, output: str) -> TableStream:
    """Build the ``feed_reports`` stream: the latest valid line by ``line_order`` for each region and date.

    ``lines`` is a stream of feed lines, or the result of ``read_landing_stream``. Each rejected
    line is written to ``feed_reports_quarantine`` exactly once.
    """

    def process_batch(table: Table, batch_df: DataFrame, batch_id: int) -> None:
        quarantine = Table(batch_df.sparkSession, f"{table.path}_quarantine")
        with cached(_parse_batch(batch_df)) as parsed_df:
            changes = filter_region_rows(filter_valid_rows(parsed_df), ignored).drop(
                "state", "county"
            )
            run_in_parallel(
                batch_df.sparkSession,
                lambda: upsert(
                    table,
                    changes,
                    REPORT_KEY,
                    month_partition("date"),
                    version=line_order(),
                ),
                lambda: append_batch(
                    quarantine, filter_rejected_lines(parsed_df), batch_id
                ),
            )

    return TableStream(
        lines, f"{output}/feed_reports", FEED_REPORTS_SCHEMA, process_batch
    )


def _parse_batch(batch_df: DataFrame) -> DataFrame:
    return parse_feed(
        batch_df if "line_id" in batch_df.columns else number_lines(batch_df)
    )
