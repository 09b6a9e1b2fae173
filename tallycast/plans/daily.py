"""Daily job that merges the feed into the stored history so downstream jobs read the latest data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallycast.plans import loading, maintenance
from tallycast.plans.features import load_level_reports
from tallycast.session import run_in_parallel
from tallycast.sources.feed import parse_feed
from tallycast.sources.inputs import Inputs
from tallycast.storage.table import Table
from tallycast.streaming.feed import ingest_landing_folder


def with_stored_history(inputs: Inputs, output: str) -> Inputs:
    """Return ``inputs`` backed by the county history in ``output``, bootstrapping it from raw reports if missing."""
    history = Table(inputs.spark, f"{output}/county_reports")
    if not history.exists:
        history = loading.write_reports(load_level_reports(inputs, "county"), output)
    return inputs.replacing(county_reports=history)


def update_history(
    inputs: Inputs, output: str, landing_dir: str | None = None
) -> Inputs:
    """Merge the feed into the stored history and any stored panel, and return ``inputs`` backed by that history.

    The feed is everything ingested from the CSV files in ``landing_dir`` if given, otherwise the
    ``feed_lines`` table. Rejected lines are written to ``feed_quarantine``. The job is idempotent.
    """

    def load_changes() -> DataFrame:
        if landing_dir:
            parsed = (
                ingest_landing_folder(inputs.spark, landing_dir, output)
                .read()
                .withColumn("reason", lit(None))
            )
        else:
            parsed = parse_feed(inputs["feed_lines"])
            loading.quarantine_feed(parsed, output)
        return maintenance.get_latest_feed_changes(
            parsed, inputs["ignored_territories"]
        )

    stored_inputs, changes = run_in_parallel(
        inputs.spark, lambda: with_stored_history(inputs, output), load_changes
    )
    maintenance.merge_changes(stored_inputs.stored("county_reports"), changes)
    if (panel := Table(inputs.spark, f"{output}/county_panel")).exists:
        maintenance.refresh_panel(panel, changes)
    return stored_inputs
