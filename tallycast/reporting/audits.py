"""Data quality audits of the inputs, and of the records that cleaning and matching repaired or dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from tallycast.operators.panel import to_cells
from tallycast.operators.partitioning import detect_skewed_regions, compute_task_count
from tallycast.schema import REPORT_KEY, TARGETS
from tallycast.sources.reports import publication_delay, region_names, state_length

# Prefix of synthetic reporting unit codes. It does not match any state code.
UNIT_CODE_PREFIX = "00"


def find_duplicate_keys(reports: DataFrame) -> DataFrame:
    """Return each region and date with more than one row, flagging those whose counts conflict."""
    versions = (
        _filter_duplicate_candidates(reports)
        .groupBy(*REPORT_KEY, "report_id", "cases", "deaths")
        .count()
    )
    deaths_differ = "coalesce(min(deaths) < max(deaths), false) OR count(deaths) NOT IN (0, count(*))"
    return (
        versions.groupBy(*REPORT_KEY)
        .agg(
            expr("sum(count) AS n_rows"),
            expr("count(*) AS n_reports"),
            expr("max(report_id) AS latest_report_id"),
            expr(f"min(cases) < max(cases) OR {deaths_differ} AS conflicting"),
            expr("min(cases) AS min_cases"),
            expr("max(cases) AS max_cases"),
        )
        .filter("n_rows > 1")
    )


def settling_times(reports: DataFrame) -> DataFrame:
    """Compute how long each state's daily county counts take to become final.

    Per state and ``delay_days``, ``n_settled`` counts the final reports published that many days
    after their date, and ``n_revised`` counts those that changed the first published number of
    cases. ``share_settled`` is the cumulative share of the state's final reports at that delay.
    """
    state, _county = region_names()
    delay_counts = (
        _compute_final_report_delays(reports)
        .groupBy(state, "delay_days")
        .agg(expr("count(*) AS n_settled"), expr("count_if(revised) AS n_revised"))
    )
    state_window = Window.partitionBy("state")
    cumulative, total = (
        F.sum("n_settled").over(window)
        for window in (state_window.orderBy("delay_days"), state_window)
    )
    return delay_counts.withColumn("share_settled", cumulative / total)


def reconcile_state_totals(
    county_reports: DataFrame, state_reports: DataFrame
) -> DataFrame:
    """Compare summed county counts with state-reported counts for each state and date in either cleaned table."""
    county_totals = county_reports.groupBy("state", "date").agg(
        count("*").alias("n_counties"),
        *(F.sum(target).alias(f"county_{target}") for target in TARGETS),
    )
    state_totals = state_reports.selectExpr(
        "geoid AS state", "date", *(f"{target} AS state_{target}" for target in TARGETS)
    )
    gaps = {
        f"{target}_gap": col(f"state_{target}") - col(f"county_{target}")
        for target in TARGETS
    }
    return (
        county_totals.join(state_totals, ["state", "date"], "full")
        .fillna(0, "n_counties")
        .withColumns(gaps)
    )


def counter_drops(panel: DataFrame) -> DataFrame:
    """Find every decrease in a cumulative count and classify it as a real correction or a fill artifact."""
    with_last_pos = panel.withColumn(
        "last_pos", expr("size(dates) - array_position(reverse(has_report), true)")
    )
    array_columns = [
        f"{prefix}{target}" for target in TARGETS for prefix in ("", "raw_", "new_")
    ]
    cells = to_cells(with_last_pos, ["geoid", "last_pos"], "has_report", *array_columns)
    stack_args = ", ".join(
        f"'{target}', {target}, raw_{target}, new_{target}" for target in TARGETS
    )
    cause = """CASE WHEN pos > last_pos THEN 'ended' WHEN NOT has_report THEN 'hole'
                    WHEN raw IS NULL THEN 'null_value' ELSE 'correction' END"""
    return (
        cells.filter(" OR ".join(f"new_{target} < 0" for target in TARGETS))
        .selectExpr(
            "*",
            f"stack({len(TARGETS)}, {stack_args}) AS (target, filled, raw, difference)",
        )
        .filter("difference < 0")
        .selectExpr(
            "target",
            "geoid",
            "date",
            "difference",
            "filled - difference AS previous",
            f"{cause} AS cause",
        )
    )


def unmatched_regions(
    codes: DataFrame,
    histories: DataFrame,
    shapes: DataFrame,
    merged_shapes: DataFrame,
    units: DataFrame,
) -> DataFrame:
    """Return the regions with no matching shape, along with the reason and their latest counts."""
    latest_reports = histories.selectExpr(
        "geoid",
        "element_at(report_dates, -1) AS last_date",
        *(f"element_at(report_{target}, -1) AS {target}" for target in TARGETS),
    )
    reason = """CASE WHEN fips IS NULL THEN 'no_code' WHEN is_unit THEN 'unit_without_shape'
                     WHEN is_county THEN 'replaced_by_unit' ELSE 'unknown_code' END"""
    # Exclude null FIPS codes from these joins, where they would form a single hot key.
    unmatched_with_fips = (
        codes.filter("fips IS NOT NULL")
        .join(merged_shapes, "fips", "left_anti")
        .join(units.selectExpr("unit_fips AS fips", "true AS is_unit"), "fips", "left")
        .join(shapes.selectExpr("fips", "true AS is_county"), "fips", "left")
    )
    return (
        unmatched_with_fips.unionByName(
            codes.filter("fips IS NULL"), allowMissingColumns=True
        )
        .join(latest_reports, "geoid")
        .selectExpr("geoid", "fips", f"{reason} AS reason", "last_date", *TARGETS)
    )


def dimension_losses(
    codes: DataFrame, places: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Count the reporting regions and shapes, and how many of each are missing from the dimension table."""

    def count_dropped(
        kind: str, source_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        dimension_keys = (
            dimension.select(*join_keys).distinct().withColumn("kept", lit(True))
        )
        joined = source_df.select(*join_keys).join(dimension_keys, join_keys, "left")
        return joined.selectExpr(
            f"'{kind}' AS kind",
            "count(*) AS n_total",
            "count_if(kept IS NULL) AS n_dropped",
        )

    return count_dropped("region", codes, ["geoid", "fips"]).unionByName(
        count_dropped("shape", places, ["fips"])
    )


def population_coverage(places: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Classify the population request of each state with counties as absent, failed, partial or complete."""
    shape_counts = (
        places.groupBy(expr("left(fips, 2) AS state_code"))
        .agg(expr("count(*) AS n_shapes"), expr("count(pop) AS n_with_pop"))
        .filter(col("state_code") != UNIT_CODE_PREFIX)
    )
    response_counts = parsed_responses.groupBy("state_code").agg(
        expr("count(*) AS n_responses"), expr("count_if(cells IS NULL) AS n_failed")
    )
    status = """CASE WHEN n_responses = 0 THEN 'absent' WHEN n_failed = n_responses THEN 'failed'
                     WHEN n_with_pop < n_shapes THEN 'partial' ELSE 'complete' END"""
    return (
        shape_counts.join(response_counts, "state_code", "left")
        .fillna(0)
        .withColumn("status", expr(status))
    )


def _compute_final_report_delays(reports: DataFrame) -> DataFrame:
    """Per region and date, return the latest report's ``delay_days`` and whether it ``revised`` the first one.

    Most dates have a single report, so only skewed regions benefit from partial aggregation before the shuffle.
    """

    def aggregate_by_report_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*REPORT_KEY).agg(
            expr("max_by(state_length, report_id) AS state_length"),
            expr("max_by(delay_days, report_id) AS delay_days"),
            expr("max_by(cases, report_id) <> min_by(cases, report_id) AS revised"),
        )

    projected = reports.select(
        *REPORT_KEY,
        state_length(),
        publication_delay().alias("delay_days"),
        "report_id",
        "cases",
    )
    n_partitions = compute_task_count(reports.sparkSession, projected.count())
    is_skewed = detect_skewed_regions(projected)
    if is_skewed is None:
        return aggregate_by_report_key(projected.repartition(n_partitions, "geoid"))
    return aggregate_by_report_key(
        projected.filter(~is_skewed).repartition(n_partitions, "geoid")
    ).unionByName(aggregate_by_report_key(projected.filter(is_skewed)))


def _filter_duplicate_candidates(reports: DataFrame) -> DataFrame:
    """Drop most rows with a unique key, using one cheap sort on the key's hash. Skewed regions bypass the sort."""

    def filter_duplicate_hashes(df: DataFrame) -> DataFrame:
        hash_window = Window.partitionBy(xxhash64(*REPORT_KEY))
        return (
            df.withColumn("_n", count("*").over(hash_window))
            .filter("_n > 1")
            .drop("_n")
        )

    is_skewed = detect_skewed_regions(reports)
    if is_skewed is None:
        return filter_duplicate_hashes(reports)
    return filter_duplicate_hashes(reports.filter(~is_skewed)).unionByName(
        reports.filter(is_skewed)
    )
