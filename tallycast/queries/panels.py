"""Queries for region-by-date panels and derived time series features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

from tallycast.forecasting.boosted import build_lag_table
from tallycast.forecasting.series import to_series, trim_leading_values
from tallycast.forecasting.transforms import (
    TRANSFORM_STATE_COL,
    DropEmptyDates,
    YeoJohnson,
)
from tallycast.functions import windows
from tallycast.functions.scales import LOGARITHMS
from tallycast.operators.panel import from_wide, to_cells, to_wide
from tallycast.operators.power_fit import fit_exponents
from tallycast.operators.scaling import Scaler
from tallycast.operators.units import merge_shapes
from tallycast.plans.features import (
    build_features,
    build_observed_panel,
    write_features,
)
from tallycast.plans.plugins import Plugins
from tallycast.queries.common import (
    WEEK_AHEAD,
    county_reports,
    create_job_output_path,
    build_mapped_county_features,
    reported_daily_cases,
    build_reporting_county_panel,
)
from tallycast.reporting import audits
from tallycast.schema import TARGETS
from tallycast.sources.boundaries import load_shapes
from tallycast.sources.inputs import Inputs
from tallycast.storage.scratch import materialize
from tallycast.storage.table import write_table

COUNTS = ("cases", "deaths", "new_cases", "new_deaths")
OUTBREAK_CASE_THRESHOLD = 10

# Maps each output column to the name of its log transform.
LOG_COLUMNS = {
    "ln_x": "log",
    "log2_x": "log2",
    "log10_x": "log10",
    "ln_1p": "log1p",
    "log2_1p": "log2_1p",
    "log10_1p": "log10_1p",
}


def dense_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative and daily counts for every reporting county and date, zero-filling missing reports.

    Models require equal-length series. The trade-off is that a missing day appears as a drop and then a spike.
    """
    cells_df = to_cells(
        build_reporting_county_panel(spark, folder, *TARGETS),
        ["geoid"],
        "has_report",
        *COUNTS,
    )
    return cells_df.withColumnRenamed("has_report", "reported")


def forward_filled_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``dense_panel`` counts with gaps forward-filled to avoid spurious drops."""
    return to_cells(
        build_reporting_county_panel(spark, folder, *TARGETS, fill="forward"),
        ["geoid"],
        *COUNTS,
    ).drop("pos")


def county_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build model features for every county with a shape on every date.

    Features are the counts plus daily counts scaled by population and area. Gap filling and differencing
    run before the panel is aligned to the dimension, so a county that never reported is 0 throughout.
    """
    return write_features(
        build_mapped_county_features(spark, folder, *TARGETS),
        create_job_output_path(spark),
    ).read()


def plugin_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature job with four plugins to get daily county cases per 100,000 people and square kilometre.

    This demonstrates custom steps: county names are trimmed before keys are derived, a reporting unit
    takes the maximum population of its members, and the area includes water.
    """

    def trim_county(reports_df: DataFrame, _inputs: Inputs) -> DataFrame:
        return reports_df.withColumn("county", trim("county"))

    def add_total_area(dimension_df: DataFrame, inputs: Inputs) -> DataFrame:
        shapes_df = merge_shapes(
            load_shapes(inputs["county_shapes"]), inputs["reporting_units"]
        )
        return dimension_df.join(
            shapes_df.selectExpr("fips", "aland + awater AS total_area"), "fips", "left"
        )

    plugins = Plugins(
        steps={"trim_county": trim_county, "add_total_area": add_total_area},
        clean_up=["trim_county"],
        enrich=["add_total_area"],
        unit_population=F.max,
        scalers=[Scaler("pop", 100_000), Scaler("total_area", 1_000_000)],
    )
    features = build_features(Inputs(spark, folder), "county", plugins=plugins)
    cells_df = write_features(
        features, create_job_output_path(spark), keep=["pop", "total_area"]
    ).read()
    return cells_df.selectExpr(
        "geoid", "date", "pop", "total_area", "new_cases", "scaled_cases AS scaled"
    )


def state_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build counts, plus daily counts scaled by population and area, for every state with a shape on every date."""
    return write_features(
        build_features(Inputs(spark, folder), "state"), create_job_output_path(spark)
    ).read()


def wide_panel_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export daily cases with one column per date, then unpivot them back to long format.

    Wide format suits spreadsheets and matrix tools; the round trip shows that the export is lossless.
    """
    reports = county_reports(spark, folder)
    wide_table = write_table(
        to_wide(
            build_observed_panel(reports, ["cases"]), reports.calendar, "new_cases"
        ),
        create_job_output_path(spark),
    )
    return to_cells(
        from_wide(wide_table.read(), "new_cases"), ["geoid"], "new_cases"
    ).withColumnRenamed("pos", "column_no")


def drop_empty_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Drop all-null dates from the daily cases of reporting ('observed') and mapped ('aligned') counties.

    Differencing leaves the first date all null, unless a county that never reported has a 0 there.
    """
    features = build_mapped_county_features(spark, folder, "cases")

    def drop_all_null_dates(panel_name: str, panel_df: DataFrame) -> DataFrame:
        cells_df = to_cells(
            DropEmptyDates().apply(to_series(panel_df, "cases")), ["geoid"], "values"
        )
        return cells_df.selectExpr(
            f"'{panel_name}' AS panel", "geoid", "date", "values AS new_cases"
        )

    observed_df = drop_all_null_dates("observed", features.unaligned_panel)
    return observed_df.unionByName(drop_all_null_dates("aligned", features.panel))


def trim_leading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each county's daily cases starting from the first day with more than 10 new cases.

    ``day_no`` is relative to that day, so outbreaks with different start dates can be compared.
    """
    trimmed_df = trim_leading_values(
        reported_daily_cases(spark, folder), OUTBREAK_CASE_THRESHOLD
    )
    return to_cells(trimmed_df, ["geoid"], "values").withColumnsRenamed(
        {"pos": "day_no", "values": "new_cases"}
    )


def series_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute first-order, second-order and reverse rates of change of each county's cumulative cases."""
    cases, pos = col("cases"), col("pos")
    return to_cells(
        build_reporting_county_panel(spark, folder, "cases"),
        ["geoid"],
        diff_7=windows.rate(cases, pos, 7),
        rate_7=windows.rate(cases, pos, 7, per_period=True),
        rate_7_order_2=windows.rate(cases, pos, 7, order=2, per_period=True),
        reverse_diff_1=windows.rate(cases, pos, reverse=True),
        reverse_rate_7=windows.rate(cases, pos, 7, reverse=True, per_period=True),
    ).drop("pos")


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing moving average of each county's daily cases and deaths over 7 dates."""
    averages = {
        f"{target}_avg": windows.moving_average(col(f"new_{target}"), col("pos"), 7)
        for target in TARGETS
    }
    return to_cells(
        build_reporting_county_panel(spark, folder, *TARGETS), ["geoid"], **averages
    ).drop("pos")


def gaussian_smooth(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a Gaussian filter (sigma of 2 dates) to each county's daily cases, excluding the first date.

    Reflection padding at both ends preserves each county's total.
    """
    slice_exprs = (
        f"slice({name}, 2, size({name})) AS {name}" for name in ("dates", "values")
    )
    daily_df = reported_daily_cases(spark, folder).selectExpr("geoid", *slice_exprs)
    smoothed = windows.gaussian_smooth(col("values"), col("pos"), sigma=2)
    return to_cells(daily_df, ["geoid"], smoothed=smoothed).drop("pos")


def log_transforms(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the six log transforms and their inverses to daily cases.

    Each transform returns null outside its domain; otherwise its inverse recovers the original count.
    """
    cells_df = to_cells(
        build_reporting_county_panel(spark, folder, "cases"), ["geoid"], "new_cases"
    )
    log_exprs = {
        column: LOGARITHMS[name].apply(col("new_cases"))
        for column, name in LOG_COLUMNS.items()
    }
    inverse_exprs = {
        f"back_{column}": LOGARITHMS[name].undo(col(column))
        for column, name in LOG_COLUMNS.items()
    }
    return (
        cells_df.withColumns(log_exprs)
        .withColumns(inverse_exprs)
        .drop("pos", "new_cases")
    )


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build lag features and labels from daily cases for a tree model with a one-week horizon.

    The model is trained to predict the last week ('label') from all earlier dates ('train'), and is then
    applied to an equal-length window of the most recent dates ('predict').
    """
    return build_lag_table(reported_daily_cases(spark, folder), WEEK_AHEAD).drop(
        "target"
    )


def counter_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Find decreases in each county's cumulative cases or deaths and classify their cause.

    Only 'correction' is a decrease in the source data. 'hole', 'ended' and 'null_value' are artifacts of
    zero-filling.
    """
    return audits.counter_drops(build_reporting_county_panel(spark, folder, *TARGETS))


def power_lambdas(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the maximum-likelihood Yeo-Johnson exponent of daily cases for each date.

    Counts are heavily skewed across counties; this exponent brings them closest to a normal distribution.
    """
    cells_df = to_cells(
        build_reporting_county_panel(spark, folder, "cases"), [], "new_cases"
    )
    return fit_exponents(cells_df, "new_cases", ["date"]).filter("n > 0")


def power_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the Yeo-Johnson transform and its inverse to daily cases, using each date's exponent."""
    daily_df = materialize(reported_daily_cases(spark, folder), "daily-cases")
    transformed_df = YeoJohnson().apply(daily_df.withColumn("new_cases", col("values")))
    renamed_df = transformed_df.withColumnsRenamed(
        {TRANSFORM_STATE_COL: "exponent", "values": "transformed"}
    )
    cells_df = to_cells(
        renamed_df, ["geoid"], "new_cases", "exponent", "transformed"
    ).filter("new_cases IS NOT NULL")
    return cells_df.withColumn(
        "restored", YeoJohnson.restore(col("transformed"), col("exponent"))
    ).drop("pos")
