"""Test ranks, quantiles, natural breaks and power transform exponents against brute-force implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from tallycast.forecasting.chain import ForecastPipeline
from tallycast.operators.natural_breaks import with_natural_breaks
from tallycast.operators.power_fit import fit_exponents
from tallycast.operators.quantiles import QUARTILES, exact_quantiles
from tallycast.operators.ranking import with_row_number
from tallycast.queries import backtests, forecasts, panels, reports
from tallycast.queries.reports import RATE_QUANTILES
from tallycast.reporting.maps import MAP_KEY
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_yhat_by_region,
    day,
    to_pandas,
    make_series_df,
)

RNG = np.random.default_rng(3)
SAMPLE_GROUPS = {
    "one": [7.0],
    "equal": [2.0] * 9,
    "few": [0.0, 0.0, -1.0, 5.0, 5.001],
    "skewed": RNG.lognormal(0, 2, 400),
    "both_signs": np.rint(RNG.standard_t(2, 400) * 9),
    "mostly_zero": np.r_[np.zeros(300), RNG.exponential(5, 100)],
    "outliers": np.r_[RNG.normal(0, 1, 200), -1e12, 1e12],
    "far_from_zero": 2e4 + RNG.exponential(30, 200),
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        (name, float(value)) for name, group in SAMPLE_GROUPS.items() for value in group
    ]
    return spark.createDataFrame(
        [*rows, ("few", None), ("empty", None)], "name string, value double"
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        df = spark.range(5_000).selectExpr("id", "least(id % 7, 2) AS group")
        global_ranks = with_row_number(df, "number", [desc("id")])
        group_ranks = to_pandas(with_row_number(df, "number", ["id"], by=["group"]))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(global_ranks.inputFiles()) > 1
    assert global_ranks.where("number + id = 5000").count() == 5_000
    assert (group_ranks.groupby("group")["id"].rank() == group_ranks["number"]).all()


@pytest.mark.parametrize("rank_error", [2e-4, 0.05])
def test_exact_quantiles_match_numpy_regardless_of_sketch_accuracy(values, rank_error):
    quantiles = {"lowest": 0.0, **QUARTILES, "p99": 0.99, "highest": 1.0}
    result = to_pandas(
        exact_quantiles(values, "value", ["name"], quantiles, rank_error)
    ).set_index("name")
    assert result["n"].to_dict() == {
        name: len(group) for name, group in SAMPLE_GROUPS.items()
    }
    for name, group in SAMPLE_GROUPS.items():
        np.testing.assert_allclose(
            result.loc[name, list(quantiles)],
            np.quantile(group, list(quantiles.values())),
        )


def assert_near_optimal_classes(pdf: pd.DataFrame, n_classes: int = 5) -> None:
    assert (pdf["map_class"].isna() == pdf["value"].isna()).all()
    pdf = pdf.dropna(subset="value").sort_values("value")
    by_class = pdf.groupby("map_class")["value"]
    assert list(pdf["map_class"].unique()) == list(
        range(1, min(n_classes, pdf["value"].nunique()) + 1)
    )
    assert (
        pdf["map_class"].is_monotonic_increasing
        and (pdf.groupby("value")["map_class"].nunique() == 1).all()
    )
    assert (by_class.transform("max") == pdf["class_max"]).all()
    within_class_sse = (by_class.var(ddof=0) * by_class.size()).sum()
    assert within_class_sse <= 1.05 * brute_force.min_within_class_sse(
        pdf["value"].to_numpy(), n_classes
    )


@pytest.mark.parametrize("classes", [3, 5])
def test_natural_breaks_are_near_optimal(values, classes):
    result = to_pandas(with_natural_breaks(values, "value", ["name"], classes))
    assert len(result) == values.count()
    for _, group in result.groupby("name"):
        assert_near_optimal_classes(group, classes)


def test_map_classes_cover_all_twelve_maps(spark, sample_folder, sample_sql):
    result = reports.map_classes(spark, sample_folder)
    weekly = sample_sql["report_weekly_maps"].drop_columns("as_of")
    assert_same_rows(
        result.where("measure <> 'total'").select(weekly.column_names), weekly
    )
    maps = to_pandas(result).groupby(MAP_KEY)
    assert len(maps) == 12
    for _, group in maps:
        assert_near_optimal_classes(group)


def test_forecast_maps_show_next_week_per_capita_rate_and_growth(
    spark, awkward_folder, awkward_sql
):
    maps = (
        to_pandas(reports.forecast_maps(spark, awkward_folder))
        .set_index("geoid")
        .sort_index()
        .groupby(MAP_KEY)
    )
    assert len(maps) == 8
    for _, group in maps:
        assert_near_optimal_classes(group)

    daily = to_pandas(awkward_sql["forward_filled_panel"]).pivot(
        index="date", columns="geoid", values="new_cases"
    )
    series = make_series_df(
        spark, daily.to_dict("list"), [(date - day(0)).days for date in daily.index]
    )
    counties = (
        to_pandas(awkward_sql["county_dimension"])
        .query("has_geometry")
        .set_index("geoid")
        .sort_index()
    )
    next_week = (
        pd.DataFrame(
            collect_yhat_by_region(
                ForecastPipeline.named(["additive"]).forecast(series, 7)
            )
        )
        .sum()
        .clip(lower=0)
    )
    next_week, last_week = (
        sums.reindex(counties.index, fill_value=0)
        for sums in (next_week, daily.tail(7).sum())
    )
    rates, growth = (
        maps.get_group(("county", "cases", measure))["value"]
        for measure in ("week_sum", "week_growth")
    )
    np.testing.assert_allclose(
        rates, next_week * 1_000 / counties["pop"].replace(0, np.nan), rtol=1e-6
    )
    np.testing.assert_allclose(
        growth, (next_week - last_week) * 100 / last_week.replace(0, 1), atol=1e-4
    )


def test_exponents_maximise_the_likelihood(values):
    fitted = {
        name: (n, exponent)
        for name, n, exponent in fit_exponents(values, "value", ["name"]).collect()
    }
    assert fitted.pop("empty") == (0, None)
    assert fitted["equal"][1] == fitted["one"][1] == 1
    for name, group in SAMPLE_GROUPS.items():
        assert fitted[name] == (
            len(group),
            pytest.approx(brute_force.best_exponent(group), abs=1e-3),
        ), name


def test_power_queries_fit_transform_and_invert_per_date(
    spark, awkward_folder, awkward_sql
):
    cells = to_pandas(awkward_sql["dense_panel"]).dropna(subset="new_cases")
    best_exponents = cells.groupby("date")["new_cases"].apply(brute_force.best_exponent)
    lambdas = (
        to_pandas(panels.power_lambdas(spark, awkward_folder))
        .set_index("date")
        .sort_index()
    )
    assert lambdas["n"].to_dict() == cells.groupby("date").size().to_dict()
    np.testing.assert_allclose(lambdas["exponent"], best_exponents, atol=1e-3)

    result = to_pandas(panels.power_transform(spark, awkward_folder))
    assert (
        len(result) == len(cells) and (result["restored"] == result["new_cases"]).all()
    )
    np.testing.assert_allclose(
        result["exponent"], best_exponents[result["date"]], atol=1e-3
    )
    np.testing.assert_allclose(
        result["transformed"],
        brute_force.yeo_johnson(result["new_cases"], result["exponent"]),
    )


def test_power_forecast_inverse_transforms_mean_level_with_mean_exponent(
    spark, awkward_folder, awkward_sql
):
    panel = to_pandas(awkward_sql["forward_filled_panel"]).pivot(
        index="geoid", columns="date", values="new_cases"
    )
    week = panel.iloc[:, -7:].clip(lower=0)
    exponents = week.apply(brute_force.best_exponent).to_numpy()
    mean_level = pd.Series(
        brute_force.yeo_johnson(week.to_numpy(), exponents).mean(axis=1),
        index=week.index,
    )
    expected = (1 + exponents.mean() * mean_level) ** (1 / exponents.mean()) - 1
    result = to_pandas(forecasts.power_forecast(spark, awkward_folder))
    assert len(result) == 7 * len(week)
    np.testing.assert_allclose(result["mean_exponent"], exponents.mean(), atol=1e-3)
    np.testing.assert_allclose(
        result["yhat"], expected[result["geoid"]], atol=0.5, rtol=0.005
    )


# Maps each query to (source, value column, grouping columns, quantiles, allowed relative rank error).
SKETCHES = {
    backtests.approx_error_quartiles: (
        "backtest_cell_errors",
        "abs_perc_error",
        ["state", "step"],
        QUARTILES,
        0.01,
    ),
    reports.approx_rate_distribution: (
        "weekly_growth_history",
        "week_per_1000",
        ["date"],
        RATE_QUANTILES,
        0.002,
    ),
}


@pytest.mark.parametrize("query", SKETCHES)
def test_approximate_quantiles_are_within_rank_error_bounds(
    spark, sample_folder, sample_sql, query
):
    source, value_col, group_cols, quantiles, rank_error = SKETCHES[query]
    cells = (
        to_pandas(sample_sql[source])
        .merge(to_pandas(sample_sql["county_dimension"]), on="geoid")
        .dropna(subset=value_col)
    )
    groups = {
        key: group[value_col].to_numpy() for key, group in cells.groupby(group_cols)
    }
    rows = {
        tuple(row[name] for name in group_cols): row
        for row in query(spark, sample_folder).collect()
    }
    assert rows.keys() == groups.keys()
    for key, group in groups.items():
        assert rows[key].n == len(group)
        for name, q in quantiles.items():
            is_equal = np.isclose(group, rows[key][name], rtol=1e-9, atol=0)
            n_below = np.sum((group < rows[key][name]) & ~is_equal)
            assert (
                n_below <= (q + rank_error) * len(group) + 1
                and n_below + is_equal.sum() >= (q - rank_error) * len(group) - 1
            )
