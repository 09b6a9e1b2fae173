"""Test forecast models and pipelines on series with known future values, and check holdout accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array_max

from tallycast.forecasting.additive import AdditiveModel
from tallycast.forecasting.backtest import (
    expanding_folds,
    aggregate_fold_errors,
    explode_holdout,
)
from tallycast.forecasting.boosted import GradientBoostedModel
from tallycast.forecasting.chain import STEPS, ForecastPipeline
from tallycast.forecasting.models import RecursiveModel
from tallycast.forecasting.per_series import PerSeriesModel
from tallycast.forecasting.selection import best_model_forecast
from tallycast.queries import backtests, forecasts
from tallycast.reporting.charts import heatmap, overlay
from tallycast.reporting.maps import forecast_map_values
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_yhat_by_region,
    day,
    to_pandas,
    make_series_df,
)

WEEKLY_PATTERN = np.array([9, -4, 0, 2, 30, -20, 1])
ADDITIVE = ForecastPipeline(AdditiveModel())


def make_trend_with_seasonality(days: np.ndarray) -> np.ndarray:
    return 50 - 1.5 * days + WEEKLY_PATTERN[days % 7]


def make_noisy_series(n_series: int, length: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    return {f"region {n}": rng.poisson(3 * n + 1, length) for n in range(n_series)}


@pytest.mark.parametrize("length", [28, 200])
def test_additive_extrapolates_constants_and_trend_with_weekly_seasonality(
    spark, length
):
    days = np.arange(length)
    future_days = np.arange(length, length + 14)
    series = {
        "pattern": make_trend_with_seasonality(days),
        "gappy pattern": np.where(
            days % 11 == 3, np.nan, make_trend_with_seasonality(days)
        ),
        "zero": np.zeros(length),
        "two early values": np.where(days < 2, -1e-9, np.nan),
        "one value": np.where(days == 5, 3, np.nan),
        "no value": np.full(length, np.nan),
    }
    yhat = collect_yhat_by_region(
        ADDITIVE.forecast(make_series_df(spark, series).coalesce(1), 14)
    )
    np.testing.assert_allclose(
        [yhat["pattern"], yhat["gappy pattern"]],
        [make_trend_with_seasonality(future_days)] * 2,
        atol=1e-3,
    )
    np.testing.assert_allclose(yhat["two early values"], -1e-9, rtol=1e-6)
    assert (yhat["zero"] == 0).all() and np.isnan(
        [yhat["one value"], yhat["no value"]]
    ).all()


def test_additive_extrapolates_constants_and_linear_trends_with_missing_values(spark):
    days = np.arange(700)
    future_days = np.arange(700, 714)
    observed_masks = {
        "mondays": days % 7 == 0,
        "workdays": days % 7 < 5,
        "three days": np.isin(days, [300, 333, 610]),
    }
    slopes = {"constant": 0, "line": 0.3}
    series = {
        f"{trend_name}/{mask_name}": np.where(is_observed, 7.3 + slope * days, np.nan)
        for trend_name, slope in slopes.items()
        for mask_name, is_observed in observed_masks.items()
    }
    for name, yhat in collect_yhat_by_region(
        ADDITIVE.forecast(make_series_df(spark, series), 14)
    ).items():
        np.testing.assert_allclose(
            yhat,
            7.3 + slopes[name.partition("/")[0]] * future_days,
            rtol=1e-3,
            err_msg=name,
        )


def test_additive_retains_weekly_seasonality_on_sparse_two_year_series(spark):
    days = np.arange(27) * 30
    yhat = collect_yhat_by_region(
        ADDITIVE.forecast(
            make_series_df(spark, {"a": 50 + WEEKLY_PATTERN[days % 7]}, days), 14
        )
    )
    np.testing.assert_allclose(
        yhat["a"], 50 + WEEKLY_PATTERN[np.arange(781, 795) % 7], atol=0.8
    )


@pytest.mark.parametrize("level", [0.1, 0.2, 0.5, 1, 5])
def test_stationary_counts_are_forecast_at_mean_without_negative_growth_bias(
    spark, level
):
    counts = np.random.default_rng(0).poisson(level, (400, 150))
    series_df = make_series_df(spark, dict(enumerate(counts))).selectExpr(
        "*", "1000 AS pop", "true AS has_geometry"
    )
    values_by_measure = to_pandas(
        forecast_map_values(ADDITIVE.extend(series_df, 7), "county")
    ).groupby("measure")["value"]
    assert values_by_measure.mean()["week_sum"] == pytest.approx(7 * level, rel=0.1)
    assert (values_by_measure.get_group("week_growth") < 0).mean() < 0.55


def test_additive_fits_changepoint_and_ignores_delayed_report_outliers(spark):
    days = np.arange(134)
    true_values = 20 + np.abs(days - 60) + WEEKLY_PATTERN[days % 7]
    observed = true_values[:120] + np.random.default_rng(0).normal(0, 1, 120)
    observed[110:112] += [-5_000, 5_000]
    yhat = collect_yhat_by_region(
        ADDITIVE.forecast(make_series_df(spark, {"a": observed}), 14)
    )
    np.testing.assert_allclose(yhat["a"], true_values[120:], atol=4)


def test_additive_fits_yearly_seasonality_given_two_years_of_history(spark):
    true_values = 100 + 50 * np.sin(2 * np.pi * np.arange(900) / 365.25)
    series = {
        "long": true_values[:800],
        "short": np.where(np.arange(800) < 100, np.nan, true_values[:800]),
    }
    yhat = collect_yhat_by_region(
        ADDITIVE.forecast(make_series_df(spark, series).coalesce(1), 100)
    )
    np.testing.assert_allclose(yhat["long"], true_values[800:], atol=0.5)
    assert np.ptp(yhat["short"][7:] - yhat["short"][:-7]) < 1e-9


def test_additive_forecast_scales_with_input_and_is_independent_of_other_series(spark):
    other_series = make_noisy_series(9, 90)
    target_values = np.where(np.arange(90) < 30, np.nan, other_series["region 5"])
    isolated_yhat = collect_yhat_by_region(
        ADDITIVE.forecast(
            make_series_df(spark, {"own": target_values[30:]}, range(30, 90)), 14
        )
    )
    batched_yhat = collect_yhat_by_region(
        ADDITIVE.forecast(
            make_series_df(
                spark, {**other_series, "own": target_values * 1e-7}
            ).coalesce(1),
            14,
        )
    )
    np.testing.assert_allclose(
        batched_yhat["own"], isolated_yhat["own"] * 1e-7, rtol=1e-6
    )


def test_weekday_trend_matches_least_squares_on_irregular_dates(spark):
    days = [0, 1, 2, 7, 9, 10, 15, 22, 23, 40]
    series = {
        **make_noisy_series(3, 10),
        "sparse": [None] * 8 + [4, 6],
        "empty": [None] * 10,
    }
    yhat = collect_yhat_by_region(
        ForecastPipeline.named(["seasonal"]).forecast(
            make_series_df(spark, series, days), 9
        )
    )
    for geoid, values in series.items():
        history = pd.Series(values, pd.to_datetime(list(map(day, days))), dtype=float)
        np.testing.assert_allclose(
            yhat[geoid],
            brute_force.fit_weekday_trend(history, pd.date_range(day(41), periods=9)),
        )


def test_custom_recursive_model_feeds_back_unclipped_predictions(spark):
    alternating_model = RecursiveModel(
        lambda history: -array_max(history) * 2, lookback=1
    )
    yhat = collect_yhat_by_region(
        ForecastPipeline(alternating_model).forecast(
            make_series_df(spark, {"a": [50, 1, None], "b": [None] * 3}), 4
        )
    )
    assert list(yhat["a"]) == [0, 4, 0, 16] and np.isnan(yhat["b"]).all()


def test_custom_pandas_model_receives_transformed_date_indexed_history(spark):
    def predict_growth(
        history: pd.Series, future_dates: pd.DatetimeIndex
    ) -> np.ndarray:
        return history.iloc[-1] * (future_dates - history.index[-1]).days

    pipeline = ForecastPipeline.named(
        ["first_diff", "grow"], {**STEPS, "grow": PerSeriesModel(predict_growth)}
    )
    series_df = make_series_df(
        spark,
        {"a": [1, 2, 4, 7], "ended": [1, 2, 4, None], "short": [None, None, 1, 2]},
    )
    yhat = collect_yhat_by_region(pipeline.forecast(series_df, 2))
    assert (list(yhat["a"]), list(yhat["ended"])) == ([10, 16], [4, 10]) and np.isnan(
        yhat["short"]
    ).all()
    with pytest.raises(Exception, match="fewer than 3 steps"):
        pipeline.predict(pipeline.fit(series_df, 2), 3).collect()


def test_custom_regressor_trains_on_lag_features_across_regions(spark):
    class Linear(GradientBoostedModel):
        def regressor(self) -> LinearRegression:
            return LinearRegression()

    doubling_series = {str(start): [start, 2 * start] for start in range(1, 6)}
    yhat = collect_yhat_by_region(
        ForecastPipeline(Linear(compress=False)).forecast(
            make_series_df(spark, doubling_series), 1
        )
    )
    assert {geoid: list(values) for geoid, values in yhat.items()} == {
        geoid: [4 * int(geoid)] for geoid in doubling_series
    }


@pytest.mark.parametrize(
    "names", [[], ["logtrans"], ["naive", "naive"], ["smooth", "naive"], ["Naive"]]
)
def test_rejects_invalid_pipelines(names):
    with pytest.raises(ValueError):
        ForecastPipeline.named(names)


@pytest.mark.parametrize("model", ["naive", "median", "seasonal", "additive"])
@pytest.mark.parametrize("transform", ["logtrans", "first_diff", "dropna", "power"])
def test_constant_series_stays_constant_for_each_transform_and_model(
    spark, transform, model
):
    yhat = collect_yhat_by_region(
        ForecastPipeline.named([transform, model]).forecast(
            make_series_df(spark, {"a": [12] * 20}), 3
        )
    )
    np.testing.assert_allclose(yhat["a"], [12] * 3)


def test_non_invertible_transforms_and_dropna_work_standalone(spark):
    series_df = make_series_df(
        spark, {"a": [1, 3, 6], "b": [2, 2, 2], "c": [None, None, 5]}
    )
    trimmed_df = STEPS["dropna"].apply(
        STEPS["dropna"].apply(STEPS["rate"].apply(series_df))
    )
    assert dict(trimmed_df.select("geoid", "values").collect()) == {
        "a": [2, 3],
        "b": [0, 0],
        "c": [None, None],
    }
    assert trimmed_df.first().dates == [day(1), day(2)]
    assert STEPS["smooth"].apply(series_df).where("geoid = 'b'").first()[
        "values"
    ] == pytest.approx([2, 2, 2])


@pytest.mark.parametrize(
    ("length", "folds", "ends"),
    [(11, 3, {0: 4, 1: 8, 2: 11}), (10, 4, {1: 6, 2: 8, 3: 10})],
)
def test_expanding_folds_grow_evenly_and_skip_short_folds(spark, length, folds, ends):
    fold_rows = expanding_folds(
        make_series_df(spark, {"a": range(length)}), folds, 3
    ).collect()
    values_by_fold = {row.fold: row["values"] + row.test_values for row in fold_rows}
    assert values_by_fold == {fold: list(range(end)) for fold, end in ends.items()}


@pytest.mark.parametrize(
    "names", [["additive"], ["boosted"], ["first_diff", "dropna", "power", "median"]]
)
def test_backtest_does_not_leak_holdout_values(spark, names):
    series = make_noisy_series(12, 30)
    perturbed_series = {
        geoid: np.r_[values[:-2], 9_999, -9_999] for geoid, values in series.items()
    }

    def predict_holdout(values):
        folds_df = expanding_folds(make_series_df(spark, values), 2, 2)
        return (
            explode_holdout(ForecastPipeline.named(names).extend(folds_df, 2))
            .drop("y")
            .toArrow()
        )

    expected = predict_holdout(series)
    assert expected.num_rows == 12 * 2 * 2 and expected["yhat"].null_count == 0
    assert_same_rows(predict_holdout(perturbed_series), expected)


def test_fold_errors_support_custom_metric(spark):
    folds_df = expanding_folds(
        make_series_df(spark, {"a": [1, 2, 4], "b": [1, None, 9]}), 1, 2
    )
    errors_df = aggregate_fold_errors(
        explode_holdout(ForecastPipeline.named(["last"]).extend(folds_df, 2)),
        {"bias": lambda y, yhat: yhat - y},
    )
    assert errors_df.collect() == [("cases", 0, "bias", (-1 + (-3 - 8) / 2) / 2, 4, 1)]


def test_boosted_trees_predict_identical_integers_for_identical_lags(spark):
    series = make_noisy_series(30, 12)
    series |= {"twin": [None, 77, *series["region 9"][2:]], "empty": [None] * 12}
    yhat = collect_yhat_by_region(
        ForecastPipeline.named(["boosted"]).forecast(make_series_df(spark, series), 2)
    )
    assert list(yhat["twin"]) == list(yhat["region 9"])
    assert len(yhat) == 32 and all(
        (values == np.rint(values)).all() for values in yhat.values()
    )
    assert (
        ForecastPipeline.named(["boosted"])
        .forecast(make_series_df(spark, series), 12)
        .count()
        == 0
    )


def test_tuning_selects_best_hyperparameters_per_series(spark):
    days = np.arange(150)
    series = {
        "flat": np.full(150, 4),
        "weekly": make_trend_with_seasonality(days),
        "bent": np.abs(days - 20),
        "empty": [None] * 150,
    }
    rows = best_model_forecast(
        make_series_df(spark, series), forecasts.TUNING_GRID, folds=2, horizon=7
    ).collect()
    best_models = {row.geoid: forecasts.TUNING_GRID[row.model] for row in rows}
    assert (
        best_models["flat"]
        == best_models["empty"]
        == AdditiveModel(bends=0, seasons=())
    )
    assert (
        best_models["weekly"] == AdditiveModel(bends=0)
        and best_models["bent"].bends > 0
    )
    assert [row.yhat for row in rows if row.geoid == "bent"] == pytest.approx(
        range(130, 137), abs=0.5
    )


def test_charts_accept_selected_region_and_sort_date(spark):
    forecast_df = ForecastPipeline.named(["last"]).extend(
        make_series_df(spark, {"a": [1, 8], "b": [5, 2], "c": [None, 2]}), 1
    )
    curves = (
        to_pandas(overlay(forecast_df, "b"))
        .sort_values("date")
        .groupby("series")["value"]
        .agg(list)
    )
    assert curves.to_dict() == {"all": [3, 4, 4], "b": [5, 2, 2]}
    assert dict(heatmap(forecast_df, day(0)).select("geoid", "row_no").collect()) == {
        "b": 1,
        "a": 2,
        "c": 3,
    }


def test_main_model_outperforms_mean_baseline_in_most_counties(
    spark, sample_folder, sample_sql
):
    baseline = sample_sql["naive_backtest"]
    result_df = backtests.county_backtest(spark, sample_folder)
    assert_same_rows(result_df.drop("yhat"), baseline.drop_columns("yhat"))
    main_mae, naive_mae = (
        to_pandas(predictions)
        .query("fold == 4")
        .eval("error = abs(y - yhat)")
        .groupby("geoid")["error"]
        .mean()
        for predictions in (result_df, baseline)
    )
    training_pdf = to_pandas(sample_sql["expanding_folds"]).query(
        "fold == 4 and role == 'train'"
    )
    assert (main_mae < naive_mae)[
        training_pdf.groupby("geoid")["y"].nunique() > 1
    ].mean() > 0.65


def test_tuned_model_outperforms_untuned_model_on_holdout(spark, sample_sql):
    panel_pdf = to_pandas(sample_sql["forward_filled_panel"])
    holdout_pdf = panel_pdf.pivot(
        index="date", columns="geoid", values="new_cases"
    ).tail(14)
    series_df = series_from_cells(
        spark, panel_pdf[panel_pdf["date"] < holdout_pdf.index[0]], "new_cases"
    )
    tuned_mae, untuned_mae = (
        np.abs(
            pd.DataFrame(collect_yhat_by_region(forecast_df))[
                holdout_pdf.columns
            ].to_numpy()
            - holdout_pdf.to_numpy()
        ).mean()
        for forecast_df in (
            best_model_forecast(series_df, forecasts.TUNING_GRID, 3, 14),
            ADDITIVE.forecast(series_df, 14),
        )
    )
    assert tuned_mae < untuned_mae


def test_yearly_seasonality_reduces_mae_on_archive(spark, sample_folder):
    mae_by_model = (
        to_pandas(backtests.compare_seasons(spark, sample_folder))
        .groupby("model")["mae"]
        .mean()
    )
    assert mae_by_model["yearly"] < mae_by_model["weekly_only"]


def test_state_backtest_has_high_rank_correlation_with_holdout_counts(
    spark, sample_folder, sample_sql
):
    holdout_pdf = to_pandas(backtests.state_backtest(spark, sample_folder))
    assert len(holdout_pdf) == 2 * 5 * 7 * sample_sql["state_dimension"].num_rows
    assert holdout_pdf["y"].rank().corr(holdout_pdf["yhat"].rank()) > 0.7


def test_boosted_trees_have_high_rank_correlation_with_holdout_and_recent_counts(
    spark, sample_folder, sample_sql
):
    labels_pdf = to_pandas(sample_sql["lag_features"]).query("role == 'label'")
    holdout_pdf = to_pandas(backtests.boosted_holdout(spark, sample_folder)).merge(
        labels_pdf, on=["geoid", "date"]
    )
    assert (
        len(holdout_pdf) == len(labels_pdf)
        and (holdout_pdf["y"] == holdout_pdf["value"]).all()
    )
    assert holdout_pdf["y"].rank().corr(holdout_pdf["yhat"].rank()) > 0.7
    forecast_pdf = to_pandas(forecasts.boosted_forecast(spark, sample_folder))
    assert (
        forecast_pdf["geoid"]
        .map(labels_pdf.groupby("geoid")["value"].median())
        .rank()
        .corr(forecast_pdf["yhat"].rank())
        > 0.7
    )


def series_from_cells(spark, panel_pdf: pd.DataFrame, value_column: str):
    wide_pdf = panel_pdf.pivot(index="date", columns="geoid", values=value_column)
    return make_series_df(
        spark,
        wide_pdf.to_dict("list"),
        [(date - day(0)).days for date in wide_pdf.index],
    )


def test_forecast_jobs_fit_main_model_on_features(spark, awkward_folder, awkward_sql):
    columns = ["geoid", "step", "date", "yhat"]
    state_deaths_df = (
        forecasts.state_forecast(spark, awkward_folder)
        .where("target = 'deaths'")
        .select(columns)
    )
    for result_df, features_query, value_column in [
        (
            forecasts.county_forecast(spark, awkward_folder),
            "county_features",
            "scaled_cases",
        ),
        (state_deaths_df, "state_features", "scaled_deaths"),
    ]:
        series_df = series_from_cells(
            spark, to_pandas(awkward_sql[features_query]), value_column
        )
        assert_same_rows(result_df, ADDITIVE.forecast(series_df, 14).select(columns))


def test_overlay_and_tuning_use_county_features(spark, awkward_folder, awkward_sql):
    series_df = series_from_cells(
        spark, to_pandas(awkward_sql["county_features"]), "new_cases"
    )
    expected_df = overlay(ADDITIVE.extend(series_df, 14), "Ash, Big City", by=[])
    assert_same_rows(forecasts.forecast_overlay(spark, awkward_folder), expected_df)
    tuned_df = forecasts.tune_county_forecast(spark, awkward_folder).withColumnRenamed(
        "setting", "model"
    )
    assert_same_rows(
        tuned_df,
        best_model_forecast(series_df, forecasts.TUNING_GRID, 3, 14).select(
            tuned_df.columns
        ),
    )


def test_gappy_forecast_uses_only_consecutive_reports(
    spark, awkward_folder, awkward_sql
):
    increments_pdf = to_pandas(awkward_sql["stream_daily_increments"])
    report_gap = pd.to_datetime(increments_pdf["date"]) - pd.to_datetime(
        increments_pdf["prev_date"]
    )
    increments_pdf["value"] = increments_pdf["new_cases"].where(report_gap.dt.days == 1)
    result_df = forecasts.gappy_forecast(spark, awkward_folder)
    expected_df = ADDITIVE.forecast(
        series_from_cells(spark, increments_pdf, "value"), 14
    )
    assert_same_rows(result_df, expected_df.select(result_df.columns))
    assert (
        result_df.where("(n_values < 2) <> (yhat IS NULL)").count()
        == 0
        < result_df.where("n_values = 0").count()
    )
