"""Compare multiple per-series models and select the best one for each series."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallycast.forecasting.additive import AdditiveModel
from tallycast.forecasting.backtest import expanding_folds, explode_holdout, with_errors
from tallycast.forecasting.models import PARAMETERS_COL, Model
from tallycast.forecasting.series import explode_forecasts
from tallycast.functions.expressions import prevent_inlining

# Mean squared errors within TIE_TOLERANCE * (1 + minimum) of the minimum are treated as ties.
TIE_TOLERANCE = 1e-9


def forecast_with_models(
    series_df: DataFrame, models: Mapping[str, Model], horizon: int
) -> DataFrame:
    """Return one row per series and ``model`` with its ``forecast`` array, computed in a single pass."""
    fitted_df, forecasts = _fit_models(
        series_df, models, horizon, {name: col("values") for name in models}
    )
    structs = (
        struct(lit(name).alias("model"), forecast.alias("forecast"))
        for name, forecast in forecasts.items()
    )
    return fitted_df.select(*series_df.columns, inline(array(*structs)))


def compare_models(
    series_df: DataFrame, models: Mapping[str, Model], folds: int, horizon: int
) -> DataFrame:
    """Aggregate backtest errors by model and step, over rows that have both an actual and a forecast."""
    return (
        _compute_backtest_errors(series_df, models, folds, horizon)
        .groupBy("target", "model", "step")
        .agg(
            expr("count(sq_error) AS n_cells"),
            expr("avg(sq_error) AS mse"),
            expr("avg(abs(y - yhat)) AS mae"),
            expr("avg(abs_perc_error) AS mape"),
        )
    )


def best_model_forecast(
    series_df: DataFrame, models: Mapping[str, Model], folds: int, horizon: int
) -> DataFrame:
    """Forecast each series with the ``model`` that has the lowest backtest ``mse`` for that series.

    Ties go to the model listed first. ``series_df`` is scanned twice, so it should be materialized.
    """
    mse_by_model = {
        name: avg(when(col("model") == name, col("sq_error"))) for name in models
    }
    errors = array(
        *(
            struct(lit(name).alias("model"), mse.alias("mse"))
            for name, mse in mse_by_model.items()
        )
    )
    tie_threshold_sql = (
        f"array_min(errors.mse) * (1 + {TIE_TOLERANCE}) + {TIE_TOLERANCE}"
    )
    best_models_df = (
        _compute_backtest_errors(series_df, models, folds, horizon)
        .groupBy("target", "geoid")
        .agg(errors.alias("errors"))
        .withColumn(
            "best",
            expr(
                f"coalesce(get(filter(errors, e -> e.mse <= {tie_threshold_sql}), 0), errors[0])"
            ),
        )
        .select("target", "geoid", "best.*")
    )
    joined_df = series_df.join(best_models_df, ["target", "geoid"], "left").fillna(
        {"model": next(iter(models))}
    )

    def when_selected(name: str, value: Column) -> Column:
        return when(col("model") == name, value)

    fitted_df, forecasts = _fit_models(
        joined_df,
        models,
        horizon,
        {name: when_selected(name, col("values")) for name in models},
    )
    forecast = coalesce(
        *(when_selected(name, forecast) for name, forecast in forecasts.items())
    )
    return explode_forecasts(
        fitted_df.select(*joined_df.columns, forecast.alias("forecast"))
    )


def _compute_backtest_errors(
    series_df: DataFrame, models: Mapping[str, Model], folds: int, horizon: int
) -> DataFrame:
    return with_errors(
        explode_holdout(
            forecast_with_models(
                expanding_folds(series_df, folds, horizon), models, horizon
            )
        )
    )


def _fit_models(
    series_df: DataFrame,
    models: Mapping[str, Model],
    horizon: int,
    inputs: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, Column]]:
    """Fit each model to its input array. Return the fitted DataFrame and a forecast expression per model."""
    fitted_df = series_df.withColumn("_original", prevent_inlining(col("values")))
    forecasts = {}
    for index, (name, model) in enumerate(models.items()):
        fitted_df = fitted_df.withColumn("values", col("_original"))
        values = inputs[name].cast("array<double>")
        # Check the exact type, because a subclass may override ``fit``.
        if type(model) is AdditiveModel:
            fitted_df = fitted_df.withColumn(PARAMETERS_COL, model.parameters(values))
        else:
            fitted_df = model.fit(fitted_df.withColumn("values", values), horizon)
        fitted_df = fitted_df.withColumnRenamed(PARAMETERS_COL, f"_parameters_{index}")
        forecasts[name] = model.predict(col(f"_parameters_{index}"), horizon)
    return fitted_df.withColumn("values", col("_original")), forecasts
