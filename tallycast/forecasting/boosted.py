"""Gradient-boosted trees trained across regions, with one model per forecast step."""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

from pyspark.ml import PredictionModel, Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    expr,
    inline,
    lit,
    reverse,
    rint,
    sinh,
    size,
    struct,
    transform,
)

from tallycast.forecasting.models import PARAMETERS_COL, FixedHorizonModel
from tallycast.forecasting.series import get_peer_keys
from tallycast.functions.series import zero_filled
from tallycast.operators.partitioning import MIN_TASKS
from tallycast.session import run_in_parallel
from tallycast.storage.scratch import cached, materialize


def build_lag_features(values: Column, horizon: int) -> dict[str, Column]:
    """Split a series longer than ``horizon`` into training features, labels and prediction features.

    'label' holds the last ``horizon`` values and 'train' all earlier ones, newest first. 'predict' has
    the same length as 'train' but starts at the latest value, so each index is the same lag in both.
    """
    n_lags = size(values) - horizon
    reversed_values = reverse(values)
    return {
        "train": F.slice(reversed_values, horizon + 1, n_lags),
        "label": F.slice(values, n_lags + 1, horizon),
        "predict": F.slice(reversed_values, 1, n_lags),
    }


def build_lag_table(series_df: DataFrame, horizon: int) -> DataFrame:
    """Return ``build_lag_features`` in long format. ``slot`` is a feature's 0-based lag or a label's 1-based step."""
    lag_features = build_lag_features(expr("arrays_zip(dates, values)"), horizon)
    roles = array(
        *(
            struct(lit(role).alias("role"), values.alias("cells"))
            for role, values in lag_features.items()
        )
    )
    return (
        series_df.filter(size("values") > horizon)
        .select("geoid", "target", inline(roles))
        .selectExpr("geoid", "target", "role", "posexplode(cells) AS (index, cell)")
        .withColumn("slot", expr("index + int(role = 'label')"))
        .selectExpr(
            "geoid",
            "target",
            "role",
            "slot",
            "cell.dates AS date",
            "cell.values AS value",
        )
    )


@dataclass(frozen=True)
class GradientBoostedModel(FixedHorizonModel):
    """Predict each step from all earlier lags, using each region as one training example.

    Nulls are treated as 0 and forecasts are rounded to integers. Series no longer than the horizon are dropped.
    The default loss is absolute error on the asinh scale (``compress``). With squared error on raw
    counts, a few large regions and reporting spikes would dominate every split.
    Each training partition holds about ``cells_per_task`` values (regions times lags).
    """

    trees: int = 8
    depth: int = 3
    learning_rate: float = 0.3
    min_leaf_share: float = 0.03
    loss: str = "absolute"
    compress: bool = True
    seed: int = 0
    cells_per_task: int = 2_000_000

    def fit(self, series_df: DataFrame, horizon: int) -> DataFrame:
        series_df = materialize(
            series_df.filter(size("values") > horizon), "boosting-series"
        )
        group_keys = get_peer_keys(series_df)
        fitted_dfs = [
            self._fit_peers(
                series_df.filter(struct(*group_keys) == struct(*map(lit, group))),
                n_values,
                horizon,
            )
            for *group, n_values in series_df.groupBy(*group_keys)
            .agg(F.sum(size("values")))
            .collect()
        ]
        if not fitted_dfs:
            return series_df.withColumn(PARAMETERS_COL, lit(None).cast("array<double>"))
        return functools.reduce(DataFrame.unionByName, fitted_dfs)

    def regressor(self) -> Predictor:
        """Return the Spark ML estimator for one step. Override to train a different estimator on the same lags."""
        return GBTRegressor(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            minWeightFractionPerNode=self.min_leaf_share,
            lossType=self.loss,
            seed=self.seed,
        )

    def _fit_peers(self, group_df: DataFrame, n_values: int, horizon: int) -> DataFrame:
        """Train one model per step in parallel, then score each region's latest lag features."""
        lag_features = build_lag_features(zero_filled(col("values")), horizon)
        labels = (
            transform(lag_features["label"], asinh)
            if self.compress
            else lag_features["label"]
        )
        # Training makes many short passes, so task launch overhead dominates on small inputs.
        n_partitions = max(math.ceil(n_values / self.cells_per_task), MIN_TASKS)
        partitioned_df = group_df.repartition(
            n_partitions, "geoid"
        ).sortWithinPartitions("geoid")
        train_df = partitioned_df.select(
            array_to_vector(lag_features["train"]).alias("_lags"),
            labels.alias("labels"),
        )
        with cached(train_df):
            train_fns = (
                functools.partial(self._train, train_df, step_index)
                for step_index in range(horizon)
            )
            models = run_in_parallel(group_df.sparkSession, *train_fns)

        scored_df = group_df.withColumn(
            "_lags", array_to_vector(lag_features["predict"])
        )
        for model in models:
            scored_df = model.transform(scored_df)
        predictions = array(*(model.getPredictionCol() for model in models))
        counts = transform(
            predictions, lambda yhat: rint(sinh(yhat) if self.compress else yhat)
        )
        return scored_df.select(*group_df.columns, counts.alias(PARAMETERS_COL))

    def _train(self, train_df: DataFrame, step_index: int) -> PredictionModel:
        estimator = (
            self.regressor()
            .setFeaturesCol("_lags")
            .setPredictionCol(f"_step_{step_index + 1}")
        )
        return estimator.fit(
            train_df.withColumn(estimator.getLabelCol(), col("labels")[step_index])
        )
