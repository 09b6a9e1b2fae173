"""Validate forecast requests before any data is processed."""

from __future__ import annotations

from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, size, when

from tallycast.forecasting.chain import STEPS, StepRegistry
from tallycast.forecasting.models import Model
from tallycast.forecasting.transforms import InvertibleTransform
from tallycast.functions.series import last
from tallycast.schema import LEVELS, TARGETS

# Steps allowed in requests by default. To allow more, pass another registry, such as ``STEPS``.
REQUEST_STEPS: StepRegistry = MappingProxyType(
    {
        name: STEPS[name]
        for name in (
            "logtrans",
            "first_diff",
            "dropna",
            "rate",
            "smooth",
            "naive",
            "seasonal",
        )
    }
)


def validate_requests(
    requests_df: DataFrame, registry: StepRegistry = REQUEST_STEPS
) -> DataFrame:
    """Add an ``accepted`` flag and, for rejected requests, a ``reason`` naming the first failed check."""
    model_names = [name for name, step in registry.items() if isinstance(step, Model)]
    supported_steps = [
        name
        for name, step in registry.items()
        if isinstance(step, Model | InvertibleTransform)
    ]
    steps = col("ts_steps")
    has_single_final_model = _null_safe_isin(last(steps), model_names) & (
        size(F.filter(steps, lambda s: s.isin(model_names))) == 1
    )
    reason = (
        when(~_null_safe_isin(col("geo_level"), list(LEVELS)), "geo_level")
        .when(~_null_safe_isin(col("target"), list(TARGETS)), "target")
        .when(expr("coalesce(n_forecast, 0) < 1"), "n_forecast")
        .when(
            exists(steps, lambda step: ~_null_safe_isin(step, list(registry))),
            "unknown_step",
        )
        .when(~has_single_final_model, "model")
        .when(exists(steps, lambda step: ~step.isin(supported_steps)), "no_inverse")
    )
    return requests_df.withColumn("reason", reason).withColumn(
        "accepted", expr("reason IS NULL")
    )


def _null_safe_isin(column: Column, allowed_values: list[str]) -> Column:
    return column.isin(allowed_values).eqNullSafe(True)
