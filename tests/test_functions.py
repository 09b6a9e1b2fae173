"""Test array and scalar expressions against pandas and NumPy reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tallycast.functions import series, windows
from tallycast.functions.arithmetic import growth_percent, zero_pad
from tallycast.functions.errors import percent_error, power_error
from tallycast.functions.scales import LOGARITHMS, inverse_yeo_johnson, yeo_johnson
from tallycast.operators.scaling import Scaler, scale, unscale

SERIES = [
    [],
    [None],
    [4.0],
    [None, None, 3.0],
    [1.0, 2.0, None, 4.0, 5.0],
    [5.0, -3.0, 0.0, 8.0, 8.0, 1.0, 30.0, None],
]


def smoothed(values: pd.Series) -> np.ndarray:
    kernel = np.exp(-(np.arange(-6, 7) ** 2) / 4.5)
    return (
        np.convolve(np.pad(values, 6, "symmetric"), kernel / kernel.sum(), "valid")
        if len(values)
        else np.array([])
    )


def make_window_transform(window, *args, **kwargs):
    return lambda values: series.map_indices(
        values, lambda v, index: window(v, index, *args, **kwargs)
    )


CASES = {
    "total": (series.total, pd.Series.sum),
    "mean": (series.mean, pd.Series.mean),
    "median": (series.median, lambda s: s.dropna().median()),
    "tail": (lambda v: series.tail(v, 3), lambda s: s.iloc[-3:]),
    "zero_filled": (series.zero_filled, lambda s: s.fillna(0)),
    "forward_filled": (series.forward_filled, lambda s: s.ffill().fillna(0)),
    "earlier_total": (
        make_window_transform(lambda v, index: windows.moving_total(v, index - 2, 3)),
        lambda s: s.shift(2).rolling(3, min_periods=0).sum(),
    ),
    "difference": (series.difference, pd.Series.diff),
    "acceleration": (
        make_window_transform(windows.rate, 2, order=2, per_period=True),
        lambda s: (s.diff(2) / 2).diff(2) / 2,
    ),
    "reverse_rate": (
        make_window_transform(windows.rate, reverse=True),
        lambda s: s.diff(-1),
    ),
    "running_total": (
        lambda v: series.running_total(v, lit(10.0)),
        lambda s: s.cumsum() + 10,
    ),
    "running_total_from_null": (
        lambda v: series.running_total(v, lit(None)),
        pd.Series.cumsum,
    ),
    "moving_total": (
        make_window_transform(windows.moving_total, 3),
        lambda s: s.rolling(3, min_periods=0).sum(),
    ),
    "moving_average": (
        make_window_transform(windows.moving_average, 2),
        lambda s: s.rolling(2).mean(),
    ),
    "gaussian_smooth": (make_window_transform(windows.gaussian_smooth, 1.5), smoothed),
    "first_above": (
        lambda v: series.first_above(v, 4),
        lambda s: s[s > 4].first_valid_index(),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_series_function_matches_pandas(spark, name):
    spark_fn, pandas_fn = CASES[name]
    df = spark.createDataFrame([(values,) for values in SERIES], "v array<double>")
    for values, result in df.select("v", spark_fn(col("v"))).collect():
        expected = pandas_fn(pd.Series(values, dtype=float))
        np.testing.assert_allclose(
            np.array(result, float),
            np.array(expected, float),
            strict=True,
            err_msg=str(values),
        )


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_mean_of_scaled_counts_that_cancel_is_exactly_zero(spark):
    assert evaluate(
        spark,
        series.mean(lit([0.1, 0.2, -0.3])),
        series.mean(lit([1e9, 2.0, -1e9, 2.0])),
    ) == [0, 1]


@pytest.mark.parametrize(
    "call",
    [
        make_window_transform(windows.rate, 0),
        make_window_transform(windows.moving_average, 0),
    ],
)
def test_rejects_zero_window_size(spark, call):
    with pytest.raises(ValueError):
        call(col("v"))


@pytest.mark.parametrize("name", LOGARITHMS)
def test_logarithm_round_trip_is_null_outside_domain_and_range(spark, name):
    log = LOGARITHMS[name]
    results = evaluate(
        spark,
        *(log.undo(log.apply(lit(x))) for x in (-1, 0, 1, 123_456_789)),
        log.undo(lit(1e4)),
    )
    assert results == [None, 0 if log.plus_one else None, 1, 123_456_789, None]


@pytest.mark.parametrize("exponent", [-2.0, 0.0, 0.5, 1.0, 2.0])
def test_yeo_johnson_round_trip(spark, exponent):
    values = [-300.0, -0.5, 0.0, 2.0, 4000.0]
    power = lit(exponent)
    restored = evaluate(
        spark, *(inverse_yeo_johnson(yeo_johnson(lit(x), power), power) for x in values)
    )
    assert restored == pytest.approx(values)


def test_inverse_yeo_johnson_returns_null_when_out_of_range(spark):
    assert evaluate(spark, inverse_yeo_johnson(lit(0.6), lit(-2.0))) == [None]


def test_growth_and_errors_with_zero_and_negative_divisors(spark):
    twelve = lit(12)
    zero = lit(0)
    negative = lit(-4)
    assert evaluate(
        spark, growth_percent(twelve, zero), growth_percent(twelve, negative)
    ) == [1200, -400]
    assert evaluate(
        spark, percent_error(zero, zero), percent_error(negative, twelve)
    ) == [None, 400]
    assert evaluate(spark, power_error(negative, zero, 3)) == [-64]


def test_zero_pad_pads_without_truncating(spark):
    assert evaluate(spark, *(zero_pad(lit(code), 3) for code in (7, 12345, None))) == [
        "007",
        "12345",
        None,
    ]


def test_single_scaler_round_trip(spark):
    scalers = [Scaler("pop", 100)]
    df = spark.createDataFrame([(50,), (0,), (None,)], "pop long").withColumn(
        "rate", scale(lit(3), scalers)
    )
    assert df.select("rate", unscale(col("rate"), scalers)).collect() == [
        (6, 3),
        (None, None),
        (None, None),
    ]
