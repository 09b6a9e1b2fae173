"""Vectorized fitting of additive trend and seasonality regressions for a batch of independent series.

The model and its priors follow Taylor and Letham (2018), "Forecasting at Scale". The posterior
mode is approximated by a few steps of iteratively reweighted ridge regression. Series that start and
end on the same days have the same design matrix, so most of the computation is shared.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Standard deviation of the prior on the slope, with time and values both scaled to 1.
SLOPE_PRIOR_SCALE = 5.0
NOISE_FLOOR = 1e-10
# Minimum ridge penalty per observation. Keeps unidentified coefficients (e.g. an unobserved weekday) at zero.
MIN_PENALTY = 1e-10
# A prior this narrow effectively disables a term.
DISABLED_PRIOR_VARIANCE = 1e-15
# Counts within this many Poisson standard deviations of the fit are not outliers. Set high because cases cluster.
COUNT_NOISE_STDDEVS = 10.0
ROUNDING_TOLERANCE = 1e-12
ITERATIONS = 6
# Small enough for a block's matrices to fit in the CPU cache.
SERIES_PER_BLOCK = 128


class FourierTerm(NamedTuple):
    """The regressor ``sin(frequency * day + phase)``, used once a history spans ``min_days`` and has ``min_values``."""

    frequency: float
    phase: float
    min_days: int
    min_values: int


class FitSettings(NamedTuple):
    """Settings of ``forecasting.additive.AdditiveModel``, with seasonalities as Fourier terms sorted by ``min_days``."""

    waves: tuple[FourierTerm, ...]
    bends: int
    bend_range: float
    bend_scale: float
    season_scale: float
    tail_weight: float


def fit_batch(
    dates: pa.Array, values: pa.Array, origins: pa.Array, settings: FitSettings
) -> pa.Array:
    """Fit each series and return its level at the origin, final daily slope and active Fourier coefficients.

    Returns null for a series with fewer than two observations.
    """
    days, series_matrix = _pivot_by_day(dates, values, origins)
    fitted: list[np.ndarray | None] = [None] * len(series_matrix)
    for rows, columns in _group_by_span(np.isfinite(series_matrix)):
        for row, parameters in zip(
            rows,
            _fit_span(days[columns], series_matrix[rows, columns], settings),
            strict=True,
        ):
            fitted[row] = parameters
    return pa.array(fitted, pa.list_(pa.float64()))


def _pivot_by_day(
    dates: pa.Array, values: pa.Array, origins: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct day offsets from the origins and a series-by-day matrix with NaN for missing values."""
    rows = values.value_parent_indices().to_numpy()
    flat_dates = dates.filter(values.is_valid()).flatten()
    day_offsets = (
        flat_dates.cast(pa.int32()).to_numpy()
        - origins.take(rows).cast(pa.int32()).to_numpy()
    )
    days = np.unique(day_offsets)
    series_matrix = np.full((len(values), len(days)), np.nan)
    series_matrix[rows, np.searchsorted(days, day_offsets)] = values.flatten().to_numpy(
        zero_copy_only=False
    )
    return days, series_matrix


def _group_by_span(observed: np.ndarray) -> list[tuple[np.ndarray, slice]]:
    """Group rows with at least two observations by the column range from their first to last observation."""
    rows = np.flatnonzero(observed.sum(axis=1) >= 2)
    if not len(rows):
        return []
    starts = observed[rows].argmax(axis=1)
    stops = observed.shape[1] - observed[rows, ::-1].argmax(axis=1)
    spans, span_indices = np.unique(
        np.column_stack([starts, stops]), axis=0, return_inverse=True
    )
    return [
        (rows[span_indices.ravel() == index], slice(*span))
        for index, span in enumerate(spans)
    ]


def _fit_span(
    days: np.ndarray, series_matrix: np.ndarray, settings: FitSettings
) -> np.ndarray:
    """Fit series that are all observed on both the first and the last of ``days``."""
    span = days[-1] - days[0]
    time = (days - days[0]) / span
    n_changepoints = min(settings.bends, int(span * settings.bend_range))
    hinges = np.maximum(
        time - np.linspace(0, settings.bend_range, n_changepoints + 1)[1:, None], 0
    )
    fourier_features = [
        np.sin(term.frequency * days + term.phase)
        for term in settings.waves
        if term.min_days <= span
    ]
    design = np.column_stack([np.ones_like(time), time, *hinges, *fourier_features])

    blocks = np.array_split(series_matrix, 1 + len(series_matrix) // SERIES_PER_BLOCK)
    build_normal_matrices = _make_normal_matrix_builder(design, len(series_matrix))
    coefs = np.vstack(
        [
            _estimate_posterior_mode(
                design, build_normal_matrices, block, n_changepoints, settings
            )
            for block in blocks
        ]
    )
    trend_coefs = coefs[:, : 2 + n_changepoints]
    seasonal_coefs = coefs[:, 2 + n_changepoints :]
    slope = trend_coefs[:, 1:].sum(axis=1) / span
    level = trend_coefs @ design[-1, : 2 + n_changepoints] - slope * days[-1]
    return np.column_stack([level, slope, seasonal_coefs])


def _estimate_posterior_mode(
    design: np.ndarray,
    build_normal_matrices: Callable,
    series_matrix: np.ndarray,
    n_changepoints: int,
    settings: FitSettings,
) -> np.ndarray:
    """Estimate each series' coefficients, alternating with updates to noise, sample weights and changepoint penalties."""
    observed = np.isfinite(series_matrix)
    max_abs = np.abs(series_matrix).max(
        axis=1, keepdims=True, where=observed, initial=0
    )
    values = np.where(observed, series_matrix, 0) / np.where(max_abs > 0, max_abs, 1)

    n_observations = observed.sum(axis=1, keepdims=True)
    diagonal = np.arange(design.shape[1])
    changepoint_terms = slice(2, 2 + n_changepoints)
    precision = _prior_precision(
        n_observations, n_changepoints, design.shape[1] - 2 - n_changepoints, settings
    )
    min_penalty = MIN_PENALTY * n_observations * (diagonal > 0)
    sample_weights = observed.astype(float)
    noise_variance = values.var(axis=1, keepdims=True, where=observed) + NOISE_FLOOR
    count_unit = _estimate_count_unit(np.where(observed, values, np.nan))
    for _ in range(ITERATIONS):
        normal_matrices = build_normal_matrices(sample_weights)
        normal_matrices[:, diagonal, diagonal] += (
            noise_variance * precision + min_penalty
        )
        coefs = np.linalg.solve(
            normal_matrices, ((sample_weights * values) @ design)[:, :, None]
        )[:, :, 0]
        fitted = coefs @ design.T
        squared_errors = (values - fitted) ** 2
        noise_variance = (
            np.average(squared_errors, axis=1, weights=sample_weights, keepdims=True)
            + NOISE_FLOOR
        )
        excess_errors = np.maximum(
            squared_errors
            - COUNT_NOISE_STDDEVS**2 * count_unit * (np.abs(fitted) + count_unit),
            0,
        )
        sample_weights = observed / (
            1 + settings.tail_weight * excess_errors / noise_variance
        )
        precision[:, changepoint_terms] = 1 / (
            settings.bend_scale * (np.abs(coefs[:, changepoint_terms]) + 1e-9)
        )
    return coefs * max_abs


def _estimate_count_unit(values: np.ndarray) -> np.ndarray:
    """Estimate the scaled size of one case in each series as the smallest gap between its distinct values."""
    gaps = np.diff(np.sort(values, axis=1), axis=1)
    return gaps.min(axis=1, keepdims=True, where=gaps > ROUNDING_TOLERANCE, initial=1)


def _prior_precision(
    n_observations: np.ndarray,
    n_changepoints: int,
    n_fourier_terms: int,
    settings: FitSettings,
) -> np.ndarray:
    """Return the inverse prior variance per series and term. Seasonal terms with too few observations are disabled."""
    trend_scales = np.repeat(
        [np.inf, SLOPE_PRIOR_SCALE, 2**0.5 * settings.bend_scale],
        [1, 1, n_changepoints],
    )
    min_observations = [term.min_values for term in settings.waves[:n_fourier_terms]]
    seasonal_scales = np.where(
        n_observations >= min_observations,
        settings.season_scale,
        DISABLED_PRIOR_VARIANCE,
    )
    return (
        np.hstack([np.tile(trend_scales, (len(n_observations), 1)), seasonal_scales])
        ** -2
    )


def _make_normal_matrix_builder(
    design: np.ndarray, n_series: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function computing X'WX for each series' weights W. Large batches precompute regressor products for speed."""
    n_terms = design.shape[1]
    if n_series * ITERATIONS < n_terms:
        return lambda sample_weights: design.T @ (sample_weights[:, :, None] * design)
    rows, columns = np.triu_indices(n_terms)
    products = design[:, rows] * design[:, columns]
    pair_indices = np.empty((n_terms, n_terms), dtype=np.intp)
    pair_indices[rows, columns] = pair_indices[columns, rows] = np.arange(len(rows))
    return lambda sample_weights: (sample_weights @ products).take(pair_indices, axis=1)
