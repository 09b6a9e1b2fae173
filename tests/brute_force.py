"""Brute-force reference implementations of the statistics and models, used to compute expected results."""

from __future__ import annotations

import numpy as np
import pandas as pd


def min_within_class_sse(values: np.ndarray, n_classes: int) -> float:
    """Return the minimum sum of squared deviations over all splits of the values into ``n_classes`` intervals."""
    values = np.sort(values)
    sse = np.full((len(values) + 1, len(values) + 1), np.inf)
    np.fill_diagonal(sse, 0)
    for start in range(len(values)):
        offsets = values[start:] - values[start]
        sse[start, start + 1 :] = np.cumsum(offsets**2) - np.cumsum(
            offsets
        ) ** 2 / np.arange(1, len(offsets) + 1)
    min_sse = sse[0]
    for _ in range(n_classes - 1):
        min_sse = (min_sse[:, None] + sse).min(axis=0)
    return min_sse[-1]


def yeo_johnson(values: np.ndarray, exponent: np.ndarray | float) -> np.ndarray:
    power = np.where(values < 0, 2 - exponent, exponent) + 1e-300
    return np.sign(values) * np.expm1(power * np.log1p(np.abs(values))) / power


def best_exponent(values: np.ndarray) -> float:
    values = np.asarray(values, dtype=np.longdouble)
    if values.min() == values.max():
        return 1.0
    grid = np.linspace(-2, 2, 8_001)
    variance = yeo_johnson(values, grid[:, None]).var(axis=1)
    log_likelihood = (
        -len(values) / 2 * np.log(variance)
        + (grid - 1) * (np.sign(values) * np.log1p(np.abs(values))).sum()
    )
    return grid[log_likelihood.argmax()]


def fit_weekday_trend(history: pd.Series, future_dates: pd.DatetimeIndex) -> np.ndarray:
    """Forecast using a least-squares fit with an intercept per weekday and a shared slope."""
    history = history.dropna()
    if history.empty:
        return np.full(len(future_dates), np.nan)
    has_slope = history.index.weekday.duplicated().any()

    def build_design_matrix(dates: pd.DatetimeIndex) -> np.ndarray:
        return np.column_stack(
            [np.eye(7)[dates.weekday], (dates - future_dates[0]).days * has_slope]
        )

    weights = np.linalg.lstsq(build_design_matrix(history.index), history, rcond=None)[
        0
    ]
    return np.where(
        future_dates.weekday.isin(history.index.weekday),
        build_design_matrix(future_dates) @ weights,
        np.nan,
    )


def chain_forecast(
    panel: pd.DataFrame, steps: list[str], future_dates: pd.DatetimeIndex
) -> pd.DataFrame:
    """Apply the named forecasting steps to a panel with one row per date and one column per region."""
    step, *remaining_steps = steps
    if step == "naive":
        return pd.DataFrame(
            [panel.mean().clip(lower=0)] * len(future_dates), index=future_dates
        )
    if step == "seasonal":
        return pd.DataFrame(
            {geoid: fit_weekday_trend(panel[geoid], future_dates) for geoid in panel},
            index=future_dates,
        )
    if step == "dropna":
        return chain_forecast(
            panel[panel.notna().any(axis=1)], remaining_steps, future_dates
        )
    if step == "logtrans":
        return np.rint(
            np.expm1(
                chain_forecast(
                    np.log1p(panel.where(panel > -1)), remaining_steps, future_dates
                )
            )
        )
    return chain_forecast(
        panel.diff(), remaining_steps, future_dates
    ).cumsum() + panel.iloc[-1].fillna(0)


def is_inside(rings: list, points: np.ndarray) -> np.ndarray:
    """Return whether each point is inside the polygon, using ray casting with the even-odd rule."""
    inside = np.zeros(len(points), dtype=bool)
    x, y = points.T
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, [*ring[1:], ring[0]], strict=True):
            if y1 != y2:
                inside ^= ((y1 > y) != (y2 > y)) & (
                    x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
                )
    return inside


def label_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels
