"""Fisher's (1958) optimal classification (natural breaks) over a bounded histogram of values."""

from __future__ import annotations

import numpy as np
import pandas as pd

# If the within-bin sum of squares is at most this fraction r of the between-bin one, the triangle inequality
# bounds the cost of the breaks to within (1 + r) / (1 - sqrt(r))^2, or 4.2%, of the optimum for the raw values.
MAX_SPREAD_FRACTION = 4e-4
NEW_BINS_PER_PASS = 1_024


def classify_bins(bins: pd.DataFrame, classes: int) -> pd.DataFrame:
    """Assign each bin a class and, if the bins are too coarse, the number of ``parts`` to split it into."""
    bins = bins.sort_values("low", ignore_index=True)
    centres = bins["mean"].clip(bins["low"], bins["high"]).to_numpy()
    class_starts, between_bin_sse = _find_optimal_breaks(
        centres, bins["n"].to_numpy(float), min(classes, len(bins))
    )
    bins["map_class"] = np.searchsorted(class_starts, bins.index, side="right").astype(
        "int32"
    )
    bins["class_max"] = bins.groupby("map_class")["high"].transform("max")

    is_splittable = bins["low"] < bins["high"]
    bins["parts"] = 1
    if is_splittable.any() and (
        len(bins) < classes
        or bins["spread"].sum() > MAX_SPREAD_FRACTION * between_bin_sse
    ):
        split_weights = np.cbrt(bins["spread"][is_splittable] + np.finfo(float).tiny)
        bins.loc[is_splittable, "parts"] = np.ceil(
            NEW_BINS_PER_PASS * split_weights / split_weights.sum()
        ).astype(int)
    bins["first_part"] = bins["parts"].cumsum() - bins["parts"]
    return bins


def _find_optimal_breaks(
    values: np.ndarray, weights: np.ndarray, classes: int
) -> tuple[list[int], float]:
    """Return the start index of each class and the weighted within-class sum of squared errors (SSE)."""
    cost = np.full((classes + 1, len(values) + 1), np.inf)
    cost[0, 0] = 0
    backpointers = np.zeros((classes, len(values) + 1), dtype=int)
    for end in range(1, len(values) + 1):
        # Measure offsets from the class's last value so that extreme outliers cause no loss of precision.
        offsets = values[end - 1 :: -1] - values[end - 1]
        reversed_weights = weights[end - 1 :: -1]
        moments = reversed_weights * offsets
        sse = np.cumsum(moments * offsets) - np.cumsum(moments) ** 2 / np.cumsum(
            reversed_weights
        )
        candidate_costs = cost[:-1, :end] + sse[::-1]
        backpointers[:, end] = candidate_costs.argmin(axis=1)
        cost[1:, end] = candidate_costs[np.arange(classes), backpointers[:, end]]
    bounds = [len(values)]
    for starts in backpointers[::-1]:
        bounds.insert(0, starts[bounds[0]])
    return bounds[:-1], cost[-1, -1]
