"""Natural breaks classification for maps with any number of regions."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, least, lit, log2, signum

from tallycast.kernels.breaks import classify_bins
from tallycast.storage.scratch import materialize

# The initial bins are about 0.5% wide and cover magnitudes from 2^-32 to 2^32, of either sign.
BINS_PER_OCTAVE = 128
OCTAVES = 32


def with_natural_breaks(
    df: DataFrame, value_col: str, group_cols: Sequence[str], n_classes: int = 5
) -> DataFrame:
    """Add ``map_class`` (1-based, ascending) and ``class_max`` per map; both are null for null values.

    Spark aggregates each map into a few thousand bins, and the optimal breaks between bins are found
    exactly. Bins are refined until the result is provably within 5% of the minimum sum of squared
    deviations; one pass is usually enough. ``df`` is read more than once, so it should be materialized.
    """
    if n_classes < 1:
        raise ValueError("classes must be at least 1")
    binned = df.withColumn("_bin", _initial_bin(col(value_col)))
    while True:
        bins = materialize(
            _classify_bins(binned, value_col, group_cols, n_classes), "map-bins"
        )
        classified = binned.join(bins, [*group_cols, "_bin"], "left")
        if bins.where("_class.parts > 1").isEmpty():
            return classified.select(
                *df.columns, "_class.map_class", "_class.class_max"
            )
        bin_fraction = f"coalesce(try_divide({value_col} - _class.low, _class.high - _class.low), 0)"
        refined_bin = expr(
            f"_class.first_part + least(floor({bin_fraction} * _class.parts), _class.parts - 1) AS _bin"
        )
        binned = classified.select(*df.columns, refined_bin)


def _initial_bin(value: Column) -> Column:
    log_magnitude = least(greatest(log2(F.abs(value)), lit(-OCTAVES)), lit(OCTAVES))
    return (
        signum(value) * floor((log_magnitude + OCTAVES) * BINS_PER_OCTAVE + 1)
    ).cast("bigint")


def _classify_bins(
    binned: DataFrame, value_col: str, group_cols: Sequence[str], n_classes: int
) -> DataFrame:
    def classify(bins: pd.DataFrame) -> pd.DataFrame:
        return classify_bins(bins, n_classes)

    bin_stats = (
        binned.where(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, "_bin")
        .agg(
            expr("count(*) AS n"),
            expr(f"avg({value_col}) AS mean"),
            expr(f"var_pop({value_col}) * count(*) AS spread"),
            expr(f"double(min({value_col})) AS low"),
            expr(f"double(max({value_col})) AS high"),
        )
    )
    schema = f"{bin_stats.schema.toDDL()}, map_class int, class_max double, parts bigint, first_part bigint"
    classified = bin_stats.groupBy(*group_cols).applyInPandas(classify, schema)
    return classified.selectExpr(
        *group_cols,
        "_bin",
        "struct(low, high, map_class, class_max, parts, first_part) AS _class",
    )
