"""Test data builders and assertion helpers."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallycast.queries.definitions import sql_definition
from tallycast.schema import SCHEMAS

FIRST_DAY = datetime.date(2021, 12, 20)


def day(number: int) -> datetime.date:
    return FIRST_DAY + datetime.timedelta(days=int(number))


class SqlResults:
    """Run reference SQL queries in DuckDB against a folder of Parquet tables."""

    def __init__(self, folder: str):
        self.connection = duckdb.connect()
        for table in SCHEMAS:
            self.connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )

    def run(self, sql: str) -> pa.Table:
        return self.connection.sql(sql).to_arrow_table()

    def __getitem__(self, name: str) -> pa.Table:
        return self.run(sql_definition(name))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    near_zero: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats must be finite and within tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns:
        assert np.isfinite(actual[name].drop_null().to_numpy()).all(), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-8, atol=near_zero, err_msg=name
        )


def make_series_df(
    spark: SparkSession,
    series: Mapping[str, Sequence],
    day_offsets: Sequence[int] | None = None,
) -> DataFrame:
    """Build one row per time series over shared dates (consecutive by default). None and NaN become null."""
    dates = [
        day(number)
        for number in (
            range(len(next(iter(series.values()))))
            if day_offsets is None
            else day_offsets
        )
    ]
    rows = [
        (
            geoid,
            "cases",
            dates,
            [None if pd.isna(value) else float(value) for value in values],
            dates[-1],
        )
        for geoid, values in series.items()
    ]
    schema = "geoid string, target string, dates array<date>, values array<double>, origin date"
    return spark.createDataFrame(rows, schema)


def collect_yhat_by_region(forecast_df: DataFrame) -> dict[str, np.ndarray]:
    """Collect each region's ``yhat`` values in step order, converting nulls to NaN."""
    forecast_pdf = (
        forecast_df.select("geoid", "step", "yhat")
        .toArrow()
        .to_pandas()
        .sort_values("step")
    )
    return {
        geoid: group["yhat"].to_numpy()
        for geoid, group in forecast_pdf.groupby("geoid")
    }


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df: DataFrame, name: str) -> int:
    """Execute ``df`` and sum the named metric over its physical plan nodes. Requires a ``strict`` session."""

    def sum_subtree(node) -> int:
        metric = node.metrics().get(name)
        children = node.children()
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def make_county_reports(
    spark: SparkSession, regions: range, day_offsets: range, bonus: int = 0
) -> DataFrame:
    """Build a synthetic county report per region and day. ``bonus`` offsets IDs and cases to simulate revisions."""
    return spark.range(len(regions) * len(day_offsets), numPartitions=1).selectExpr(
        f"string({regions.start} + id % {len(regions)}) AS county",
        f"date_add(DATE '{day(day_offsets.start)}', int(id DIV {len(regions)})) AS date",
        f"{bonus} + 1000 * unix_date(date) + bigint(county) AS report_id",
        "'Ash' AS state",
        "double(county) AS fips",
        "report_id AS cases",
        "0L AS deaths",
        "timestamp(date) AS published_at",
    )


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """Return a bounding box as a closed counterclockwise ring."""
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return [(float(x), float(y)) for x, y in corners]
