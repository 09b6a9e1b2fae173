"""Test physical plan properties that affect scalability on a cluster."""

from __future__ import annotations

import pickle
import random
import re
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallycast.forecasting.backtest import expanding_folds
from tallycast.forecasting.boosted import GradientBoostedModel
from tallycast.forecasting.chain import ForecastPipeline
from tallycast.forecasting.transforms import DropEmptyDates, YeoJohnson
from tallycast.kernels import additive, breaks, components, planar
from tallycast.operators import partitioning
from tallycast.operators.components import connected_components
from tallycast.operators.ranking import top_n_per_group
from tallycast.queries import panels
from tallycast.queries.common import reported_daily_cases
from tallycast.queries.reports import top_counties_per_state
from tallycast.reporting.audits import find_duplicate_keys, settling_times
from tallycast.schema import SCHEMAS
from tallycast.sources.population import parse_population_records
from tallycast.sources.reports import load_reports, with_geoid
from tallycast.storage.scratch import materialize
from tests.brute_force import label_connected_components
from tests.support import assert_same_rows, day, physical_plan, make_series_df


def test_backtest_shuffles_once_without_windows_or_python_udfs(spark, awkward_folder):
    folds_df = expanding_folds(reported_daily_cases(spark, awkward_folder), 5, 7)
    plan = physical_plan(
        ForecastPipeline.named(["logtrans", "first_diff", "seasonal"]).extend(
            folds_df, 7
        )
    )
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(geoid" in plan
    assert "Window" not in plan and "Python" not in plan


def test_report_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_folder):
    scan = physical_plan(panels.series_rates(spark, awkward_folder)).partition(
        "FileScan parquet"
    )[2]
    assert "PushedFilters: [Or(IsNull(state),Not(In(state" in scan
    assert not any(column in scan for column in ("published_at", "fips", "deaths"))


@pytest.fixture
def crowded_reports(spark):
    """Skewed reports: 2,000 regions with ten days each, one with 100,000 revisions and one with 100,000 duplicates."""
    return spark.range(220_000).selectExpr(
        "least(id, 120000) AS report_id",
        "date_add(DATE '2022-01-01', int(report_id % 10)) AS date",
        "CASE WHEN id < 100000 THEN 'revised' WHEN id >= 120000 THEN 'copied' ELSE string(id DIV 10) END AS county",
        "'Ash' AS state",
        "1D AS fips",
        "report_id AS cases",
        "0L AS deaths",
    )


@pytest.mark.parametrize("max_listed", [1, 2])
def test_skewed_regions_are_preaggregated_before_repartitioning(
    crowded_reports, awkward, monkeypatch, max_listed
):
    monkeypatch.setattr(partitioning, "MAX_LISTED_REGIONS", max_listed)
    loaded = load_reports(crowded_reports, awkward["ignored_territories"])
    assert loaded.keyed.groupBy("geoid").count().agg(F.max("count")).first() == (10,)
    latest_df = loaded.clean()
    assert (
        "partial_max_by" in physical_plan(latest_df).partition("REPARTITION_BY_NUM")[2]
    )
    assert latest_df.count() == 20_011
    assert sorted(
        row.cases for row in latest_df.filter("county = 'revised'").collect()
    ) == list(range(99_990, 100_000))


def test_history_is_unchanged_when_summary_exceeds_collect_limit(
    crowded_reports, awkward, monkeypatch
):
    baseline = load_reports(crowded_reports, awkward["ignored_territories"])
    monkeypatch.setattr("tallycast.sources.reports.MAX_TALLY_ROWS", 3)
    loaded = load_reports(crowded_reports, awkward["ignored_territories"])
    assert loaded.overview == baseline.overview and loaded.overview.n_rows == 220_000
    assert loaded.keyed.count() == 20_011


def with_read_counter(df):
    """Return an instrumented ``df`` and an accumulator that counts its rows each time they are computed."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def test_load_reports_eagerly_scans_history_once(crowded_reports, awkward):
    reports, rows_read = with_read_counter(crowded_reports)
    load_reports(reports, awkward["ignored_territories"])
    assert rows_read.value == 220_000


@pytest.mark.parametrize("step", [DropEmptyDates(), YeoJohnson()])
def test_cross_region_steps_compute_input_once(spark, step):
    series, rows_read = with_read_counter(
        make_series_df(spark, {"a": [None, 1, 5], "b": [None, 2, 9]})
    )
    assert len(step.apply(series).collect()) == rows_read.value == 2


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(4_000).selectExpr(
        "id", "if(id < 3990, 'large', NULL) AS state"
    )
    summary = spark.createDataFrame(
        [("large", 7), ("absent", 8)], "state string, value int"
    )
    joined = partitioning.join_salted(
        skewed_df.hint("merge"), summary, "state", spread_by="id"
    )
    assert re.search(r"hashpartitioning\(state#\d+, _lot", physical_plan(joined))
    assert sorted(joined.collect()) == [("large", row_id, 7) for row_id in range(3_990)]


def test_census_records_are_repartitioned_before_validation(awkward):
    validation, _, parsing = physical_plan(
        parse_population_records(awkward["county_census"], "county")
    ).partition("Exchange")
    assert "RLIKE" in validation and "RLIKE" not in parsing and "posexplode" in parsing


def test_duplicate_audit_counts_all_rows_in_skewed_regions(crowded_reports):
    actual = (
        find_duplicate_keys(with_geoid(crowded_reports))
        .groupBy("geoid", "n_rows", "n_reports", "conflicting")
        .count()
    )
    assert set(actual.collect()) == {
        ("Ash, copied", 100_000, 1, False, 1),
        ("Ash, revised", 10_000, 10_000, True, 10),
    }


def test_settling_times_preaggregates_only_skewed_regions(crowded_reports):
    published_at = expr("timestamp_seconds((unix_date(date) + 2L) * 86400)")
    reports = with_geoid(crowded_reports).withColumn("published_at", published_at)
    unskewed_df = settling_times(reports.filter("county NOT IN ('revised', 'copied')"))
    assert "Aggregate" not in physical_plan(unskewed_df).rpartition("Exchange")[2]
    assert (
        "partial_max_by"
        in physical_plan(settling_times(reports)).rpartition("Exchange")[2]
    )
    assert settling_times(reports).collect() == [("Ash", 2, 20_011, 10, 1.0)]


def test_task_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    sizes = [
        0,
        3 * partitioning.MIN_ROWS_PER_TASK,
        2 * cores * partitioning.MAX_ROWS_PER_TASK + 1,
    ]
    assert [partitioning.compute_task_count(spark, n_rows) for n_rows in sizes] == [
        2,
        3,
        3 * cores,
    ]


@pytest.mark.parametrize("cores", [1, 8, 4_000])
def test_rows_per_task_are_bounded_for_any_core_count(cores):
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=cores))
    sizes = [10**power for power in range(15)]
    assert (
        max(size / partitioning.compute_task_count(cluster, size) for size in sizes)
        <= partitioning.MAX_ROWS_PER_TASK
    )


def test_recent_regions_push_down_date_filter_and_preaggregate_attributes(
    awkward, monkeypatch
):
    materialized_plans = []

    def materialize_spy(df, label):
        materialized_plans.append(physical_plan(df))
        return materialize(df, label)

    loaded = load_reports(
        awkward["county_reports"], awkward["ignored_territories"].limit(0)
    )
    monkeypatch.setattr("tallycast.sources.reports.materialize", materialize_spy)
    recent = loaded.regions(["cases"], since=day(55))
    plan = recent._sc._jvm.PythonSQLUtils.explainString(
        recent._jdf.queryExecution(), "formatted"
    )
    assert re.search(rf"PushedFilters: .*GreaterThanOrEqual\(date,{day(55)}\)", plan)
    assert "partial_max(struct(date" in materialized_plans[0].partition("Exchange")[2]


def test_latest_fips_ignores_codes_removed_by_revisions(spark, awkward):
    entries = [(1, 0, 11.0), (2, 1, 22.0), (3, 1, None), (4, 2, None)]
    rows = [
        (report_id, day(offset), "North", "Ash", code, 1, 1, None)
        for report_id, offset, code in entries
    ]
    rows += [
        (report_id + 10, day(offset), "South", "Ash", code, 1, 1, None)
        for report_id, offset, code in entries[1:]
    ]
    loaded = load_reports(
        spark.createDataFrame(rows, SCHEMAS["county_reports"]),
        awkward["ignored_territories"],
    )
    assert dict(loaded.regions().select("county", "own_fips").collect()) == {
        "North": "11",
        "South": None,
    }


def test_training_partition_count_scales_with_regions_times_lags(spark):
    partition_counts = []

    class ModelSpy(GradientBoostedModel):
        def _train(self, examples, index):
            partition_counts.append(examples.rdd.getNumPartitions())
            return super()._train(examples, index)

    for lags in (30, 60):
        ModelSpy(trees=1, cells_per_task=100).fit(
            make_series_df(spark, {str(n): [n] * lags for n in range(10)}), 1
        )
    assert partition_counts == [3, 6]


def test_top_n_applies_group_limit_before_shuffle(spark):
    plan = physical_plan(
        top_n_per_group(
            spark.range(100).withColumn("group", col("id") % 2), 3, ["group"], ["id"]
        )
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_top_counties_does_not_require_broadcast_joins(
    spark, awkward_folder, awkward_sql
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        result = top_counties_per_state(spark, awkward_folder)
        assert "Broadcast" not in physical_plan(result)
        assert_same_rows(result, awkward_sql["top_counties_per_state"])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_kernels_deserialize_without_library_installed(tmp_path):
    kernels = [
        additive.fit_batch,
        breaks.classify_bins,
        components.label_points,
        planar.trace_piece,
    ]
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'tallycast' not in sys.modules"
    serialized = cloudpickle.dumps(kernels, pickle.HIGHEST_PROTOCOL)
    subprocess.run(
        [sys.executable, "-c", script],
        input=serialized,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )


def test_connected_components_across_multiple_tasks(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(-20, 100)] + [
        (500, leaf) for leaf in range(400, 600)
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), links_per_task=120
    )
    assert dict(actual.collect()) == label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
