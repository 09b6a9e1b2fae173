"""Tests for the shuffle and scan costs of processing a stored history."""

from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, expr, lit

from tallycast.plans.daily import update_history, with_stored_history
from tallycast.plans.features import build_features, load_level_reports
from tallycast.plans.plugins import Plugins
from tallycast.queries.loading import upsert_feed
from tallycast.queries.reports import update_and_publish
from tallycast.schema import LEVELS, SCHEMAS, TARGETS
from tallycast.sources import reports
from tallycast.sources.inputs import Inputs
from tallycast.storage.table import Table, write_table
from tallycast.storage.upsert import upsert
from tests.support import assert_same_rows, day, sum_plan_metric, make_county_reports


def test_stored_history_is_preaggregated_by_region_before_shuffle(
    strict, awkward_folder, output
):
    raw = Inputs(
        strict,
        awkward_folder,
        county_reports=make_county_reports(strict, range(50), range(40)),
    )
    histories = load_level_reports(
        with_stored_history(raw, output), "county"
    ).histories()
    assert sum_plan_metric(histories, "shuffleRecordsWritten") == 50 * 2
    assert sorted(histories.collect()) == sorted(
        load_level_reports(raw, "county").histories().collect()
    )


def test_stored_regions_merged_by_cleanup_are_deduplicated_per_day(
    spark, awkward, output
):
    stored = with_stored_history(
        awkward.replacing(
            county_reports=make_county_reports(spark, range(2), range(3))
        ),
        output,
    )
    plugins = Plugins(
        steps={"unite": lambda df, _: df.withColumn("county", lit("all"))},
        clean_up=["unite"],
    )
    assert (
        load_level_reports(stored, "county", plugins).clean().select("fips").collect()
        == [("1",)] * 3
    )


def test_upsert_feed_assigns_actions_without_shuffling_history(
    strict, awkward, tmp_path
):
    # Synthetic feed lines: a revision and a new day.
    lines = [
        (offset, "a.csv", None, f"{day(offset)},7,Ash,7,1,0") for offset in (3, 40)
    ]
    strict.createDataFrame(lines, SCHEMAS["feed_lines"]).write.parquet(
        f"{tmp_path}/feed_lines.parquet"
    )
    make_county_reports(strict, range(100), range(40)).write.parquet(
        f"{tmp_path}/county_reports.parquet"
    )
    awkward["ignored_territories"].write.parquet(
        f"{tmp_path}/ignored_territories.parquet"
    )
    merged = upsert_feed(strict, str(tmp_path))
    assert sum_plan_metric(merged, "shuffleRecordsWritten") < 400
    assert dict(merged.groupBy("action").count().collect()) == {
        "kept": 3_999,
        "updated": 1,
        "inserted": 1,
    }


def test_republishing_does_not_recompute_history_stats_or_reload_unchanged_inputs(
    spark, awkward_folder, monkeypatch
):
    read_counts = Counter()
    read_table = Inputs.__getitem__
    monkeypatch.setattr(
        Inputs,
        "__getitem__",
        lambda inputs, name: read_counts.update([name]) or read_table(inputs, name),
    )
    monkeypatch.setattr(
        reports,
        "_days_and_crowded_regions",
        stats_spy := Mock(wraps=reports._days_and_crowded_regions),
    )
    assert (
        update_and_publish(spark, awkward_folder).select("report").distinct().count()
        == 18
    )
    assert stats_spy.call_count == len(LEVELS)
    for name in (
        "state_reports",
        "state_shapes",
        "state_census",
        "county_shapes",
        "county_census",
    ):
        assert read_counts[name] == 1, name


@pytest.mark.parametrize("kept", ["true", "false"])
def test_stored_history_calendar_reflects_currently_included_regions(
    spark, awkward, output, kept
):
    # Synthetic reports, all duplicated: one day has only a null county, another only a state that is ignored later.
    null_county_df = make_county_reports(spark, range(1), range(3, 4)).withColumn(
        "county", lit(None).cast("string")
    )
    ignored_state_df = make_county_reports(spark, range(1), range(4, 5)).withColumn(
        "state", lit("Oak")
    )
    df = (
        make_county_reports(spark, range(2), range(3))
        .union(null_county_df)
        .union(ignored_state_df)
        .filter(kept)
    )
    stored = with_stored_history(awkward.replacing(county_reports=df.union(df)), output)
    stored = stored.replacing(ignored_territories=spark.sql("SELECT 'Oak' AS state"))
    features = build_features(stored, "county")
    raw = load_level_reports(stored.replacing(county_reports=df), "county")
    assert features.calendar == features.reports.calendar == raw.calendar
    assert sorted(features.histories.collect()) == sorted(
        raw.regions(TARGETS).collect()
    )


@pytest.mark.parametrize("new_days", [1, 9])
def test_stored_history_row_count_reflects_patches_and_rewrites(
    spark, awkward, output, new_days
):
    # Synthetic feed lines: a revision, then new days.
    lines = [
        (offset, "a.csv", None, f"{day(offset)},1,Ash,1,1,0")
        for offset in range(19, 20 + new_days)
    ]
    feed = spark.createDataFrame(lines, SCHEMAS["feed_lines"])
    history = make_county_reports(spark, range(3), range(20))
    current = update_history(
        awkward.replacing(county_reports=history, feed_lines=feed), output
    )
    assert (
        load_level_reports(current, "county").n_rows
        == current["county_reports"].count()
        == 60 + new_days
    )


def test_only_patched_partitions_are_scanned_for_patch_keys(strict, output):
    df = strict.range(1_000).selectExpr("nullif(id, 0) AS key", "0 AS value")
    df = df.union(df)
    partition_expr = expr("coalesce(key DIV 100, 0)")
    table = write_table(df, output, partition_expr)
    changes = strict.createDataFrame(
        [(5, 1), (None, 1), (905, 2), (2_000, 2)], "key bigint, value int"
    )
    for value in (1, 2):
        assert (
            upsert(
                table, changes.filter(col("value") == value), ["key"], partition_expr
            )
            == []
        )
    patched = Table(strict, output).read()
    assert_same_rows(patched, df.join(changes, "key", "left_anti").union(changes))
    leaves = patched._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan")
    ]
    # Expect one scan of all 2,000 rows, a rescan of the 400 rows in the two patched partitions, and the patches.
    assert (
        2_000
        <= sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 2_450
    )
