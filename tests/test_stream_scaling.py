"""Tests for shuffle volume and task size when streaming jobs process large batches."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from tallycast.schema import SCHEMAS
from tallycast.storage.table import Table
from tallycast.streaming import county
from tallycast.streaming.runner import read_parquet_stream
from tests.support import sum_plan_metric, make_county_reports


@pytest.fixture
def arrive(strict, awkward, tmp_path, output, monkeypatch):
    """Return a function that runs a job on one more batch.

    Its result holds the output rows, the number of records shuffled by writes, and the maximum rows written per task.
    """
    original_stage = Table.stage
    result = SimpleNamespace()

    def stage_with_metrics(table, df, partition):
        result.shuffled += sum_plan_metric(df, "shuffleRecordsWritten")
        rows_per_task = (
            df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
        result.largest_task = max([result.largest_task, *dict(rows_per_task).values()])
        return original_stage(table, df, partition)

    def run_batch(job, reports):
        result.shuffled = result.largest_task = 0
        reports.write.parquet(f"{tmp_path}/landing", mode="append")
        stream = read_parquet_stream(
            strict, f"{tmp_path}/landing", SCHEMAS["county_reports"]
        )
        result.rows = (
            job(stream, awkward["ignored_territories"], output).catch_up().read()
        )
        return result

    monkeypatch.setattr(Table, "stage", stage_with_metrics)
    return run_batch


def test_state_totals_shuffle_batch_once_without_shuffling_other_regions(
    strict, arrive
):
    original_conf = strict.conf.getAll
    arrive(county.state_totals, make_county_reports(strict, range(200), range(10)))
    result = arrive(
        county.state_totals,
        make_county_reports(strict, range(190, 290), range(10), bonus=10**6),
    )
    assert result.shuffled < 1_500
    assert [row.n_regions for row in result.rows.collect()] == [290] * 10
    assert strict.conf.getAll == original_conf


def test_daily_increments_preserve_unaffected_regions_without_shuffle(strict, arrive):
    arrive(county.daily_increments, make_county_reports(strict, range(200), range(10)))
    result = arrive(
        county.daily_increments,
        make_county_reports(strict, range(190, 290), range(10, 20)),
    )
    assert result.shuffled < 1_500
    assert dict(result.rows.groupBy("new_cases").count().collect()) == {
        None: 290,
        1_000: 2_710,
    }


@pytest.mark.parametrize(
    ("days", "n_written"), [(range(70, 140), 1_400), (range(6, 7), 300)]
)
def test_weekly_growth_task_count_scales_with_row_count(
    strict, arrive, monkeypatch, days, n_written
):
    arrive(county.weekly_growth, make_county_reports(strict, range(100), range(70)))
    monkeypatch.setattr("tallycast.operators.partitioning.MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr("tallycast.operators.partitioning.MAX_ROWS_PER_TASK", 150)
    monkeypatch.setattr("tallycast.streaming.timeline.MAX_BROADCAST_REGIONS", 10)
    result = arrive(
        county.weekly_growth, make_county_reports(strict, range(100), days, bonus=10**6)
    )
    assert 0 < result.largest_task < n_written / 4
