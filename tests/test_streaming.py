"""Streaming jobs must match the batch result regardless of arrival order and across restarts."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tallycast import cli
from tallycast.schema import SCHEMAS
from tallycast.sources.feed import FEED_HEADER
from tallycast.storage.table import Table
from tallycast.streaming import county
from tallycast.streaming.feed import (
    feed_reports,
    ingest_landing_folder,
    read_landing_stream,
)
from tallycast.streaming.runner import (
    SHUFFLE_PARTITIONS_SETTING,
    replay_as_stream,
    read_parquet_stream,
)
from tests.support import assert_same_rows, day

STREAMING_JOBS = {
    "stream_feed_files": feed_reports,
    "stream_latest_totals": county.latest_totals,
    "stream_daily_increments": county.daily_increments,
    "stream_weekly_growth": county.weekly_growth,
    "stream_state_totals": county.state_totals,
    "stream_naive_forecast": county.naive_forecast,
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_after_out_of_order_data_and_crash(
    spark, awkward, awkward_sql, tmp_path, monkeypatch, name
):
    source = awkward["feed_lines" if name == "stream_feed_files" else "county_reports"]
    landing_dir = str(tmp_path / "landing")
    options = {"output": str(tmp_path)}
    if name == "stream_latest_totals":
        options["dimension"] = spark.createDataFrame(awkward_sql["county_dimension"])
    stream = read_parquet_stream(
        spark, _write_landing_batch(source, 0, landing_dir), source.schema
    )
    job = STREAMING_JOBS[name](stream, awkward["ignored_territories"], **options)
    job.catch_up()

    _write_landing_batch(source, 1, landing_dir)
    original_commit = Table.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped after a commit, before the batch was recorded")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after a commit"
    ):
        patch.setattr(Table, "commit", commit_and_crash)
        job.catch_up()

    _write_landing_batch(source, 2, landing_dir)
    expected = awkward_sql[name]
    assert_same_rows(job.catch_up().read().select(expected.column_names), expected)
    if name == "stream_feed_files":
        quarantined = (
            Table(spark, f"{job.path}_quarantine")
            .read()
            .select("line_id", "reason")
            .collect()
        )
        assert sorted(quarantined) == [
            (3, "cases"),
            (11, "fields"),
            (12, "date"),
            (13, "fields"),
        ]


def _write_landing_batch(df, bucket: int, landing_dir: str) -> str:
    df.filter(pmod(F.hash(df.columns[0]), lit(3)) == bucket).write.parquet(
        landing_dir, mode="append"
    )
    return landing_dir


def test_batch_finds_previous_reports_without_rewriting_older_partitions(
    spark, awkward, tmp_path, output
):
    landing_dir = str(tmp_path / "landing")

    def run_batch(*reports: tuple[int, int]) -> Table:
        rows = [
            (offset, day(offset), "North", "Ash", None, cases, None, None)
            for offset, cases in reports
        ]
        spark.createDataFrame(rows, SCHEMAS["county_reports"]).write.parquet(
            landing_dir, mode="append"
        )
        stream = read_parquet_stream(spark, landing_dir, SCHEMAS["county_reports"])
        return county.daily_increments(
            stream, awkward["ignored_territories"], output
        ).catch_up()

    december_files = run_batch((0, 1), (1, 3)).read(["202112"]).inputFiles()
    run_batch((300, 50))
    table = run_batch((200, 10))
    assert december_files and table.read(["202112"]).inputFiles() == december_files
    assert [row.new_cases for row in table.read().orderBy("date").collect()] == [
        None,
        2,
        7,
        40,
    ]


def test_state_partitions_default_to_core_count_without_changing_session_conf(
    spark, awkward, output
):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_SETTING)
    reports = replay_as_stream(
        session, awkward.path("county_reports"), SCHEMAS["county_reports"], batches=2
    )
    query = county.naive_forecast(
        reports, awkward["ignored_territories"], output
    ).start()
    assert session.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_batches_and_copies_only_when_needed(
    spark, tmp_path, output, files
):
    spark.range(0, 90, 1, files).write.parquet(output)
    batches = []
    stream = replay_as_stream(spark, output, "id bigint").selectExpr(
        "id", "_metadata.file_path"
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: batches.append(batch.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert len(batches) == 3 and sorted(
        row.id for batch in batches for row in batch
    ) == list(range(90))
    assert (output in batches[0][0].file_path) == (files > 1)


def test_later_csv_files_take_precedence_in_landing_stream(
    spark, awkward_folder, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The last line of each file is deliberately malformed.
    for arrival, name in enumerate(["b.csv", "a.csv"], start=1):
        (landing_dir / name).write_text(
            f"{FEED_HEADER}\n{day(0)},x,y,,0,\n{day(0)},x,y,,{arrival},\n{day(0)},x,y,,?,\n"
        )
        os.utime(landing_dir / name, (1_000 * arrival,) * 2)
    options = [
        "--landing",
        str(landing_dir),
        "--files-per-batch",
        "1",
        "--inputs",
        awkward_folder,
        "--output",
        output,
    ]
    for _ in range(2):
        cli.main(["stream", "feed", *options])
    assert Table(spark, f"{output}/feed_reports").read().select(
        "file_name", "cases"
    ).collect() == [("a.csv", 2)]
    assert Table(spark, f"{output}/feed_reports_quarantine").read().count() == 2


def test_new_files_with_old_modification_times_are_ingested(
    spark, awkward, tmp_path, output
):
    (csv_dir := tmp_path / "csv").mkdir()
    parquet_dir = tmp_path / "parquet"
    ignored_territories = awkward["ignored_territories"]
    for index, days_old in enumerate([0, 30]):
        existing_files = {*csv_dir.iterdir(), *parquet_dir.glob("*")}
        (csv_dir / f"{index}.csv").write_text(f"{day(index)},x,y,,1,")
        report = [(index, day(index), "x", "y", None, 1, None, None)]
        spark.createDataFrame(report, SCHEMAS["county_reports"]).write.parquet(
            str(parquet_dir), mode="append"
        )
        for path in {*csv_dir.iterdir(), *parquet_dir.iterdir()} - existing_files:
            os.utime(path, (time.time() - days_old * 86_400,) * 2)
        reports = read_parquet_stream(
            spark, str(parquet_dir), SCHEMAS["county_reports"]
        )
        assert (
            county.daily_increments(reports, ignored_territories, output)
            .catch_up()
            .read()
            .count()
            == index + 1
        )
        assert (
            ingest_landing_folder(spark, str(csv_dir), output).read().count()
            == index + 1
        )


def test_file_ingestion_is_independent_of_batching_and_leaves_no_scratch_files(
    spark, awkward, tmp_path
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    results = []
    paths_before = set(scratch_dir.glob("*/*"))
    for run, batches in enumerate([["ba"], ["b", "a"], ["a", "b"]]):
        (landing_dir := tmp_path / f"landing{run}").mkdir()
        for file_names in batches:
            for name in file_names:
                (landing_dir / name).write_text(
                    f"{day(0)},x,y,,0,\n{day(0)},x,y,,{ord(name)},\n"
                )
                os.utime(landing_dir / name, (2_000 if name == "a" else 1_000,) * 2)
            lines = read_landing_stream(spark, str(landing_dir))
            table = feed_reports(
                lines, awkward["ignored_territories"], f"{landing_dir}-output"
            ).catch_up()
        results += table.read().select("file_name", "line_id", "cases").collect()
        assert Table(spark, f"{table.path}_quarantine").parts == []
    assert results == [("a", 2, ord("a"))] * 3
    assert set(scratch_dir.glob("*/*")) == paths_before


@pytest.mark.parametrize(
    ("job", "most_rows"),
    [
        (county.daily_increments, 3),
        (county.weekly_growth, 3),
        (county.naive_forecast, 7),
        (county.state_totals, 32),
    ],
)
def test_late_data_writes_are_bounded_regardless_of_region_count(
    spark, awkward, tmp_path, job, most_rows
):
    def make_reports(*cells: tuple[int, int], increment: int = 0) -> list[tuple]:
        return [
            (
                increment + 100 * region + t,
                day(t),
                str(region),
                "Ash",
                None,
                t * t + increment,
                0,
                None,
            )
            for region, t in cells
        ]

    def run_batch(rows: list[tuple], output_name: str):
        spark.createDataFrame(rows, SCHEMAS["county_reports"]).write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
        stream = read_parquet_stream(
            spark, f"{tmp_path}/landing", SCHEMAS["county_reports"]
        )
        return (
            job(stream, awkward["ignored_territories"], f"{tmp_path}/{output_name}")
            .catch_up()
            .read()
        )

    def count_rows_written() -> int:
        return sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("stepwise/*/data/**/*.parquet")
        )

    run_batch(
        make_reports(
            *((region, t) for region in range(200) for t in range(60) if t != 13)
        ),
        "stepwise",
    )
    for late_rows in (make_reports((7, 13)), make_reports((7, 20), increment=10**6)):
        count_before = count_rows_written()
        patched = run_batch(late_rows, "stepwise")
        assert count_rows_written() - count_before <= most_rows
    assert_same_rows(patched, run_batch([], "at once"))
    rewritten = run_batch(
        make_reports(*((region, t) for region in range(200) for t in range(60, 80))),
        "stepwise",
    )
    assert_same_rows(rewritten, run_batch([], "all at once"))
