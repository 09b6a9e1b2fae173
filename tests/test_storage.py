from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr

from tallycast.storage.scratch import materialize, scratch_path
from tallycast.storage.table import MissingTableError, Table, write_table
from tallycast.storage.upsert import append_new, upsert


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "group string, key int, version int"
    )


def test_partitions_are_replaced_and_read_independently(spark, rows, output):
    table = write_table(
        rows(("a/*:", 1, 1), ("b", 2, 1), ("c", 3, 1)),
        output,
        col("group"),
        note="first",
    )
    table.replace_parts(rows(("b", 9, 2)), col("group"), drop=["c"])
    reopened = Table(spark, output)
    assert (reopened.parts, reopened.properties) == (["a/*:", "b"], {"note": "first"})
    assert reopened.read(["a/*:", "c"]).collect() == [("a/*:", 1, 1)]
    assert reopened.replace(rows(), col("group")).read().collect() == []


def test_failed_write_leaves_table_unchanged(spark, rows, output):
    table = write_table(rows(("a", 1, 1)), output, col("group"))
    failing_df = rows(("a", 2, 2), ("b", 3, 2)).withColumn(
        "key", expr("if(key = 3, raise_error('stop'), key)")
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df, col("group"))
    assert Table(spark, output).read().collect() == [("a", 1, 1)]


def test_staged_rows_are_invisible_and_listed_as_unused(spark, rows, output):
    (folder,) = Table(spark, output).stage(rows(("a", 1, 1)), "whole").values()
    with pytest.raises(MissingTableError):
        Table(spark, output).read()
    assert write_table(rows(("a", 2, 1)), output).unused_folders() == [
        f"{output}/{folder}"
    ]


def test_only_replaced_partition_is_listed_as_unused(rows, output):
    table = write_table(rows(("a", 1, 1), ("b", 2, 1)), output, col("group"))
    assert table.unused_folders() == []
    (replaced_file,) = table.read(["a"]).inputFiles()
    (unused_folder,) = table.replace_parts(
        rows(("a", 1, 2)), col("group")
    ).unused_folders()
    assert unused_folder in replaced_file and not any(
        unused_folder in path for path in table.read().inputFiles()
    )


def test_second_concurrent_writer_fails(spark, rows, output):
    first_writer = Table(spark, output)
    second_writer = Table(spark, output)
    first_writer.replace(rows(("a", 1, 1)))
    with pytest.raises(FileExistsError):
        second_writer.replace(rows(("b", 2, 1)))
    assert Table(spark, output).read().collect() == [("a", 1, 1)]


@pytest.mark.parametrize(("version", "winner"), [("version", 5), (None, 4)])
def test_upsert_rewrites_only_affected_partitions(rows, output, version, winner):
    table = write_table(rows(("a", 1, 5), ("b", 2, 5)), output, col("group"))
    unaffected_files = table.read(["b"]).inputFiles()
    for _ in range(2):
        assert upsert(
            table,
            rows(("a", 1, 4), ("a", 3, 1)),
            ["group", "key"],
            col("group"),
            version,
        ) == ["a"]
        assert sorted(table.read().collect()) == [
            ("a", 1, winner),
            ("a", 3, 1),
            ("b", 2, 5),
        ]
    assert table.read(["b"]).inputFiles() == unaffected_files


def test_small_upserts_are_stored_as_patches_until_compaction(
    spark, rows, output, monkeypatch
):
    monkeypatch.setattr("tallycast.storage.table.MAX_SMALL_PIECES", 2)
    expected = {(group, key): 5 for group in "ab" for key in range(40)}
    table = write_table(
        rows(*((*key, version) for key, version in expected.items())),
        output,
        col("group"),
    )
    batches = [
        [("a", 1, 6)],
        [("a", 1, 7)],
        [("a", 1, 2)],
        [("a", 99, 1)],
        [("b", key, 8) for key in range(30)],
    ]
    for batch in batches:
        rewritten_partitions = upsert(
            table, rows(*batch), ["group", "key"], col("group"), "version"
        )
        expected |= {
            (group, key): max(version, expected.get((group, key), 0))
            for group, key, version in batch
        }
        assert rewritten_partitions == ([] if len(batch) == 1 else ["a", "b"])
        assert sorted(Table(spark, output).read().collect()) == sorted(
            (*key, version) for key, version in expected.items()
        )
    assert table.patched_rows().isEmpty()


def test_append_skips_empty_partitions_and_compacts_small_ones(
    spark, rows, output, monkeypatch
):
    monkeypatch.setattr("tallycast.storage.table.MAX_SMALL_PIECES", 2)
    partition_counts = [
        len(Table(spark, output).append(rows(*[("a", 1, 1)] * n)).parts)
        for n in (0, 1, 1, 1, 1)
    ]
    assert (partition_counts, Table(spark, output).read().count()) == (
        [0, 1, 2, 1, 2],
        4,
    )


def test_append_new_skips_existing_keys(spark, rows, output):
    table = append_new(Table(spark, output), rows(("a", 1, 1)), "key")
    append_new(table, rows(("b", 1, 2), ("b", 2, 2)), "key")
    assert sorted(table.read().collect()) == [("a", 1, 1), ("b", 2, 2)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "anything")
