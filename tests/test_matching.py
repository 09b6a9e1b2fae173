"""Test that semi and anti joins return exact results without shuffling the large table."""

from __future__ import annotations

import pytest

from tallycast.operators import matching
from tallycast.storage.table import write_table
from tests.support import assert_same_rows, sum_plan_metric


@pytest.mark.parametrize("max_words", [1, matching.MAX_WORDS])
def test_semi_and_anti_joins_match_native_joins_even_with_saturated_filter(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(matching, "MAX_WORDS", max_words)
    left_df = spark.range(3_000).selectExpr("nullif(id % 1000, 7) AS key", "id")
    right_df = spark.range(400).selectExpr("int(nullif(id % 200 * 7, 14)) AS key")
    assert_same_rows(
        matching.semi_join(left_df, right_df, ["key"]),
        left_df.join(right_df, "key", "left_semi"),
    )
    assert_same_rows(
        matching.anti_join(left_df, right_df, ["key"]),
        left_df.join(right_df, "key", "left_anti"),
    )
    assert_same_rows(matching.anti_join(left_df, right_df.limit(0), ["key"]), left_df)


def test_reading_patched_table_avoids_full_shuffle(strict, output):
    table = write_table(strict.range(10_000).selectExpr("id", "0 AS version"), output)
    table.patch(strict.range(0, 10_000, 100).selectExpr("id", "1 AS version"), ["id"])
    assert sum_plan_metric(table.read(), "shuffleRecordsWritten") < 1_000
    assert sorted(table.read().collect()) == [
        (key, int(key % 100 == 0)) for key in range(10_000)
    ]
