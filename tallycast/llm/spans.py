"""Utilities for spans (offset ranges) within documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent half-open ``[start, end)`` spans within each ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    with_run_id = with_start_flag.withColumn("run", count_if("opens").over(doc_window))
    return (
        with_run_id.groupBy("doc", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )
