"""Run streaming queries that update a table, and create their sources from folders or a stored history."""

from __future__ import annotations

import contextlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tallycast.operators.partitioning import compute_task_count
from tallycast.storage.scratch import scratch_path
from tallycast.storage.table import Table

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 16
_UNLIMITED_FILE_AGE = f"{2**62}ms"


@dataclass(frozen=True)
class TableStream:
    """A stream that updates the table at ``path`` on every micro-batch.

    Spark stores the checkpoint inside the table's folder and replays at most the last batch
    after a restart. ``update`` must be idempotent so that rows are neither lost nor
    duplicated.
    """

    rows: DataFrame
    path: str
    schema: StructType | str
    update: Callable[[Table, DataFrame, int], object]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, such as '5 minutes'. If omitted, process available data and stop."""
        Table(self.rows.sparkSession, self.path).create_if_missing(self.schema)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # One open writer per partition avoids a sort before writing. This only affects the stream's own session.
            batch_df.sparkSession.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
            self.update(Table(batch_df.sparkSession, self.path), batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _one_partition_per_core_by_default(self.rows.sparkSession):
            return writer.option("checkpointLocation", f"{self.path}/_progress").start()

    def catch_up(self) -> Table:
        """Process all available data and return the table."""
        self.start().awaitTermination()
        return Table(self.rows.sparkSession, self.path)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader with no file age limit. By default Spark skips files a week older than the newest."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return spark.readStream.options(
        maxFileAge=_UNLIMITED_FILE_AGE, **rate_limit_options
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream."""
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)
    )


def replay_as_stream(
    spark: SparkSession, path: str, schema: str, batches: int = 3
) -> DataFrame:
    """Replay a stored Parquet table in about ``batches`` micro-batches to backfill a streaming job.

    Micro-batches consist of whole files, so a table with too few files is first copied into smaller ones.
    """
    reader = spark.read.schema(schema)
    history = reader.parquet(path)
    if len(history.inputFiles()) < batches:
        path = scratch_path(spark, "replay")
        n_rows = history.count()
        n_files = batches * compute_task_count(spark, n_rows // batches)
        writer = history.write.option("maxRecordsPerFile", math.ceil(n_rows / n_files))
        writer.option("parquet.enable.dictionary", False).parquet(path)
    return read_parquet_stream(
        spark, path, schema, math.ceil(len(reader.parquet(path).inputFiles()) / batches)
    )


@contextlib.contextmanager
def _one_partition_per_core_by_default(spark: SparkSession) -> Iterator[None]:
    """Use one shuffle partition per core for streams started in this block, unless the session sets a count.

    A stream keeps its initial partition count and writes state files for each partition in every
    micro-batch. Spark's default of 200 is far too many for one machine and too few for a large cluster.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)
