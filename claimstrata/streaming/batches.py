"""Shared streaming helpers: landing folder sources and idempotent micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from claimstrata.sources.scratch import scratch_scope
from claimstrata.sources.stored import LoadId


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files that arrive in `path` or its subfolders.

    If rows must arrive atomically, as for a delivery or a load, write them elsewhere and then move their folder in.
    """
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def create_checkpointed_writer(
    stream_df: DataFrame, checkpoint: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a writer that runs at `trigger_interval` (e.g. `5 minutes`), or once over the available data if unset."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, LoadId], object],
    checkpoint: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its load ID.

    After a crash, Spark replays the last batch. The load ID stays the same, so stored tables that already committed
    it skip it. Load IDs include the query ID, so a new checkpoint starts a new sequence.
    """

    def process_with_load_id(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            process_batch(
                batch_df, LoadId(f"stream {query_id or checkpoint}", batch_id)
            )

    return (
        create_checkpointed_writer(stream_df, checkpoint, trigger_interval)
        .outputMode(output_mode)
        .foreachBatch(process_with_load_id)
        .start()
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` while a batch writes them to several tables, then unpersist. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
