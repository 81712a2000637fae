"""Streaming ingestion of claim files from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimstrata.functions.numbers import total_or_zero
from claimstrata.jobs.bronze import LOADED, MALFORMED, ParsedFeed, parse_feed
from claimstrata.sources.declarations import CLAIM
from claimstrata.sources.feeds import TextFiles, with_file_metadata
from claimstrata.sources.stored import LoadId, StoredTable
from claimstrata.streaming.batches import create_file_stream_reader, start_foreach_batch


def build_file_ledger(files: TextFiles, feed: ParsedFeed) -> DataFrame:
    """Return data, loaded and malformed line counts and the total loaded amount per file, including header-only files."""
    status = F.col("status")
    return (
        feed.lines.unionByName(
            files.headers.select("file_name"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            F.count(status).alias("data_lines"),
            F.count_if(status == LOADED).alias("loaded_rows"),
            F.count_if(status == MALFORMED).alias("malformed_lines"),
            total_or_zero(F.when(status == LOADED, F.col("amount"))).alias(
                "total_amount"
            ),
        )
    )


def start_claim_ingest(
    landing_dir: str,
    bronze: StoredTable,
    quarantine: StoredTable,
    ledger: StoredTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest each CSV file in `landing_dir` exactly once. Files must be complete when they appear.

    Typed rows go to `bronze` and malformed lines to `quarantine`. `ledger` is written last, so any file it lists
    is already committed to both tables. Fields are mapped by position; header mismatches are logged.
    """

    def ingest_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        files = TextFiles.of(batch_df)
        feed = parse_feed(files, CLAIM, by_position=True)
        bronze.append(feed.rows, load_id)
        quarantine.append(feed.rejects.drop("status"), load_id)
        ledger.append(build_file_ledger(files, feed), load_id)

    return start_foreach_batch(
        with_file_metadata(create_file_stream_reader(bronze.spark).text(landing_dir)),
        ingest_batch,
        checkpoint,
        trigger_interval,
    )
