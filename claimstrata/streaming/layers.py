"""Streaming loads for the digest, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimstrata.functions.dates import utc_day, utc_midnight
from claimstrata.jobs.digests import load_digests
from claimstrata.jobs.gold import DAY_PARTITION_COLUMNS, with_day_partition_columns
from claimstrata.jobs.silver import (
    BronzeInputs,
    count_rows_by_delivery_date,
    load_silver,
)
from claimstrata.sources.stored import LoadId, StoredTable
from claimstrata.streaming.batches import (
    create_checkpointed_writer,
    start_foreach_batch,
)


def start_digest_load(
    claims: DataFrame,
    digests: StoredTable,
    checkpoint: str,
    trigger_interval: str | None = None,
    algorithm: str = "MD4",
) -> StreamingQuery:
    """Insert each claim ID in the stream into the digest table once, deduplicating against the table itself."""

    def merge_batch(batch_df: DataFrame, _: LoadId) -> None:
        load_digests(batch_df, digests.refresh(), F.now(), algorithm)

    return start_foreach_batch(
        claims.select("claim_id"), merge_batch, checkpoint, trigger_interval
    )


def start_silver_load(
    claims: DataFrame,
    contracts: StoredTable,
    digests: StoredTable,
    silver: StoredTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Conform a stream of complete deliveries using the current contracts and digests, and merge them insert-only.

    Transactions are timestamped with their delivery date. A batch with several deliveries (e.g. after downtime)
    is merged one delivery at a time, so the result does not depend on batch boundaries.
    """
    load_timestamp = utc_midnight(F.col("delivered_on"))

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        row_counts = count_rows_by_delivery_date(batch_df)
        for day in sorted(row_counts):
            # Most batches contain one delivery. Skipping the filter lets Spark reuse the previous batch's generated code.
            delivery_df = (
                batch_df.filter(F.col("delivered_on") == day)
                if len(row_counts) > 1
                else batch_df
            )
            bronze = BronzeInputs(
                delivery_df, contracts.refresh().read(), digests.refresh().read()
            )
            load_silver(
                bronze,
                silver.refresh(),
                load_timestamp,
                LoadId(f"{load_id.source} {day}", load_id.number),
                row_counts[day],
            )

    return start_foreach_batch(claims, merge_batch, checkpoint, trigger_interval)


def start_gold_append(
    silver: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    tasks_per_file: int = 8,
) -> StreamingQuery:
    """Append a stream of silver rows to a gold folder, partitioned by load date (UTC).

    Spark's file sink records committed files in the folder's `_spark_metadata` log, which Spark readers use.
    """
    dated_df = with_day_partition_columns(silver, utc_day(F.col("system_timestamp")))
    # Repartition so a multi-day batch does not write one file per task and day. A large day still spans many tasks.
    repartitioned_df = dated_df.repartition(
        *DAY_PARTITION_COLUMNS, F.floor(F.spark_partition_id() / tasks_per_file)
    )
    return (
        create_checkpointed_writer(repartitioned_df, checkpoint, trigger_interval)
        .format("parquet")
        .partitionBy(DAY_PARTITION_COLUMNS)
        .start(path)
    )
