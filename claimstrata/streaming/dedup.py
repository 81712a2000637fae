"""Deduplication of the claim stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimstrata.session import default_settings
from claimstrata.sources.declarations import CLAIM
from claimstrata.sources.stored import LoadId, StoredTable
from claimstrata.streaming.batches import start_foreach_batch

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_claim_dedup(
    claims: DataFrame,
    target: StoredTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate claims on all source columns and append first occurrences. A claim reappears only if restated.

    Duplicates can arrive arbitrarily late, so there is no watermark and state grows with the number of distinct
    claims. State is kept in RocksDB unless the session configures another state store.

    This uses an aggregation because `dropDuplicates` would shuffle every duplicate of a row to one task, whereas
    partial aggregation reduces them first. A row is new if the first and last batches containing it are the same;
    `now()` is the batch timestamp, which the checkpoint preserves on replay.
    """
    first_occurrences = (
        claims.withColumn("batch_time", F.now())
        .groupBy(CLAIM.names)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )

    def append_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if target.has(load_id):
            # Force evaluation, since the state store only advances when the batch is computed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            target.append(batch_df, load_id)

    with default_settings(claims.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return start_foreach_batch(
            first_occurrences,
            append_batch,
            checkpoint,
            trigger_interval,
            output_mode="update",
        )
