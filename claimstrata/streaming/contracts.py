"""Streaming jobs that upsert contracts and match them to claims."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimstrata.functions.columns import all_not_null
from claimstrata.operators.contracts import CONTRACT_KEY, current_contracts
from claimstrata.operators.joins import lookup_join
from claimstrata.operators.merge import (
    MergeKey,
    insert_new,
    prefilter_by_batch_keys,
    upsert,
)
from claimstrata.sources.declarations import CONTRACT
from claimstrata.sources.stored import LoadId, StoredTable
from claimstrata.streaming.batches import persisted, start_foreach_batch

MAX_WAIT_DAYS = 100
_ARRIVAL_ORDER_COLUMNS = ("delivered_on", "is_claim")


def start_contract_upsert(
    contracts: DataFrame,
    target: StoredTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest delivered row for each contract key. Late-arriving older versions are ignored."""
    merge_key = MergeKey(CONTRACT.primary_key)

    def upsert_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        existing_df = (
            merge_key.matched(
                prefilter_by_batch_keys(target, batch_df, merge_key.columns), batch_df
            )
            if target.exists
            else batch_df.limit(0)
        )
        upsert(
            target,
            current_contracts(batch_df.unionByName(existing_df)),
            merge_key,
            load_id,
        )

    return start_foreach_batch(
        contracts.select(*CONTRACT.names, "delivered_on"),
        upsert_batch,
        checkpoint,
        trigger_interval,
    )


class MatchTables(NamedTuple):
    """Output and state tables for matching claims to contracts."""

    matches: StoredTable
    waiting_claims: StoredTable
    seen_contracts: StoredTable
    # Watermark of the contract stream: a single row with the latest delivery date seen.
    contract_clock: StoredTable


def start_contract_match(
    claims: DataFrame,
    contracts: DataFrame,
    tables: MatchTables,
    checkpoint: str,
    trigger_interval: str | None = None,
    max_wait_days: int = MAX_WAIT_DAYS,
) -> StreamingQuery:
    """Write each claim once, when its contract has arrived or can no longer arrive within `max_wait_days`.

    Adds `contract_seen_on` and a `match_status` of `immediate`, `waited` or `unmatched`. Contracts must arrive
    in delivery order. Claims time out based only on the contract watermark, so the claim stream may run ahead
    or lag behind.

    State is stored in tables, because Spark's stream-stream join would keep all pending claims of a contract in
    one task and would fan them out on duplicate contract rows.
    """
    combined_df = claims.withColumn("is_claim", F.lit(True)).unionByName(
        contracts.select(*CONTRACT.primary_key, "delivered_on", F.lit(False)).toDF(
            *CONTRACT_KEY, *_ARRIVAL_ORDER_COLUMNS
        ),
        allowMissingColumns=True,
    )

    def match_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        batch_contracts = batch_df.filter("not is_claim")
        delivery_dates = batch_contracts.select("delivered_on").union(
            tables.contract_clock.read_or_empty("delivered_on date")
        )
        tables.contract_clock.overwrite(
            delivery_dates.agg(F.max("delivered_on").alias("delivered_on")), load_id
        )
        valid_contracts = batch_contracts.filter(all_not_null(CONTRACT_KEY))
        first_seen = valid_contracts.groupBy(CONTRACT_KEY).agg(
            F.min("delivered_on").alias("seen_on")
        )
        insert_new(
            tables.seen_contracts, first_seen, MergeKey(tuple(CONTRACT_KEY)), load_id
        )
        batch_claims = batch_df.filter("is_claim").drop("is_claim")
        pending_claims = batch_claims.unionByName(
            tables.waiting_claims.read_or_empty(batch_claims.schema)
        )
        with persisted(
            _with_match_status(pending_claims, tables, max_wait_days)
        ) as claims_with_status:
            # Update the pending claims last, so a replayed batch sees the same state as the first attempt.
            tables.matches.append(
                claims_with_status.filter("match_status is not null"), load_id
            )
            tables.waiting_claims.overwrite(
                claims_with_status.filter("match_status is null").select(
                    batch_claims.columns
                ),
                load_id,
            )

    return start_foreach_batch(combined_df, match_batch, checkpoint, trigger_interval)


def _with_match_status(
    claims: DataFrame, tables: MatchTables, max_wait_days: int
) -> DataFrame:
    """Add `contract_seen_on` and `match_status`. The status is null for claims that are still pending."""
    seen_on = F.col("seen_on")
    deadline = F.date_add("delivered_on", max_wait_days)
    contract_watermark = (
        tables.contract_clock.read().agg(F.max("delivered_on")).scalar()
    )
    status = (
        F.when(seen_on <= F.col("delivered_on"), "immediate")
        .when(seen_on <= deadline, "waited")
        .when(
            ~all_not_null(CONTRACT_KEY) | (contract_watermark > deadline), "unmatched"
        )
    )
    return lookup_join(
        claims,
        prefilter_by_batch_keys(tables.seen_contracts, claims, CONTRACT_KEY),
        CONTRACT_KEY,
    ).select(
        *claims.columns,
        F.when(seen_on <= deadline, seen_on).alias("contract_seen_on"),
        status.alias("match_status"),
    )


def flush_pending_claims(tables: MatchTables) -> int:
    """Write all pending claims as unmatched and return their count. Call this after the streams have ended."""
    if not tables.waiting_claims.exists:
        return 0
    pending_claims = tables.waiting_claims.read()
    unmatched_df = pending_claims.withColumns(
        {
            "contract_seen_on": F.lit(None).cast("date"),
            "match_status": F.lit("unmatched"),
        }
    )
    flushed_count = tables.matches.append(
        unmatched_df, LoadId("given up", tables.waiting_claims.version)
    )
    tables.waiting_claims.overwrite(pending_claims.limit(0))
    return flushed_count
