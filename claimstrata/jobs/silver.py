"""Load the silver transactions table, with four strategies that differ in how they handle existing keys."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstrata.functions.dates import utc_day, utc_midnight
from claimstrata.operators.bloom import BatchKeyFilter
from claimstrata.operators.conform import (
    SILVER_KEY,
    to_transactions,
    conform,
    enrich_claims,
    deduplicate_transactions,
    with_digest,
    with_silver_key,
)
from claimstrata.operators.contracts import (
    explode_contract_matches,
    with_contract_row_count_at_delivery,
)
from claimstrata.operators.joins import HotKeys, lookup_join
from claimstrata.operators.merge import MergeKey, insert_new, upsert_staged
from claimstrata.sources.declarations import SILVER
from claimstrata.sources.scratch import materialize, new_scratch_path, scratch_scope
from claimstrata.sources.stored import LoadId, StoredTable

# Transactions without an ID have no key, so the quarantine merges on all run-independent columns.
_CONTENT_COLUMNS = tuple(name for name in SILVER.names if name != "system_timestamp")
_QUARANTINE_KEY = MergeKey(_CONTENT_COLUMNS, null_safe=_CONTENT_COLUMNS)


class BronzeInputs(NamedTuple):
    """The three inputs of a silver load."""

    claims: DataFrame
    contracts: DataFrame
    digests: DataFrame


def _read_if_exists(silver: StoredTable) -> DataFrame | None:
    return silver.read() if silver.exists else None


def load_silver(
    bronze: BronzeInputs,
    silver: StoredTable,
    run_time: Column,
    load_id: LoadId | None = None,
    claim_count: int | None = None,
) -> int:
    """Insert all transactions with new keys, including duplicates, and return the number of rows inserted.

    A restated claim does not update its existing row, and a claim with a late-arriving contract gets a second row.
    Transactions without an ID never match, so every run inserts them unless `load_id` is already committed.
    """
    return silver.append(
        conform(*bronze, run_time, _read_if_exists(silver), claim_count), load_id
    )


def load_silver_files(
    bronze: BronzeInputs,
    silver: StoredTable,
    run_time: Column,
    file_load_ids: Iterable[LoadId],
) -> int:
    """Like `load_silver`, but record the claims' source files in the same commit."""
    return silver.commit(
        [silver.stage(conform(*bronze, run_time, _read_if_exists(silver)))],
        loads=file_load_ids,
    )


def load_silver_deduplicated(
    bronze: BronzeInputs, silver: StoredTable, quarantine: StoredTable, run_time: Column
) -> int:
    """Insert the earliest delivered transaction for each new key and return the number of rows inserted.

    Transactions without an ID go to `quarantine` instead. Only changes since the last run are conformed.
    """
    bronze, load_ids = _get_incremental_inputs(bronze, silver, "deduplicated")
    if silver.exists and not load_ids:
        return 0
    null_id_claims = bronze.claims.filter(F.isnull("claim_id"))
    insert_new(
        quarantine,
        conform(null_id_claims, bronze.contracts, bronze.digests.limit(0), run_time),
        _QUARANTINE_KEY,
    )
    earliest_df = deduplicate_transactions(
        enrich_claims(*bronze, _read_if_exists(silver)), run_time, latest=False
    )
    return silver.commit([silver.stage(earliest_df)], loads=load_ids)


def upsert_silver(bronze: BronzeInputs, silver: StoredTable, run_time: Column) -> int:
    """Upsert the latest delivered transaction for each key, replacing all its rows, and return the key count.

    Only changes since the last run are conformed.
    """
    bronze, load_ids = _get_incremental_inputs(bronze, silver, "upserted")
    if silver.exists and not load_ids:
        return 0
    latest_df = deduplicate_transactions(enrich_claims(*bronze), run_time, latest=True)
    return upsert_staged(silver, silver.stage(latest_df), SILVER_KEY, load_ids)


def _get_incremental_inputs(
    bronze: BronzeInputs, silver: StoredTable, job_name: str
) -> tuple[BronzeInputs, list[LoadId]]:
    """Return the inputs filtered to the claims the job must process, and the load IDs of the pending deliveries.

    This selects claims from the earliest unprocessed delivery onward, plus older claims with late-arriving contracts.
    A delivery is identified by its date and row count, so one that has gained rows is reprocessed.
    """

    def build_load_ids(df: DataFrame, feed_name: str) -> dict[date, LoadId]:
        return {
            day: LoadId(f"{job_name} {feed_name} {day}", count)
            for day, count in count_rows_by_delivery_date(df).items()
        }

    def filter_pending(load_ids: dict[date, LoadId]) -> dict[date, LoadId]:
        return {
            day: load_id for day, load_id in load_ids.items() if not silver.has(load_id)
        }

    all_claim_loads = build_load_ids(bronze.claims, "claims")
    claims = bronze.claims
    day = F.col("delivered_on")
    claim_loads = filter_pending(all_claim_loads)
    contract_loads = filter_pending(build_load_ids(bronze.contracts, "contracts"))
    start_date = min(claim_loads, default=date.max)
    if start_date > min(all_claim_loads, default=date.max):
        new_contract_ids = materialize(
            bronze.contracts.filter(day.isin(*contract_loads))
            .select("contract_id")
            .distinct(),
            "ids",
        )
        older_claims = BatchKeyFilter(new_contract_ids).narrow(
            claims.filter(day < start_date), ["contract_id"]
        )
        late_matches = (
            lookup_join(older_claims, new_contract_ids, ["contract_id"], "semi")
            if contract_loads
            else claims.limit(0)
        )
        claims = materialize(
            claims.filter(day >= start_date).unionByName(late_matches), "new-claims"
        )
    return bronze._replace(claims=claims), [
        *claim_loads.values(),
        *contract_loads.values(),
    ]


def count_rows_by_delivery_date(df: DataFrame) -> dict[date, int]:
    """Return the row count for each delivery date. Only one row per date is collected to the driver."""
    return dict(df.groupBy("delivered_on").count().collect())


def list_delivery_dates(df: DataFrame) -> list[date]:
    """Return the distinct delivery dates in ascending order. Only one row per date is collected to the driver."""
    return sorted(
        row.delivered_on for row in df.select("delivered_on").distinct().collect()
    )


def replay_deliveries(
    bronze: BronzeInputs, silver: StoredTable, end_date: date | None = None
) -> list[date]:
    """Build silver as if each delivery had been loaded on its delivery date, and return the dates loaded by this call.

    Each delivery is joined to the contracts available as of that date. Its load ID is committed with its rows, so
    calling this again resumes a run that stopped at `end_date` or was interrupted.

    Pending deliveries are conformed together and partitioned by day, so bronze is joined once and each
    merge reads only its own partition.
    """
    load_ids = {
        day: LoadId(f"delivery {day}")
        for day in list_delivery_dates(bronze.claims)
        if day <= (end_date or date.max)
    }
    pending_dates = [
        day for day, load_id in load_ids.items() if not silver.has(load_id)
    ]
    if not pending_dates:
        return []
    claims = bronze.claims.filter(F.col("delivered_on").isin(pending_dates))
    keyed_df = with_silver_key(
        with_contract_row_count_at_delivery(claims, bronze.contracts)
    )
    enriched_df = with_digest(keyed_df, bronze.digests, HotKeys(claims, ["claim_id"]))
    conformed_df = to_transactions(
        explode_contract_matches(enriched_df, bronze.contracts),
        utc_midnight(F.col("delivered_on")),
    )
    with scratch_scope():
        staging_path = new_scratch_path(silver.spark, "replay")
        dated_df = conformed_df.withColumn("day", utc_day(F.col("system_timestamp")))
        dated_df.hint("rebalance", "day").write.partitionBy("day").parquet(staging_path)
        for day in pending_dates:
            delivery_df = silver.spark.read.schema(conformed_df.schema).parquet(
                f"{staging_path}/day={day}"
            )
            insert_new(silver, delivery_df, SILVER_KEY, load_ids[day])
    return pending_dates
