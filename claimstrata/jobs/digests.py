"""Load the digest table, which stores one digest per claim ID. The table is append-only except for rebuilds."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from claimstrata.operators.bloom import BatchKeyFilter
from claimstrata.operators.digests import (
    compute_digests,
    get_distinct_claim_ids,
    get_first_valid_responses,
)
from claimstrata.operators.joins import equi_join
from claimstrata.sources.declarations import DIGEST
from claimstrata.sources.digest_service import DigestService
from claimstrata.sources.stored import StoredTable


class DigestCounts(NamedTuple):
    """Distinct claim ID counts for a load: total, already stored and newly added."""

    distinct_ids: int
    stored_ids: int
    added_ids: int


def _get_existing_claim_ids(batch_df: DataFrame, table: StoredTable) -> DataFrame:
    return (
        BatchKeyFilter(batch_df)
        .narrow(table.read_or_empty(DIGEST.schema), ["claim_id"])
        .select("claim_id")
    )


def load_digests(
    claims: DataFrame, table: StoredTable, processed_at: Column, algorithm: str = "MD4"
) -> DigestCounts:
    """Compute and append digests for claim IDs not yet in the table, timestamped with `processed_at`.

    Deduplication and the join share a single shuffle, and the counts are observed during the write.
    If there are no claim IDs, nothing is written and no table is created.
    """
    if not table.exists and claims.filter(F.col("claim_id") != "").isEmpty():
        return DigestCounts(0, 0, 0)
    observation = Observation()
    stored_ids = _get_existing_claim_ids(claims, table).withColumn(
        "is_stored", F.lit(True)
    )
    claim_ids = get_distinct_claim_ids(claims).join(stored_ids, "claim_id", "left")
    new_ids = claim_ids.observe(
        observation, F.count("is_stored").alias("stored")
    ).filter(F.isnull("is_stored"))
    added_count = table.append(
        DIGEST.enforce(compute_digests(new_ids, processed_at, algorithm))
    )
    stored_count = observation.get["stored"]
    return DigestCounts(stored_count + added_count, stored_count, added_count)


def rebuild_digests(
    claims: DataFrame, table: StoredTable, processed_at: Column, algorithm: str = "MD4"
) -> None:
    """Overwrite the table with recomputed claim ID digests in a single commit, without reading the existing rows."""
    table.overwrite(
        DIGEST.enforce(
            compute_digests(get_distinct_claim_ids(claims), processed_at, algorithm)
        )
    )


def request_digests(
    claims: DataFrame,
    table: StoredTable,
    responses: StoredTable,
    service: DigestService,
) -> int:
    """Request digests for claim IDs not yet in the table, log every call to `responses` and return the call count."""
    missing_ids = get_distinct_claim_ids(claims).join(
        _get_existing_claim_ids(claims, table), "claim_id", "anti"
    )
    max_request_id = (
        responses.read_or_empty("request_id bigint")
        .agg(F.zeroifnull(F.max("request_id")))
        .first()[0]
    )
    request_id = F.monotonically_increasing_id() + max_request_id + 1
    return responses.append(
        service.ask(missing_ids).select(request_id.alias("request_id"), "*")
    )


def load_responses(
    responses: DataFrame, table: StoredTable, processed_at: Column
) -> int:
    """Append the first valid service response for each claim ID not yet in the table and return the row count.

    Nothing is written if there are no valid responses.
    """
    valid_responses = get_first_valid_responses(responses).withColumn(
        "processed_date", processed_at
    )
    if not table.exists and valid_responses.isEmpty():
        return 0
    new_responses = equi_join(
        valid_responses, _get_existing_claim_ids(responses, table), ["claim_id"], "anti"
    )
    return table.append(DIGEST.enforce(new_responses))
