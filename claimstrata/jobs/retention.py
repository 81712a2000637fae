"""Purge claims that are past their retention period and prevent later loads from re-ingesting them."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstrata.functions.claims import claim_number
from claimstrata.functions.dates import as_utc, iso_time, source_time
from claimstrata.operators.bloom import BatchKeyFilter
from claimstrata.operators.joins import HotKeys, equi_join, lookup_join
from claimstrata.operators.merge import delete_rows
from claimstrata.sources.stored import LoadId, StoredTable

_COUNT_COLUMNS = ("claim_rows", "digest_rows", "silver_rows")


class PurgeTargets(NamedTuple):
    """The tables to purge expired claims from."""

    claims: StoredTable
    digests: StoredTable
    silver: StoredTable


def find_expired_claim_numbers(
    claims: DataFrame, digests: DataFrame, silver: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the claim numbers whose rows in claims and silver all have a valid creation time before `cutoff`.

    The result includes the `last_created` time and the row count per table. Claim numbers are matched regardless
    of source system or contract, because digests and transactions without a contract lack that information.
    """
    creation_times = (
        source_time(F.col("creation_date")),
        F.lit(None).cast("timestamp"),
        iso_time(F.col("creation_date")),
    )
    source_dfs = (
        df.select(
            _claim_number_column(df).alias("claim_number"),
            created_at.alias("created"),
            F.lit(count_column).alias("counts_for"),
        )
        for df, created_at, count_column in zip(
            (claims, digests, silver), creation_times, _COUNT_COLUMNS
        )
    )
    return (
        reduce(DataFrame.union, source_dfs)
        .filter("claim_number != ''")
        .groupBy("claim_number")
        .agg(
            F.max("created").alias("last_created"),
            *(
                F.count_if(F.col("counts_for") == count_column).alias(count_column)
                for count_column in _COUNT_COLUMNS
            ),
            F.count("created").alias("dated_rows"),
        )
        .filter(
            (F.col("last_created") < as_utc(cutoff))
            & F.expr("dated_rows = claim_rows + silver_rows")
        )
        .drop("dated_rows")
    )


def purge_expired(
    tables: PurgeTargets,
    purge_log: StoredTable,
    cutoff: datetime,
    erase: Callable[[str], object] | None = None,
) -> int:
    """Delete expired claims from all three tables and return the count of expired claim numbers.

    The result of `find_expired_claim_numbers` is first appended to `purge_log` under a new `purge` ID, and each
    table records when that purge has been applied. An interrupted purge is therefore completed by the next run
    that uses the same log.

    Deleted rows remain in each table's `unused_files` until those are physically removed. This library never
    deletes files from earlier runs: the table owner must pass an `erase` callback or remove the files separately.
    """
    _apply_latest_purge(tables, purge_log)
    expired_df = find_expired_claim_numbers(*(table.read() for table in tables), cutoff)
    expired_count = purge_log.append(
        expired_df.withColumn("purge", F.lit(purge_log.version + 1))
    )
    _apply_latest_purge(tables, purge_log)
    for table in tables if erase else ():
        for path in table.unused_files():
            erase(path)
    return expired_count


def exclude_purged_claims(claims: DataFrame, purge_log: DataFrame) -> DataFrame:
    """Filter purged claim numbers out of a batch or stream, keeping rows created after the logged `last_created`."""
    is_newer = source_time(F.col("creation_date")) > F.col("last_created")
    join_func = equi_join if claims.isStreaming else lookup_join
    keyed_df = claims.withColumn("claim_number", _claim_number_column(claims))
    purged_df = purge_log.select("claim_number", "last_created")
    return join_func(
        keyed_df,
        purged_df,
        ["claim_number"],
        "anti",
        condition=~is_newer.eqNullSafe(True),
    ).drop("claim_number")


def _claim_number_column(df: DataFrame) -> Column:
    return (
        F.col("source_system_id")
        if "source_system_id" in df.columns
        else claim_number(F.col("claim_id"))
    )


def _apply_latest_purge(tables: PurgeTargets, purge_log: StoredTable) -> None:
    if not purge_log.exists:
        return
    expired_keys = (
        purge_log.read()
        .filter(F.col("purge") == purge_log.version)
        .select("claim_number")
    )
    key_filter = BatchKeyFilter(expired_keys)
    join_keys = ["claim_number"]

    def find_expired_rows(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("claim_number", _claim_number_column(df))
        return lookup_join(
            key_filter.narrow(keyed_df, join_keys),
            expired_keys,
            join_keys,
            "semi",
            hot=HotKeys(keyed_df, join_keys),
        )

    load_id = LoadId(f"purge {purge_log.path}", purge_log.version)
    for table in tables:
        if not table.has(load_id):
            delete_rows(table, find_expired_rows, load_id)
