"""Find the claim ids that need a digest and compute their digests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstrata.functions.columns import sum_if
from claimstrata.functions.dates import timestamp_or_now
from claimstrata.jobs.digests import rebuild_digests
from claimstrata.operators.digests import (
    ALGORITHMS,
    compute_digests,
    get_distinct_claim_ids,
)
from claimstrata.sources.declarations import DIGEST
from claimstrata.sources.scratch import new_scratch_path
from claimstrata.sources.stored import StoredTable
from claimstrata.sources.tables import read_table, read_tables, table_path


def get_pending_ids(claims_df: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Return the claim ids missing from the digest table, with their first delivery date and row count."""
    return (
        claims_df.filter(F.isnotnull("claim_id"))
        .groupBy("claim_id")
        .agg(
            F.min("delivered_on").alias("first_delivered_on"),
            F.count("*").alias("claim_rows"),
        )
        .join(digests_df, "claim_id", "anti")
    )


def count_backlog(claims_df: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Count claim rows and distinct, processed and pending ids per delivery, plus a total with null `delivered_on`.

    The total row counts each id only in its first delivery. Claims are aggregated to one row per id and delivery
    before the window and the join, which then share one shuffle.
    """
    counts_df = (
        claims_df.groupBy("claim_id", "delivered_on")
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "is_first",
            F.row_number().over(Window.partitionBy("claim_id").orderBy("delivered_on"))
            == 1,
        )
        .join(
            digests_df.select("claim_id", F.lit(True).alias("is_stored")),
            "claim_id",
            "left",
        )
        .groupBy(
            "delivered_on",
            F.isnotnull("claim_id").alias("has_id"),
            "is_first",
            "is_stored",
        )
        .agg(F.sum("rows").alias("rows"), F.count("claim_id").alias("ids"))
        .withColumn("delivered_on", F.explode(F.array("delivered_on", F.lit(None))))
    )
    # Add a zero-count row so that the total row is present even for an empty table.
    placeholder_df = claims_df.sparkSession.sql("select 0 as rows")
    row_count = F.col("rows")
    id_count = F.when(F.isnotnull("delivered_on") | F.col("is_first"), F.col("ids"))
    return (
        counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("delivered_on")
        .agg(
            F.sum(row_count).alias("claim_rows"),
            sum_if(~F.col("has_id"), row_count).alias("null_id_rows"),
            sum_if(F.col("has_id"), id_count).alias("distinct_ids"),
            sum_if(F.col("is_stored"), id_count).alias("processed_ids"),
            sum_if(F.isnull("is_stored"), id_count).alias("pending_ids"),
        )
    )


def compute_rekey_mapping(claims_df: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Return every claim id in either table with its stored digest, if any, and its MD5, SHA-1 and SHA-256."""

    def hash_claim_id(algorithm: str) -> Column:
        return ALGORITHMS[algorithm](F.col("claim_id")).alias(
            f"{algorithm.lower()}_digest"
        )

    return (
        claims_df.select("claim_id")
        .filter(F.isnotnull("claim_id"))
        .distinct()
        .join(digests_df, "claim_id", "full")
        .select(
            "claim_id",
            F.col("digest").alias("stored_digest"),
            hash_claim_id("MD5"),
            hash_claim_id("SHA1"),
            hash_claim_id("SHA256"),
        )
    )


def claim_ids_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct claim ids that a digest load processes."""
    return get_distinct_claim_ids(read_table(spark, data_dir, "bronze_claim"))


def claim_id_digests(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    algorithm: str = "MD4",
) -> DataFrame:
    """Compute a digest row for every claim id, ignoring the existing digest table."""
    return compute_digests(
        claim_ids_distinct(spark, data_dir), timestamp_or_now(run_time), algorithm
    )


def digest_table_rebuild(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime | None = None,
    algorithm: str = "MD4",
) -> DataFrame:
    """Rebuild the digest table from the claims alone, overwriting any corrupt or stale table at `output`."""
    table = StoredTable(spark, output or new_scratch_path(spark, "digests"))
    rebuild_digests(
        read_table(spark, data_dir, "bronze_claim"),
        table,
        timestamp_or_now(run_time),
        algorithm,
    )
    return table.read()


def unprocessed_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim ids without a digest. A missing digest table counts as empty; an unreadable one is an error."""
    digests_df = StoredTable(
        spark, table_path(data_dir, "bronze_nse_id")
    ).read_or_empty(DIGEST.schema)
    return get_pending_ids(read_table(spark, data_dir, "bronze_claim"), digests_df)


def digest_backlog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed and pending claim ids, per delivery and in total."""
    return count_backlog(*read_tables(spark, data_dir, "bronze_claim", "bronze_nse_id"))


def digest_rekey_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map stored digests to digests computed with stronger algorithms."""
    return compute_rekey_mapping(
        *read_tables(spark, data_dir, "bronze_claim", "bronze_nse_id")
    )
