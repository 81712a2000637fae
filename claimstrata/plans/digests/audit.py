"""Data quality checks for the stored digest table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.operators.joins import lookup_join
from claimstrata.sources.scratch import materialize
from claimstrata.sources.tables import read_tables


def audit_digests(digests_df: DataFrame, claims_df: DataFrame) -> DataFrame:
    """Return one row per stored digest and finding: malformed, duplicate, mislabelled, out-of-order times or orphaned.

    Stored digests are treated as opaque and are not recomputed. Duplicate digests are materialized first: there are
    usually few, and knowing their size lets Spark broadcast them instead of shuffling the table again.
    """
    duplicates_df = (
        digests_df.filter(F.col("digest") != "")
        .groupBy("digest")
        .agg(F.count("*").alias("ids"))
        .filter("ids > 1")
    )
    claim_ids_df = (
        claims_df.select("claim_id").distinct().withColumn("has_claim", F.lit(True))
    )
    checks = {
        "malformed_digest": ~F.col("digest").rlike(r"\A[0-9a-f]{32}\z"),
        "shared_digest": F.isnotnull("ids"),
        "unexpected_labels": ~(
            F.col("digest_enc").eqNullSafe("hex")
            & F.col("digest_type").eqNullSafe("MD4")
        ),
        "processed_before_stored": F.col("processed_date") < F.col("stored_timestamp"),
        "no_claim": F.isnull("has_claim"),
    }
    finding = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        lookup_join(
            digests_df, materialize(duplicates_df, "shared-digests"), ["digest"]
        )
        .join(claim_ids_df, "claim_id", "left")
        .select("claim_id", finding.alias("finding"), "digest")
        .filter(F.isnotnull("finding"))
    )


def digest_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integrity issues in the digest table."""
    return audit_digests(*read_tables(spark, data_dir, "bronze_nse_id", "bronze_claim"))
