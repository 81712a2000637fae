"""Claim version history. Rows with a null in the primary key cannot identify a claim and are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstrata.functions.columns import all_not_null
from claimstrata.functions.numbers import money_or_zero
from claimstrata.operators.grouping import max_row_per_key
from claimstrata.sources.declarations import CLAIM
from claimstrata.sources.tables import read_table


def get_latest_claims(claims: DataFrame) -> DataFrame:
    """Return the latest delivered row for each claim, with its first delivery date and row count.

    Ties are broken by the greatest amount, then claim type, then the dates compared as strings.
    """
    return max_row_per_key(
        claims.filter(all_not_null(CLAIM.primary_key)),
        CLAIM.primary_key,
        ["delivered_on", "amount", "claim_type", "date_of_loss", "creation_date"],
        F.min("delivered_on").alias("first_delivered_on"),
        F.count("*").alias("key_rows"),
    ).select(*CLAIM.names, "delivered_on", "first_delivered_on", "key_rows")


def build_change_feed(claims: DataFrame) -> DataFrame:
    """Classify each claim in each delivery as new, restated or unchanged, and compute its change in amount.

    Each delivery uses the claim's maximum amount, and a claim's movements sum to its latest amount. The window
    has one row per delivery; its partition key is reversed so the sort starts with the most selective column.
    """
    delivery_window = Window.partitionBy(*reversed(CLAIM.primary_key)).orderBy(
        "delivered_on"
    )
    amount = F.col("amount")
    previous_amount = F.col("previous_amount")
    change_kind = (
        F.when(F.row_number().over(delivery_window) == 1, "new")
        .when(amount.eqNullSafe(previous_amount), "unchanged")
        .otherwise("restated")
    )
    return (
        claims.filter(all_not_null(CLAIM.primary_key))
        .groupBy(*CLAIM.primary_key, "delivered_on")
        .agg(F.max("amount").alias("amount"))
        .withColumn("previous_amount", F.lag("amount").over(delivery_window))
        .withColumns(
            {
                "change_kind": change_kind,
                "movement": money_or_zero(amount) - money_or_zero(previous_amount),
            }
        )
    )


def claims_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each claim."""
    return get_latest_claims(read_table(spark, data_dir, "bronze_claim"))


def claim_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed, with one row per claim and delivery."""
    return build_change_feed(read_table(spark, data_dir, "bronze_claim"))
