"""Audit metrics for loads into the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstrata.functions.columns import sum_if
from claimstrata.operators.conform import SILVER_KEY
from claimstrata.sources.tables import read_table


def compute_load_metrics(silver: DataFrame) -> DataFrame:
    """Count each load's rows in total, by merge key status, and with a missing contract or digest.

    Each row is one of: the first row of a new key, a duplicate of a new key, a row whose key was already loaded
    (which an insert-only merge never adds), or a row with no key. The window has one row per key and load.
    """
    load_window = Window.partitionBy(*SILVER_KEY.columns).orderBy("system_timestamp")
    row_count = F.col("rows")
    is_new = F.col("is_new")
    has_key = F.isnotnull("source_system_id")
    return (
        silver.groupBy(*SILVER_KEY.columns, "system_timestamp")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.isnull("nse_id")).alias("no_digest_rows"),
        )
        .withColumn("is_new", F.row_number().over(load_window) == 1)
        .groupBy("system_timestamp")
        .agg(
            F.sum(row_count).alias("transactions"),
            F.count_if(has_key & is_new).alias("new_keys"),
            sum_if(has_key & is_new, row_count - 1).alias("repeated_rows"),
            sum_if(has_key & ~is_new, row_count).alias("reloaded_rows"),
            sum_if(~has_key, row_count).alias("no_key_rows"),
            sum_if(F.isnull("contract_source_system_id"), row_count).alias(
                "no_contract_rows"
            ),
            F.sum("no_digest_rows").alias("no_digest_rows"),
        )
    )


def silver_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per silver load, to identify loads that inserted duplicate transactions."""
    return compute_load_metrics(read_table(spark, data_dir, "silver_transaction"))
