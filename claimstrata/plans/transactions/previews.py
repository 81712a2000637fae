"""Previews of the bronze, silver and gold layers: a few full rows and the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimstrata.jobs.gold import read_gold
from claimstrata.operators.merge import MergeOnReadTable
from claimstrata.operators.preview import PREVIEW_ROWS, preview
from claimstrata.sources.tables import table_path


def preview_table(
    spark: SparkSession,
    path: str,
    limit: int = PREVIEW_ROWS,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Preview the stored table, Parquet file or partitioned directory at `path`."""
    return preview(MergeOnReadTable(spark, path).read(), limit, order_by)


def show_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the digest table, ordered by claim id, and its row count."""
    return preview_table(
        spark, table_path(data_dir, "bronze_nse_id"), order_by=["claim_id"]
    )


def show_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a few rows of the silver table and its row count."""
    return preview_table(spark, table_path(data_dir, "silver_transaction"))


def preview_gold(spark: SparkSession, path: str) -> DataFrame:
    """Return a few rows and the row count of a published gold directory, deriving the date from partition paths."""
    return preview(read_gold(spark, path))
