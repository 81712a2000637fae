"""Reporting lag between a claim's loss date and creation date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstrata.functions.claims import type_label
from claimstrata.functions.columns import pushdown_barrier
from claimstrata.functions.dates import source_date, source_time_day
from claimstrata.sources.tables import read_table


def _lag_at(position: Column) -> Column:
    return F.min(F.when(F.col("rows_up_to") > position, F.col("lag")))


def _percentile(percent: int) -> Column:
    position = (F.col("claim_rows") - 1) * percent / 100
    lower = _lag_at(F.floor(position))
    upper = _lag_at(F.ceil(position))
    return lower + (upper - lower) * (position - F.floor(position))


def compute_lag_distribution(claims: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute the mean, maximum and exact interpolated percentiles of the lag in days, per source system and type.

    Lags are whole days, so percentiles are computed from a histogram to avoid sorting each group's rows.
    Claims created before their loss date are excluded.
    """
    group_cols = ["source_system", "transaction_type"]
    lag = F.datediff(
        source_time_day(F.col("creation_date")), source_date(F.col("date_of_loss"))
    )
    histogram = (
        claims.withColumn("transaction_type", type_label(F.col("claim_type")))
        .withColumn("lag", pushdown_barrier(lag))
        .filter(F.col("lag") >= 0)
        .groupBy(*group_cols, "lag")
        .agg(F.count("*").alias("rows"))
    )
    return (
        histogram.withColumn(
            "rows_up_to",
            F.sum("rows").over(Window.partitionBy(group_cols).orderBy("lag")),
        )
        .withColumn("claim_rows", F.sum("rows").over(Window.partitionBy(group_cols)))
        .groupBy(*group_cols, "claim_rows")
        .agg(
            (F.sum(F.col("lag") * F.col("rows")) / F.col("claim_rows")).alias(
                "mean_lag"
            ),
            F.max("lag").alias("max_lag"),
            *(_percentile(percent).alias(f"p{percent}_lag") for percent in percents),
        )
    )


def reporting_lag_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the distribution of days from loss to claim creation, per source system and type."""
    return compute_lag_distribution(
        read_table(spark, data_dir, "bronze_claim"), percents
    )
