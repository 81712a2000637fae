"""Claim frequency relative to exposure (insured time)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.columns import pushdown_barrier
from claimstrata.functions.dates import source_date
from claimstrata.operators.contracts import (
    CONTRACT_KEY,
    current_contracts,
    with_insured_period,
)
from claimstrata.operators.joins import equi_join, lookup_join
from claimstrata.sources.tables import read_tables

REPORT_START = date(2021, 1, 1)
REPORT_END = date(2024, 12, 31)
_DAYS_PER_YEAR = 365


def compute_monthly_frequency(
    claims: DataFrame, contracts: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute contracts in force, insured days, claim count and annualized frequency per contract type and month.

    Uses each contract's latest delivered terms and counts only claims with a loss date in that insured period.
    """
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    month = F.col("month_start")
    insured_periods = (
        with_insured_period(current_contracts(contracts))
        .select(
            *CONTRACT_KEY,
            "contract_type",
            F.greatest(first_day, F.lit(start)).alias("first_day"),
            F.least(last_day, F.lit(end)).alias("last_day"),
        )
        .filter(first_day <= last_day)
    )
    group_cols = ["contract_type", "month_start"]
    months = F.sequence(
        F.trunc(first_day, "month"), last_day, F.expr("interval 1 month")
    )
    insured_days = (
        F.datediff(F.least(last_day, F.last_day(month)), F.greatest(first_day, month))
        + 1
    )
    exposure = (
        insured_periods.withColumn("month_start", F.explode(months))
        .groupBy(group_cols)
        .agg(F.count("*").alias("contracts"), F.sum(insured_days).alias("insured_days"))
    )
    losses = claims.withColumn(
        "loss_day", pushdown_barrier(source_date(F.col("date_of_loss")))
    )
    claim_counts = (
        lookup_join(
            losses,
            insured_periods,
            CONTRACT_KEY,
            "inner",
            condition=F.col("loss_day").between(first_day, last_day),
        )
        .groupBy("contract_type", F.trunc("loss_day", "month").alias("month_start"))
        .agg(F.count_distinct(*CONTRACT_KEY, "claim_id").alias("claims"))
    )
    return (
        equi_join(exposure, claim_counts, group_cols, null_safe=group_cols)
        .withColumn("claims", F.zeroifnull("claims"))
        .withColumn(
            "annual_frequency", F.col("claims") * _DAYS_PER_YEAR / F.col("insured_days")
        )
    )


def claim_frequency_by_exposure(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_START,
    end: date = REPORT_END,
) -> DataFrame:
    """Return claims per insured year by contract type and month."""
    return compute_monthly_frequency(
        *read_tables(spark, data_dir, "bronze_claim", "bronze_contract"), start, end
    )
