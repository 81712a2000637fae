"""Loss metrics per contract.

Transactions can be heavily skewed by contract, so no window runs over a contract's raw rows. Windows use either
daily aggregates, bounded by the number of calendar days, or a rank limit that Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from claimstrata.functions.claims import COINSURANCE, REINSURANCE
from claimstrata.functions.columns import all_not_null, pushdown_barrier
from claimstrata.functions.dates import iso_date
from claimstrata.functions.numbers import money, money_or_zero, total, total_or_zero
from claimstrata.operators.grouping import max_row_per_key
from claimstrata.operators.joins import lookup_join
from claimstrata.operators.ranking import with_descending_rank
from claimstrata.sources.scratch import materialize
from claimstrata.sources.tables import read_table

CONTRACT_ID = "contract_source_system_id"


def get_contract_losses(silver: DataFrame) -> DataFrame:
    """Return transactions that have a contract, with a parsed `business_date` (or null) and exact `loss_value` (or 0)."""
    return (
        silver.filter(F.isnotnull(CONTRACT_ID))
        .withColumn("business_date", pushdown_barrier(iso_date(F.col("business_date"))))
        .withColumn("loss_value", money_or_zero(F.col("conformed_value")))
    )


def get_current_claims(silver: DataFrame) -> DataFrame:
    """Deduplicate transactions with a non-null contract, `loss_day` and `claim_value` to one row per claim.

    The deduplication key is contract, claim ID and direction, plus the dates and value if the claim ID is missing.
    The most recently loaded row is kept; ties are broken by the highest value, then the earliest loss date.
    """
    fallback_key = F.when(F.col("source_system_id") != "", None).otherwise(
        F.struct("loss_day", "creation_date", "claim_value")
    )
    valid_transactions = (
        silver.withColumn(
            "loss_day", pushdown_barrier(iso_date(F.col("business_date")))
        )
        .withColumn("claim_value", money(F.col("conformed_value")))
        .filter(all_not_null([CONTRACT_ID, "loss_day", "claim_value"]))
        .withColumns(
            {"unnumbered": fallback_key, "earliness": -F.unix_date("loss_day")}
        )
    )
    claim_key = [CONTRACT_ID, "source_system_id", "transaction_direction", "unnumbered"]
    latest = max_row_per_key(
        valid_transactions,
        claim_key,
        ["system_timestamp", "claim_value", "earliness", "loss_day"],
    )
    return latest.select(CONTRACT_ID, "loss_day", "claim_value")


def _aggregate_daily_losses(losses: DataFrame) -> DataFrame:
    return (
        losses.filter(F.isnotnull("business_date"))
        .groupBy(CONTRACT_ID, "business_date")
        .agg(
            total(F.col("loss_value")).alias("day_value"),
            F.count("*").alias("day_rows"),
        )
    )


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    return (
        Window.partitionBy(CONTRACT_ID)
        .orderBy(F.unix_date("business_date"))
        .rangeBetween(start_offset, end_offset)
    )


def rank_contracts(silver: DataFrame) -> DataFrame:
    """Rank contracts by total value, with transaction and claim counts, value by direction and loss date range."""

    def sum_for_direction(direction: str) -> Column:
        return total_or_zero(
            F.when(F.col("transaction_direction") == direction, F.col("loss_value"))
        )

    summary = (
        get_contract_losses(silver)
        .groupBy(CONTRACT_ID)
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("source_system_id").alias("claims"),
            total(F.col("loss_value")).alias("total_value"),
            sum_for_direction(COINSURANCE).alias("coinsurance_value"),
            sum_for_direction(REINSURANCE).alias("reinsurance_value"),
            F.min("business_date").alias("first_loss"),
            F.max("business_date").alias("last_loss"),
        )
    )
    return with_descending_rank(
        materialize(summary, "contract-summary"), "total_value", "loss_rank"
    )


def get_largest_losses(silver: DataFrame, places: int) -> DataFrame:
    """Return the top `places` claims per contract, ranked by each claim's maximum finite, positive value."""
    value = F.col("conformed_value")
    rank_window = Window.partitionBy(CONTRACT_ID).orderBy(
        F.desc("claim_value"), "source_system_id"
    )
    return (
        silver.filter(
            all_not_null([CONTRACT_ID, "source_system_id"])
            & (value > 0)
            & (value < float("inf"))
        )
        .groupBy(CONTRACT_ID, "source_system_id")
        .agg(F.max(value).alias("claim_value"))
        .select(
            CONTRACT_ID,
            F.row_number().over(rank_window).alias("place"),
            "source_system_id",
            "claim_value",
        )
        .filter(F.col("place") <= places)
    )


def compute_running_losses(silver: DataFrame, trailing_days: int) -> DataFrame:
    """Return each dated transaction with its contract's cumulative loss and rolling loss over `trailing_days`."""
    losses = get_contract_losses(silver).select(
        CONTRACT_ID, "source_system_id", "business_date", "loss_value"
    )
    running_totals = _aggregate_daily_losses(losses).select(
        CONTRACT_ID,
        "business_date",
        F.sum("day_value")
        .over(_day_range_window(Window.unboundedPreceding, 0))
        .alias("loss_to_date"),
        F.sum("day_value")
        .over(_day_range_window(Window.unboundedPreceding, -trailing_days))
        .alias("older_loss"),
    )
    # Subtract two cumulative sums: each costs one addition per day, while a sliding frame would re-sum the whole year.
    trailing_loss = F.coalesce(
        F.col("loss_to_date") - F.col("older_loss"), F.col("loss_to_date")
    )
    daily_metrics = running_totals.withColumn("trailing_year_loss", trailing_loss).drop(
        "older_loss"
    )
    return lookup_join(losses, daily_metrics, [CONTRACT_ID, "business_date"], "inner")


def find_peak_loss_periods(silver: DataFrame, span_days: int) -> DataFrame:
    """Find each contract's period of `span_days` days with the highest sum of positive losses, earliest on ties."""
    span_window = _day_range_window(0, span_days - 1)
    rank_window = Window.partitionBy(CONTRACT_ID).orderBy(
        F.desc("span_value"), "span_start"
    )
    return (
        _aggregate_daily_losses(
            get_contract_losses(silver).filter(F.col("loss_value") > 0)
        )
        .select(
            CONTRACT_ID,
            F.col("business_date").alias("span_start"),
            F.sum("day_value").over(span_window).alias("span_value"),
            F.sum("day_rows").over(span_window).alias("transactions"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .drop("place")
    )


def contract_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each contract's losses by direction and rank contracts by total loss."""
    return rank_contracts(read_table(spark, data_dir, "silver_transaction"))


def largest_claims_per_contract(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the large-loss report: the top `places` claims per contract."""
    return get_largest_losses(read_table(spark, data_dir, "silver_transaction"), places)


def contract_running_loss(
    spark: SparkSession, data_dir: str, trailing_days: int = 365
) -> DataFrame:
    """Return the cumulative and trailing-year loss at each transaction, to track limit erosion."""
    return compute_running_losses(
        read_table(spark, data_dir, "silver_transaction"), trailing_days
    )


def contract_peak_three_day_loss(
    spark: SparkSession, data_dir: str, span_days: int = 3
) -> DataFrame:
    """Return each contract's peak loss accumulation within the typical duration of one insured event."""
    return find_peak_loss_periods(
        read_table(spark, data_dir, "silver_transaction"), span_days
    )
