"""Quarterly loss development triangles, chain-ladder projections and backtests."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstrata.functions.columns import pushdown_barrier
from claimstrata.functions.dates import iso_date, iso_timestamp_to_date, quarter_number
from claimstrata.functions.numbers import money, total, total_or_zero
from claimstrata.sources.tables import read_table

EARLIER_VALUATION_DATE = date(2023, 12, 31)
VALUATION_DATE = date(2024, 12, 31)
# Losses with a longer reporting lag are assigned to the final development quarter.
MAX_DEVELOPMENT_QUARTERS = 12


def _quarters_between(earlier: Column, later: Column) -> Column:
    return F.least(
        quarter_number(later) - quarter_number(earlier), F.lit(MAX_DEVELOPMENT_QUARTERS)
    )


def build_development_triangle(
    silver: DataFrame, valuation_date: date, *group_cols: str
) -> DataFrame:
    """Build a development triangle for each combination of `group_cols`, as of the valuation date.

    Each loss quarter has a cell for every development quarter up to its `age`, including empty cells.
    """
    parsed_fields = F.struct(
        iso_date(F.col("business_date")).alias("loss_day"),
        iso_timestamp_to_date(F.col("creation_date")).alias("report_day"),
        money(F.col("conformed_value")).alias("value"),
    )
    loss_day = F.col("loss_day")
    report_day = F.col("report_day")
    development = F.col("development")
    sparse_triangle = (
        silver.select(*group_cols, pushdown_barrier(parsed_fields).alias("typed"))
        .select(*group_cols, "typed.*")
        .filter(
            report_day.between(loss_day, valuation_date) & F.col("value").isNotNull()
        )
        .groupBy(
            *group_cols,
            F.trunc(loss_day, "quarter").alias("loss_quarter"),
            _quarters_between(loss_day, report_day).alias("reported_in"),
        )
        .agg(F.count("*").alias("rows"), total(F.col("value")).alias("value"))
    )
    is_reported_in_quarter = F.col("reported_in") == development
    return (
        sparse_triangle.withColumn(
            "age", _quarters_between(F.col("loss_quarter"), F.lit(valuation_date))
        )
        .withColumn("development", F.explode(F.sequence(F.lit(0), "age")))
        .groupBy(*group_cols, "loss_quarter", "age", "development")
        .agg(
            F.sum(F.when(is_reported_in_quarter, F.col("rows")).otherwise(0)).alias(
                "transactions"
            ),
            total_or_zero(F.when(is_reported_in_quarter, F.col("value"))).alias(
                "incremental_value"
            ),
            total_or_zero(
                F.when(F.col("reported_in") <= development, F.col("value"))
            ).alias("cumulative_value"),
        )
    )


def project_chain_ladder(
    silver: DataFrame, valuation_date: date, horizon: int = MAX_DEVELOPMENT_QUARTERS
) -> DataFrame:
    """Project the reported value `horizon` quarters ahead for each transaction type and loss quarter.

    Each age-to-age factor is the combined growth of all loss quarters that have completed that development step,
    or 1 if the denominator is zero or null. The window has one row per calendar quarter.
    """
    age = F.col("age")
    cumulative_cols = [
        F.col(str(development)) for development in range(MAX_DEVELOPMENT_QUARTERS + 1)
    ]
    pivoted_triangle = (
        build_development_triangle(silver, valuation_date, "transaction_type")
        .groupBy("transaction_type", "loss_quarter", "age")
        .pivot("development", list(range(MAX_DEVELOPMENT_QUARTERS + 1)))
        .sum("cumulative_value")
    )

    def compute_projection_factor(step: int) -> Column:
        start_total, end_total = (
            F.sum(F.when(age > step, value))
            .over(Window.partitionBy("transaction_type"))
            .cast("double")
            for value in cumulative_cols[step : step + 2]
        )
        return F.coalesce(
            F.when(
                age.between(step - horizon + 1, step),
                F.try_divide(end_total, start_total),
            ),
            F.lit(1.0),
        )

    return pivoted_triangle.select(
        "transaction_type",
        "loss_quarter",
        F.get(F.array(*cumulative_cols), age).alias("reported_value"),
        math.prod(
            compute_projection_factor(step) for step in range(MAX_DEVELOPMENT_QUARTERS)
        ).alias("development_factor"),
    ).withColumn(
        "projected_value",
        F.col("reported_value").cast("double") * F.col("development_factor"),
    )


def compare_actual_to_expected(
    silver: DataFrame, earlier: date, later: date
) -> DataFrame:
    """Compare the chain-ladder projection from the `earlier` quarter end with losses reported by the `later` one."""
    horizon = (
        (later.year - earlier.year) * 4
        + (later.month - 1) // 3
        - (earlier.month - 1) // 3
    )
    if horizon < 1:
        raise ValueError(f"{earlier} must lie in an earlier quarter than {later}")
    join_keys = ["transaction_type", "loss_quarter"]
    expected = project_chain_ladder(silver, earlier, horizon).select(
        *join_keys,
        F.col("reported_value").alias("reported_then"),
        F.col("projected_value").alias("expected_now"),
    )
    latest_diagonal = build_development_triangle(
        silver, later, "transaction_type"
    ).filter(F.col("development") == F.col("age"))
    actual = latest_diagonal.select(
        *join_keys, F.col("cumulative_value").alias("reported_now")
    )
    return expected.join(actual, join_keys).withColumn(
        "actual_to_expected", F.try_divide("reported_now", "expected_now")
    )


def loss_development_triangle(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Aggregate losses by loss quarter and reporting lag in quarters."""
    return build_development_triangle(
        read_table(spark, data_dir, "silver_transaction"), valuation_date
    ).drop("age")


def chain_ladder_reserves(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Project each loss quarter's ultimate value with the chain-ladder method, to estimate unreported losses (IBNR)."""
    projection = project_chain_ladder(
        read_table(spark, data_dir, "silver_transaction"), valuation_date
    )
    return projection.withColumnRenamed("projected_value", "ultimate_value")


def reserve_backtest(
    spark: SparkSession,
    data_dir: str,
    earlier: date = EARLIER_VALUATION_DATE,
    later: date = VALUATION_DATE,
) -> DataFrame:
    """Backtest an earlier chain-ladder projection against subsequently reported losses."""
    return compare_actual_to_expected(
        read_table(spark, data_dir, "silver_transaction"), earlier, later
    )
