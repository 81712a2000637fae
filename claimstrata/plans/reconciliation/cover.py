"""Contract coverage periods and the claims that fall outside them.

Avoids a range join between losses and periods. Windows run over one row per contract and day, so partition
size is bounded by the number of dates, regardless of how many claims or amendments a contract has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstrata.functions.columns import pushdown_barrier
from claimstrata.functions.dates import source_date
from claimstrata.operators.contracts import CONTRACT_KEY, with_insured_period
from claimstrata.operators.joins import lookup_join
from claimstrata.sources.scratch import materialize
from claimstrata.sources.tables import read_table, read_tables


def merge_coverage_periods(contracts: DataFrame) -> DataFrame:
    """Merge each contract's overlapping or adjacent valid periods into spans, with the gap in days before each."""
    contract_window = Window.partitionBy(CONTRACT_KEY).orderBy("first_day")
    covered_until = F.max("last_day").over(
        contract_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.col("gap_days")
    return (
        with_insured_period(contracts)
        .groupBy(*CONTRACT_KEY, "first_day")
        .agg(F.max("last_day").alias("last_day"))
        .withColumn("gap_days", F.datediff("first_day", covered_until) - 1)
        .withColumn(
            "span_no", F.count_if(gap > 0).over(contract_window).cast("int") + 1
        )
        .groupBy(*CONTRACT_KEY, "span_no")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max(F.when(gap > 0, gap)).alias("gap_days"),
        )
    )


def _find_uncovered_days(losses: DataFrame, periods: DataFrame) -> DataFrame:
    """Return distinct uncovered (contract key, `date_of_loss`) pairs, with the days to the nearest period."""
    day = F.col("date_of_loss")
    period_starts = periods.select(
        *CONTRACT_KEY, F.col("first_day").alias("date_of_loss"), "last_day"
    )
    timeline = (
        losses.select(*CONTRACT_KEY, day, F.lit(True).alias("has_loss"))
        .unionByName(period_starts, allowMissingColumns=True)
        .groupBy(*CONTRACT_KEY, day)
        .agg(F.max("has_loss").alias("has_loss"), F.max("last_day").alias("last_day"))
    )
    contract_window = Window.partitionBy(CONTRACT_KEY)
    period_start = F.when(F.isnotnull("last_day"), day)
    with_distances = timeline.withColumns(
        {
            "days_after": F.datediff(
                day, F.max("last_day").over(contract_window.orderBy(day))
            ),
            "days_before": F.datediff(
                F.min(period_start).over(contract_window.orderBy(day.desc())), day
            ),
        }
    )
    after = F.col("days_after")
    before = F.col("days_before")
    return with_distances.select(
        *CONTRACT_KEY,
        day,
        F.when(after.isNull(), "before")
        .when(before.isNull(), "after")
        .otherwise("between")
        .alias("placement"),
        F.when(F.col("has_loss"), F.least(after, before)).alias("days_outside"),
    ).filter(F.col("days_outside") > 0)


def find_uncovered_claims(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return claim rows whose loss falls before, between or after the contract's periods, with the distance in days.

    Claims without a valid date of loss, or whose contract has no valid period, cannot be checked and are excluded.
    Most losses fall in their contract's longest period, so only the rest are checked against all periods.
    """
    periods = with_insured_period(contracts)
    period_length = F.datediff("last_day", "first_day")
    longest = periods.groupBy(CONTRACT_KEY).agg(
        F.max_by("first_day", period_length).alias("first_day"),
        F.max(period_length).alias("length"),
    )
    loss_date = pushdown_barrier(source_date(F.col("date_of_loss"))).alias(
        "date_of_loss"
    )
    losses = claims.select(
        "source_system", "claim_id", *CONTRACT_KEY, "delivered_on", loss_date, "amount"
    )
    outside_longest = ~F.datediff("date_of_loss", "first_day").between(
        0, F.col("length")
    )
    candidates = materialize(
        lookup_join(losses, longest, CONTRACT_KEY, "semi", condition=outside_longest),
        "doubtful",
    )
    return lookup_join(
        candidates,
        _find_uncovered_days(candidates, periods),
        [*CONTRACT_KEY, "date_of_loss"],
        "inner",
    )


def contract_cover_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each contract's continuous coverage spans and the gaps between them."""
    return merge_coverage_periods(read_table(spark, data_dir, "bronze_contract"))


def claims_outside_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claims whose date of loss is outside their contract's coverage."""
    return find_uncovered_claims(
        *read_tables(spark, data_dir, "bronze_claim", "bronze_contract")
    )
