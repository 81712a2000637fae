"""Data quality checks per source system and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstrata.functions.claims import UNKNOWN, type_label
from claimstrata.functions.columns import all_not_null, sum_if
from claimstrata.functions.dates import source_date, source_time_day
from claimstrata.operators.joins import equi_join
from claimstrata.sources.declarations import CLAIM
from claimstrata.sources.tables import read_table

_DELIVERY_KEY = ["source_system", "delivered_on"]
# Inclusive upper bounds of the amount histogram bins. Larger amounts fall into one overflow bin.
AMOUNT_BIN_EDGES = (0, 100, 300, 1_000, 3_000, 10_000, 30_000, 100_000, 1_000_000)
# By convention, a population stability index (PSI) above this value indicates significant drift.
_PSI_DRIFT_THRESHOLD = 0.25


def count_delivery_faults(claims: DataFrame, late_after_days: int) -> DataFrame:
    """Count the claim rows failing each quality check, per delivery and source system. A row can fail several."""
    distinct_rows = (
        claims.groupBy("delivered_on", *CLAIM.names)
        .agg(F.count("*").alias("rows"))
        .withColumn("loss_day", source_date(F.col("date_of_loss")))
        .withColumn("creation_day", source_time_day(F.col("creation_date")))
    )
    row_count = F.col("rows")
    loss_day = F.col("loss_day")
    creation_day = F.col("creation_day")
    return distinct_rows.groupBy("delivered_on", "source_system").agg(
        F.sum(row_count).alias("claim_rows"),
        sum_if(~all_not_null(CLAIM.primary_key), row_count).alias("null_key_rows"),
        F.sum(row_count - 1).alias("copy_rows"),
        sum_if(type_label(F.col("claim_type")) == UNKNOWN, row_count).alias(
            "unknown_type_rows"
        ),
        sum_if(F.zeroifnull("amount") == 0, row_count).alias("bad_amount_rows"),
        sum_if(loss_day.isNull(), row_count).alias("bad_loss_date_rows"),
        sum_if(creation_day.isNull(), row_count).alias("bad_creation_rows"),
        sum_if(loss_day > creation_day, row_count).alias("loss_after_creation_rows"),
        sum_if(
            F.datediff("delivered_on", creation_day) > late_after_days, row_count
        ).alias("late_rows"),
    )


def compute_amount_drift(claims: DataFrame) -> DataFrame:
    """Compute the PSI of each delivery's amounts against all earlier deliveries from the same source system.

    This detects errors that row-level checks miss, such as amounts in cents or another currency. Each bin count is
    smoothed by adding 0.5 so the PSI stays finite for empty bins. The PSI is null for a system's first delivery.
    """
    amount, bin_index = F.col("amount"), F.col("band")
    histograms = (
        claims.filter(amount.isNotNull())
        .groupBy(
            *_DELIVERY_KEY,
            sum((amount > edge).cast("int") for edge in AMOUNT_BIN_EDGES).alias(
                "filled_band"
            ),
        )
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(len(AMOUNT_BIN_EDGES))))
        )
        .groupBy(*_DELIVERY_KEY, bin_index)
        .agg(sum_if(F.col("filled_band") == bin_index, F.col("rows")).alias("rows"))
    )
    bin_window = Window.partitionBy("source_system", bin_index).orderBy("delivered_on")
    share, baseline_share = (
        (F.col(name) + 0.5)
        / F.sum(F.col(name) + 0.5).over(Window.partitionBy(_DELIVERY_KEY))
        for name in ("rows", "earlier_rows")
    )
    return (
        histograms.withColumn(
            "earlier_rows",
            F.sum("rows").over(bin_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("term", (share - baseline_share) * F.ln(share / baseline_share))
        .groupBy(_DELIVERY_KEY)
        .agg(
            F.sum("rows").alias("claim_rows"),
            F.zeroifnull(F.sum("earlier_rows")).alias("earlier_rows"),
            F.sum("term").alias("stability_index"),
        )
        .withColumn("shifted", F.col("stability_index") > _PSI_DRIFT_THRESHOLD)
    )


def draw_stratified_sample(claims: DataFrame, size: int, seed: str) -> DataFrame:
    """Sample up to `size` claim IDs per source system and delivery, with weights that scale to the population.

    Selects the IDs with the lowest SHA-256 hash of seed and ID, so an auditor can reproduce the sample with any tool.
    Spark also applies the rank limit before the shuffle, so a stratum's task receives at most `size` IDs per input task.
    """
    claim_ids = (
        claims.filter(F.isnotnull("claim_id"))
        .select(*_DELIVERY_KEY, "claim_id")
        .distinct()
    )
    sample_hash = F.sha2(F.concat(F.lit(seed), "claim_id"), 256)
    ranked_ids = claim_ids.withColumn(
        "draw_no",
        F.row_number().over(
            Window.partitionBy(_DELIVERY_KEY).orderBy(sample_hash, "claim_id")
        ),
    )
    stratum_sizes = claim_ids.groupBy(_DELIVERY_KEY).agg(
        F.count("*").alias("population")
    )
    weight = F.col("population") / F.least("population", F.lit(size))
    return equi_join(
        ranked_ids.filter(F.col("draw_no") <= size),
        stratum_sizes,
        _DELIVERY_KEY,
        null_safe=_DELIVERY_KEY,
    ).select(
        *_DELIVERY_KEY, "draw_no", "claim_id", "population", weight.alias("weight")
    )


def delivery_quality_report(
    spark: SparkSession, data_dir: str, late_after_days: int = 100
) -> DataFrame:
    """Report null keys, duplicates, invalid values and late-arriving rows per delivery."""
    return count_delivery_faults(
        read_table(spark, data_dir, "bronze_claim"), late_after_days
    )


def delivery_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each delivery's amounts against earlier deliveries from the same source system."""
    return compute_amount_drift(read_table(spark, data_dir, "bronze_claim"))


def audit_sample_claims(
    spark: SparkSession, data_dir: str, size: int = 25, seed: str = "audit-1:"
) -> DataFrame:
    """Return a reproducible audit sample of claim IDs from each delivery."""
    return draw_stratified_sample(
        read_table(spark, data_dir, "bronze_claim"), size, seed
    )
