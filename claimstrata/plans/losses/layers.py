"""As-if excess-of-loss recoveries on historical losses, used for burning cost pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstrata.functions.numbers import total
from claimstrata.plans.losses.contracts import CONTRACT_ID, get_current_claims
from claimstrata.sources.tables import read_table


def compute_layer_recoveries(
    silver: DataFrame, retention: int, limit: int, reinstatements: int
) -> DataFrame:
    """Compute the layer loss and recovery for each contract and loss year with a claim above `retention`.

    The layer pays each claim's excess over the retention, up to `limit`. Annual recoveries are capped at the limit
    plus its reinstatements. `exhausted_on` is the loss date on which that cap was reached, if any. Claims are
    deduplicated to their most recently loaded row; see `get_current_claims`.
    """
    if limit <= 0 or retention < 0 or reinstatements < 0:
        raise ValueError(
            "the limit must be positive, and retention and reinstatements not negative"
        )
    annual_limit = limit * (1 + reinstatements)
    contract_year_key = [CONTRACT_ID, "loss_year"]
    layer_loss = F.least(F.col("claim_value") - retention, F.lit(limit))
    return (
        get_current_claims(silver)
        .filter(F.col("claim_value") > retention)
        .groupBy(CONTRACT_ID, F.year("loss_day").alias("loss_year"), "loss_day")
        .agg(F.count("*").alias("claims"), total(layer_loss).alias("layer_loss"))
        .withColumn(
            "so_far",
            F.sum("layer_loss").over(
                Window.partitionBy(contract_year_key).orderBy("loss_day")
            ),
        )
        .groupBy(contract_year_key)
        .agg(
            F.sum("claims").alias("claims"),
            F.sum("layer_loss").alias("layer_loss"),
            F.least(F.sum("layer_loss"), F.lit(annual_limit)).alias("recovered"),
            F.min(F.when(F.col("so_far") >= annual_limit, F.col("loss_day"))).alias(
                "exhausted_on"
            ),
        )
    )


def excess_of_loss_recoveries(
    spark: SparkSession,
    data_dir: str,
    retention: int = 10_000,
    limit: int = 40_000,
    reinstatements: int = 2,
) -> DataFrame:
    """Return each contract's annual recoveries from a layer of `limit` in excess of `retention`."""
    return compute_layer_recoveries(
        read_table(spark, data_dir, "silver_transaction"),
        retention,
        limit,
        reinstatements,
    )
