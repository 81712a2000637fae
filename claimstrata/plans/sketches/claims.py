"""Approximate distinct id counts, amount quantiles and heavy-hitter contracts, each in one pass over the claims.

Every task builds its own sketch. Sketches are merged in two stages, first per group and then globally, so that
no single task has to merge all of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstrata.functions.claims import type_label
from claimstrata.functions.columns import all_not_null
from claimstrata.functions.numbers import MONEY
from claimstrata.operators.contracts import CONTRACT_KEY
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import new_scratch_path
from claimstrata.sources.tables import read_table

_MERGE_GROUPS = 512
# 2^14 HyperLogLog registers: 8 KB and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a rank error within 0.01% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 32_768
# Tracking this many items keeps the frequency error below 0.035% of the total row count.
_MAX_TRACKED_CONTRACTS = 10_000
_AMOUNT_RESOLUTION = Decimal("0.00001")


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def build_id_sketches(claims: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of claim ids per source system and delivery."""
    delivery_key = ["source_system", "delivered_on"]
    # Hash the ids first because the sketch ignores empty strings.
    hashed_id = F.when(F.col("claim_id").isNotNull(), F.xxhash64("claim_id"))
    return (
        claims.groupBy(*delivery_key, _merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(hashed_id, _HLL_LG_CONFIG_K).alias("ids"),
        )
        .groupBy(delivery_key)
        .agg(F.sum("rows").alias("claim_rows"), F.hll_union_agg("ids").alias("ids"))
    )


def estimate_distinct_ids_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate per-delivery and cumulative distinct id counts using only the stored `build_id_sketches` output."""
    cumulative_window = Window.partitionBy("source_system").orderBy("delivered_on")
    return sketches.select(
        "source_system",
        "delivered_on",
        "claim_rows",
        F.hll_sketch_estimate("ids").alias("ids_in_delivery"),
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(cumulative_window)).alias(
            "ids_to_date"
        ),
    )


def estimate_amount_quantiles(
    claims: DataFrame, per_milles: Sequence[int]
) -> DataFrame:
    """Estimate amount quantiles per transaction type, with the exact count of non-null amounts.

    Amounts are scaled to integers without losing precision, so each estimate is a value present in the data.
    """
    scaled_amount = (F.col("amount") * int(1 / _AMOUNT_RESOLUTION)).cast("bigint")
    sketch_size = F.lit(_QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([per_mille / 1000 for per_mille in per_milles])
    )
    return (
        claims.filter(F.isnotnull("amount"))
        .groupBy(
            type_label(F.col("claim_type")).alias("transaction_type"), _merge_group()
        )
        .agg(F.kll_sketch_agg_bigint(scaled_amount, sketch_size).alias("sketch"))
        .groupBy("transaction_type")
        .agg(
            F.call_function("kll_merge_agg_bigint", F.col("sketch"), sketch_size).alias(
                "sketch"
            )
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(per_milles)), quantiles)).alias(
                "per_mille", "units"
            ),
        )
        .select(
            "transaction_type",
            "per_mille",
            F.kll_sketch_get_n_bigint("sketch").alias("claim_rows"),
            (F.col("units") * F.lit(_AMOUNT_RESOLUTION))
            .cast(MONEY)
            .alias("amount_estimate"),
        )
    )


def find_heavy_hitter_contracts(claims: DataFrame, min_share: float) -> DataFrame:
    """Return contract keys estimated to account for at least `min_share` of the claim rows.

    `min_share` must be well above the sketch's error bound of 0.035%.
    """
    max_tracked = F.lit(_MAX_TRACKED_CONTRACTS)
    top_k = F.lit(math.ceil(1 / min_share))
    # The sketch takes one string per row. Ids contain no spaces, so the first space is a safe delimiter.
    key_str = F.concat_ws(" ", "contract_id", "contract_source_system")
    key_parts = F.split("item", " ", 2)
    return (
        claims.filter(all_not_null(CONTRACT_KEY))
        .groupBy(_merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", key_str, max_tracked).alias(
                "sketch"
            ),
        )
        # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(F.lit(True))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
        .select(
            "total_rows",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .filter(F.col("count") >= F.col("total_rows") * min_share)
        .select(
            key_parts[1].alias("contract_source_system"),
            key_parts[0].cast("bigint").alias("contract_id"),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def approx_distinct_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate per-delivery and cumulative distinct claim ids by source system, writing the sketches to `output`."""
    sketches = build_id_sketches(read_table(spark, data_dir, "bronze_claim"))
    return estimate_distinct_ids_to_date(
        write_table(sketches, output or new_scratch_path(spark, "id-sketches"))
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, per_milles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate amount quantiles per transaction type, for use as large-loss thresholds."""
    return estimate_amount_quantiles(
        read_table(spark, data_dir, "bronze_claim"), per_milles
    )


def approx_heavy_contracts(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Report contracts that account for a large share of all claim rows.

    The default leaves enough error margin to report every key with 0.5% of the rows and none with under 0.4%.
    """
    return find_heavy_hitter_contracts(
        read_table(spark, data_dir, "bronze_claim"), min_share
    )
