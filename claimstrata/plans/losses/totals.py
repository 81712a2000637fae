"""Aggregate totals for the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.dates import iso_date
from claimstrata.functions.numbers import money, total
from claimstrata.sources.tables import read_table

# The bit that each dimension sets in the `rolled_up` bitmask when it is rolled up.
_DIMENSION_GROUPING_BITS = {
    "transaction_type": 4,
    "transaction_direction": 2,
    "business_year": 1,
}


def build_totals_cube(silver: DataFrame) -> DataFrame:
    """Aggregate transaction count, contract count and value by type, direction and loss year, with all subtotals.

    The `rolled_up` bitmask distinguishes a rolled-up dimension from a null value: 4 for type, 2 for direction,
    1 for year.

    With `cube`, counting distinct contracts would shuffle all eight copies of each row. Instead, rows are
    pre-aggregated and repartitioned by contract before being exploded, so only the aggregates are shuffled again.
    """
    contract_col = "contract_source_system_id"
    rolled_up = F.col("rolled_up")
    value = money(F.col("conformed_value"))
    return (
        silver.withColumns(
            {"business_year": F.year(iso_date(F.col("business_date"))), "value": value}
        )
        .groupBy(*_DIMENSION_GROUPING_BITS, contract_col)
        .agg(
            F.count("*").alias("rows"),
            total(F.col("value")).alias("total"),
            F.max("value").alias("largest"),
        )
        .repartition(contract_col)
        .withColumn(
            "rolled_up",
            F.explode(
                F.sequence(F.lit(0), F.lit(sum(_DIMENSION_GROUPING_BITS.values())))
            ),
        )
        .withColumns(
            {
                name: F.when(rolled_up.bitwiseAND(bit) == 0, F.col(name))
                for name, bit in _DIMENSION_GROUPING_BITS.items()
            }
        )
        .groupBy(rolled_up, *_DIMENSION_GROUPING_BITS)
        .agg(
            F.sum("rows").alias("transactions"),
            F.count_distinct(contract_col).alias("contracts"),
            F.sum("total").alias("total_value"),
            F.max("largest").alias("largest_value"),
        )
    )


def transaction_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver transaction totals by type, direction and year, with all subtotals and the grand total."""
    return build_totals_cube(read_table(spark, data_dir, "silver_transaction"))
