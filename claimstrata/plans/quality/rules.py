"""Validation of declared table constraints. Checks only report violations and never drop rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.operators.grouping import find_duplicate_candidates
from claimstrata.sources.declarations import (
    CLAIM,
    CONTRACT,
    DIGEST,
    SILVER,
    DeclaredTable,
)
from claimstrata.sources.tables import read_table


def count_nulls(df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Return one row per required column with its null count, computed in a single pass over the table."""
    return (
        df.agg(
            F.count("*").alias("total_rows"),
            *(F.count_if(F.isnull(name)).alias(name) for name in table.required),
        )
        .unpivot("total_rows", table.required, "column_name", "null_rows")
        .select(
            F.lit(table.name).alias("table_name"),
            "column_name",
            "total_rows",
            "null_rows",
            (F.col("null_rows") == 0).alias("passed"),
        )
    )


def find_duplicate_keys(df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Find duplicate primary keys using null-safe equality. A `variants` count of 1 indicates exact duplicates."""
    non_key_values = F.struct(
        *(name for name in table.names if name not in table.primary_key)
    )
    return (
        find_duplicate_candidates(df, table.primary_key)
        .groupBy(F.lit(table.name).alias("table_name"), *table.primary_key)
        .agg(
            F.count("*").alias("key_rows"),
            F.count_distinct("delivered_on").alias("deliveries"),
            F.count_distinct(non_key_values).alias("variants"),
        )
        .filter(F.col("key_rows") > 1)
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of nulls in every column that is declared not null, over the four declared tables."""
    tables = (CLAIM, CONTRACT, DIGEST, SILVER)
    reports = (
        count_nulls(read_table(spark, data_dir, table.name), table) for table in tables
    )
    return reduce(DataFrame.unionByName, reports)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate claim and contract keys with their row, delivery and variant counts."""
    claim_duplicates, contract_duplicates = (
        find_duplicate_keys(read_table(spark, data_dir, table.name), table)
        for table in (CLAIM, CONTRACT)
    )
    return claim_duplicates.unionByName(contract_duplicates, allowMissingColumns=True)
