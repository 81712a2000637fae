"""Deduplicate rows and select versions by key.

These use aggregates instead of window functions, so each task reduces a hot key to one row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstrata.operators.joins import lookup_join
from claimstrata.sources.scratch import materialize


def aggregate_by(df: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Aggregate like `groupBy(keys).agg(agg_exprs)`, but about twice as fast for string or struct aggregates.

    Spark uses sort-based aggregation for these, comparing an eight-byte prefix of the first key before the rest.
    Ids and system names rarely differ in that prefix, so a hash of the keys is used as the first grouping key.
    """
    return df.groupBy(F.hash(*keys).alias("_hash"), *keys).agg(*agg_exprs).drop("_hash")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the `order_by` columns of each key's maximum row, compared left to right with nulls lowest.

    `agg_exprs` are additional aggregates computed over all rows of the key.
    """
    max_df = aggregate_by(
        df, keys, F.max(F.struct(*order_by)).alias("_chosen"), *agg_exprs
    )
    return max_df.select(*keys, "_chosen.*", *max_df.columns[len(keys) + 1 :])


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the `order_by` columns of each key's minimum row, compared left to right with nulls last."""
    sort_cols = [
        col for name in order_by for col in (F.isnull(name).alias(f"_no_{name}"), name)
    ]
    min_df = aggregate_by(df, keys, F.min(F.struct(*sort_cols)).alias("_chosen"))
    return min_df.select(*keys, *(f"_chosen.{name}" for name in order_by))


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus rare false positives from hash collisions.

    Only 64-bit key hashes are counted, which avoids an expensive aggregation when most keys are unique. The
    duplicate hashes are materialized so that Spark knows whether they are small enough to broadcast.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash"),
        "repeats",
    )
    return lookup_join(hashed_df, duplicate_hashes_df, ["_hash"], "semi").drop("_hash")
