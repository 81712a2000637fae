"""Compute a global rank without a single-partition sort."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimstrata.operators.joins import lookup_join
from claimstrata.operators.sizes import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 8
_MAX_BUCKETS = 4096


def with_descending_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows with a greater `value_col`, which must be finite and non-null.

    Rows are first counted per value. The distinct values are then split into quantile buckets and ranked within
    each bucket, offset by the row count of all higher buckets. `df` is scanned several times and should be
    materialized.
    """
    value_counts_df = df.groupBy(value_col).agg(F.count("*").alias("tied"))
    num_buckets = min(_BUCKETS_PER_PARTITION * get_shuffle_partitions(df), _MAX_BUCKETS)
    quantiles = value_counts_df.approxQuantile(
        value_col, [i / num_buckets for i in range(1, num_buckets)], 1 / num_buckets
    )
    splits = sorted({-math.inf, 0.0, math.inf, *quantiles})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="band"
    ).transform(value_counts_df)

    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket, which bounds the size of both this unpartitioned window and the broadcast.
    offsets_df = (
        bucketed_df.groupBy("band")
        .agg(F.sum("tied").alias("tied"))
        .select(
            "band",
            F.sum("tied")
            .over(preceding_window.orderBy(F.desc("band")))
            .alias("in_higher_bands"),
        )
    )
    offset_in_bucket = F.sum("tied").over(
        preceding_window.partitionBy("band").orderBy(F.desc(value_col))
    )
    ranks_df = bucketed_df.join(F.broadcast(offsets_df), "band").select(
        value_col,
        (F.zeroifnull("in_higher_bands") + F.zeroifnull(offset_in_bucket) + 1).alias(
            rank_col
        ),
    )
    return lookup_join(df, ranks_df, [value_col])
