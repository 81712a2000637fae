"""Helpers for keying, extending, splitting and repartitioning document DataFrames with arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstrata.functions.columns import pushdown_barrier
from claimstrata.operators.sizes import estimate_size_bytes

KEY_TYPE = "struct<doc_id long, text_hash long>"
_BYTES_PER_CORE = 1 << 22
_MIN_BYTES_PER_TASK = 1 << 18


def document_key() -> Column:
    """Return a composite key of `doc_id` and the text hash.

    Duplicate rows share a key, while different texts with the same or a null id get different keys.
    """
    # Cast to the exact type of stored keys, so a join on the key can reuse the shuffle from a groupBy on it.
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE)


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same names. The struct is evaluated only once."""
    packed = docs.select(
        F.struct("*").alias("row"), pushdown_barrier(struct_col).alias("result")
    )
    new_cols = packed.schema["result"].dataType.names
    passthrough_cols = [name for name in docs.columns if name.lower() not in new_cols]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "result.*"
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Pack each document into a `key` and a `row` struct to avoid column name collisions in joins."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a DataFrame for parallelism if it is so small that Spark would scan it in fewer tasks than cores."""
    size_bytes = estimate_size_bytes(docs)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        docs.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < n_cores * _BYTES_PER_CORE
        else docs
    )
