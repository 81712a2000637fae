"""Joins that handle data skew in the join keys. None of them forces a broadcast."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimstrata.functions.columns import all_of
from claimstrata.operators.sizes import is_broadcastable, get_shuffle_partitions

# A key is hot if it would fill this fraction of an average partition and occurs too often to be sampling noise.
_HOT_KEY_PARTITION_FRACTION = 0.1
_MIN_SAMPLED_ROWS = 20
_SAMPLE_FRACTION = 0.01
_COPIES_PER_CHUNK = 4096


class HotKeys:
    """Detect the hot values of one or more join keys. The table is sampled lazily, at most once.

    Each key is evaluated independently against the average shuffle partition size, so none of its hot values is
    missed and it has at most ten per partition. For a pre-aggregated table, pass its count column as `weight` to
    skip sampling.
    """

    def __init__(
        self, rows: DataFrame, *keys: Sequence[str], weight: str | None = None
    ) -> None:
        self._rows = rows
        self._keys = keys
        self._weight = weight

    def salts(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for each row's value of `keys`, which is 1 unless the value is hot."""
        hashes_by_salt_count = defaultdict(list)
        hash_expr = f"xxhash64(`{'`, `'.join(keys)}`)"
        for key_hash, salt_count in self.hashes.items():
            hashes_by_salt_count[salt_count].append(f"{key_hash}L")
        cases = (
            f"when {hash_expr} in ({', '.join(hashes)}) then {salt_count}"
            for salt_count, hashes in hashes_by_salt_count.items()
        )
        return (
            F.expr(f"case {' '.join(cases)} else 1 end")
            if hashes_by_salt_count
            else F.lit(1)
        )

    @cached_property
    def hashes(self) -> dict[int, int]:
        """Map the `xxhash64` of each hot value to a salt count that scales with its share of the rows.

        Null is treated as a value. A small table has no hot values.
        """
        if is_broadcastable(self._rows) and not self._weight:
            return {}
        hashes = F.array(*(F.xxhash64(*key) for key in self._keys)).alias("hashes")
        if self._weight:
            weighted_df = self._rows.select(hashes, F.col(self._weight).alias("rows"))
        else:
            # Sample first so that derived keys are computed only for the sampled rows.
            weighted_df = self._rows.sample(_SAMPLE_FRACTION, seed=0).select(
                hashes, F.lit(1).alias("rows")
            )
        counts_df = (
            weighted_df.select(F.explode("hashes").alias("hash"), "rows")
            .groupBy("hash")
            .agg(F.sum("rows").alias("rows"))
        )
        rows_per_partition = counts_df.select(
            F.sum("rows") / (len(self._keys) * get_shuffle_partitions(weighted_df))
        ).scalar()
        skew_ratio = F.col("rows") / (_HOT_KEY_PARTITION_FRACTION * rows_per_partition)
        hot_keys_df = (
            counts_df.filter(F.col("rows") >= _MIN_SAMPLED_ROWS)
            .select("hash", skew_ratio.alias("heat"))
            .filter("heat >= 1")
        )
        # Round up to a power of four to limit the number of CASE branches in `salts`.
        return {
            row.hash: 4 ** math.ceil(math.log(2 * row.heat, 4))
            for row in hot_keys_df.collect()
        }


def get_hash_compatible_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return the keys with the same data type on both sides. Only these guarantee equal hashes for equal values."""
    left_types, right_types = (
        {name.lower(): dtype for name, dtype in df.dtypes} for df in (rows, others)
    )
    return [key for key in keys if left_types[key.lower()] == right_types[key.lower()]]


def equi_join(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: Collection[str] = (),
    condition: Column | None = None,
) -> DataFrame:
    """Join on equal keys, returning the columns of `rows` and the non-key columns of `others`.

    `how` is `left`, `inner`, `semi` or `anti`. Only the keys listed in `null_safe` use null-safe equality.

    A hash of the keys is added as the first join key, for two reasons. First, Spark sorts on an eight-byte prefix
    of the first key, where ids and system names rarely differ but hashes do. Second, adaptive query execution
    (AQE) splits a skewed partition only if both sides come directly from a shuffle, and the extra key forces a
    separate shuffle for an aggregated side.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    hash_keys = get_hash_compatible_keys(rows, others, keys)
    predicates = (
        [F.hash(*hash_keys) == F.hash(*map(key_aliases.get, hash_keys))]
        if hash_keys
        else []
    )
    for key, alias in key_aliases.items():
        predicates.append(
            F.col(key).eqNullSafe(F.col(alias))
            if key in null_safe
            else F.col(key) == F.col(alias)
        )
    if condition is not None:
        predicates.append(condition)
    return rows.join(
        others.withColumnsRenamed(key_aliases), all_of(predicates), how
    ).drop(*key_aliases.values())


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: Collection[str] = (),
    condition: Column | None = None,
    hot: HotKeys | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Run an `equi_join` between possibly skewed `rows` and a `lookup` with one or a few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise hot keys are salted: their rows get a salt from
    their input partition id, which is stable across task retries, and their lookup rows are replicated per salt.
    AQE alone is not enough, because it detects skew by compressed size and duplicate rows compress very well.

    Detecting hot keys costs an extra scan of the key columns of `rows`. If `rows` is the output of another join,
    pass the `hot` keys of its source table. If a hot key is concentrated in a few input partitions, set
    `spread_by` to a column that distinguishes its rows.
    """
    is_hash_compatible = len(get_hash_compatible_keys(rows, lookup, keys)) == len(keys)
    hot = hot or HotKeys(rows, keys)
    if not is_hash_compatible or is_broadcastable(lookup) or not hot.hashes:
        return equi_join(rows, lookup, keys, how, null_safe, condition)
    salt_count = hot.salts(keys)
    salt_source = (
        F.hash(F.spark_partition_id(), spread_by)
        if spread_by
        else F.spark_partition_id()
    )
    salted_df = rows.withColumn("_salt", F.pmod(salt_source, salt_count))
    replicated_lookup_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return equi_join(
        salted_df, replicated_lookup_df, [*keys, "_salt"], how, null_safe, condition
    ).drop("_salt")


def as_of_join(
    rows: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Left join each row to the version of its key with the latest `valid_from_col` at or before `as_of_col`.

    `versions_df` must be unique by key and `valid_from_col`, with few rows per key (e.g. one per delivery).
    """
    version_window = Window.partitionBy(*keys).orderBy(valid_from_col)
    periods_df = versions_df.withColumn(
        "_valid_to", F.lead(valid_from_col).over(version_window)
    )
    is_effective = (F.col(valid_from_col) <= F.col(as_of_col)) & (
        F.col("_valid_to").isNull() | (F.col(as_of_col) < F.col("_valid_to"))
    )
    return lookup_join(rows, periods_df, keys, condition=is_effective).drop("_valid_to")


def repeat_rows(rows: DataFrame, num_copies: Column, spread: bool = False) -> DataFrame:
    """Repeat each row `num_copies` times, which must be at least 1. Memory use does not grow with the count.

    With `spread`, rows with thousands of copies are expanded across many tasks. Only those rows are shuffled.
    """
    chunk_start = F.col("_first_copy")

    def explode_chunks(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_first_copy",
            F.explode(F.sequence(F.lit(1), num_copies, F.lit(_COPIES_PER_CHUNK))),
        )

    chunks_df = explode_chunks(
        rows.filter(num_copies <= _COPIES_PER_CHUNK) if spread else rows
    )
    if spread:
        chunks_df = chunks_df.union(
            explode_chunks(rows.filter(num_copies > _COPIES_PER_CHUNK)).repartition(
                get_shuffle_partitions(rows)
            )
        )
    copy_index = F.explode(
        F.sequence(
            chunk_start, F.least(num_copies, chunk_start + (_COPIES_PER_CHUNK - 1))
        )
    )
    return chunks_df.withColumn("_copy", copy_index).drop("_first_copy", "_copy")
