"""A distributed Bloom filter, stored as a table so that builds and probes are not limited by one machine's memory.

This is a split-block Bloom filter: each key hashes to one block of eight 64-bit words and sets one bit per word.
At 32 keys per block it uses 2 bytes per key and has a false positive rate of about 0.1%.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstrata.operators.joins import equi_join, get_hash_compatible_keys
from claimstrata.operators.sizes import estimate_size_bytes
from claimstrata.sources.scratch import materialize

_KEYS_PER_BLOCK = 32
# Each word's bit position comes from a separate 6-bit slice of the key's second hash.
_BIT_MASK_EXPRS = {
    f"word_{word}": f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))"
    for word in range(8)
}
_ALL_BITS_SET = " and ".join(
    f"({word} & {mask}) != 0" for word, mask in _BIT_MASK_EXPRS.items()
)

# Session configs as (key, default): the maximum number of blocks (about 100 bytes each) per broadcast,
# and the table size below which shuffling is faster than building a filter.
MAX_BROADCAST_BLOCKS = ("spark.claimstrata.filter.maxBlocks", "1048576")
MIN_PREFILTER_BYTES = ("spark.claimstrata.filter.minTableBytes", "33554432")
# The table must also be at least this multiple of the batch size for prefiltering to be worthwhile.
_MIN_PREFILTER_RATIO = 4


def estimate_block_count(expected_keys: int) -> int:
    """Return the number of blocks needed to hold `expected_keys` keys."""
    return max(1, math.ceil(expected_keys / _KEYS_PER_BLOCK))


def _with_bloom_hashes(
    df: DataFrame, keys: Sequence[str], block_count: Column
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    return df.withColumns(
        {"block": F.pmod(key_hash, block_count), "_bits": F.xxhash64(key_hash)}
    )


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], block_count: int
) -> DataFrame:
    """Build a Bloom filter over the key columns, with one row per non-empty block."""
    return (
        _with_bloom_hashes(df.select(*keys), keys, F.lit(block_count))
        .groupBy("block")
        .agg(
            *(
                F.expr(f"bit_or({mask}) as {word}")
                for word, mask in _BIT_MASK_EXPRS.items()
            )
        )
        .withColumn("block_count", F.lit(block_count).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], blocks: DataFrame, output_col: str
) -> DataFrame:
    """Add boolean column `output_col`, which is false only if the row's key is definitely not in the filter."""
    hashed = _with_bloom_hashes(
        df, keys, blocks.select("block_count").limit(1).scalar()
    )
    might_contain = F.coalesce(F.expr(_ALL_BITS_SET), F.lit(False))
    return equi_join(hashed, blocks, ["block"]).select(
        *df.columns, might_contain.alias(output_col)
    )


class BatchKeyFilter:
    """Prefilters large tables to the rows that might match a batch's join keys.

    A daily batch is much smaller than the stored tables but too large to broadcast, so an outer or anti join would
    shuffle those tables in full. To avoid this, a Bloom filter of the batch's keys is broadcast and applied during
    the scan. A filter too large for one broadcast is applied in sequential slices, each with its own scan and
    materialized result. The batch is counted to size the filter unless `row_count` is given.
    """

    def __init__(self, batch: DataFrame, row_count: int | None = None) -> None:
        self._batch, self._row_count = batch, row_count
        self._settings = batch.sparkSession.conf
        self._most_blocks = int(self._settings.get(*MAX_BROADCAST_BLOCKS))

    @cached_property
    def _block_count(self) -> int:
        # Round up to a power of two so that batches of similar size reuse Spark's generated code.
        return (
            1
            << (
                estimate_block_count(self._row_count or self._batch.count()) - 1
            ).bit_length()
        )

    def _pays_for(self, df: DataFrame) -> bool:
        size_bytes = estimate_size_bytes(df)
        min_bytes = int(self._settings.get(*MIN_PREFILTER_BYTES))
        return (
            size_bytes >= min_bytes
            and size_bytes >= _MIN_PREFILTER_RATIO * estimate_size_bytes(self._batch)
        )

    def narrow(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return a superset of the rows whose key is in the batch, or all of `df` if it is too small to benefit."""
        keys = get_hash_compatible_keys(df, self._batch, keys)
        if not (keys and self._pays_for(df)):
            return df
        blocks = build_bloom_filter(self._batch, keys, self._block_count)
        limit = self._most_blocks
        prefilter = partial(self._probe, df, keys, "semi")
        if self._block_count <= limit:
            return prefilter(blocks)
        slices = (
            F.col("block").between(start, start + limit - 1)
            for start in range(0, self._block_count, limit)
        )
        return reduce(
            DataFrame.union,
            (
                materialize(prefilter(blocks.filter(cond)), "narrowed")
                for cond in slices
            ),
        )

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split `df` into candidate matches for the batch and definite non-matches, which can skip the join.

        If the filter is not worthwhile or is too large for one broadcast, all rows are returned as candidates.
        """
        keys = get_hash_compatible_keys(df, self._batch, keys)
        if not (keys and self._pays_for(df) and self._block_count <= self._most_blocks):
            return df, df.limit(0)
        blocks = build_bloom_filter(self._batch, keys, self._block_count)
        return self._probe(df, keys, "semi", blocks), self._probe(
            df, keys, "anti", blocks
        )

    def _probe(
        self, df: DataFrame, keys: Sequence[str], how: str, blocks: DataFrame
    ) -> DataFrame:
        bloom = F.broadcast(blocks.withColumnRenamed("block", "filled_block"))
        in_filter = F.expr(f"block = filled_block and {_ALL_BITS_SET}")
        return (
            _with_bloom_hashes(df, keys, F.lit(self._block_count))
            .join(bloom, in_filter, how)
            .select(df.columns)
        )
