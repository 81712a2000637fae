"""Store a corpus as a single stream of token ids, encoded with directly addressable codes.

A store is a directory of two Parquet tables, so it works on any file system that Spark can write to:

- `blocks` has one row per block of whole documents: its `shard`, `offset` within the shard, `n_tokens`, `doc_ids`,
  `doc_lengths`, and the uncompressed `levels` from `addressable_codes`. Each shard is one file.
- `shards` holds each shard's stream offset in `shard_start`. It is written last and acts as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstrata.llm.addressable_codes import (
    LEVEL_FIELDS,
    Level,
    decode_at,
    decode,
    encode,
)
from claimstrata.llm.arrays import lengths_to_offsets, run_offsets
from claimstrata.llm.tasks import (
    BATCH_BYTES,
    Batches,
    chunks,
    map_batches,
    broadcast_with_code,
)
from claimstrata.llm.tokenizing import TextEncoder

_BLOCK_SCHEMA = (
    "shard int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    f"levels array<struct<{LEVEL_FIELDS}>>"
)
_SHARD_SCHEMA = "shard int, shard_start long"
# Rows are large, so check the page size after every row and keep row groups small.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 23),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
# Bin size, in tokens, for the range join between positions and blocks.
_CELL_TOKENS = 1 << 17


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = 1 << 17,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the tokens to a new store in ascending `doc_id` order.

    Null texts are treated as empty and null ids sort last. Rows with duplicate ids are all kept, ordered by text
    hash. Empty input produces an empty store. `docs` is scanned twice, first to sample the shard boundaries.
    """
    spark = docs.sparkSession
    encoder = broadcast_with_code(spark, TextEncoder(tokenizer_file))

    def encode_blocks(batches: Batches) -> Iterator[list]:
        shard, offset = TaskContext.get().partitionId(), 0
        for chunk in chunks(batches, 2 * BATCH_BYTES):
            ids, doc_offsets = encoder.value.encode(chunk["text"])
            for start, end in pairwise(run_offsets(doc_offsets[:-1] // block_tokens)):
                bounds = doc_offsets[start : end + 1]
                block = np.insert(
                    ids[bounds[0] : bounds[-1]], bounds[1:] - bounds[0], end_id
                )
                doc_ids = chunk["doc_id"][start:end].to_pylist()
                yield [
                    [shard],
                    [offset],
                    [len(block)],
                    [doc_ids],
                    [np.diff(bounds) + 1],
                    [encode(block)],
                ]
                offset += len(block)

    # The source partition id acts as a salt, so even exact duplicates can be spread across shards.
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"
    shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    map_batches(shards, encode_blocks, _BLOCK_SCHEMA).write.options(
        **_FILE_OPTIONS
    ).parquet(f"{path}/blocks")
    encoder.destroy()

    # This unpartitioned window has one row per shard, so it is bounded by the number of shuffle partitions.
    sizes = (
        spark.read.schema(_BLOCK_SCHEMA)
        .parquet(f"{path}/blocks")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's `doc_id`, `start` offset in the stream, `n_tokens`, and `ids` as little-endian uint32."""

    def decode_blocks(batches: Batches) -> Iterator[list]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            ids = decode(_parse_levels(block), block["n_tokens"].as_py()).astype(
                "<u4", copy=False
            )
            doc_offsets = lengths_to_offsets(block["doc_lengths"].values.to_numpy())
            documents = [
                ids[start:end].tobytes() for start, end in pairwise(doc_offsets)
            ]
            yield [
                block["doc_ids"].values,
                block["start"].as_py() + doc_offsets[:-1],
                np.diff(doc_offsets),
                documents,
            ]

    return map_batches(
        _read_blocks(spark, path),
        decode_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Look up the `token_id` and `doc_id` at each distinct in-range `position`, without decoding whole blocks."""

    def lookup_tokens(batches: Batches) -> Iterator[list]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            stream_positions = block["positions"].values.to_numpy()
            offsets = stream_positions - block["start"].as_py()
            doc_indices = np.searchsorted(
                np.cumsum(block["doc_lengths"].values.to_numpy()), offsets, "right"
            )
            yield [
                stream_positions,
                decode_at(_parse_levels(block), offsets),
                block["doc_ids"].values.take(doc_indices),
            ]

    blocks = _read_blocks(positions.sparkSession, path)
    cells_expr = f"explode(sequence(start div {_CELL_TOKENS}, (start + n_tokens - 1) div {_CELL_TOKENS})) as cell"
    block_positions = (
        positions.selectExpr(
            "bigint(position) as position", f"position div {_CELL_TOKENS} as cell"
        )
        .distinct()
        .join(blocks.selectExpr("start", "n_tokens", cells_expr), "cell")
        .filter("position >= start and position < start + n_tokens")
        .groupBy("start")
        .agg(F.collect_list("position").alias("positions"))
    )
    return map_batches(
        blocks.join(block_positions, "start"),
        lookup_tokens,
        "position long, token_id long, doc_id long",
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    blocks = (
        spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks").join(shards, "shard")
    )
    return blocks.selectExpr(
        "shard_start + offset as start", "n_tokens", "doc_ids", "doc_lengths", "levels"
    )


def _parse_levels(block: pa.StructScalar) -> list[Level]:
    return [Level(**level) for level in block["levels"].as_py()]
