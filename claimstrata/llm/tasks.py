"""Helpers for running NumPy code on bounded chunks in Spark tasks, so memory scales only with the longest text."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from claimstrata.llm.arrays import run_offsets
from claimstrata.operators.sizes import get_shuffle_partitions

Batches = Iterable[pa.RecordBatch]
Shared = TypeVar("Shared")

CHUNK_BYTES = 1 << 19
BATCH_BYTES = 1 << 22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Groups below this fraction of a task's capacity are faster to process whole than to split.
_MIN_SPLIT_FRACTION = 1 / 16


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield lists of columns in `schema` order."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(
        spark_schema, prefers_large_types=_configure_arrow(df.sparkSession)
    )

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of about `chunk_bytes` bytes of `text`. Each may produce any number of rows."""
    return map_batches(
        df, lambda batches: map(func, chunks(batches, chunk_bytes)), schema
    )


def map_texts(
    df: DataFrame, func: Callable[..., Sequence], return_type: str, *extra_cols: Column
) -> Column:
    """Return a `return_type` column computed by `func` from a list of texts and one array per extra column."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(
        spark_type, prefers_large_types=_configure_arrow(df.sparkSession)
    )

    def process_batch(*columns: pa.Array) -> pa.Array:
        column_chunks = (
            [column[span] for column in columns]
            for span in _chunk_slices(columns[0], CHUNK_BYTES)
        )
        results = [
            pa.array(func(texts.to_pylist(), *rest), arrow_type)
            for texts, *rest in column_chunks
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)(
        F.col("text").cast("string"), *extra_cols
    )


def chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty chunks with about `chunk_bytes` bytes of `text`, never splitting a text."""
    for batch in batches:
        for span in _chunk_slices(batch["text"], chunk_bytes):
            yield batch[span]


def chunk_by_key(
    batches: Batches, key_col: str, payload_col: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about `chunk_bytes` bytes of payload, splitting only at key boundaries.

    Rows must be sorted by the integer `key_col`, and the caller must bound the size of each group.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_starts = run_offsets(rows[key_col].to_numpy())[:-1]
        chunk_starts = group_starts[
            run_offsets(_byte_offsets(rows[payload_col])[group_starts] // chunk_bytes)[
                :-1
            ]
        ]
        yield from (rows[start:end] for start, end in pairwise(chunk_starts))
        pending = [rows[start:] for start in chunk_starts[-1:]]
    yield from pending


def group_split_threshold(df: DataFrame, row_size: Column, max_size: int) -> int:
    """Return the total `row_size` above which to split a group: the mean per shuffle partition, up to `max_size`."""
    avg_partition_size = (
        df.agg(F.sum(row_size)).first()[0] or 0
    ) / get_shuffle_partitions(df)
    return math.ceil(
        min(max_size, max(avg_partition_size, _MIN_SPLIT_FRACTION * max_size))
    )


def sum_arrays(
    df: DataFrame, func: Callable[[Batches], Iterable[np.ndarray]], length: int
) -> np.ndarray:
    """Sum the vectors of size `length` yielded by `func`, first within each partition and then across them."""

    def sum_partition(batches: Batches) -> Iterator[list]:
        total = sum(func(batches), np.zeros(length))
        indices = np.flatnonzero(total)
        yield [indices, total[indices]]

    totals = (
        map_batches(df, sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    result = np.zeros(length)
    result[totals[0].to_numpy()] = totals[1].to_numpy()
    return result


def broadcast_with_code(spark: SparkSession, value: Shared) -> Broadcast[Shared]:
    """Broadcast a bounded-size object along with its class definition. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _configure_arrow(spark: SparkSession) -> bool:
    """Set the session's Arrow batch size limit if unset, and return whether large Arrow types are enabled."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    return (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )


def _byte_offsets(values: pa.Array) -> np.ndarray:
    lengths = pc.binary_length(values).fill_null(0).to_numpy()
    return np.cumsum(lengths, dtype=np.int64) - lengths


def _chunk_slices(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(_byte_offsets(values) // chunk_bytes))
    )
