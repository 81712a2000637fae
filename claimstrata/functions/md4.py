"""MD4 (RFC 1320) as a vectorised Arrow UDF, since Spark has no built-in implementation."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# From RFC 1320: the initial state and, for each of the three rounds,
# the round function, additive constant, rotation amounts and word order.
_INITIAL_STATE = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_ROUNDS = (
    (
        lambda x, y, z: (x & y) | (~x & z),
        0x00000000,
        (3, 7, 11, 19),
        (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15),
    ),
    (
        lambda x, y, z: (x & y) | (x & z) | (y & z),
        0x5A827999,
        (3, 5, 9, 13),
        (0, 4, 8, 12, 1, 5, 9, 13, 2, 6, 10, 14, 3, 7, 11, 15),
    ),
    (
        lambda x, y, z: x ^ y ^ z,
        0x6ED9EBA1,
        (3, 9, 11, 15),
        (0, 8, 4, 12, 2, 10, 6, 14, 1, 9, 5, 13, 3, 11, 7, 15),
    ),
)
_BLOCK_BYTES = 64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pad_messages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad the messages and return their concatenated 16-word blocks and the block count of each message."""
    messages = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, byte_buffer = messages.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(messages) + 1, messages.offset * 8
    )
    lengths = np.diff(offsets)
    block_counts = (lengths + 8) // _BLOCK_BYTES + 1
    ends = np.cumsum(block_counts) * _BLOCK_BYTES
    starts = ends - block_counts * _BLOCK_BYTES

    padded = np.zeros(ends[-1], np.uint8)
    positions = np.arange(offsets[0], offsets[-1])
    padded[positions + np.repeat(starts - offsets[:-1], lengths)] = np.frombuffer(
        byte_buffer, np.uint8
    )[positions]
    padded[starts + lengths] = 0x80
    padded.view("<u8")[ends // 8 - 1] = lengths * 8
    return padded.view("<u4").reshape(-1, 16), block_counts


def _compress_block(state: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Compress one block (16 x n) for each of n messages and return the updated states (4 x n)."""
    a, b, c, d = state
    for round_func, constant, rotations, word_order in _ROUNDS:
        for word_index, shift in zip(word_order, rotations * 4):
            mixed = a + round_func(b, c, d) + words[word_index] + np.uint32(constant)
            a, b, c, d = d, (mixed << shift) | (mixed >> (32 - shift)), b, c
    return state + np.stack([a, b, c, d])


def md4_of_batch(texts: pa.Array) -> pa.Array:
    """Return the lowercase hex MD4 digest of each string's UTF-8 bytes, preserving nulls."""
    if len(texts) == 0:
        return pa.array([], pa.string())
    blocks, block_counts = _pad_messages(texts)
    block_offsets = np.cumsum(block_counts) - block_counts
    state = np.repeat(np.array(_INITIAL_STATE, "<u4")[:, None], len(texts), axis=1)
    for block_index in range(block_counts.max()):
        active = np.flatnonzero(block_counts > block_index)
        state[:, active] = _compress_block(
            state[:, active], blocks[block_offsets[active] + block_index].T.copy()
        )
    digests = np.frombuffer(state.T.tobytes().hex().encode(), "S32")
    return pa.array(digests, mask=texts.is_null().to_numpy(zero_copy_only=False)).cast(
        pa.string()
    )


def md4(text: Column) -> Column:
    """Return the MD4 digest of a string of any length as 32 lowercase hex digits."""
    return F.arrow_udf(md4_of_batch, "string")(text)
