"""Directly addressable codes (DACs) for one block of token IDs.

Based on Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013). The first level
stores the low-order bits of every ID, and each higher level stores the next bits of the IDs that need them. A
continuation bitmap flags those IDs, and an ID's rank (the number of set bits before it) is its index in the next
level. Bit order is little-endian throughout.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from claimstrata.llm.arrays import lengths_to_offsets

LEVEL_FIELDS = "width int, chunks binary, more binary, ranks binary"
_MAX_WIDTH = 16
_WORDS_PER_RANK_BLOCK = 8
_BITS_PER_FLAG = 1 + 32 / (64 * _WORDS_PER_RANK_BLOCK)


class Level(NamedTuple):
    """One DAC level. The last level has no continuation bitmap or rank index."""

    width: int
    # `width` bits per ID, padded to a multiple of eight IDs, plus three bytes so a 32-bit read of any ID is in bounds.
    chunks: bytes
    # Continuation bitmap: one bit per ID, set if it continues in the next level. Padded to 512-bit blocks.
    more: bytes
    # Rank index: the number of set bits before each bitmap block, as a 32-bit integer.
    ranks: bytes


def encode(ids: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit IDs as DAC levels, using the bit widths that minimize the encoded size."""
    levels = []
    remaining = ids.astype(np.uint32, copy=False)
    *inner_widths, last_width = compute_optimal_widths(remaining)
    for width in inner_widths:
        has_more_bits = remaining >= 1 << width
        bitmap = np.packbits(
            np.pad(has_more_bits, (0, -len(remaining) % (64 * _WORDS_PER_RANK_BLOCK))),
            bitorder="little",
        )
        ranks = lengths_to_offsets(np.bitwise_count(bitmap.view("<u8")))[
            :-1:_WORDS_PER_RANK_BLOCK
        ]
        levels.append(
            Level(
                width,
                _pack(remaining, width),
                bitmap.tobytes(),
                ranks.astype("<u4").tobytes(),
            )
        )
        remaining = remaining.take(np.flatnonzero(has_more_bits)) >> width
    return [*levels, Level(last_width, _pack(remaining, last_width), b"", b"")]


def decode(levels: Sequence[Level], count: int) -> np.ndarray:
    """Decode all `count` IDs."""
    level, *higher_levels = levels
    ids = _unpack(level, count)
    if higher_levels:
        continued_indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(level.more, np.uint8), bitorder="little").view(
                bool
            )
        )
        ids[continued_indices] |= (
            decode(higher_levels, len(continued_indices)) << level.width
        )
    return ids


def decode_at(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode only the IDs at the given positions. Each takes a constant number of reads per level."""
    level, *higher_levels = levels
    bit_offsets = positions * level.width
    unaligned_words = np.ndarray(
        len(level.chunks) - 3, "<u4", level.chunks, strides=(1,)
    )
    ids = (
        unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7).astype(np.uint32)
        & (1 << level.width) - 1
    )
    if higher_levels:
        continued_indices = np.flatnonzero(
            np.frombuffer(level.more, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )
        ids[continued_indices] |= (
            decode_at(higher_levels, _rank(level, positions[continued_indices]))
            << level.width
        )
    return ids


def compute_optimal_widths(ids: np.ndarray) -> list[int]:
    """Compute the per-level bit widths that minimize the encoded size, using dynamic programming."""
    max_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for start in reversed(range(max_bits)):
        id_count = np.count_nonzero(ids >= 1 << start) if start else len(ids)
        best[start] = min(
            (
                id_count * (end - start + _BITS_PER_FLAG * (end < max_bits))
                + best[end][0],
                [end - start, *best[end][1]],
            )
            for end in range(start + 1, min(start + _MAX_WIDTH, max_bits) + 1)
        )
    return best[0][1]


def _rank(level: Level, positions: np.ndarray) -> np.ndarray:
    block_indices, bit_offsets = np.divmod(positions, 64 * _WORDS_PER_RANK_BLOCK)
    words = np.frombuffer(level.more, "<u8").reshape(-1, _WORDS_PER_RANK_BLOCK)[
        block_indices
    ]
    prefix_bits = np.clip(
        bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_RANK_BLOCK), 0, 64
    )
    masks = np.array([(1 << bits) - 1 for bits in range(65)], np.uint64)[prefix_bits]
    return np.frombuffer(level.ranks, "<u4")[block_indices] + np.bitwise_count(
        words & masks
    ).sum(axis=1, dtype=np.int64)


def _pack(values: np.ndarray, width: int) -> bytes:
    """Bit-pack values in groups of eight. A group fills `width` bytes, so each lane has a fixed offset within it."""
    lanes = np.pad(values & (1 << width) - 1, (0, -len(values) % 8)).reshape(-1, 8).T
    groups = np.zeros((width, lanes.shape[1]), np.uint8)
    for lane_index, lane in enumerate(lanes):
        byte_offset, shift = divmod(lane_index * width, 8)
        shifted = lane << shift
        for byte in range(-(-(shift + width) // 8)):
            groups[byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return groups.T.tobytes() + bytes(3)


def _unpack(level: Level, count: int) -> np.ndarray:
    groups = np.empty((-(-count // 8), 8), np.uint32)
    for lane_index in range(8 if count else 0):
        byte_offset, shift = divmod(lane_index * level.width, 8)
        groups[:, lane_index] = (
            np.ndarray(len(groups), "<u4", level.chunks, byte_offset, (level.width,))
            >> shift
        )
    return groups.ravel()[:count] & (1 << level.width) - 1
