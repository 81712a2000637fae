"""Compact the small files that incremental loads create in a stored table."""

from __future__ import annotations

import math
from typing import NamedTuple

from claimstrata.operators.merge import compact_revisions
from claimstrata.sources.stored import StoredTable

TARGET_FILE_BYTES = 256 * 2**20
# Files at or above this fraction of the target size are large enough to skip compaction.
_MIN_FILE_SIZE_RATIO = 0.75


class CompactionResult(NamedTuple):
    """Data file counts before and after compaction."""

    files_before: int
    files_after: int


def compact(
    table: StoredTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Merge pending revisions and compact small files to roughly the target size, without changing the data."""
    if target_file_bytes <= 0:
        raise ValueError("the target file size must be positive")
    if not table.exists:
        raise FileNotFoundError(f"there is no table at {table.path}")
    file_sizes = compact_revisions(table).data_files()
    small_files = {
        path: size
        for path, size in file_sizes.items()
        if size < _MIN_FILE_SIZE_RATIO * target_file_bytes
    }
    target_file_count = math.ceil(sum(small_files.values()) / target_file_bytes)
    if target_file_count < len(small_files):
        table.commit(
            [table.stage(table.read_files(small_files).repartition(target_file_count))],
            replacing=small_files,
        )
    return CompactionResult(len(file_sizes), len(table.data_files()))
