"""Row position bitmaps for selecting rows from Parquet files without a shuffle.

The bitmaps use less than two bits per row of a file, regardless of how the rows were selected, so they can still be
broadcast when the keys of the same rows are far too large to be.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstrata.operators.joins import equi_join

# Each row maps to one bit of a 64-bit word, and each block holds 64 words.
_POSITION_EXPRS = {
    "_file": "_metadata.file_name",
    "_block": "shiftright(_metadata.row_index, 12)",
    "_word": "int(shiftright(_metadata.row_index, 6) & 63)",
    "_bit": "shiftleft(1L, int(_metadata.row_index & 63))",
}

# Session config key and default for the maximum number of blocks (up to 1 kB each) per broadcast.
MAX_BROADCAST_BITMAP_BLOCKS = ("spark.claimstrata.marks.maxBlocks", "32768")


def with_row_position(scan_df: DataFrame) -> DataFrame:
    """Add columns that identify each row's position within the Parquet files of one directory."""
    return scan_df.withColumns(
        {name: F.expr(expr) for name, expr in _POSITION_EXPRS.items()}
    )


def build_position_bitmaps(positions_df: DataFrame) -> DataFrame:
    """Build bitmaps from the output of `with_row_position`, with one row per non-empty block."""
    words_df = positions_df.groupBy("_file", "_block", "_word").agg(
        F.bit_or("_bit").alias("bits")
    )
    return words_df.groupBy("_file", "_block").agg(
        F.map_from_entries(F.collect_list(F.struct("_word", "bits"))).alias("_words"),
        F.sum(F.bit_count("bits")).alias("_marked_rows"),
    )


def group_files_for_broadcast(
    bitmaps_df: DataFrame,
) -> Iterator[tuple[dict[str, int], DataFrame]]:
    """Yield (marked row count by file name, bitmaps) for each group of whole files whose bitmaps fit one broadcast.

    Collects one row to the driver for each file that has marked rows.
    """
    max_blocks = int(bitmaps_df.sparkSession.conf.get(*MAX_BROADCAST_BITMAP_BLOCKS))
    groups = []
    remaining_blocks = 0
    for name, block_count, row_count in sorted(
        bitmaps_df.groupBy("_file").agg(F.count("*"), F.sum("_marked_rows")).collect()
    ):
        if block_count > remaining_blocks:
            groups.append({})
            remaining_blocks = max_blocks
        groups[-1][name] = row_count
        remaining_blocks -= block_count
    for group in groups:
        yield {
            unquote(name): row_count for name, row_count in group.items()
        }, bitmaps_df.filter(F.col("_file").isin(*group))


def split_by_bitmaps(
    scan_df: DataFrame, bitmaps_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split one file group from `group_files_for_broadcast` into marked and unmarked rows."""
    positions_df = with_row_position(scan_df)
    is_marked = F.expr("(try_element_at(_words, _word) & _bit) != 0")

    def join_bitmaps(how: str) -> DataFrame:
        return equi_join(
            positions_df,
            F.broadcast(bitmaps_df),
            ["_file", "_block"],
            how,
            condition=is_marked,
        ).drop(*_POSITION_EXPRS)

    return join_bitmaps("semi"), join_bitmaps("anti")
