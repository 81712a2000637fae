"""Bronze ingestion: validate claim and contract files and store them as deliveries."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from claimstrata.operators.lines import (
    VALIDATION_COLUMNS,
    parse_header_layout,
    split_lines,
    cast_to_declared_types,
    validate_lines,
    drop_headers,
)
from claimstrata.sources.declarations import DeclaredTable
from claimstrata.sources.feeds import TextFiles
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import materialize, materialize_and_count
from claimstrata.sources.stored import LoadId, StoredTable

log = logging.getLogger(__name__)

LOADED = "loaded"
MALFORMED = "malformed"
INCOMPLETE_HEADER = "incomplete_header"


class ParsedFeed(NamedTuple):
    """The materialized result of parsing a feed's CSV files.

    `lines` contains each data line's `file_name`, `status` and values, plus `line_text` for rejected lines. `counts`
    contains the line count per status and the number of `changed_headers`.
    """

    lines: DataFrame
    changed_headers: DataFrame
    counts: dict[str, int]

    @property
    def rows(self) -> DataFrame:
        """The file name and parsed values of each well-formed line, excluding files with missing columns."""
        return self.lines.filter(F.col("status") == LOADED).drop(
            "status", "well_formed", "line_text"
        )

    @property
    def rejects(self) -> DataFrame:
        """The rejected lines with their raw text."""
        return self.lines.filter(F.col("status") != LOADED).select(
            "file_name", "status", "line_text"
        )


def screen_lines(
    numbered_lines: DataFrame, table: DeclaredTable, output_path: str
) -> DataFrame:
    """Validate data lines against the declared schema and return the rejects with their line numbers and reasons.

    Rejects are written to `<output_path>/quarantine` and valid, typed rows to `<output_path>/accepted`.
    """
    validated_df = validate_lines(drop_headers(numbered_lines), table)
    is_valid = F.isnull("reason")
    write_table(
        validated_df.filter(is_valid).select("file_name", "line_no", *table.names),
        f"{output_path}/accepted",
    )
    rejected_df = validated_df.filter(~is_valid).select(
        "file_name", "line_no", "line_text", *VALIDATION_COLUMNS
    )
    return write_table(rejected_df, f"{output_path}/quarantine")


def parse_feed(
    files: TextFiles, table: DeclaredTable, by_position: bool = False
) -> ParsedFeed:
    """Parse each file, mapping columns by its header or by position. Header mismatches are reported in both modes."""
    layout = parse_header_layout(F.col("header"), table)
    observation = Observation()
    files = files._replace(
        headers=materialize(files.headers.select("*", layout), "headers")
    )
    lines = files.data_lines() if by_position else files.data_lines(F.col("layout"))
    status = _line_status(
        is_incomplete=F.lit(False) if by_position else F.size("layout.missing") > 0
    )
    parsed_df = split_lines(lines, table).select(
        *("file_name", "well_formed", status.alias("status")),
        F.when(status != LOADED, F.col("line_text")).alias("line_text"),
        *cast_to_declared_types(table),
    )
    status_counts = (
        F.count_if(F.col("status") == name).alias(name)
        for name in (LOADED, MALFORMED, INCOMPLETE_HEADER)
    )
    parsed_df = materialize(parsed_df.observe(observation, *status_counts), "feed")
    changed_df, changed_count = changed_headers(files, table)
    return ParsedFeed(
        parsed_df, changed_df, observation.get | {"changed_headers": changed_count}
    )


def changed_headers(files: TextFiles, table: DeclaredTable) -> tuple[DataFrame, int]:
    """Return the files whose header differs from the declared schema, with `missing_columns`, and the file count."""
    headers = files.headers.select(
        "file_name", "header", parse_header_layout(F.col("header"), table)
    )
    missing_columns = F.array_join("layout.missing", ",").alias("missing_columns")
    changed_df = headers.filter("not layout.as_declared").select(
        "file_name", "header", missing_columns
    )
    changed_df, count = materialize_and_count(changed_df, "changed-headers")
    if count:
        log.warning(
            "%d files differ from the declared header of %s, such as %s",
            count,
            table.name,
            changed_df.first(),
        )
    return changed_df, count


def _line_status(is_incomplete: Column) -> Column:
    return (
        F.when(is_incomplete, INCOMPLETE_HEADER)
        .when(F.col("well_formed"), LOADED)
        .otherwise(MALFORMED)
    )


def append_delivery(
    df: DataFrame,
    deliveries: StoredTable,
    delivery_date: date,
    load_id: LoadId | None = None,
) -> int:
    """Append feed rows as they are, tagged with `delivery_date`, and return the number of rows appended."""
    return deliveries.append(
        df.withColumn("delivered_on", F.lit(delivery_date)), load_id
    )
