"""Parse raw CSV lines into typed rows and rejected records.

The functions expect data lines in a `line_text` column, with headers removed. Other columns, such as `file_name`,
are passed through. A line is well-formed if it has valid quoting and exactly the expected number of fields. Fields
are mapped by declared position, or by the file's header if a `layout` column is present. Values are not trimmed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstrata.functions import dates, numbers
from claimstrata.functions.columns import pushdown_barrier, let
from claimstrata.functions.csv_fields import field_text, split_line
from claimstrata.sources.declarations import DeclaredColumn, DeclaredTable

VALIDATION_COLUMNS = ["reason", "missing_columns", "unreadable_columns"]

_INTEGER_TYPES = {
    "tinyint",
    "byte",
    "smallint",
    "short",
    "int",
    "integer",
    "bigint",
    "long",
}
_DATE_PARSERS = {
    "date": dates.source_date,
    "timestamp": dates.source_time,
    "timestamp_ntz": lambda text: dates.source_time_as_iso(text).cast("timestamp_ntz"),
}


def _cast_column(column: DeclaredColumn) -> Column:
    text = F.col(column.name)
    if column.type in _DATE_PARSERS:
        return _DATE_PARSERS[column.type](text)
    if column.type in _INTEGER_TYPES:
        return numbers.strict_integer(text, column.type)
    if column.type.startswith(("decimal", "double", "float")):
        return numbers.strict_decimal(text, column.type)
    return text.try_cast(column.type)


def cast_to_declared_types(table: DeclaredTable) -> list[Column]:
    """Cast the table's string columns to their declared types. Values that fail to cast become null."""
    return [_cast_column(column).alias(column.name) for column in table.columns]


def cast_to_storage_types(table: DeclaredTable) -> list[Column]:
    """Cast like `cast_to_declared_types`, but to the storage types: dates and timestamps remain raw strings."""
    return cast_to_declared_types(table.as_stored)


def with_parsed_dates(landed_df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Parse the columns that `cast_to_storage_types` left as strings."""
    return landed_df.withColumns(
        {
            column.name: _cast_column(column)
            for column in table.columns
            if column.stored_as
        }
    )


def drop_headers(numbered_lines_df: DataFrame) -> DataFrame:
    """Drop the header line of each file. Requires a `line_no` column."""
    return numbered_lines_df.filter(F.col("line_no") > 1)


def parse_header_layout(header: Column, table: DeclaredTable) -> Column:
    """Parse a header into its `width`, declared column `positions`, `missing` columns and an `as_declared` flag.

    A column is present if exactly one header field matches its name, ignoring ASCII case and a byte order mark.
    """
    normalized_header = F.translate(
        F.regexp_replace(header, r"\A\uFEFF", ""),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )

    def build_layout(header_names: Column) -> Column:
        def find_position(name: Column) -> Column:
            is_unique = (
                F.size(F.filter(header_names, lambda header_name: header_name == name))
                == 1
            )
            return F.when(
                is_unique, F.array_position(header_names, name).cast("int") - 1
            )

        declared_names = F.lit(table.names)
        return F.struct(
            F.array_size(header_names).alias("width"),
            F.transform(declared_names, find_position).alias("positions"),
            F.filter(declared_names, lambda name: find_position(name).isNull()).alias(
                "missing"
            ),
            header_names.eqNullSafe(declared_names).alias("as_declared"),
        )

    return let(
        F.transform(split_line(normalized_header), field_text), build_layout
    ).alias("layout")


def split_lines(lines_df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Add a `well_formed` flag and one string column per declared column, which is null if missing from the file."""
    fields, field_count, positions = (
        F.col("fields"),
        len(table.columns),
        range(len(table.columns)),
    )
    if "layout" in lines_df.columns:
        field_count, positions = F.col("layout.width"), [
            F.col("layout.positions")[index] for index in positions
        ]
    return lines_df.withColumn(
        "fields", pushdown_barrier(split_line(F.col("line_text")))
    ).select(
        *lines_df.columns,
        (F.array_size(fields) == field_count).eqNullSafe(True).alias("well_formed"),
        *(
            field_text(F.get(fields, position)).alias(name)
            for position, name in zip(positions, table.names)
        ),
    )


def parse_typed_rows(lines_df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Return well-formed lines with `line_text` replaced by typed columns. Empty or unparseable values become null."""
    passthrough_cols = [name for name in lines_df.columns if name != "line_text"]
    return (
        split_lines(lines_df, table)
        .filter("well_formed")
        .select(*passthrough_cols, *cast_to_declared_types(table))
    )


def get_malformed_lines(lines_df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Return the malformed lines unchanged."""
    return (
        split_lines(lines_df, table).filter("not well_formed").select(lines_df.columns)
    )


def validate_lines(lines_df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Return every line with its validation result and typed values.

    `reason` is null if the line matches the declared schema, otherwise `malformed` or `bad_fields`. For a
    well-formed line, `missing_columns` lists the required fields that are empty and `unreadable_columns` lists
    the non-empty fields that fail to cast. Both are comma-separated.
    """
    well_formed = F.col("well_formed")
    typed_values = F.col("typed")
    missing_cols = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in table.required)
    )
    unparseable_cols = F.concat_ws(
        ",",
        *(
            F.when(F.isnotnull(name) & typed_values[name].isNull(), name)
            for name in table.names
        ),
    )
    field_errors = F.when(
        well_formed,
        F.struct(
            missing_cols.alias("missing_columns"),
            unparseable_cols.alias("unreadable_columns"),
        ),
    )
    has_bad_fields = (
        F.concat("faults.missing_columns", "faults.unreadable_columns") != ""
    )
    reason = F.when(~well_formed, "malformed").when(has_bad_fields, "bad_fields")
    return (
        split_lines(lines_df, table)
        .withColumn("typed", pushdown_barrier(F.struct(*cast_to_declared_types(table))))
        .withColumn("faults", pushdown_barrier(field_errors))
        .select(*lines_df.columns, reason.alias("reason"), "faults.*", "typed.*")
    )
