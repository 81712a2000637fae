"""Format profiling for source system IDs and dates, and repair suggestions for malformed dates."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.columns import pushdown_barrier
from claimstrata.functions.dates import source_date, source_time_day
from claimstrata.sources.tables import read_table

_DATE_PARSERS = {"date_of_loss": source_date, "creation_date": source_time_day}
# Regex replacements that preserve a date's meaning, applied in order: trim spaces, convert ISO dates
# to dd.MM.yyyy, zero-pad the day and month, replace the T separator with a space, and drop seconds.
_DATE_REPAIR_RULES = (
    (r"\A +| +\z", ""),
    (r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})", "$3.$2.$1"),
    (r"\A([0-9])\.", "0$1."),
    (r"\.([0-9])\.", ".0$1."),
    ("T", " "),
    (r"(:[0-9]{2}):[0-5][0-9]\z", "$1"),
)


def _format_pattern(text: Column) -> Column:
    characters = string.digits + string.ascii_uppercase + string.ascii_lowercase
    character_classes = F.translate(text, characters, "9" * 10 + "A" * 26 + "a" * 26)
    return F.regexp_replace(character_classes, r"([9Aa])\1{4,}+", "$1+")


def profile_value_patterns(claims: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile format patterns per source system and string column, with row counts and first and last delivery dates.

    A pattern uses `9` for a digit, `A` or `a` for an ASCII letter, and `+` for a run of more than four:
    `CL_1234567` becomes `AA_9+`. Null is counted as a separate pattern.
    """
    return (
        claims.unpivot(
            ["source_system", "delivered_on"], list(columns), "column_name", "text"
        )
        .groupBy(
            "source_system",
            "column_name",
            _format_pattern(F.col("text")).alias("shape"),
        )
        .agg(
            F.count("*").alias("claim_rows"),
            F.min("delivered_on").alias("first_delivered_on"),
            F.max("delivered_on").alias("last_delivered_on"),
        )
    )


def _is_valid_date(text: Column) -> Column:
    parsed_dates = (
        F.when(F.col("column_name") == name, parse(text))
        for name, parse in _DATE_PARSERS.items()
    )
    return F.coalesce(*parsed_dates).isNotNull()


def suggest_date_repairs(claims: DataFrame) -> DataFrame:
    """List date and timestamp strings that the silver layer cannot parse, with row counts and unambiguous repairs.

    `repaired` is null if a fix would require guessing, as with a two-digit year, a missing time or a nonexistent
    date. Rows are aggregated first so that each distinct string is parsed only once.
    """
    repaired = F.col("text")
    for pattern, replacement in _DATE_REPAIR_RULES:
        repaired = F.regexp_replace(repaired, pattern, replacement)
    return (
        claims.unpivot([], list(_DATE_PARSERS), "column_name", "text")
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("claim_rows"))
        .withColumn("text", pushdown_barrier(F.col("text")))
        .filter(F.isnotnull("text") & ~_is_valid_date(F.col("text")))
        .withColumn("repaired", repaired)
        .withColumn(
            "repaired", F.when(_is_valid_date(F.col("repaired")), F.col("repaired"))
        )
    )


def claim_value_shapes(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("claim_id", "date_of_loss", "creation_date"),
) -> DataFrame:
    """Profile each source system's ID and date patterns, to detect new prefixes or formats and when they appeared."""
    return profile_value_patterns(read_table(spark, data_dir, "bronze_claim"), columns)


def claim_date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable claim dates and timestamps, with a repaired value where the fix is unambiguous."""
    return suggest_date_repairs(read_table(spark, data_dir, "bronze_claim"))
