"""Schema validation and type inference for raw CSV lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.numbers import is_decimal, is_integer
from claimstrata.jobs.bronze import screen_lines
from claimstrata.operators.lines import split_lines, drop_headers
from claimstrata.sources.declarations import CLAIM, CONTRACT, DeclaredTable
from claimstrata.sources.scratch import materialize, new_scratch_path
from claimstrata.sources.tables import read_table, read_tables

# Ordered from narrowest to widest; a column takes the widest type required by any of its values.
INFERRED_TYPES = ["int", "bigint", "double", "string"]


def _infer_type_index(text: Column) -> Column:
    """Return the index in `INFERRED_TYPES` of the narrowest type that fits the value, or null for an empty field."""
    get_type_index = INFERRED_TYPES.index
    integer_type_index = (
        F.when(
            text.try_cast("bigint").between(-(2**31), 2**31 - 1), get_type_index("int")
        )
        .when(text.try_cast("bigint").isNotNull(), get_type_index("bigint"))
        .otherwise(get_type_index("double"))
    )
    return (
        F.when(~is_decimal(text), get_type_index("string"))
        .when(is_integer(text), integer_type_index)
        .when(text.isNotNull(), get_type_index("double"))
    )


def _type_name(type_index: Column) -> Column:
    return F.coalesce(F.get(F.lit(INFERRED_TYPES), type_index), F.lit("string"))


def _profile_fields(lines: DataFrame, table: DeclaredTable, feed: str) -> DataFrame:
    return (
        split_lines(drop_headers(lines), table)
        .filter("well_formed")
        .select(
            "file_name", F.posexplode(F.array(*table.names)).alias("position", "text")
        )
        .groupBy("file_name", (F.col("position") + 1).alias("field_no"))
        .agg(
            F.count_if(F.isnull("text")).alias("empty_values"),
            F.max(_infer_type_index(F.col("text"))).alias("width"),
        )
        .withColumn("feed", F.lit(feed))
    )


def infer_field_types(claim_lines: DataFrame, contract_lines: DataFrame) -> DataFrame:
    """Infer each field's narrowest type from well-formed lines, both per file and across the whole feed."""
    claim_profiles = _profile_fields(claim_lines, CLAIM, "claim")
    contract_profiles = _profile_fields(contract_lines, CONTRACT, "contract")
    file_profiles = materialize(
        claim_profiles.unionByName(contract_profiles), "field-profiles"
    )
    # Safe to broadcast: there is only one row per declared field.
    feed_types = file_profiles.groupBy("feed", "field_no").agg(
        _type_name(F.max("width")).alias("feed_type")
    )
    return file_profiles.join(F.broadcast(feed_types), ["feed", "field_no"]).select(
        "feed",
        "file_name",
        "field_no",
        "empty_values",
        _type_name(F.col("width")).alias("inferred_type"),
        "feed_type",
    )


def claim_csv_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return claim lines that fail schema validation, with reasons. Write rejected and accepted rows to `output`."""
    return screen_lines(
        read_table(spark, data_dir, "claim_lines"),
        CLAIM,
        output or new_scratch_path(spark, "screened"),
    )


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred field types of each claim and contract file, to detect schema drift."""
    return infer_field_types(
        *read_tables(spark, data_dir, "claim_lines", "contract_lines")
    )
