"""Writers for plain Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a path that must not exist yet, and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_count(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Like `write_table`, but also return the row count observed during the write."""
    observation = Observation()
    table = write_table(df.observe(observation, F.count("*").alias("rows")), path)
    return table, observation.get["rows"]
