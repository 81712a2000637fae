"""Access to the data folder used by reports, which stores each table as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstrata.operators.merge import MergeOnReadTable


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table: a Parquet file, a Parquet folder or a stored table maintained by the jobs."""
    return MergeOnReadTable(spark, table_path(data_dir, name)).read()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
