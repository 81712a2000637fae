"""Publish silver to the gold layer as plain partitioned Parquet that any consumer can read.

Output is written to a staging directory first, so a failed write leaves the existing gold data intact. Partition
directories are then swapped in. Replaced partitions are archived in `<path>.replaced` rather than deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.dates import as_utc, iso_date
from claimstrata.operators.joins import equi_join
from claimstrata.sources.declarations import SILVER
from claimstrata.sources.files import HadoopFileSystem

DAY_PARTITION_COLUMNS = ["year", "month", "day"]
MONTH_PARTITION_COLUMNS = ["year", "month"]


def with_day_partition_columns(silver: DataFrame, date_col: Column) -> DataFrame:
    """Add the `year`, `month` and `day` partition columns derived from `date_col`."""
    return silver.withColumns(
        {
            "year": F.year(date_col),
            "month": F.month(date_col),
            "day": F.dayofmonth(date_col),
        }
    )


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned gold directory, which may be empty, including its partition columns."""
    return spark.read.schema(
        f"{SILVER.as_stored.schema}, year int, month int, day int"
    ).parquet(path)


def publish(silver: DataFrame, path: str, run_date: date) -> DataFrame:
    """Publish all of silver to the run date's partition, replacing all existing partitions, and return the gold table."""
    return _overwrite_partitions(
        with_day_partition_columns(silver, F.lit(run_date)), path, DAY_PARTITION_COLUMNS
    )


def publish_snapshot(silver: DataFrame, path: str, run_date: date) -> DataFrame:
    """Overwrite only the run date's partition with an end-of-day snapshot of silver and return the gold table."""
    end_of_day = as_utc(datetime.combine(run_date + timedelta(days=1), time.min))
    snapshot_df = silver.filter(F.col("system_timestamp") < end_of_day)
    partition = f"year={run_date.year}/month={run_date.month}/day={run_date.day}"
    return _overwrite_partitions(
        with_day_partition_columns(snapshot_df, F.lit(run_date)),
        path,
        DAY_PARTITION_COLUMNS,
        emptying=[partition],
    )


def refresh_loss_months(
    silver: DataFrame, path: str, run_date: date, since: datetime | None = None
) -> DataFrame:
    """Overwrite each loss month partition that has rows loaded at or after `since` and return the gold table.

    An incremental refresh only detects inserts. After updates or deletes, omit `since` to run a full refresh.
    Rows without a valid business date go to a partition with null year and month. `refreshed_on` records
    the date of the run that last wrote the partition.
    """
    loss_date = iso_date(F.col("business_date"))
    df = silver.withColumns(
        {
            "year": F.year(loss_date),
            "month": F.month(loss_date),
            "refreshed_on": F.lit(run_date),
        }
    )
    if since is not None:
        affected_months = (
            df.filter(F.col("system_timestamp") >= as_utc(since))
            .select(MONTH_PARTITION_COLUMNS)
            .distinct()
        )
        # Safe to broadcast: there are fewer than 120,000 months in the years 1 to 9999.
        df = equi_join(
            df,
            F.broadcast(affected_months),
            MONTH_PARTITION_COLUMNS,
            "semi",
            null_safe=MONTH_PARTITION_COLUMNS,
        )
    # Rebalance so that small partitions get one file instead of one per task, while large ones are still split.
    return _overwrite_partitions(
        df.hint("rebalance", *MONTH_PARTITION_COLUMNS),
        path,
        MONTH_PARTITION_COLUMNS,
        emptying=[] if since else None,
    )


def find_row_differences(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the tables, with `surplus` = gold count - silver count.

    Duplicates are pre-aggregated on the map side, and both tables share a single shuffle.
    """
    silver_rows = silver.select(*SILVER.names, F.lit(-1).alias("surplus"))
    gold_rows = gold.select(*SILVER.names, F.lit(1).alias("surplus"))
    return (
        silver_rows.union(gold_rows)
        .groupBy(SILVER.names)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )


def list_replaced_publications(spark: SparkSession, path: str) -> list[str]:
    """List the archive directories of replaced gold data, for a retention job to delete."""
    archive_root = _replaced_path(path)
    return [
        f"{archive_root}/{entry.name}"
        for entry in HadoopFileSystem(spark, archive_root).entries(archive_root)
    ]


def _replaced_path(path: str) -> str:
    return f"{path.rstrip('/')}.replaced"


def _overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_columns: list[str],
    emptying: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite the partitions in `df` and clear any others listed in `emptying`, or all others if it is None.

    To guard against a wrong path, raises `ValueError` if the directory contains anything but published gold data.
    """
    fs = HadoopFileSystem(df.sparkSession, path)
    has_commit_log = any(
        fs.exists(f"{path}/{name}")
        for name in ("_commits", "_spark_metadata", "_delta_log")
    )
    if has_commit_log or not all(
        entry.name.startswith("year=") for entry in fs.entries(path)
    ):
        raise ValueError(f"{path} holds something other than published gold")
    staging_dir = fs.new_folder(path, "_draft")
    archive_dir = fs.new_folder(_replaced_path(path), "publication")
    try:
        df.write.partitionBy(partition_columns).parquet(staging_dir.path)
        staged_partitions = _list_partitions(
            fs, staging_dir.path, 1 if emptying is None else len(partition_columns)
        )
        for partition in dict.fromkeys(
            [
                *staged_partitions,
                *(_list_partitions(fs, path, 1) if emptying is None else emptying),
            ]
        ):
            if fs.exists(f"{path}/{partition}"):
                fs.move(f"{path}/{partition}", f"{archive_dir.path}/{partition}")
            if partition in staged_partitions:
                fs.move(f"{staging_dir.path}/{partition}", f"{path}/{partition}")
    finally:
        staging_dir.remove()
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def _list_partitions(fs: HadoopFileSystem, path: str, depth: int) -> list[str]:
    dir_names = [entry.name for entry in fs.entries(path) if entry.is_folder]
    if depth == 1:
        return dir_names
    return [
        f"{name}/{subpath}"
        for name in dir_names
        for subpath in _list_partitions(fs, f"{path}/{name}", depth - 1)
    ]
