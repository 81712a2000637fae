"""Reports on digest service responses, service reliability and lookups to retry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.dates import utc_day
from claimstrata.operators.digests import FAULT_CONDITIONS, parse_responses
from claimstrata.operators.grouping import max_row_per_key
from claimstrata.operators.joins import equi_join
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import new_scratch_path
from claimstrata.sources.tables import read_table, read_tables


def get_ids_to_retry(responses_df: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Return the ids with no stored digest whose calls all failed, with the call count and last failure reason."""
    calls_df = parse_responses(responses_df.filter(F.isnotnull("claim_id")))
    last_call_cols = ["request_id", "fault", "http_status"]
    count_exprs = [F.count("*").alias("calls"), F.count("fault").alias("failed_calls")]
    failed_df = max_row_per_key(
        calls_df, ["claim_id"], last_call_cols, *count_exprs
    ).filter("calls = failed_calls")
    return equi_join(
        failed_df, digests_df.select("claim_id"), ["claim_id"], "anti"
    ).select(
        "claim_id",
        "calls",
        *(F.col(name).alias(f"last_{name}") for name in last_call_cols),
    )


def compute_daily_service_health(responses_df: DataFrame) -> DataFrame:
    """Compute call, retry and per-fault counts and the success rate for each response date (UTC).

    Calls without a valid timestamp are grouped under a null date.
    """
    return (
        parse_responses(responses_df)
        .groupBy(utc_day(F.col("stored_timestamp")).alias("answered_on"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            *(
                F.count_if(F.col("fault") == fault).alias(fault)
                for fault in FAULT_CONDITIONS
            ),
            (F.count_if(F.isnull("fault")) / F.count("*")).alias("usable_share"),
        )
    )


def json_response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every digest service call with its JSON fields and timestamp as typed columns, and its fault if any."""
    return parse_responses(read_table(spark, data_dir, "digest_responses"))


def digest_lookup_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the claim ids that the next run must retry to `output`, and return them."""
    retry_ids_df = get_ids_to_retry(
        *read_tables(spark, data_dir, "digest_responses", "bronze_nse_id")
    )
    return write_table(retry_ids_df, output or new_scratch_path(spark, "retry-list"))


def digest_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily digest service calls and faults, to distinguish outages from invalid ids."""
    return compute_daily_service_health(read_table(spark, data_dir, "digest_responses"))
