"""Build digest table rows from claim ids or from digest service responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstrata.functions.columns import pushdown_barrier
from claimstrata.functions.dates import iso_instant
from claimstrata.functions.json_objects import parse_json_object, json_text
from claimstrata.functions.md4 import md4
from claimstrata.operators.grouping import min_row_per_key

ALGORITHMS: dict[str, Callable[[Column], Column]] = {
    "MD4": md4,
    "MD5": F.md5,
    "SHA1": F.sha1,
    "SHA256": lambda text: F.sha2(text, 256),
}

# Maps each field of the digest service's JSON response to its output column.
RESPONSE_FIELD_MAPPING = {
    "Digest": "digest",
    "DigestEnc": "digest_enc",
    "Type": "digest_type",
    "Key": "digest_key",
}
# Failure conditions for a request, in evaluation order.
FAULT_CONDITIONS = {
    "no_answer": "http_status is null",
    "http_error": "http_status != 200",
    "bad_body": "answer is null",
    "no_digest": "digest is null",
    "bad_time": "stored_timestamp is null",
}


def get_distinct_claim_ids(claims_df: DataFrame) -> DataFrame:
    """Return the distinct claim ids, excluding nulls and empty strings."""
    return claims_df.select("claim_id").filter(F.col("claim_id") != "").distinct()


def compute_digests(
    claim_ids_df: DataFrame, timestamp: Column, algorithm: str = "MD4"
) -> DataFrame:
    """Build a digest table row for each claim id, using `timestamp` as the stored and processed time."""
    return claim_ids_df.select(
        "claim_id",
        ALGORITHMS[algorithm](F.col("claim_id")).alias("digest"),
        F.lit("hex").alias("digest_enc"),
        F.lit(algorithm).alias("digest_type"),
        F.lit("").alias("digest_key"),
        timestamp.alias("stored_timestamp"),
        timestamp.alias("processed_date"),
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse digest service responses into typed columns. `fault` is the first failed check, or null if valid."""
    fault = F.coalesce(
        *(
            F.when(F.expr(condition), name)
            for name, condition in FAULT_CONDITIONS.items()
        )
    )
    parsed_cols = {
        column: json_text(F.col("answer")[field])
        for field, column in RESPONSE_FIELD_MAPPING.items()
    }
    parsed_cols["stored_timestamp"] = iso_instant(F.col("stored_timestamp"))
    fields = F.struct(*(value.alias(name) for name, value in parsed_cols.items()))
    return (
        responses_df.withColumn(
            "answer",
            pushdown_barrier(
                parse_json_object(F.col("response_body"), RESPONSE_FIELD_MAPPING)
            ),
        )
        .withColumn("fields", pushdown_barrier(fields))
        .select(
            "request_id", "claim_id", "attempt", "http_status", "answer", "fields.*"
        )
        .withColumn("fault", fault)
        .drop("answer")
    )


def get_first_valid_responses(responses_df: DataFrame) -> DataFrame:
    """Return the earliest valid response for each claim id, breaking ties by lowest request id."""
    valid_df = parse_responses(
        responses_df.filter(F.col("claim_id").isNotNull())
    ).filter(F.col("fault").isNull())
    order_by = ["stored_timestamp", "request_id", *RESPONSE_FIELD_MAPPING.values()]
    return min_row_per_key(valid_df, ["claim_id"], order_by).drop("request_id")
