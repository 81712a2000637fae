"""Tests that hot keys are split across tasks even without broadcast joins, and that salting preserves results."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimstrata.jobs import digests, repairs, retention, silver
from claimstrata.operators.conform import conform
from claimstrata.operators.joins import HotKeys, lookup_join, repeat_rows
from claimstrata.plans.equivalents import get_equivalent_sql
from claimstrata.reports import REPORTS
from claimstrata.sources.scratch import materialize
from claimstrata.sources.tables import read_table, read_tables
from tests.comparing import assert_same_rows, run_sql
from tests.measuring import LARGE_SCALE_CONF, measure_shuffle_rows_per_task
from tests.samples import (
    EARLIER,
    NOW,
    OCTOBER,
    make_arrow_table,
    make_df,
    get_run_time_kwargs,
)

ROWS, FILES = 18_000, 16
HOT_KEY_ROW_COUNT = ROWS // 3


def claim(n: int) -> dict:
    """Return overrides for claim n: a third are duplicates, a third are distinct ids for one loss, and the rest vary."""
    if n % 3 == 0:
        return {}
    if n % 3 == 1:
        return {
            "claim_id": f"RX_{n}0",
            "contract_id": 11,
            "claim_type": 1,
            "delivered_on": OCTOBER,
        }
    return {
        "claim_id": f"CL_{n}",
        "contract_id": n,
        "amount": Decimal(n),
        "date_of_loss": f"1{n % 9}.03.202{n % 4}",
    }


def transaction(n: int) -> dict:
    """Return overrides for transaction n.

    A third are duplicates with a null contract and digest, and a third share one contract and day.
    """
    if n % 3 == 0:
        return {"contract_source_system_id": None, "nse_id": None}
    overrides = {
        "source_system_id": str(n),
        "system_timestamp": EARLIER + timedelta(days=1),
        "conformed_value": 1e4 + n,
    }
    return overrides | {"contract_source_system_id": 11 if n % 3 == 1 else n}


SKEWED_ROW_FACTORIES = {
    "bronze_claim": claim,
    "bronze_contract": lambda n: {"contract_id": n if n % 3 else -1},
    "bronze_nse_id": lambda n: {
        "claim_id": f"CL_{n}",
        "digest": str(n) if n % 3 else "shared",
    },
    "digest_responses": lambda n: {
        "request_id": n,
        "claim_id": f"U_{n}" if n % 3 else "U",
        "http_status": 200 + n % 2,
    },
    "silver_transaction": transaction,
    "contract_terms": lambda n: {"terms_id": n, "contract_id": n if n % 3 else 11},
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("skewed")
    for name, make_row in SKEWED_ROW_FACTORIES.items():
        (base_dir / f"{name}.parquet").mkdir()
        for part in range(FILES):
            rows = [make_row(n) for n in range(part, ROWS, FILES)]
            pq.write_table(
                make_arrow_table(name, rows),
                base_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(base_dir)


@pytest.fixture(autouse=True)
def at_scale(configure):
    configure(
        LARGE_SCALE_CONF
        | {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )


def assert_no_task_skew(spark, workload):
    stages = measure_shuffle_rows_per_task(spark, workload)
    assert any(map(any, stages))
    for rows_per_task in stages:
        balanced_row_count = sum(rows_per_task) / max(len(rows_per_task), 16)
        assert (
            max(rows_per_task) < balanced_row_count + HOT_KEY_ROW_COUNT / 2
        ), rows_per_task


# These reports either have no equivalent SQL, or their SQL would cross join all rows within a group.
SKEW_CHECK_ONLY_JOBS = [
    "approx_digest_membership",
    "claim_anomaly_scores",
    "claim_severity_model",
    "contract_peak_three_day_loss",
    "linked_claim_groups",
    "silver_load_audit",
    "suspected_duplicate_claims",
]
SKEW_AND_RESULT_CHECK_JOBS = [
    "audit_sample_claims",
    "bronze_silver_control_totals",
    "claim_frequency_by_exposure",
    "claim_movements",
    "claims_contract_as_of",
    "claims_latest_version",
    "claims_outside_cover",
    "contract_cover_spans",
    "contract_loss_ratios",
    "contract_loss_summary",
    "contract_running_loss",
    "contract_version_history",
    "delivery_quality_report",
    "digest_backlog_counts",
    "digest_integrity_audit",
    "digest_lookup_failures",
    "excess_of_loss_recoveries",
    "largest_claims_per_contract",
    "merge_key_collisions",
    "orphan_claims",
    "primary_key_violations",
    "reporting_lag_percentiles",
    "silver_merge_dry_run",
    "silver_transactions",
    "transaction_totals_cube",
    "unprocessed_claim_ids",
]


@pytest.mark.parametrize("name", SKEW_CHECK_ONLY_JOBS + SKEW_AND_RESULT_CHECK_JOBS)
def test_report_avoids_task_skew(spark, skewed_dir, name):
    report, results = REPORTS[name], []
    kwargs = get_run_time_kwargs(report)
    assert_no_task_skew(
        spark,
        lambda: results.append(
            materialize(report(spark, skewed_dir, **kwargs), "result")
        ),
    )
    if name in SKEW_AND_RESULT_CHECK_JOBS:
        assert_same_rows(results[0], run_sql(skewed_dir, get_equivalent_sql(report)))


SILVER_JOBS = {
    "insert": lambda bronze, target, _: silver.load_silver(bronze, target, F.lit(NOW)),
    "deduplicated": lambda bronze, target, quarantine: silver.load_silver_deduplicated(
        bronze, target, quarantine, F.lit(NOW)
    ),
    "upsert": lambda bronze, target, _: silver.upsert_silver(
        bronze, target, F.lit(NOW)
    ),
    "backfill": lambda bronze, target, _: repairs.backfill_digests(
        target, bronze.claims, bronze.digests
    ),
    "remove superseded": lambda _, target, __: repairs.remove_superseded(target),
}


@pytest.mark.parametrize("name", SILVER_JOBS)
def test_silver_job_avoids_task_skew_and_matches_broadcast_result(
    spark, configure, table, skewed_dir, name
):
    bronze = silver.BronzeInputs(
        *read_tables(
            spark, skewed_dir, "bronze_claim", "bronze_contract", "bronze_nse_id"
        )
    )
    for table_name in ("shuffled", "broadcast"):
        table(table_name).append(read_table(spark, skewed_dir, "silver_transaction"))

    assert_no_task_skew(
        spark, lambda: SILVER_JOBS[name](bronze, table("shuffled"), table("quarantine"))
    )

    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert (
        SILVER_JOBS[name](bronze, table("broadcast"), table("quarantine"))
        >= HOT_KEY_ROW_COUNT - 1000
    )
    assert_same_rows(table("shuffled").read(), table("broadcast").read())


def test_duplicate_contract_fan_out_is_distributed_across_tasks(spark):
    contracts = spark.range(200_000).selectExpr(
        "'K3' as source_system", "10L as contract_id"
    )
    df = conform(
        make_df(spark, "bronze_claim", [{}]),
        contracts,
        make_df(spark, "bronze_nse_id", [{}]),
        F.lit(NOW),
    )
    rows_per_task = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 200_000 and max(rows_per_task) < 20_000


def test_repeat_rows_shuffles_only_high_fan_out_rows(spark):
    repeated_df = repeat_rows(
        spark.range(3000), F.expr("if(id = 0, 40960, 2)"), spread=True
    )
    assert (
        sum(map(sum, measure_shuffle_rows_per_task(spark, lambda: repeated_df))) == 10
    )
    assert repeated_df.count() == 40960 + 2 * 2999


def test_hundreds_of_hot_keys_are_all_salted(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    df = spark.range(0, 1_500_000, numPartitions=16).selectExpr(
        "id % 300 as k", "id % 7 as other"
    )
    hot_keys = HotKeys(df, ["other"], ["k"])
    salt_counts = Counter(hot_keys.hashes.values())
    assert (
        salt_counts.total(),
        salt_counts[16] + salt_counts[64],
        salt_counts[1024],
    ) == (300, 293, 7)
    rows_per_task = measure_shuffle_rows_per_task(
        spark, lambda: lookup_join(df, spark.range(300).toDF("k"), ["k"], hot=hot_keys)
    )[-1]
    assert max(rows_per_task) < 2 * sum(rows_per_task) / 200


def test_replay_and_purge_avoid_task_skew(spark, configure, table, skewed_dir):
    # Make each delivery exceed the AQE advisory partition size, as it would on a cluster.
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    bronze = silver.BronzeInputs(
        *read_tables(
            spark, skewed_dir, "bronze_claim", "bronze_contract", "bronze_nse_id"
        )
    )
    assert_no_task_skew(
        spark, lambda: silver.replay_deliveries(bronze, table("silver"))
    )
    assert table("silver").read().count() == ROWS
    table("claims").append(bronze.claims)
    table("digests").append(bronze.digests)
    tables = retention.PurgeTargets(*map(table, retention.PurgeTargets._fields))
    assert_no_task_skew(
        spark, lambda: retention.purge_expired(tables, table("record"), NOW)
    )
    assert table("silver").read().count() == 0


def test_digest_loads_avoid_task_skew(spark, table, skewed_dir):
    claims, responses = read_tables(
        spark, skewed_dir, "bronze_claim", "digest_responses"
    )
    table().append(read_table(spark, skewed_dir, "bronze_nse_id"))
    assert_no_task_skew(
        spark, lambda: digests.load_digests(claims, table(), F.lit(NOW))
    )
    assert_no_task_skew(
        spark, lambda: digests.load_responses(responses, table(), F.lit(NOW))
    )


def test_hot_key_in_single_partition_is_salted_by_another_column(spark, configure):
    configure(LARGE_SCALE_CONF)
    df = spark.range(ROWS, numPartitions=1).selectExpr(
        "id", "if(id % 10 = 0, id, 1) as key"
    )
    joined_df = lookup_join(
        df,
        spark.range(ROWS).selectExpr("id as key", "-id as found"),
        ["key"],
        spread_by="id",
    )
    assert (
        max(map(max, measure_shuffle_rows_per_task(spark, lambda: joined_df)))
        < HOT_KEY_ROW_COUNT
    )
    assert joined_df.filter("found = -key").count() == ROWS
