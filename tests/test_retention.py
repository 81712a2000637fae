"""Tests for purging claims that are past their retention period."""

import os
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimstrata.jobs.compaction import compact
from claimstrata.jobs.retention import (
    PurgeTargets,
    purge_expired,
    exclude_purged_claims,
)
from tests.comparing import assert_same_rows
from tests.crashing import Crash, crash_at_commit
from tests.measuring import LARGE_SCALE_CONF, measure_shuffle_bytes
from tests.samples import make_df

CUTOFF = datetime(2022, 1, 1, tzinfo=UTC)
CREATED = datetime(2021, 3, 5, 8, 15, tzinfo=UTC)
RETAINED_CLAIMS = [
    {"claim_id": "CL_2", "creation_date": "01.01.2022 00:00"},
    {"claim_id": "CL_3"},
    {"claim_id": "RX_3", "creation_date": None},
    {"claim_id": "CL_4"},
    {"claim_id": "PENDING"},
    {"claim_id": None},
]
RETAINED_DIGESTS = [{"claim_id": "CL_01"}, {"claim_id": "CL_4"}]
RETAINED_SILVER_ROWS = [
    {"source_system_id": "4", "creation_date": "2023-01-01 00:00:00"},
    {"source_system_id": ""},
]
EXPECTED_AUDIT_ROWS = [
    ("1", datetime(2021, 12, 31, 23, 59, tzinfo=UTC), 3, 2, 1),
    ("5", CREATED, 0, 0, 1),
]


@pytest.fixture
def tables(spark, table):
    expired_claims = [
        {},
        {},
        {"claim_id": "RX_1", "contract_id": 11, "creation_date": "31.12.2021 23:59"},
    ]
    table("claims").append(
        make_df(spark, "bronze_claim", RETAINED_CLAIMS + expired_claims)
    )
    table("digests").append(
        make_df(spark, "bronze_nse_id", [*RETAINED_DIGESTS, {}, {"claim_id": "U1"}])
    )
    table("silver").append(
        make_df(
            spark,
            "silver_transaction",
            [*RETAINED_SILVER_ROWS, {}, {"source_system_id": "5"}],
        )
    )
    compact(table("silver"))
    return lambda: PurgeTargets(*map(table, PurgeTargets._fields))


@pytest.mark.parametrize("commit", [1, 3, 4])
def test_purge_resumed_after_crash_produces_same_tables_and_audit_log(
    spark, table, tables, commit
):
    with crash_at_commit(commit), pytest.raises(Crash):
        purge_expired(tables(), table("record"), CUTOFF)
    assert [purge_expired(tables(), table("record"), CUTOFF) for _ in range(2)] == [
        2 * (commit == 1),
        0,
    ]
    assert_same_rows(table("record").read().drop("purge"), EXPECTED_AUDIT_ROWS)
    retained = {
        "bronze_claim": RETAINED_CLAIMS,
        "bronze_nse_id": RETAINED_DIGESTS,
        "silver_transaction": RETAINED_SILVER_ROWS,
    }
    for target, (name, rows) in zip(tables(), retained.items()):
        assert_same_rows(spark.read.parquet(target.path), make_df(spark, name, rows))


def test_deleting_unreferenced_files_physically_removes_purged_rows(
    table, tables, tmp_path
):
    def read_ids_from_silver_files():
        files = [
            path for path in (tmp_path / "silver").rglob("part-*") if path.is_file()
        ]
        return {
            source_id
            for path in files
            for source_id in pq.ParquetFile(path).read()["source_system_id"].to_pylist()
        }

    purge_expired(tables(), table("record"), CUTOFF)
    assert read_ids_from_silver_files() == {"", "1", "4", "5"}
    purge_expired(tables(), table("record"), CUTOFF, erase=os.remove)
    assert read_ids_from_silver_files() == {"", "4"}


def test_purge_does_not_shuffle_payload_columns(spark, configure, table, tables):
    configure(LARGE_SCALE_CONF)
    # Long, high-entropy synthetic digests account for nearly all of the table's size.
    long_digest = F.concat(
        *(F.sha2(F.concat("claim_id", F.lit(f"/{part}")), 512) for part in range(4))
    )
    ids = make_df(
        spark, "bronze_nse_id", [{"claim_id": f"CL_{number}"} for number in range(5000)]
    )
    digests = ids.withColumn("digest", long_digest).coalesce(1)
    table("digests").overwrite(digests)
    table_bytes = sum(table("digests").data_files().values())
    assert (
        measure_shuffle_bytes(
            spark, lambda: purge_expired(tables(), table("record"), CUTOFF)
        )
        < table_bytes / 5
    )
    assert_same_rows(
        table("digests").read(), digests.filter("claim_id not in ('CL_1', 'CL_5')")
    )


def test_newer_claim_can_reuse_purged_claim_number(spark, table, tables):
    purge_expired(tables(), table("record"), CUTOFF)
    newer_claim = {"creation_date": "01.01.2024 00:00"}
    incoming = make_df(
        spark, "bronze_claim", [{}, {"creation_date": None}, newer_claim]
    )
    table("claims").append(exclude_purged_claims(incoming, table("record").read()))
    assert purge_expired(tables(), table("record"), CUTOFF) == 0
    assert_same_rows(
        table("claims").read(),
        make_df(spark, "bronze_claim", [*RETAINED_CLAIMS, newer_claim]),
    )
