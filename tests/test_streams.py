"""Tests for the streaming jobs, including checkpoint recovery after a crash before a commit."""

import json
import os
from dataclasses import asdict, replace
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimstrata.cli import main
from claimstrata.jobs.gold import read_gold
from claimstrata.operators.bloom import MIN_PREFILTER_BYTES
from claimstrata.settings import Settings
from claimstrata.streaming.run import Stream
from tests import plain
from tests.comparing import assert_same_rows
from tests.crashing import crash_at_commit
from tests.measuring import LARGE_SCALE_CONF, measure_shuffle_rows_per_task
from tests.samples import (
    APRIL,
    CLAIM_HEADER,
    CLAIM_LINE,
    EARLIER,
    JANUARY,
    JULY,
    make_arrow_table,
    make_df,
    write_text_folder,
)

LANDING_SOURCES = {
    "bronze_claim": "claim_landing",
    "bronze_contract": "contract_landing",
    "silver_transaction": "silver_landing",
}


@pytest.fixture
def stream(spark, tmp_path):
    names = [
        *LANDING_SOURCES.values(),
        "claim_files",
        "contract_table",
        "digests",
        "silver",
        "streams",
        "purge_record",
    ]
    for name in names:
        (tmp_path / name).mkdir()
    return lambda name: Stream(
        spark, Settings(**{setting: str(tmp_path / setting) for setting in names}), name
    )


@pytest.fixture
def land(tmp_path):
    file_ids = count()
    return lambda name, *rows: pq.write_table(
        make_arrow_table(name, rows),
        tmp_path / LANDING_SOURCES[name] / f"{next(file_ids)}",
    )


def process_available_data(stream, crashing_at=None, after=False):
    """Process all available input, first simulating a crash at commit `crashing_at` if it is given."""
    if crashing_at:
        with crash_at_commit(crashing_at, after), pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            stream.start().awaitTermination()
    stream.start().awaitTermination()


def test_each_file_is_ingested_exactly_once(stream):
    ingest_stream = stream("claim_files")
    input_dir = Path(ingest_stream.settings.claim_files)
    # Synthetic files with a blank line, a truncated line and an unparseable amount.
    write_text_folder(
        input_dir,
        a=[CLAIM_HEADER, CLAIM_LINE, CLAIM_LINE, "", "cut,off"],
        header_only=[CLAIM_HEADER],
    )
    process_available_data(ingest_stream, crashing_at=2)
    write_text_folder(input_dir, b=[CLAIM_HEADER, CLAIM_LINE.replace("10.5", "much")])
    process_available_data(ingest_stream, crashing_at=3)
    expected_ledger = [
        ("a", 4, 2, 2, Decimal(21)),
        ("header_only", 0, 0, 0, Decimal(0)),
        ("b", 1, 1, 0, Decimal(0)),
    ]
    assert_same_rows(ingest_stream.own_table("ledger").read(), expected_ledger)
    assert_same_rows(
        ingest_stream.own_table("claims").read().groupBy("file_name").count(),
        [("a", 2), ("b", 1)],
    )
    assert_same_rows(
        ingest_stream.own_table("quarantine").read(), [("a", ""), ("a", "cut,off")]
    )


def test_file_with_old_modification_time_is_not_skipped(stream, land, tmp_path):
    ingest_stream = stream("claim_files")
    digest_stream = stream("digests")
    for i in range(2):
        write_text_folder(
            tmp_path / "claim_files", **{str(i): [CLAIM_HEADER, CLAIM_LINE]}
        )
        land("bronze_claim", {"claim_id": f"CL_{i}"})
        mtime = (EARLIER - timedelta(days=365 * i)).timestamp()
        for dir_name in ("claim_files", "claim_landing"):
            os.utime(tmp_path / dir_name / str(i), (mtime, mtime))
        process_available_data(ingest_stream)
        process_available_data(digest_stream)
    assert (
        ingest_stream.own_table("claims").read().count(),
        digest_stream.table("digests").read().count(),
    ) == (2, 2)


def test_each_claim_id_gets_exactly_one_digest(spark, stream, land):
    digest_stream = stream("digests")
    digest_stream.table("digests").append(make_df(spark, "bronze_nse_id", [{}]))
    land("bronze_claim", {}, {"claim_id": "CL_2"}, {"claim_id": "CL_2"})
    process_available_data(digest_stream, crashing_at=1, after=True)
    land("bronze_claim", {"claim_id": None})
    process_available_data(digest_stream)
    land("bronze_claim", {"claim_id": "CL_2"}, {"claim_id": "CL_3"})
    process_available_data(digest_stream)
    expected = [
        ("CL_1", "d1"),
        ("CL_2", plain.md4("CL_2")),
        ("CL_3", plain.md4("CL_3")),
    ]
    assert_same_rows(
        digest_stream.table("digests").read().select("claim_id", "digest"), expected
    )


def test_deliveries_within_micro_batch_are_merged_in_order(spark, stream, land):
    silver_stream = stream("silver")
    silver_stream.table("contract_table").append(
        make_df(spark, "bronze_contract", [{}])
    )
    silver_stream.table("digests").append(make_df(spark, "bronze_nse_id", [{}]))
    land(
        "bronze_claim",
        {"amount": 2, "delivered_on": APRIL},
        {"amount": 2, "delivered_on": APRIL, "claim_id": None},
    )
    land("bronze_claim", {"amount": 1}, {"amount": 1}, {"amount": 1, "claim_id": None})
    process_available_data(silver_stream, crashing_at=2)
    stored_df = (
        silver_stream.table("silver")
        .read()
        .select("source_system_id", "conformed_value")
    )
    assert_same_rows(stored_df, [("1", 1.0), ("1", 1.0), (None, 1.0), (None, 2.0)])


def test_large_delivery_does_not_shuffle_unrelated_digests(
    spark, configure, stream, land
):
    configure(LARGE_SCALE_CONF | {MIN_PREFILTER_BYTES[0]: "0"})
    silver_stream = stream("silver")
    ids = [f"CL_{i}" for i in range(12_000)]
    silver_stream.table("contract_table").append(
        make_df(spark, "bronze_contract", [{}])
    )
    silver_stream.table("digests").append(
        make_df(
            spark, "bronze_nse_id", [{"claim_id": claim_id} for claim_id in ids]
        ).coalesce(1)
    )
    land("bronze_claim", *({"claim_id": claim_id} for claim_id in ids[:4000]))
    assert max(
        map(
            sum,
            measure_shuffle_rows_per_task(
                spark, lambda: process_available_data(silver_stream)
            ),
        )
    ) < len(ids)
    assert_same_rows(
        silver_stream.table("silver").read().groupBy("nse_id").count(), [("d1", 4000)]
    )


def test_batch_writes_are_visible_to_running_stream(spark, stream, land):
    silver_stream = replace(stream("silver"), every="0 seconds")
    silver_stream.table("contract_table").append(make_df(spark, "bronze_contract", []))
    silver_stream.table("digests").append(make_df(spark, "bronze_nse_id", []))
    land("bronze_claim", {})
    query = silver_stream.start()
    try:
        query.processAllAvailable()
        silver_stream.table("contract_table").append(
            make_df(spark, "bronze_contract", [{}])
        )
        silver_stream.table("digests").append(make_df(spark, "bronze_nse_id", [{}]))
        silver_stream.table("silver").append(
            make_df(
                spark, "silver_transaction", [{"source_system_id": "2", "nse_id": "d2"}]
            )
        )
        land(
            "bronze_claim",
            {"delivered_on": APRIL},
            {"delivered_on": APRIL, "claim_id": "CL_2"},
        )
        query.processAllAvailable()
    finally:
        query.stop()
    stored_df = (
        silver_stream.table("silver")
        .read()
        .select("source_system_id", "contract_source_system_id", "nse_id")
    )
    assert_same_rows(stored_df, [("1", None, None), ("1", 10, "d1"), ("2", 10, "d2")])


def test_gold_appends_are_partitioned_by_utc_load_date(spark, stream, land):
    gold_stream = stream("gold")
    land(
        "silver_transaction",
        {"system_timestamp": datetime(2024, 6, 30, 23, 30, tzinfo=UTC)},
    )
    process_available_data(gold_stream)
    land("silver_transaction", {}, {})
    process_available_data(gold_stream)
    process_available_data(gold_stream)
    partition_values = read_gold(spark, gold_stream.own_path("published")).select(
        "year", "month", "day"
    )
    assert_same_rows(partition_values, [(2024, 6, 30), (2024, 1, 2), (2024, 1, 2)])


def test_dedup_drops_duplicates_and_keeps_restatements(stream, land):
    dedup_stream = stream("claim_dedup")
    land("bronze_claim", {}, {}, {"amount": None})
    process_available_data(dedup_stream, crashing_at=1, after=True)
    land(
        "bronze_claim",
        {"delivered_on": JULY},
        {"amount": None},
        {"amount": 11},
        {"amount": 11},
    )
    process_available_data(dedup_stream, crashing_at=1)
    assert_same_rows(
        dedup_stream.own_table("claims").read().select("amount"),
        [(Decimal(10),), (None,), (Decimal(11),)],
    )
    assert "RocksDB" in Path(dedup_stream.checkpoint, "offsets", "0").read_text()
    assert "RocksDB" not in dedup_stream.spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_late_arriving_contract_version_does_not_overwrite_newer_version(stream, land):
    contract_stream = stream("current_contracts")
    land(
        "bronze_contract",
        {"contract_type": None, "delivered_on": APRIL},
        {"contract_id": 11},
        {"contract_id": None},
    )
    process_available_data(contract_stream)
    land(
        "bronze_contract",
        {},
        {"contract_id": 11, "contract_type": "Pool", "delivered_on": JULY},
    )
    process_available_data(contract_stream, crashing_at=1)
    stored_df = (
        contract_stream.own_table("contracts")
        .read()
        .select("contract_id", "contract_type", "delivered_on")
    )
    assert_same_rows(stored_df, [(10, None, APRIL), (11, "Pool", JULY)])


@pytest.mark.parametrize("one_batch", [True, False])
def test_late_claims_are_counted_separately_regardless_of_batching(
    stream, land, one_batch
):
    totals_stream = stream("daily_totals")
    first_timestamps = [
        "01.01.2020 00:00",
        "31.12.2023 12:00",
        "06.01.2024 00:00",
        None,
    ]
    land(
        "bronze_claim",
        *({"creation_date": timestamp} for timestamp in first_timestamps),
    )
    if not one_batch:
        process_available_data(totals_stream, crashing_at=1, after=True)
    second_timestamps = ["01.12.2023 12:00", "01.12.2023 11:59", "01.01.2020 00:00"]
    land(
        "bronze_claim",
        *(
            {"creation_date": timestamp, "delivered_on": APRIL}
            for timestamp in second_timestamps
        ),
    )
    process_available_data(totals_stream)
    stored_df = (
        totals_stream.own_table("totals")
        .read()
        .select("creation_day", "on_time_rows", "late_rows", "late_amount")
    )
    expected = [
        (date(2020, 1, 1), 1, 1, 10),
        (date(2023, 12, 1), 1, 1, 10),
        (date(2023, 12, 31), 1, 0, 0),
    ]
    assert_same_rows(stored_df, expected)


def test_claim_waits_up_to_100_days_for_matching_contract(stream, land):
    match_stream = stream("contract_match")
    deadline = JANUARY + timedelta(days=100)

    def read_matches():
        return (
            match_stream.own_table("matches")
            .read()
            .select("contract_id", "contract_seen_on", "match_status")
        )

    land("bronze_contract", {"contract_id": 1}, {"contract_id": 1})
    land(
        "bronze_claim",
        *({"contract_id": contract_id} for contract_id in (1, 2, 2, 3, 4, None)),
    )
    process_available_data(match_stream)
    immediate_rows = [(1, JANUARY, "immediate"), (None, None, "unmatched")]
    assert_same_rows(read_matches(), immediate_rows)

    after_deadline = deadline + timedelta(days=1)
    land(
        "bronze_contract",
        {"contract_id": 2, "delivered_on": deadline},
        {"contract_id": 3, "delivered_on": after_deadline},
    )
    land("bronze_claim", {"contract_id": 5, "delivered_on": JULY})
    process_available_data(match_stream, crashing_at=4)
    delayed_rows = [
        (2, deadline, "waited"),
        (2, deadline, "waited"),
        (3, None, "unmatched"),
        (4, None, "unmatched"),
    ]
    assert_same_rows(read_matches(), immediate_rows + delayed_rows)

    assert [match_stream.finish() for _ in range(2)] == [1, 0]
    assert_same_rows(
        read_matches(), [*immediate_rows, *delayed_rows, (5, None, "unmatched")]
    )


def test_contract_update_emits_expired_claims_and_cli_finish_flushes_pending(
    spark, stream, land, tmp_path
):
    match_stream = stream("contract_match")
    land("bronze_contract", {})
    land("bronze_claim", {"contract_id": 1}, {"contract_id": 2, "delivered_on": JULY})
    process_available_data(match_stream)
    land("bronze_contract", {"contract_type": "Pool", "delivered_on": JULY})
    process_available_data(match_stream)
    assert_same_rows(
        match_stream.own_table("matches").read().select("contract_id", "match_status"),
        [(1, "unmatched")],
    )

    lines = (
        f"{name} = {json.dumps(value)}\n"
        for name, value in asdict(match_stream.settings).items()
        if value
    )
    (tmp_path / "settings.toml").write_text("".join(lines))
    assert (
        main(
            [
                "stream",
                "contract_match",
                "--finish",
                "--settings",
                str(tmp_path / "settings.toml"),
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        match_stream.own_table("matches").read().select("contract_id"), [(1,), (2,)]
    )


def test_stream_does_not_reingest_purged_claims(spark, stream, land):
    digest_stream = stream("digests")
    digest_stream.table("purge_record").append(
        spark.sql("select '1' as claim_number, timestamp'2022' as last_created")
    )
    land("bronze_claim", {}, {"claim_id": "CL_2"})
    process_available_data(digest_stream)
    assert_same_rows(
        digest_stream.table("digests").read().select("claim_id"), [("CL_2",)]
    )


@pytest.mark.parametrize("loads_in_first_batch", [1, 3])
def test_alert_is_raised_once_and_only_after_complete_load(
    stream, land, loads_in_first_batch
):
    alert_stream = stream("loss_alerts")
    loads = [
        [200_000.0, -150_000.0],
        [50_000.0, None],
        [-90_000.0],
        [95_000.0],
        [1e7, float("inf")],
    ]
    load_times = [EARLIER + timedelta(days=i) for i in range(len(loads))]
    for i, (values, load_time) in enumerate(zip(loads, load_times), start=1):
        land(
            "silver_transaction",
            *(
                {"conformed_value": value, "system_timestamp": load_time}
                for value in values
            ),
        )
        if i == loads_in_first_batch:
            process_available_data(alert_stream)
    process_available_data(alert_stream, crashing_at=2)
    expected = [(10, 100_000, load_times[1], 100_000, 4)]
    expected += [
        (10, threshold, load_times[4], 10_105_000, 8)
        for threshold in (1_000_000, 10_000_000)
    ]
    assert_same_rows(alert_stream.own_table("alerts").read(), expected)
    assert_same_rows(
        alert_stream.own_table("balances").read(), [(10, 10_105_000, 8, 10_105_000)]
    )


def test_unknown_stream_is_rejected(stream):
    with pytest.raises(ValueError, match="unknown stream"):
        stream("platinum").start()
