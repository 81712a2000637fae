"""Tests for loading and repairing the silver table."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimstrata.jobs.repairs import backfill_digests, remove_superseded
from claimstrata.jobs.silver import (
    BronzeInputs,
    load_silver,
    load_silver_deduplicated,
    replay_deliveries,
    upsert_silver,
)
from claimstrata.operators.conform import conform
from claimstrata.sources.scratch import materialize
from claimstrata.sources.stored import LoadId
from claimstrata.sources.tables import read_table, read_tables
from tests.comparing import assert_same_rows
from tests.crashing import Crash, crash_at_commit
from tests.measuring import LARGE_SCALE_CONF, measure_shuffle_rows_per_task
from tests.samples import APRIL, JANUARY, JULY, NOW, make_df

KEY_VALUE_COLUMNS = ["source_system_id", "contract_source_system_id", "conformed_value"]


def create_bronze_tables(spark, claims, contracts=({},), digests=({},)):
    names = ("bronze_claim", "bronze_contract", "bronze_nse_id")
    return BronzeInputs(
        *(
            make_df(spark, name, list(rows))
            for name, rows in zip(names, (claims, contracts, digests))
        )
    )


def test_load_silver_applies_all_mapping_rules(spark, table):
    fields = (
        "claim_id",
        "contract_source_system",
        "contract_id",
        "claim_type",
        "date_of_loss",
        "amount",
    )
    claims = [
        ("CL_1", "K3", 10, 2, "01.02.2021", Decimal("10.5")),
        ("RX_2", "K3", 10, 1, "28.02.2020", 20),
        ("CX_3", "K3", 11, None, "29.02.2020", 30),
        ("CL_4", "K4", 10, 99, "31.12.2019", 40),
        ("U_5", "K3", 77, 1, "15.06.2018", 50),
        ("RX_CL6", "K3", 11, 2, "2021-02-01", 60),
        ("RX_1", "K3", 10, 2, "01.02.2021", 70),
    ]
    contracts = [{}, {"contract_id": 11, "contract_type": None}]
    digests = [
        {"claim_id": claim[0], "digest": f"of {claim[0]}"}
        for claim in claims
        if claim[0] != "U_5"
    ]
    load_silver(
        create_bronze_tables(
            spark, [dict(zip(fields, claim)) for claim in claims], contracts, digests
        ),
        table(),
        F.lit(NOW),
    )
    expected = [
        (10, "1", "Corporate", "COINSURANCE", 10.5, "2021-02-01", "of CL_1"),
        (10, "2", "Private", "REINSURANCE", 20.0, "2020-02-28", "of RX_2"),
        (11, "3", "Unknown", None, 30.0, "2020-02-29", "of CX_3"),
        (None, "4", "Unknown", "COINSURANCE", 40.0, "2019-12-31", "of CL_4"),
        (None, "5", "Private", None, 50.0, "2018-06-15", None),
        (11, "6", "Corporate", "COINSURANCE", 60.0, None, "of RX_CL6"),
        (10, "1", "Corporate", "REINSURANCE", 70.0, "2021-02-01", "of RX_1"),
    ]
    assert_same_rows(
        table().read(),
        [("Europe 3", *row, "2021-03-05 08:15:00", NOW, nse) for *row, nse in expected],
    )


def test_conform_accepts_uppercase_column_names_and_inferred_types(spark):
    claims, contracts, digests = create_bronze_tables(spark, [{}])
    inferred_dfs = [
        df.withColumn("contract_id", F.col("contract_id").cast("int"))
        for df in (claims, contracts)
    ]
    uppercase_dfs = [df.toDF(*map(str.upper, df.columns)) for df in inferred_dfs]
    assert_same_rows(
        conform(*uppercase_dfs, digests, F.lit(NOW)),
        conform(claims, contracts, digests, F.lit(NOW)),
    )


def test_duplicate_contracts_fan_out_claims_and_null_join_keys_do_not_match(
    spark, table
):
    inputs = create_bronze_tables(
        spark,
        [{}, {}, {"contract_id": None}],
        [{}, {}, {}, {"contract_id": None}, {"contract_id": None}],
    )
    assert load_silver(inputs, table(), F.lit(NOW)) == 7


def test_restatement_is_ignored_and_late_arriving_contract_adds_second_row(
    spark, table
):
    load_silver(create_bronze_tables(spark, [{}], contracts=[]), table(), F.lit(NOW))
    assert (
        load_silver(
            create_bronze_tables(spark, [{"amount": 20}], contracts=[]),
            table(),
            F.lit(NOW),
        )
        == 0
    )
    assert (
        load_silver(create_bronze_tables(spark, [{"amount": 30}]), table(), F.lit(NOW))
        == 1
    )
    assert_same_rows(
        table().read().select(KEY_VALUE_COLUMNS), [("1", None, 10.0), ("1", 10, 30.0)]
    )


def test_rows_with_null_claim_id_are_appended_once_per_load_id(spark, table):
    inputs = create_bronze_tables(spark, [{}, {"claim_id": None}])
    assert [
        load_silver(inputs, table(), F.lit(NOW), LoadId(run))
        for run in ("one", "one", "two")
    ] == [2, 0, 1]


def test_small_load_avoids_full_shuffle_of_existing_tables(
    spark, configure, table, medium_dir
):
    claims, *lookups = read_tables(
        spark, medium_dir, "bronze_claim", "bronze_contract", "bronze_nse_id"
    )
    inputs = BronzeInputs(
        materialize(claims.orderBy(F.hash("claim_id")).limit(200), "delivery"), *lookups
    )
    configure(LARGE_SCALE_CONF)

    def count_shuffled_rows(name):
        table(name).append(read_table(spark, medium_dir, "silver_transaction"))
        return sum(
            map(
                sum,
                measure_shuffle_rows_per_task(
                    spark, lambda: load_silver(inputs, table(name), F.lit(NOW))
                ),
            )
        )

    unfiltered_count = count_shuffled_rows("whole")
    configure({"spark.claimstrata.filter.minTableBytes": "0"})
    assert count_shuffled_rows("narrowed") < unfiltered_count / 4
    assert_same_rows(table("narrowed").read(), table("whole").read())


CLAIM_VERSIONS = [
    {"amount": 30, "delivered_on": JANUARY},
    {"amount": None, "delivered_on": JANUARY},
    {"amount": 20, "delivered_on": JANUARY},
    {"amount": 6, "delivered_on": APRIL},
    {"amount": 5, "delivered_on": APRIL},
    {"claim_id": "CL_2", "amount": 1},
    {"claim_id": None},
]
EXISTING_SILVER_ROWS = [
    {"source_system_id": "2"},
    {"source_system_id": "2"},
    {"source_system_id": None},
]


def test_deduplicated_load_inserts_earliest_row_idempotently(spark, table):
    table().append(make_df(spark, "silver_transaction", EXISTING_SILVER_ROWS))
    inputs = create_bronze_tables(spark, CLAIM_VERSIONS, [{}, {}])
    assert [
        load_silver_deduplicated(inputs, table(), table("aside"), F.now())
        for _ in range(2)
    ] == [1, 0]
    expected = [("1", 10, 20.0), ("2", 10, 10.0), ("2", 10, 10.0), (None, 10, 10.0)]
    assert_same_rows(table().read().select(KEY_VALUE_COLUMNS), expected)
    assert_same_rows(
        table("aside").read().select(KEY_VALUE_COLUMNS), [(None, 10, 10.0)] * 2
    )


def test_upsert_keeps_latest_row_and_is_idempotent(spark, table):
    table().append(make_df(spark, "silver_transaction", EXISTING_SILVER_ROWS))
    for expected_key_count in (2, 0):
        assert (
            upsert_silver(
                create_bronze_tables(spark, CLAIM_VERSIONS, [{}, {}]),
                table(),
                F.lit(NOW),
            )
            == expected_key_count
        )
        assert_same_rows(
            table().read().select(KEY_VALUE_COLUMNS),
            [("1", 10, 5.0), ("2", 10, 1.0), (None, 10, 10.0)],
        )


def test_incremental_upsert_conforms_only_new_deliveries_and_claims_of_new_contracts(
    spark, table
):
    claims = [{}, {"claim_id": "CL_2"}, {"claim_id": "CL_3", "contract_id": 11}]
    contracts = [{}]

    def append_and_upsert(new_claims=(), new_contracts=()):
        claims.extend(new_claims)
        contracts.extend(new_contracts)
        return upsert_silver(
            create_bronze_tables(spark, claims, contracts), table(), F.now()
        )

    assert append_and_upsert() == 3
    assert append_and_upsert([{"amount": 30, "delivered_on": JULY}]) == 1
    assert (
        append_and_upsert(new_contracts=[{"contract_id": 11, "delivered_on": JULY}])
        == 1
    )
    # An out-of-order delivery must not overwrite data from a newer one.
    assert append_and_upsert([{"amount": 20, "delivered_on": APRIL}]) == 1
    expected = [("1", 10, 30.0), ("2", 10, 10.0), ("3", None, 10.0), ("3", 11, 10.0)]
    assert_same_rows(table().read().select(KEY_VALUE_COLUMNS), expected)


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_crashed_replay_resumes_without_lost_or_duplicate_rows(spark, table, commit):
    days = [JANUARY, APRIL, JULY]
    claims = [
        {"claim_id": claim_id, "delivered_on": day}
        for day in days
        for claim_id in ("CL_1", None)
    ]
    inputs = create_bronze_tables(spark, claims, [{"delivered_on": APRIL}])
    with crash_at_commit(commit), pytest.raises(Crash):
        replay_deliveries(inputs, table())
    assert replay_deliveries(inputs, table()) == days[commit - 1 :]

    jan_ts, apr_ts, jul_ts = (
        datetime(day.year, day.month, day.day, tzinfo=UTC) for day in days
    )
    expected = [
        ("1", None, jan_ts),
        (None, None, jan_ts),
        ("1", 10, apr_ts),
        (None, 10, apr_ts),
        (None, 10, jul_ts),
    ]
    assert_same_rows(
        table().read().select(*KEY_VALUE_COLUMNS[:2], "system_timestamp"), expected
    )


def test_digest_is_backfilled_only_from_unambiguous_claim(spark, table):
    ids = [
        ("CL_1", 10),
        ("RX_1", 11),
        ("CL_2", 10),
        ("RX_2", 10),
        ("CL_3", None),
        ("PENDING", 10),
    ]
    claims = [
        {"claim_id": claim_id, "contract_id": contract_id}
        for claim_id, contract_id in ids
    ]
    digests = [
        {"claim_id": claim_id, "digest": claim_id}
        for claim_id, _ in ids
        if claim_id != "RX_2"
    ]
    inputs = create_bronze_tables(spark, claims, digests=digests)
    backfill_cases = [
        ("1", 10, None, "CL_1"),
        ("1", 10, None, "CL_1"),
        ("1", 10, "kept", "kept"),
        ("1", None, None, None),
        ("2", 10, None, None),
        ("3", None, None, "CL_3"),
        ("3", 10, None, None),
        ("", 10, None, None),
    ]
    columns = [*KEY_VALUE_COLUMNS[:2], "nse_id"]
    table().append(
        make_df(
            spark,
            "silver_transaction",
            [dict(zip(columns, row)) for row in backfill_cases],
        )
    )
    assert [
        backfill_digests(table(), inputs.claims, inputs.digests) for _ in range(2)
    ] == [3, 0]
    assert_same_rows(
        table().read().select(columns), [(*row[:2], row[3]) for row in backfill_cases]
    )


def test_remove_superseded_deletes_only_older_rows_without_contract(spark, table):
    no_contract = {"contract_source_system_id": None}
    retained = [
        {"system_timestamp": NOW},
        {"system_timestamp": NOW, "source_system_id": ""},
        {},
    ]
    overrides = (
        {"system_timestamp": NOW},
        {"transaction_direction": None},
        {"source_system_id": ""},
    )
    retained += [no_contract | override for override in overrides]
    table().append(
        make_df(spark, "silver_transaction", [*retained, no_contract, no_contract])
    )
    assert [remove_superseded(table()) for _ in range(2)] == [2, 0]
    assert_same_rows(table().read(), make_df(spark, "silver_transaction", retained))
