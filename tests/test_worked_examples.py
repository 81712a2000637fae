"""Hand-calculated test case for each report, covering ties, nulls and boundary values. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from claimstrata.reports import REPORTS
from tests.comparing import assert_same_rows
from tests.samples import (
    APRIL,
    CLAIM_HEADER,
    EARLIER,
    JANUARY,
    JULY,
    NOW,
    OCTOBER,
    write_data_folder,
)

KEY = ("CS", "CL_1", "K3", 10)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: REPORTS[name](
        spark, write_data_folder(tmp_path, **tables)
    )


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def test_latest_version_takes_all_values_from_one_row(report):
    claims = rows(
        "delivered_on amount claim_type",
        (JANUARY, 99, 1),
        (APRIL, None, 2),
        (APRIL, 5, None),
        (APRIL, 4, 2),
    )
    actual = report(
        "claims_latest_version", bronze_claim=[*claims, {"contract_id": None}]
    )
    assert_same_rows(
        actual, [(*KEY, None, "01.02.2021", 5, "05.03.2021 08:15", APRIL, JANUARY, 4)]
    )


def test_claim_movements_sum_to_latest_amount(report):
    claims = rows(
        "delivered_on amount",
        (JANUARY, 5),
        (JANUARY, 8),
        (APRIL, None),
        (JULY, None),
        (OCTOBER, 3),
    )
    actual = report("claim_movements", bronze_claim=[*claims, {"claim_id": None}])
    expected = [
        (JANUARY, 8, None, "new", 8),
        (APRIL, None, 8, "restated", -8),
        (JULY, None, None, "unchanged", 0),
    ]
    assert_same_rows(
        actual, [(*KEY, *row) for row in (*expected, (OCTOBER, 3, None, "restated", 3))]
    )


def test_reverting_contract_terms_creates_new_version(report):
    states = (
        (JANUARY, None),
        (APRIL, None),
        (JULY, None),
        (JULY, "Pool"),
        (OCTOBER, None),
    )
    actual = report(
        "contract_version_history",
        bronze_contract=rows("delivered_on contract_type", *states),
    )
    expected = [
        (1, None, JANUARY, JULY),
        (2, "Pool", JULY, OCTOBER),
        (3, None, OCTOBER, None),
    ]
    assert_same_rows(
        actual.select("version_no", "contract_type", "valid_from", "valid_to"), expected
    )


def test_orphan_claims_get_first_matching_reason(report):
    claim_values = (
        ("K3", 10, 1),
        (None, 10, 2),
        (" k3", 10, 3),
        (" k3", 10, 3),
        ("K3", 11, None),
        ("K3", 12, 4),
    )
    claims = rows("contract_source_system contract_id amount", *claim_values)
    contracts = [{}, {"source_system": None, "contract_id": 11}]
    actual = report("orphan_claims", bronze_claim=claims, bronze_contract=contracts)
    expected = [
        (None, 10, "incomplete_key", 1, 2),
        (" k3", 10, "system_spelling", 2, 6),
    ]
    expected += [("K3", 11, "other_system", 1, None), ("K3", 12, "unknown_id", 1, 4)]
    assert_same_rows(actual, [(*row, JANUARY) for row in expected])


def test_merge_keys_collide_on_claim_number_with_unmatched_contracts_grouped_as_null(
    report,
):
    known = (
        ("CL_1", 10, JANUARY),
        ("cl_1", 10, JANUARY),
        ("cl_1", 10, JULY),
        ("RX_1", 10, APRIL),
        ("CL_01", 10, APRIL),
    )
    claims = rows(
        "claim_id contract_id delivered_on",
        *known,
        ("A", 77, JULY),
        ("B", None, JULY),
        (None, 10, JULY),
    )
    actual = report(
        "merge_key_collisions", bronze_claim=claims, bronze_contract=[{}, {}]
    )
    assert_same_rows(
        actual,
        [("1", 10, 3, "CL_1", "cl_1", JANUARY, 1), ("", None, 2, "A", "B", JULY, 0)],
    )


def test_control_totals_show_join_fanout_from_duplicate_contracts(report):
    claims = rows(
        "claim_id contract_id amount",
        ("CL_1", 10, 5),
        ("CL_2", 77, 7),
        (None, 10, None),
    )
    actual = report(
        "bronze_silver_control_totals",
        bronze_claim=claims,
        bronze_contract=[{}] * 3,
        bronze_nse_id=[{}],
    )
    assert_same_rows(actual, [(JANUARY, "CS", 3, 12, 7, 22, 2, 1, 2)])


def test_cube_distinguishes_subtotals_from_null_dimensions(report):
    silver = rows(
        "transaction_direction conformed_value", ("COINSURANCE", 0.000005), (None, 1e11)
    )
    actual = report("transaction_totals_cube", silver_transaction=silver).filter(
        "rolled_up in (0, 2, 7)"
    )
    tiny = Decimal("0.00001")
    expected = [
        (0, "Corporate", "COINSURANCE", 2021, 1, 1, tiny, tiny),
        (0, "Corporate", None, 2021, 1, 1, None, None),
    ]
    expected += [
        (2, "Corporate", None, 2021, 2, 1, tiny, tiny),
        (7, None, None, None, 2, 1, tiny, tiny),
    ]
    assert_same_rows(actual, expected)


def test_contracts_with_equal_losses_share_a_rank(report):
    columns = "contract_source_system_id source_system_id transaction_direction conformed_value business_date"
    first = (1, "1", "COINSURANCE", 7.0, "2021-02-01"), (
        1,
        None,
        "REINSURANCE",
        -2.0,
        "2021-02-30",
    )
    others = (
        (2, "1", None, 5.0, None),
        (3, "1", None, float("nan"), None),
        (None, "1", None, 9.0, None),
    )
    actual = report(
        "contract_loss_summary", silver_transaction=rows(columns, *first, *others)
    )
    day = date(2021, 2, 1)
    expected = [
        (1, 2, 1, 5, 7, -2, day, day, 1),
        (2, 1, 1, 5, 0, 0, None, None, 1),
        (3, 1, 1, 0, 0, 0, None, None, 3),
    ]
    assert_same_rows(actual, expected)


def test_trailing_year_window_includes_364_preceding_days(report):
    losses = (
        ("2021-01-01", 100.0),
        ("2021-12-31", 10.0),
        ("2021-12-31", None),
        ("2022-01-01", -1.0),
        ("2021-2-1", 5.0),
    )
    actual = report(
        "contract_running_loss",
        silver_transaction=rows("business_date conformed_value", *losses),
    )
    expected = [(100, 100, 100), (10, 110, 110), (0, 110, 110), (-1, 109, 9)]
    assert_same_rows(
        actual.select("loss_value", "loss_to_date", "trailing_year_loss"), expected
    )


def test_peak_three_day_loss_breaks_ties_by_earliest_date(report):
    losses = (
        ("2021-02-27", 4.0),
        ("2021-03-01", 3.0),
        ("2021-03-01", 3.0),
        ("2021-03-02", 4.0),
        ("2021-02-28", -9.0),
    )
    actual = report(
        "contract_peak_three_day_loss",
        silver_transaction=rows("business_date conformed_value", *losses),
    )
    assert_same_rows(actual, [(10, date(2021, 2, 27), 10, 3)])


def test_exposure_uses_latest_insured_period_with_inclusive_bounds(report):
    amended = {
        "insured_period_from": "31.01.2021",
        "insured_period_to": "05.02.2021",
        "delivered_on": APRIL,
    }
    contracts = [{}, amended, {"contract_id": 11, "insured_period_to": "31.12.2020"}]
    losses = (
        ("A", "05.02.2021"),
        ("A", "01.02.2021"),
        ("B", "06.02.2021"),
        (None, "31.01.2021"),
    )
    claims = rows("claim_id date_of_loss", *losses)
    actual = report(
        "claim_frequency_by_exposure", bronze_claim=claims, bronze_contract=contracts
    )
    assert_same_rows(
        actual,
        [
            ("Direct", date(2021, 1, 1), 1, 1, 0, 0.0),
            ("Direct", date(2021, 2, 1), 1, 5, 1, 73.0),
        ],
    )


def test_delivery_quality_counts_rows_over_100_days_old_as_late(report):
    on_time = {"creation_date": "27.09.2023 00:00", "date_of_loss": "27.09.2023"}
    late = {
        "creation_date": "26.09.2023 23:59",
        "date_of_loss": "27.09.2023",
        "amount": 0,
        "claim_type": 3,
    }
    null_fields = dict.fromkeys(
        ("claim_id", "claim_type", "amount", "date_of_loss", "creation_date")
    )
    actual = report(
        "delivery_quality_report",
        bronze_claim=[on_time, late, null_fields, null_fields],
    )
    assert_same_rows(actual, [(JANUARY, "CS", 4, 2, 1, 3, 3, 2, 2, 1, 1)])


def test_digest_backlog_total_counts_distinct_claim_ids(report):
    claims = rows(
        "claim_id delivered_on",
        ("CL_1", JANUARY),
        ("CL_1", APRIL),
        ("cl_1", APRIL),
        (None, JULY),
    )
    actual = report(
        "digest_backlog_counts",
        bronze_claim=claims,
        bronze_nse_id=[{}, {"claim_id": "gone"}],
    )
    expected = [
        (JANUARY, 1, 0, 1, 1, 0),
        (APRIL, 2, 0, 2, 1, 1),
        (JULY, 1, 1, 0, 0, 0),
        (None, 4, 1, 2, 1, 1),
    ]
    assert_same_rows(actual, expected)


def test_digest_audit_reports_multiple_findings_and_does_not_flag_empty_digests_as_shared(
    report,
):
    digests = rows(
        "claim_id digest",
        ("sound", "0" * 32),
        ("A", "A" * 32),
        ("B", "A" * 32),
        ("C", ""),
        ("D", ""),
    )
    digests.append(
        {
            "claim_id": "gone",
            "digest": "1" * 32,
            "digest_enc": None,
            "stored_timestamp": NOW,
        }
    )
    claims = [{"claim_id": claim_id} for claim_id in ("sound", *"AABCD")]
    actual = report(
        "digest_integrity_audit", bronze_claim=claims, bronze_nse_id=digests
    ).drop("digest")
    expected = [(name, "malformed_digest") for name in "ABCD"] + [
        (name, "shared_digest") for name in "AB"
    ]
    expected += [
        ("gone", finding)
        for finding in ("unexpected_labels", "processed_before_stored", "no_claim")
    ]
    assert_same_rows(actual, expected)


def test_service_health_counts_calls_by_utc_date_and_first_matching_error(report):
    calls = [
        {"stored_timestamp": "2024-01-03T00:30:00+01:00"},
        {"http_status": None, "attempt": 2},
    ]
    calls += [
        {"http_status": 503, "response_body": "<html>"},
        {"response_body": "{}"},
        {"stored_timestamp": "soon"},
    ]
    actual = report("digest_service_health", digest_responses=calls)
    assert_same_rows(
        actual,
        [
            (date(2024, 1, 2), 4, 1, 1, 1, 0, 1, 0, 0.25),
            (None, 1, 0, 0, 0, 0, 0, 1, 0.0),
        ],
    )


def test_load_audit_classifies_rows_as_new_duplicate_reloaded_or_missing_key(report):
    no_contract = {"contract_source_system_id": None, "nse_id": None}
    first_load = [{}, {}, no_contract, {"source_system_id": None}]
    second_load = [row | {"system_timestamp": NOW} for row in first_load[2:]]
    actual = report("silver_load_audit", silver_transaction=first_load + second_load)
    assert_same_rows(
        actual, [(EARLIER, 4, 2, 1, 0, 1, 1, 1), (NOW, 2, 0, 0, 1, 1, 1, 1)]
    )


def test_primary_key_violations_include_null_keys_and_count_exact_duplicates_as_one_variant(
    report,
):
    claims = [
        {"claim_id": None},
        {"claim_id": None, "delivered_on": APRIL},
        {},
        {"claim_id": "cl_1"},
    ]
    actual = report(
        "primary_key_violations",
        bronze_claim=claims,
        bronze_contract=[{}, {}, {"contract_type": None}],
    )
    expected = [
        ("bronze_claim", "CS", None, "K3", 10, 2, 2, 1),
        ("bronze_contract", "K3", None, None, 10, 3, 1, 2),
    ]
    assert_same_rows(actual, expected)


def test_inferred_types_widen_at_32_and_64_bit_limits(report):
    lines = (
        ("a", 1, CLAIM_HEADER),
        ("a", 2, f'{2**31 - 1},{2**31},{2**63},"1.5",1., 1,,-{2**31}'),
        ("a", 3, "x,y"),
    )
    lines += ("b", 1, CLAIM_HEADER), ("b", 2, "0.5,1,1,1,1,1,1,1")
    actual = report(
        "csv_inferred_types", claim_lines=rows("file_name line_no line_text", *lines)
    )
    file_types = [
        "int",
        "bigint",
        "double",
        "double",
        "string",
        "string",
        "string",
        "int",
    ]
    feed_types = [
        "double",
        "bigint",
        "double",
        "double",
        "string",
        "string",
        "int",
        "int",
    ]
    expected = [
        ("claim", "a", i, int(i == 7), *types)
        for i, types in enumerate(zip(file_types, feed_types), start=1)
    ]
    assert_same_rows(actual.filter("file_name = 'a'"), expected)


def test_loss_ratio_uses_latest_claim_version_and_terms(report):
    silver = [
        {"conformed_value": 90.0},
        {"conformed_value": 30.0, "system_timestamp": NOW},
    ]
    other_claims = ("2", -5.0, "2021-12-31"), ("3", 7.0, "2024-01-01")
    silver += rows("source_system_id conformed_value business_date", *other_claims)
    terms_values = (
        (9, 2021, JANUARY, 1),
        (2, 2021, APRIL, 50),
        (1, 2021, APRIL, 70),
        (3, 2022, JANUARY, 5),
    )
    terms = rows(
        "terms_id cover_year agreed_on premium",
        *terms_values,
        (4, 2022, APRIL, None),
        (5, 2023, APRIL, 0),
    )
    actual = report(
        "contract_loss_ratios", silver_transaction=silver * 2, contract_terms=terms
    )
    expected = [
        (2021, 50, 2, 25, 0.5),
        (2022, None, 0, 0, None),
        (2023, 0, 0, 0, None),
        (2024, None, 1, 7, None),
    ]
    assert_same_rows(actual, [(10, *row) for row in expected])
