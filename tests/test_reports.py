"""Tests for reports using hand-computed examples and parameters other than the defaults in their SQL."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from claimstrata.plans.losses.development import (
    compare_actual_to_expected,
    project_chain_ladder,
)
from claimstrata.plans.losses.lags import compute_lag_distribution
from claimstrata.plans.losses.layers import compute_layer_recoveries
from claimstrata.plans.quality.deliveries import (
    compute_amount_drift,
    draw_stratified_sample,
)
from claimstrata.plans.quality.formats import (
    suggest_date_repairs,
    profile_value_patterns,
)
from claimstrata.plans.reconciliation.cover import (
    merge_coverage_periods,
    find_uncovered_claims,
)
from claimstrata.plans.reconciliation.duplicates import (
    group_linked_claims,
    find_near_duplicates,
)
from claimstrata.plans.reconciliation.orphans import find_contract_typo_matches
from tests.comparing import assert_same_rows
from tests.samples import APRIL, JANUARY, JULY, NOW, make_df


def format_day_offset(days_into_2021):
    return f"{date(2021, 1, 1) + timedelta(days=days_into_2021):%d.%m.%Y}"


@pytest.mark.parametrize("apart", [0, 1, 5])
def test_near_duplicates_match_pairwise_comparison(spark, apart):
    rng = random.Random(apart)
    entries = {(f"CL_{rng.randrange(8)}", rng.randrange(90)) for _ in range(70)}
    rows = [
        {"claim_id": claim_id, "date_of_loss": format_day_offset(day)}
        for claim_id, day in entries
    ]
    claims = make_df(spark, "bronze_claim", rows * 2)
    expected = []
    for claim_id, day in entries:
        if matches := {
            other_id
            for other_id, other_day in entries
            if other_id != claim_id and abs(other_day - day) <= apart
        }:
            expected.append(
                (
                    date(2021, 1, 1) + timedelta(days=day),
                    claim_id,
                    len(matches),
                    min(matches),
                )
            )
    assert_same_rows(
        find_near_duplicates(claims, apart).drop(
            "contract_source_system", "contract_id", "amount"
        ),
        expected,
    )


def test_claim_links_are_transitive_across_link_types_and_contracts(spark):
    rows = [
        ("CL_1", 10, 5),
        ("RX_1", 10, 6),
        ("U_2", 10, 6),
        ("U_2", 11, 7),
        ("A_3", 11, 7),
    ]
    rows += [("X_1", 12, 5), ("Z_8", 10, 0), ("Z_9", 10, 0), ("Y_1", None, 5)]
    claims = make_df(
        spark,
        "bronze_claim",
        [dict(zip(("claim_id", "contract_id", "amount"), row)) for row in rows],
    )
    linked = [(claim_id, "A_3", 4) for claim_id in ("CL_1", "RX_1", "U_2", "A_3")]
    singletons = [(claim_id, claim_id, 1) for claim_id in ("X_1", "Z_8", "Z_9", "Y_1")]
    assert_same_rows(group_linked_claims(claims), linked + singletons)


def test_typo_matches_allow_single_digit_edits_but_not_transpositions(spark):
    contracts = [
        {"contract_id": contract_id}
        for contract_id in (124, 1223, 13, 23, 132, 1, 12345)
    ]
    contracts += [{"contract_id": 125, "source_system": "k3"}]
    claims = make_df(spark, "bronze_claim", [{"contract_id": 123}, {"contract_id": 13}])
    matches = find_contract_typo_matches(
        claims, make_df(spark, "bronze_contract", contracts)
    )
    assert_same_rows(
        matches, [("K3", 123, contract_id, 4) for contract_id in (124, 1223, 13, 23)]
    )


def test_adjacent_coverage_periods_merge_and_uncovered_claims_are_classified(spark):
    periods = [(10, 19), (20, 29), (12, 13), (40, 45), (60, 50)]
    contracts = [
        {
            "insured_period_from": format_day_offset(start),
            "insured_period_to": format_day_offset(end),
        }
        for start, end in periods
    ]
    contracts = make_df(spark, "bronze_contract", contracts)
    spans = [
        (1, date(2021, 1, 11), date(2021, 1, 30), None),
        (2, date(2021, 2, 10), date(2021, 2, 15), 10),
    ]
    assert_same_rows(
        merge_coverage_periods(contracts), [("K3", 10, *span) for span in spans]
    )

    claims = make_df(
        spark,
        "bronze_claim",
        [
            {"date_of_loss": format_day_offset(day)}
            for day in (7, 10, 25, 31, 39, 45, 55)
        ],
    )
    uncovered = find_uncovered_claims(claims, contracts).select(
        "placement", "days_outside"
    )
    assert_same_rows(
        uncovered, [("before", 3), ("between", 2), ("between", 1), ("after", 10)]
    )


@pytest.fixture
def steady_pattern(spark):
    """Return transactions where each 2024 loss quarter reports 100, 50 and 30 at lags of 0, 1 and 2 quarters."""
    quarters = [f"{2024 + index // 4}-{index % 4 * 3 + 1:02}-01" for index in range(6)]
    rows = [
        {
            "business_date": quarters[loss_index],
            "creation_date": f"{quarters[loss_index + lag]} 00:00:00",
            "conformed_value": value,
        }
        for loss_index in range(4)
        for lag, value in enumerate((100.0, 50.0, 30.0))
    ]
    return make_df(spark, "silver_transaction", rows)


def test_chain_ladder_reproduces_constant_development_pattern(steady_pattern):
    projection = project_chain_ladder(steady_pattern, date(2024, 12, 31)).drop(
        "transaction_type", "loss_quarter"
    )
    assert_same_rows(
        projection,
        [(180, 1.0, 180.0), (180, 1.0, 180.0), (150, 1.2, 180.0), (100, 1.8, 180.0)],
    )


def test_backtest_projects_only_elapsed_quarters(steady_pattern):
    result = compare_actual_to_expected(
        steady_pattern, date(2024, 9, 30), date(2024, 12, 31)
    )
    expected = [(180, 180.0, 180, 1.0), (150, 180.0, 180, 1.0), (100, 150.0, 150, 1.0)]
    assert_same_rows(result.drop("transaction_type", "loss_quarter"), expected)
    with pytest.raises(ValueError, match="earlier quarter"):
        compare_actual_to_expected(
            steady_pattern, date(2024, 10, 1), date(2024, 12, 31)
        )


def test_layer_pays_each_claim_once_up_to_annual_aggregate_limit(spark):
    losses = [
        ("a", 100, "2021-01-01"),
        ("b", 130, "2021-02-01"),
        ("b", 130, "2021-02-01"),
        ("c", 900, "2021-03-01"),
    ]
    losses += [
        ("d", 120, "2021-04-01"),
        ("e", 110, "2021-05-01"),
        ("f", 101, "2022-01-01"),
    ]
    rows = [
        dict(zip(("source_system_id", "conformed_value", "business_date"), loss))
        for loss in losses
    ]
    recoveries = compute_layer_recoveries(
        make_df(spark, "silver_transaction", rows),
        retention=100,
        limit=50,
        reinstatements=1,
    )
    assert_same_rows(
        recoveries,
        [(10, 2021, 4, 110, 100, date(2021, 4, 1)), (10, 2022, 1, 1, 1, None)],
    )


@pytest.mark.parametrize(
    ("rows", "claims_and_losses"),
    [
        (
            [
                {},
                {
                    "transaction_direction": "REINSURANCE",
                    "conformed_value": 45.0,
                    "business_date": "2023-05-05",
                },
            ],
            [(2021, 1, 20), (2023, 1, 35)],
        ),
        (
            [{"source_system_id": source_id} for source_id in ("", "", None, None)],
            [(2021, 2, 40)],
        ),
        (
            [
                {"source_system_id": "", "conformed_value": value}
                for value in (15.0, 16.0)
            ],
            [(2021, 2, 11)],
        ),
        (
            [
                {},
                {
                    "conformed_value": 12.0,
                    "business_date": "2022-01-01",
                    "system_timestamp": NOW,
                },
            ],
            [(2022, 1, 2)],
        ),
        ([{}, {"conformed_value": 10.0, "system_timestamp": NOW}], []),
    ],
    ids=[
        "two prefixes",
        "copies without ids",
        "two losses without ids",
        "restated down",
        "restated below the layer",
    ],
)
def test_layer_recoveries_deduplicate_transactions_by_claim(
    spark, rows, claims_and_losses
):
    silver = make_df(
        spark, "silver_transaction", [{"conformed_value": 30.0} | row for row in rows]
    )
    recoveries = compute_layer_recoveries(
        silver, retention=10, limit=40, reinstatements=2
    )
    assert_same_rows(
        recoveries.select("loss_year", "claims", "layer_loss"), claims_and_losses
    )


def test_lag_percentiles_match_numpy(spark):
    lags = random.Random(5).choices(range(200), k=101)
    rows = [
        {
            "date_of_loss": format_day_offset(0),
            "creation_date": f"{format_day_offset(lag)} 23:59",
        }
        for lag in (*lags, -1)
    ]
    percentiles = (0, 7, 29, 57, 100)
    (row,) = compute_lag_distribution(
        make_df(spark, "bronze_claim", rows), percentiles
    ).collect()
    assert row[2:] == pytest.approx(
        (len(lags), np.mean(lags), max(lags), *np.percentile(lags, percentiles))
    )


def test_amount_drift_flags_delivery_in_cents(spark):
    rng = random.Random(6)
    rows = [
        {
            "amount": Decimal(round(rng.lognormvariate(8, 1.5)) * multiplier),
            "delivered_on": day,
        }
        for day, multiplier in ((JANUARY, 1), (APRIL, 1), (JULY, 100))
        for _ in range(500)
    ]
    drift = compute_amount_drift(make_df(spark, "bronze_claim", rows)).select(
        "delivered_on", "earlier_rows", "shifted"
    )
    assert_same_rows(
        drift, [(JANUARY, 0, None), (APRIL, 500, False), (JULY, 1000, True)]
    )


def test_larger_audit_sample_extends_smaller_sample_with_same_seed(spark):
    claims = make_df(
        spark,
        "bronze_claim",
        [{"claim_id": f"CL_{number % 50}"} for number in range(80)],
    )
    small, large, reseeded = (
        draw_stratified_sample(claims, *args).sort("draw_no").collect()
        for args in zip((3, 5, 3), "aab")
    )
    assert (
        [row.claim_id for row in small]
        == [row.claim_id for row in large[:3]]
        != [row.claim_id for row in reseeded]
    )
    assert sum(row.weight for row in large) == 50


def test_value_patterns_preserve_short_runs_and_separators(spark):
    ids = ("CL_1234567", "RX_" + "7" * 5000, "cl 12é", "", None)
    patterns = profile_value_patterns(
        make_df(spark, "bronze_claim", [{"claim_id": text} for text in ids]),
        ["claim_id"],
    )
    assert_same_rows(
        patterns.select("shape", "claim_rows"),
        [("AA_9+", 2), ("aa 99é", 1), ("", 1), (None, 1)],
    )


def test_only_unambiguous_dates_are_repaired(spark):
    # Synthetic misformatted variants of 1 February 2021, followed by ambiguous or invalid dates.
    repairs = dict.fromkeys(("1.2.2021", "2021-02-01", " 01.02.2021 "), "01.02.2021")
    repairs |= dict.fromkeys(("01.02.21", "30.2.2021", "02/01/2021", "not known"))
    claims = make_df(
        spark,
        "bronze_claim",
        [{"date_of_loss": text} for text in (*repairs, "01.02.2021", None)],
    )
    assert_same_rows(
        suggest_date_repairs(claims).select("text", "repaired"), repairs.items()
    )
