"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimstrata.plans.sketches import claims as sketches
from claimstrata.plans.sketches.membership import approx_digest_membership
from tests.comparing import assert_same_rows

LABELS = {1: "Private", 2: "Corporate"}


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def claims(data_dir):
    return pq.read_table(f"{data_dir}/bronze_claim.parquet").to_pylist()


def test_distinct_counts_are_accurate_and_reproducible_from_stored_sketches(
    spark, data_dir, claims, tmp_path
):
    ids_by_delivery = {}
    for claim in claims:
        ids_by_delivery.setdefault(
            (claim["source_system"], claim["delivered_on"]), []
        ).append(claim["claim_id"])
    result = sketches.approx_distinct_claims(
        spark, data_dir, str(tmp_path / "sketches")
    )
    estimates = result.collect()
    assert Counter(row[:2] for row in estimates) == Counter(ids_by_delivery.keys())
    for system, day, row_count, delivery_estimate, cumulative_estimate in estimates:
        cumulative_ids = set().union(
            *(
                ids
                for key, ids in ids_by_delivery.items()
                if key[0] == system and key[1] <= day
            )
        )
        assert row_count == len(ids_by_delivery[system, day])
        assert delivery_estimate == pytest.approx(
            len(set(ids_by_delivery[system, day]) - {None}), rel=0.03
        )
        assert cumulative_estimate == pytest.approx(
            len(cumulative_ids - {None}), rel=0.03
        )
    assert_same_rows(
        sketches.estimate_distinct_ids_to_date(
            spark.read.parquet(str(tmp_path / "sketches"))
        ),
        result,
    )


def test_quantile_estimates_are_within_rank_error(spark, data_dir, claims):
    amounts = {}
    for claim in claims:
        if claim["amount"] is not None:
            amounts.setdefault(LABELS.get(claim["claim_type"], "Unknown"), []).append(
                claim["amount"]
            )
    estimates = sketches.approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == 4 * len(amounts)
    for label, per_mille, row_count, estimate in estimates:
        assert row_count == len(amounts[label]) and estimate in amounts[label]
        assert (
            sum(amount < estimate for amount in amounts[label])
            <= (per_mille / 1000 + 0.0005) * row_count + 1
        )
        assert (
            sum(amount <= estimate for amount in amounts[label])
            >= (per_mille / 1000 - 0.0005) * row_count - 1
        )


def test_heavy_hitters_include_frequent_contracts_and_exclude_rare_ones(
    spark, data_dir, claims
):
    key_counts = Counter(
        (claim["contract_source_system"], claim["contract_id"]) for claim in claims
    )
    key_counts = Counter(
        {key: row_count for key, row_count in key_counts.items() if None not in key}
    )
    total = key_counts.total()
    heavy_hitters = {
        row[:2]: row
        for row in sketches.approx_heavy_contracts(spark, data_dir).collect()
    }
    assert {
        key for key, row_count in key_counts.items() if row_count >= 0.005 * total
    } <= heavy_hitters.keys()
    for key, row in heavy_hitters.items():
        assert key_counts[key] >= 0.004 * total and row.total_rows == total
        assert row.estimated_rows == pytest.approx(key_counts[key], abs=0.001 * total)


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    row_count = 1_000_000
    claims = spark.range(0, row_count, numPartitions=8).selectExpr(
        "'K3' as contract_source_system",
        "case when id % 1000 < 5 then -1 when id % 10000 >= 9961 then -2 else id end as contract_id",
        "1 as claim_type",
        f"cast(id * 7919 % {row_count} as decimal(16,5)) as amount",
    )
    ((_, contract_id, estimate, _),) = sketches.find_heavy_hitter_contracts(
        claims, 0.0045
    ).collect()
    assert contract_id == -1 and estimate == pytest.approx(
        0.005 * row_count, abs=0.001 * row_count
    )
    for row in sketches.estimate_amount_quantiles(claims, [500, 999]).collect():
        assert (
            abs(row.amount_estimate - Decimal(row.per_mille * row_count // 1000))
            <= 0.0005 * row_count
        )


def test_membership_filter_has_no_false_negatives(spark, data_dir, claims, tmp_path):
    stored_ids = set(
        pq.read_table(f"{data_dir}/bronze_nse_id.parquet")["claim_id"].to_pylist()
    )
    ids = {claim["claim_id"] for claim in claims} - {None}
    results = approx_digest_membership(
        spark, data_dir, str(tmp_path / "filter")
    ).collect()
    assert sorted(row.claim_id for row in results) == sorted(ids)
    positive_ids = {row.claim_id for row in results if row.maybe_stored}
    assert (
        ids & stored_ids <= positive_ids
        and len(positive_ids - stored_ids) <= 0.005 * len(ids - stored_ids) + 1
    )
    assert (
        sum(path.stat().st_size for path in Path(tmp_path).rglob("*.parquet"))
        <= 3 * len(stored_ids) + 10_000
    )
