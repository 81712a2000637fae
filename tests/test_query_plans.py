"""Tests for the query plan properties needed to perform well at scale."""

import re

import pytest

from claimstrata.reports import REPORTS
from claimstrata.sources.declarations import CLAIM
from tests.measuring import LARGE_SCALE_CONF


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(name):
        REPORTS[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_conform_scans_each_table_once_with_column_pruning(plan):
    plan_text = plan("silver_transactions")
    scans = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    ]
    claim_columns = [name for name in CLAIM.names if name != "source_system"]
    assert scans == [
        claim_columns,
        ["source_system", "contract_id"],
        ["claim_id", "digest"],
    ]
    assert "Python" not in plan_text


def test_only_small_lookups_are_broadcast(plan, configure):
    assert "SortMergeJoin" not in plan("silver_transactions")
    configure(LARGE_SCALE_CONF)
    assert "Broadcast" not in plan("silver_transactions")


def test_ids_are_deduplicated_before_vectorized_hashing(plan):
    plan_text = plan("claim_id_digests")
    assert (
        plan_text.index("ArrowEvalPython") < plan_text.index("Exchange")
        and "BatchEvalPython" not in plan_text
    )


@pytest.mark.parametrize(
    "name",
    [
        "largest_claims_per_contract",
        "audit_sample_claims",
        "suspected_duplicate_claims",
    ],
)
def test_rank_limits_apply_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


def test_filters_are_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(conformed_value,0.0\)",
        plan("largest_claims_per_contract"),
    )


def test_filter_on_parsed_column_does_not_repeat_parsing(plan):
    assert plan("loss_development_triangle").count("RLIKE(business_date") == 1


def test_ordered_preview_avoids_global_sort(plan):
    plan_text = plan("show_digests")
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text
