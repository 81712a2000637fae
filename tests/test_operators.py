"""Tests for the general-purpose operators against reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from claimstrata.operators import bloom
from claimstrata.operators.components import connected_components
from claimstrata.operators.grouping import (
    max_row_per_key,
    min_row_per_key,
    find_duplicate_candidates,
)
from claimstrata.operators.joins import HotKeys, as_of_join, lookup_join, repeat_rows
from claimstrata.operators.preview import preview
from claimstrata.operators.ranking import with_descending_rank
from claimstrata.sources.scratch import materialize
from tests import plain
from tests.comparing import assert_same_rows
from tests.measuring import LARGE_SCALE_CONF, measure_shuffle_rows_per_task


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    return spark.range(0, 18_000, numPartitions=64).selectExpr(
        "case id % 3 when 0 then 0 when 1 then id end as k"
    )


@pytest.mark.parametrize("null_safe", [[], ["k"]])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(
    spark, configure, lopsided, how, null_safe
):
    configure(LARGE_SCALE_CONF)
    lookup = spark.createDataFrame(
        [(0, "hot"), (None, "none"), (1, "cold"), (2, "unused")], "k bigint, v string"
    )
    join_condition = (
        lopsided.k.eqNullSafe(lookup.k) if null_safe else lopsided.k == lookup.k
    )
    expected = lopsided.join(lookup, join_condition, how).drop(lookup.k)
    assert_same_rows(lookup_join(lopsided, lookup, ["k"], how, null_safe), expected)


def test_salting_reduces_join_skew(spark, configure, lopsided):
    configure(LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "32"})
    lookup = spark.range(1000).selectExpr("id as k", "id as v")
    assert (
        max(
            map(
                max,
                measure_shuffle_rows_per_task(
                    spark, lambda: lopsided.join(lookup, "k", "left")
                ),
            )
        )
        > 6000
    )
    assert (
        max(
            map(
                max,
                measure_shuffle_rows_per_task(
                    spark, lambda: lookup_join(lopsided, lookup, ["k"])
                ),
            )
        )
        < 2000
    )


def test_hot_keys_are_detected_only_in_large_tables(configure, lopsided):
    assert HotKeys(lopsided, ["k"]).hashes == {}
    configure(LARGE_SCALE_CONF)
    assert len(HotKeys(lopsided, ["k"]).hashes) == 2


def test_join_keys_match_across_types_and_column_name_case(spark, configure, lopsided):
    configure(LARGE_SCALE_CONF)
    int_lookup = spark.createDataFrame([(0,), (1,)], "K int")
    assert lookup_join(lopsided, int_lookup, ["k"], "semi").count() == 6001


def test_as_of_join_selects_latest_version_at_or_before_event_time(spark):
    df = spark.createDataFrame(
        [(1, at) for at in (4, 5, 6, 7, 9)] + [(2, 9), (None, 9)], "k int, at int"
    )
    versions = spark.createDataFrame([(1, 5), (1, 7), (None, 1)], "k int, since int")
    expected = [
        (1, 4, None),
        (1, 5, 5),
        (1, 6, 5),
        (1, 7, 7),
        (1, 9, 7),
        (2, 9, None),
        (None, 9, None),
    ]
    assert_same_rows(as_of_join(df, versions, ["k"], "at", "since"), expected)


def test_repeat_rows_handles_chunk_boundaries(spark):
    counts = [1, 2, 4095, 4096, 4097, 10_000]
    repeated = repeat_rows(
        spark.createDataFrame([(n,) for n in counts], "n bigint"), F.col("n")
    )
    assert_same_rows(repeated.groupBy("n").count(), zip(counts, counts))


def test_min_and_max_row_per_key_take_all_columns_from_one_row(spark):
    versions = [(None, 1, None), (None, 1, "a"), (None, None, "z"), (None, 2, None)]
    df = spark.createDataFrame(versions, "k int, a int, b string")
    assert_same_rows(
        max_row_per_key(df, ["k"], ["a", "b"], F.count("*").alias("n")),
        [(None, 2, None, 4)],
    )
    assert_same_rows(min_row_per_key(df, ["k"], ["a", "b"]), [(None, 1, "a")])


def test_find_duplicate_candidates_keeps_all_duplicates_including_null_keys(lopsided):
    assert_same_rows(
        find_duplicate_candidates(lopsided, ["k"]).groupBy("k").count(),
        [(0, 6000), (None, 6000)],
    )


def test_descending_rank_handles_ties_across_many_buckets(spark):
    rng = random.Random(1)
    values = [rng.choice([0, 0, rng.randrange(-3000, 3000)]) for _ in range(6000)]
    ranked = with_descending_rank(
        spark.createDataFrame([(value,) for value in values], "v int"), "v", "rank"
    )
    descending = sorted(values, reverse=True)
    assert_same_rows(ranked, [(value, descending.index(value) + 1) for value in values])


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(300)] + [
        ("hub", f"leaf {n}") for n in range(200)
    ]
    edges += [
        (str(rng.randrange(400)), str(rng.randrange(400))) for _ in range(200)
    ] + [("loop", "loop")]
    labels = connected_components(
        spark.createDataFrame(edges, "left string, right string")
    )
    actual = {
        frozenset(members)
        for _, members in labels.groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    }
    assert actual == plain.find_components(edges)
    assert labels.count() == sum(map(len, actual))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    blocks = materialize(
        bloom.build_bloom_filter(
            spark.range(20_000), ["id"], bloom.estimate_block_count(20_000)
        ),
        "filter",
    )
    positives = bloom.probe_bloom_filter(
        spark.range(60_000), ["id"], blocks, "maybe"
    ).filter("maybe")
    assert positives.filter("id < 20000").count() == 20_000
    assert positives.filter("id >= 20000").count() < 120


def test_batch_key_filter_prefilters_only_within_size_limits(spark, configure):
    large = materialize(
        spark.range(100_000).selectExpr("nullif(id, 5) as id", "id as v"), "large"
    )
    batch = materialize(
        spark.range(0, 1000, 1, 1).selectExpr("nullif(id, 5) as id"), "batch"
    )
    assert bloom.BatchKeyFilter(batch).narrow(large, ["id"]) is large

    configure({"spark.claimstrata.filter.minTableBytes": "0"})
    filtered = bloom.BatchKeyFilter(batch).narrow(large, ["id"])
    assert filtered.columns == large.columns
    assert filtered.filter("v < 1000").count() == 1000 and filtered.count() < 1500
    assert bloom.BatchKeyFilter(large).narrow(batch, ["id"]) is batch
    assert (
        bloom.BatchKeyFilter(batch.selectExpr("int(id) as id")).narrow(large, ["id"])
        is large
    )

    single_filter_result = bloom.BatchKeyFilter(batch).narrow(large, ["id"])
    configure({"spark.claimstrata.filter.maxBlocks": "10"})
    assert_same_rows(
        bloom.BatchKeyFilter(batch).narrow(large, ["id"]), single_filter_result
    )


def test_split_preserves_rows_and_puts_all_matches_in_first_output(spark, configure):
    configure({"spark.claimstrata.filter.minTableBytes": "0"})
    large = materialize(
        spark.range(20_000).selectExpr("nullif(id, 5) as id", "id as v"), "large"
    )
    batch = materialize(
        spark.range(0, 1000, 1, 1).selectExpr("nullif(id, 5) as id"), "batch"
    )
    candidates, unmatched = bloom.BatchKeyFilter(batch).split(large, ["id"])
    assert_same_rows(candidates.union(unmatched), large)
    assert unmatched.filter("v < 1000").isEmpty() and candidates.count() < 1200

    configure({"spark.claimstrata.filter.maxBlocks": "10"})
    candidates, unmatched = bloom.BatchKeyFilter(batch).split(large, ["id"])
    assert candidates is large and unmatched.isEmpty()


@pytest.mark.parametrize(("size", "shown"), [(0, 0), (3, 3), (50, 20)])
def test_preview_limits_rows_and_reports_total_count(spark, size, shown):
    df = spark.range(size).selectExpr("-id as n")
    assert_same_rows(
        preview(df, order_by=["n"]), [(n + 1 - size, size) for n in range(shown)]
    )
    assert [row.total_rows for row in preview(df).distinct().collect()] == [
        size
    ] * shown
