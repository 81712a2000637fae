"""Tests for gold publishing jobs and the silver and gold previews."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from claimstrata.jobs import gold
from claimstrata.plans.transactions.previews import preview_gold, show_silver
from claimstrata.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_tuples
from tests.samples import APRIL, JANUARY, NOW, make_df


def list_files_by_directory(root):
    files_by_dir = {}
    for path in root.rglob("*.parquet"):
        files_by_dir.setdefault(str(path.parent.relative_to(root)), set()).add(
            path.name
        )
    return files_by_dir


def test_publish_replaces_all_existing_partitions(spark, tmp_path):
    silver = make_df(spark, "silver_transaction", [{}, {}, {"nse_id": None}])
    gold.publish(silver, str(tmp_path), JANUARY)
    published = gold.publish(silver, str(tmp_path), APRIL)
    assert list(list_files_by_directory(tmp_path)) == ["year=2024/month=4/day=5"]
    assert_same_rows(published, [(*row, 2024, 4, 5) for row in collect_tuples(silver)])


@pytest.mark.parametrize(
    "publish", [gold.publish, gold.publish_snapshot, gold.refresh_loss_months]
)
def test_failed_publish_preserves_previous_output(spark, tmp_path, publish):
    silver = make_df(spark, "silver_transaction", [{}, {"nse_id": None}])
    path = str(tmp_path / "gold")
    rows_before = collect_tuples(publish(silver, path, APRIL).select(silver.columns))
    files_before = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(Exception, match="made-up failure"):
        publish(
            silver.withColumn(
                "nse_id", F.raise_error("made-up failure").cast("string")
            ),
            path,
            APRIL,
        )
    assert_same_rows(spark.read.parquet(path).select(silver.columns), rows_before)
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_empty_snapshot_clears_partition_and_replaced_data_is_listed(spark, tmp_path):
    silver = make_df(spark, "silver_transaction", [{}])
    path = str(tmp_path / "gold")
    for df, snapshot_date in (
        (silver, JANUARY),
        (silver, APRIL),
        (silver.limit(0), APRIL),
    ):
        published = gold.publish_snapshot(df, path, snapshot_date)
    assert_same_rows(published.select("month"), [(1,)])
    assert_same_rows(
        spark.read.parquet(*gold.list_replaced_publications(spark, path)).select(
            "month"
        ),
        [(4,)],
    )


def test_publish_does_not_overwrite_non_gold_directory(spark, table, tmp_path):
    silver = make_df(spark, "silver_transaction", [{}])
    table().append(silver)
    for non_gold_path in (str(tmp_path), table().path):
        with pytest.raises(ValueError, match="other than published gold"):
            gold.publish(silver, non_gold_path, JANUARY)
    assert_same_rows(table().read(), silver)


def test_snapshot_overwrites_only_its_own_partition(spark, tmp_path):
    silver = make_df(spark, "silver_transaction", [{}, {"system_timestamp": NOW}])
    gold.publish_snapshot(silver, str(tmp_path), APRIL)
    april_files = list_files_by_directory(tmp_path)
    for _ in range(2):
        published = gold.publish_snapshot(silver, str(tmp_path), NOW.date())
    assert all(
        list_files_by_directory(tmp_path)[partition] == names
        for partition, names in april_files.items()
    )
    assert_same_rows(published.groupBy("year").count(), [(2024, 1), (2025, 2)])


def test_incremental_refresh_rewrites_only_months_with_new_rows(spark, tmp_path):
    old = [{"business_date": day} for day in ("2021-01-31", "2021-02-01", None)]
    new = [
        {"business_date": day, "system_timestamp": NOW}
        for day in ("2021-02-28", "2021-02-30")
    ]
    gold.refresh_loss_months(
        make_df(spark, "silver_transaction", old), str(tmp_path), APRIL
    )
    january_files = list_files_by_directory(tmp_path)["year=2021/month=1"]
    today = date(2025, 2, 3)
    published = gold.refresh_loss_months(
        make_df(spark, "silver_transaction", old + new), str(tmp_path), today, since=NOW
    )
    assert list_files_by_directory(tmp_path)["year=2021/month=1"] == january_files
    expected = [(1, APRIL, 1), (2, today, 2), (None, today, 2)]
    assert_same_rows(published.groupBy("month", "refreshed_on").count(), expected)


def test_full_refresh_drops_months_no_longer_in_silver(spark, tmp_path):
    for day in ("2021-01-31", "2021-02-01"):
        restated = make_df(spark, "silver_transaction", [{"business_date": day}])
        published = gold.refresh_loss_months(restated, str(tmp_path), APRIL)
    assert_same_rows(published.select("year", "month"), [(2021, 2)])


def test_row_differences_count_duplicates(spark):
    silver = make_df(
        spark,
        "silver_transaction",
        [{}, {}, {"nse_id": None}, {"conformed_value": float("nan")}],
    )
    published = make_df(
        spark,
        "silver_transaction",
        [{}, *[{"nse_id": None}] * 3, {"conformed_value": float("nan")}],
    )
    assert_same_rows(
        gold.find_row_differences(silver, published).select("nse_id", "surplus"),
        [("d1", -1), (None, 2)],
    )


def test_previews_return_twenty_full_rows_with_total_count(spark, odd_dir, tmp_path):
    silver = read_table(spark, odd_dir, "silver_transaction")
    silver_counts = Counter(map(repr, collect_tuples(silver)))
    gold.publish(silver, str(tmp_path), APRIL)
    for preview, partition in (
        (show_silver(spark, odd_dir), ()),
        (preview_gold(spark, str(tmp_path)), (2024, 4, 5)),
    ):
        rows = collect_tuples(preview)
        assert [row[10:] for row in rows] == [(*partition, silver_counts.total())] * 20
        assert Counter(repr(row[:10]) for row in rows) <= silver_counts
