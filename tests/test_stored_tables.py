"""Tests for stored table reads, writes, merges and compaction."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from claimstrata.jobs.compaction import compact
from claimstrata.operators.merge import (
    MergeKey,
    delete_rows,
    insert_new,
    rewrite_affected_files,
    upsert,
)
from claimstrata.operators.positions import MAX_BROADCAST_BITMAP_BLOCKS
from claimstrata.sources.files import HadoopFileSystem
from claimstrata.sources.stored import LoadId
from tests.comparing import assert_same_rows
from tests.crashing import Crash, crash_at_commit

MERGE_KEY = MergeKey(("k", "c"), null_safe=("c",))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "k int, c int, v string"
    ).coalesce(1)


def inject_write_failure(df):
    """Return a DataFrame that raises an error after some of its rows have been written."""
    return df.union(df.withColumn("v", F.raise_error("made-up failure").cast("string")))


def test_missing_table_raises_unless_read_or_empty_is_used(table):
    assert not table().exists
    with pytest.raises(FileNotFoundError):
        table().read()
    assert table().read_or_empty("k int").dtypes == [("k", "int")]


def test_corrupt_table_is_not_treated_as_missing(table, tmp_path):
    (tmp_path / "table").mkdir()
    # Simulate a corrupt Parquet file.
    (tmp_path / "table" / "part-0.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="footer"):
        table()


def test_missing_data_file_is_detected(table, rows, tmp_path):
    table().append(rows((1, 1, "a")))
    table().append(rows((2, 2, "b")))
    next((tmp_path / "table").glob("*.parquet")).rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError, match="lost"):
        table().read()


def test_writes_to_unsupported_layouts_are_rejected(table, rows, tmp_path):
    (tmp_path / "delta" / "_delta_log").mkdir(parents=True)
    with pytest.raises(ValueError, match="Delta"):
        table("delta")
    rows((1, 1, "a")).write.partitionBy("v").parquet(table().path)
    assert_same_rows(table().read(), [(1, 1, "a")])
    with pytest.raises(ValueError, match="partitioned"):
        table().append(rows((2, 2, "b")))
    (single_file,) = tmp_path.rglob("*.parquet")
    with pytest.raises(ValueError, match="single file"):
        table(single_file).append(table(single_file).read())


def test_existing_parquet_files_become_initial_table_data(table, rows):
    rows((1, 1, "old")).write.parquet(table().path)
    rows((2, 2, "old")).write.mode("append").parquet(table().path)
    table().append(rows((3, 3, "added")))
    assert_same_rows(table().read(), [(1, 1, "old"), (2, 2, "old"), (3, 3, "added")])
    upsert(table(), rows((1, 1, "new")), MERGE_KEY)
    assert_same_rows(table().read(), [(1, 1, "new"), (2, 2, "old"), (3, 3, "added")])


def test_changes_are_visible_to_plain_parquet_reader(spark, table, rows):
    rows((1, 1, "old")).write.parquet(table().path)
    changes = [
        (
            lambda: table().append(rows((2, 2, "a")).select("v", "c", "k")),
            [(1, 1, "old"), (2, 2, "a")],
        ),
        (
            lambda: upsert(table(), rows((1, 1, "new")), MERGE_KEY),
            [(1, 1, "new"), (2, 2, "a")],
        ),
        (lambda: compact(table()), [(1, 1, "new"), (2, 2, "a")]),
        (lambda: table().overwrite(rows()), []),
    ]
    for change, expected in changes:
        change()
        assert_same_rows(spark.read.parquet(table().path), expected)


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_interrupted_file_moves_are_completed_on_next_access(spark, table, rows, moves):
    table().append(rows((1, 1, "old"), (2, 2, "old")))
    original_move = HadoopFileSystem.move
    allowed_moves = iter(range(moves))

    def move_or_crash(*args):
        if next(allowed_moves, None) is None:
            raise Crash
        original_move(*args)

    with patch.object(HadoopFileSystem, "move", move_or_crash), pytest.raises(Crash):
        upsert(table(), rows((1, 1, "new")), MERGE_KEY, LoadId("feed"))
    assert table().has(LoadId("feed"))
    assert_same_rows(spark.read.parquet(table().path), [(1, 1, "new"), (2, 2, "old")])


@pytest.fixture
def large(spark, table):
    """Populate the table with 50,000 keys and return a factory that builds updates for every n-th key."""
    keys = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "int(id) as k", "nullif(int(id % 5), 0) as c"
    )
    keys.withColumn("v", F.md5(F.col("k").cast("string"))).write.parquet(table().path)
    return (
        lambda step, value: keys.filter(F.col("k") % step == 0)
        .withColumn("v", F.lit(value))
        .coalesce(1)
    )


def count_changed_values(df):
    return df.groupBy(F.when(F.length("v") < 32, F.col("v"))).count()


def test_small_upsert_avoids_write_amplification_and_stale_reads(
    spark, table, large, tmp_path
):
    def get_disk_usage():
        return sum(
            path.stat().st_size for path in tmp_path.rglob("*") if path.is_file()
        )

    bytes_before = get_disk_usage()
    assert [
        upsert(table(), large(1000, "a"), MERGE_KEY, LoadId("feed")) for _ in range(2)
    ] == [50, 0]
    upsert(table(), large(2000, "b"), MERGE_KEY)
    assert insert_new(table(), large(1000, "ignored"), MERGE_KEY) == 0
    assert get_disk_usage() < 1.02 * bytes_before
    expected = [(None, 49_950), ("a", 25), ("b", 25)]
    assert_same_rows(count_changed_values(table().read()), expected)
    with pytest.raises(Exception, match="UNFOLDED"):
        spark.read.parquet(table().path).collect()

    compact(table())
    assert_same_rows(count_changed_values(spark.read.parquet(table().path)), expected)
    assert table().has(LoadId("feed"))


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_revisions_over_threshold_are_compacted_even_after_crash(
    spark, table, large, commit
):
    upsert(table(), large(1001, "a"), MERGE_KEY)
    with crash_at_commit(commit), pytest.raises(Crash):
        upsert(table(), large(1, "b"), MERGE_KEY)
    assert_same_rows(
        count_changed_values(table().read()),
        [(None, 49_950), ("a", 50)] if commit == 1 else [("b", 50_000)],
    )
    upsert(table(), large(1, "b"), MERGE_KEY)
    assert_same_rows(
        count_changed_values(spark.read.parquet(table().path)), [("b", 50_000)]
    )


def test_rewrite_and_overwrite_account_for_pending_revisions(table, large):
    upsert(table(), large(1000, "a"), MERGE_KEY)
    assert (
        rewrite_affected_files(
            table(), lambda df: df.filter("v = 'a'"), lambda df: df.filter("v != 'a'")
        )
        == 50
    )
    upsert(table(), large(5000, "b"), MERGE_KEY)
    table().overwrite(table().read().filter("k < 3"))
    assert_same_rows(count_changed_values(table().read()), [(None, 2), ("b", 1)])


@pytest.mark.parametrize("blocks", ["1", "100"])
def test_delete_and_rewrite_affect_only_matching_rows_across_file_splits(
    spark, configure, table, blocks
):
    configure(
        {
            MAX_BROADCAST_BITMAP_BLOCKS[0]: blocks,
            "spark.sql.files.maxPartitionBytes": "32k",
        }
    )
    initial_df = spark.range(0, 27_000, numPartitions=3).selectExpr(
        "id as k", "id as v"
    )
    initial_df.write.option("parquet.block.size", 16_384).parquet(table().path)
    files_before = table().data_files()
    predicate = "k < 18000 and (k % 7 = 0 or k between 4000 and 8300)"
    assert (
        delete_rows(table(), lambda df: df.filter(predicate))
        == initial_df.filter(predicate).count()
    )
    assert len(files_before.keys() & table().data_files().keys()) == 1
    assert (
        rewrite_affected_files(
            table(),
            lambda df: df.filter("k > 26900"),
            lambda df: df.withColumn("v", -df.v),
        )
        == 99
    )
    assert_same_rows(
        table().read(),
        initial_df.filter(f"not ({predicate})").selectExpr(
            "k", "if(k > 26900, -v, v) as v"
        ),
    )


def test_writes_with_same_load_id_are_idempotent(table, rows):
    counts = [
        table().append(rows((batch_id, 0, "a")), LoadId("feed", batch_id))
        for batch_id in (0, 0, 1, 0)
    ]
    assert counts == [1, 0, 1, 0]
    table().overwrite(rows((9, 9, "z")), LoadId("feed", 1))
    assert upsert(table(), rows((0, 0, "z")), MERGE_KEY, LoadId("feed", 1)) == 0
    assert_same_rows(table().read(), [(0, 0, "a"), (1, 0, "a")])


def test_empty_table_preserves_schema(table, rows):
    table().append(rows())
    assert (
        table().read().dtypes
        == table().spark.read.parquet(table().path).dtypes
        == rows().dtypes
    )


@pytest.mark.parametrize(
    "change", [insert_new, upsert, lambda table, df, _: table.overwrite(df)]
)
def test_failed_write_leaves_table_unchanged(table, rows, change):
    table().append(rows((1, 1, "old")))
    with pytest.raises(Exception, match="made-up failure"):
        change(
            table(), inject_write_failure(rows((1, 1, "new"), (2, 2, "new"))), MERGE_KEY
        )
    assert_same_rows(table().read(), [(1, 1, "old")])


def test_uncommitted_rows_are_not_visible(table, rows):
    staged = table().stage(rows((1, 1, "lost")))
    assert not table().exists
    table().append(rows((2, 2, "kept")))
    assert_same_rows(table().read(), [(2, 2, "kept")])
    assert [path.startswith(staged.folder.path) for path in table().unused_files()] == [
        True
    ]


def test_stale_writer_fails_on_commit_conflict(table, rows):
    table().append(rows((1, 1, "first")))
    stale_table = table()
    table().overwrite(rows((1, 1, "second")))
    assert_same_rows(stale_table.read(), [(1, 1, "second")])
    with pytest.raises(FileExistsError):
        stale_table.append(rows((1, 1, "third")))
    assert_same_rows(table().read(), [(1, 1, "second")])


def test_append_rejects_schema_mismatch(table, rows):
    table().append(rows((1, 1, "a")))
    with pytest.raises(ValueError, match="holds"):
        table().append(rows((2, 2, "b")).withColumn("k", F.lit("2")))


def test_insert_only_merge_applies_null_safety_per_column_and_keeps_duplicates(
    table, rows
):
    existing_rows = [(1, 10, "old"), (2, None, "old"), (None, 5, "old")]
    new_rows = [(3, 1, "new"), (3, 1, "new"), (None, 5, "new"), (1, None, "new")]
    insert_new(table(), rows(*existing_rows), MERGE_KEY)
    assert (
        insert_new(
            table(), rows((1, 10, "new"), (2, None, "new"), *new_rows), MERGE_KEY
        )
        == 4
    )
    assert_same_rows(table().read(), existing_rows + new_rows)


def test_no_op_merge_writes_no_files(table, rows, tmp_path):
    insert_new(table(), rows((1, 1, "a")), MERGE_KEY)
    paths_before = set(tmp_path.rglob("*"))
    assert insert_new(table(), rows((1, 1, "b")), MERGE_KEY) == 0
    assert set(tmp_path.rglob("*")) == paths_before


def test_upsert_rewrites_only_files_with_matching_keys(table, rows):
    table().append(rows((7, 7, "far")))
    unaffected_files = table().data_files().keys()
    table().append(rows((1, None, "old"), (1, None, "old"), (2, 2, "near")))
    assert upsert(table(), rows((1, None, "new"), (3, 3, "new")), MERGE_KEY) == 2
    assert_same_rows(
        table().read(), [(1, None, "new"), (2, 2, "near"), (3, 3, "new"), (7, 7, "far")]
    )
    assert (
        unaffected_files <= table().data_files().keys()
        and len(table().unused_files()) == 1
    )


def test_compaction_reaches_target_file_size_and_preserves_rows(spark, table):
    df = spark.range(0, 12_000, numPartitions=24).select(
        "id", F.md5(F.col("id").cast("string")).alias("text")
    )
    table().append(df)
    target_bytes = sum(table().data_files().values()) // 3 + 1
    assert compact(table(), target_bytes) == (24, 3)
    assert all(
        0.75 * target_bytes <= size <= target_bytes
        for size in table().data_files().values()
    )
    assert_same_rows(table().read(), df)

    version = table().version
    assert compact(table(), target_bytes) == (3, 3) and table().version == version
    assert all(Path(path).exists() for path in table().unused_files())
