"""Cluster near-duplicate documents: Order MinHash generates candidates and banded alignment verifies them.

1. Sketch every text, and deduplicate texts with identical words into a single `node`.
2. Use the minimum node of each bucket as its `pivot`, and group buckets by pivot, so a text's words are shuffled
   once per pivot rather than once per bucket or candidate pair. Texts with only singleton buckets are pruned here.
3. Verify each group in a single task. Groups that are too large for a task, or larger than an average partition,
   are split into blocks, with the pivot replicated to each.
4. Resolve the remaining pairs, which span different blocks and clusters. Texts that share too few shingles with
   other clusters cannot match and are pruned. The few left are compared across blocks, so no edge is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstrata.llm.arrays import run_offsets
from claimstrata.llm.documents import document_key, to_keyed_rows, repartition_if_small
from claimstrata.llm.order_minhash import CandidateBlock, OrderMinHash
from claimstrata.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    group_split_threshold,
    map_batches,
    map_texts,
    chunk_by_key,
)
from claimstrata.llm.words import split_words
from claimstrata.operators.bloom import BatchKeyFilter
from claimstrata.operators.components import connected_components
from claimstrata.operators.joins import HotKeys, lookup_join
from claimstrata.operators.sizes import get_shuffle_partitions
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import (
    materialize,
    materialize_and_count,
    new_scratch_path,
    scratch_scope,
)


def cluster_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash(), block_words: int = 1 << 19
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, cluster (`class_id`, `class_size`) and `kept` flag.

    A cluster is a connected component of near-duplicates, ignoring case and punctuation. Its id is its minimum
    `doc_id`, and that document is kept; null ids sort last, and ties are broken by text hash. Duplicate rows get
    the same result. Texts with no words only match identical texts, and null is treated as empty. Empty input
    returns no rows. Each task holds at most about `2 * block_words` words, or two texts if those are longer.
    """
    output_path = new_scratch_path(docs.sparkSession, "near-duplicates")
    with scratch_scope():
        sketches = materialize(_compute_sketches(docs, minhash), "sketches")
        texts = materialize(_deduplicate_texts(sketches), "texts")
        members = materialize(_group_members(texts), "members")
        candidates = materialize(
            texts.select("key", "node").join(members, "node", "semi"), "candidates"
        )
        words = materialize(_get_candidate_words(docs, candidates), "words")
        labels = _find_duplicate_components(members, words, minhash, block_words)
        return write_table(_assign_clusters(sketches, texts, labels), output_path)


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one unchanged row per cluster from `cluster_near_duplicates`, even if that row is duplicated.

    Unique documents are not shuffled as long as the filter of duplicate keys is small enough to broadcast.
    """
    clusters = cluster_near_duplicates(docs, minhash)
    duplicates = clusters.filter("class_size > 1").select(
        F.struct("doc_id", "text_hash").alias("key"), "kept"
    )
    candidate_docs, unique_docs = BatchKeyFilter(duplicates).split(
        to_keyed_rows(docs), ["key"]
    )
    keys_to_drop = duplicates.filter(~F.col("kept")).select("key").distinct()
    return (
        candidate_docs.dropDuplicates(["key"])
        .join(keys_to_drop, "key", "anti")
        .union(unique_docs)
        .select("row.*")
    )


def _word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    words = split_words(texts)
    return np.split(words.hashes.astype("<u4"), words.bounds[1:-1])


def _compute_sketches(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def sketch_text(text: str | None, words: np.ndarray) -> tuple:
        content = b"words" + words.tobytes() if len(words) else (text or "").encode()
        buckets = minhash.sketch(words) if len(words) else []
        return hashlib.blake2b(content, digest_size=16).digest(), len(words), buckets

    schema = "wording binary, n_words long, buckets array<long>"
    sketch_col = map_texts(
        docs, lambda texts: list(map(sketch_text, texts, _word_hashes(texts))), schema
    )
    sketches = repartition_if_small(docs).select(
        document_key().alias("key"), sketch_col.alias("sketch")
    )
    return sketches.select(
        F.monotonically_increasing_id().alias("node"), "key", "sketch.*"
    )


def _min_key() -> Column:
    return F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("wording", "n_words").agg(
        F.min("node").alias("node"),
        _min_key().alias("key"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )


def _group_members(texts: DataFrame) -> DataFrame:
    """Return one row per (pivot, node), with a bit `mask` of the sketches in which the node has that pivot."""
    node_buckets = texts.select(
        "node", "n_words", F.posexplode("buckets").alias("sketch", "bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter("size > 1"), "buckets")
    hot_keys = HotKeys(shared_buckets, ["bucket"], weight="size")
    return (
        lookup_join(
            node_buckets,
            shared_buckets.drop("size"),
            ["bucket"],
            "inner",
            hot=hot_keys,
            spread_by="node",
        )
        .groupBy("pivot", "node", "n_words")
        .agg(F.expr("bit_or(shiftleft(1L, sketch)) as mask"))
    )


def _get_candidate_words(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    candidate_docs, _ = BatchKeyFilter(candidates).split(
        docs.select(document_key().alias("key"), "text"), ["key"]
    )
    words = map_texts(
        docs,
        lambda chunk: [hashes.tobytes() for hashes in _word_hashes(chunk)],
        "binary",
    )
    return (
        candidate_docs.dropDuplicates(["key"])
        .join(candidates, "key")
        .select("node", words.alias("words"))
    )


def _find_duplicate_components(
    members: DataFrame, words: DataFrame, minhash: OrderMinHash, block_words: int
) -> DataFrame:
    """Return the connected `component` of each `node` that has a near-duplicate."""
    split_threshold = group_split_threshold(members, F.col("n_words"), block_words)
    group_sizes = members.groupBy("pivot").agg(
        _block_count(F.col("n_words"), split_threshold).alias("blocks")
    )
    oversized, n_oversized = materialize_and_count(
        group_sizes.filter("blocks > 1"), "crowded"
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_ids = F.when(
        F.col("node") == F.col("pivot"), _all_block_ids(n_blocks)
    ).otherwise(F.array(_assigned_block_id(n_blocks)))
    join_oversized = partial(
        lookup_join,
        members,
        oversized,
        ["pivot"],
        hot=HotKeys(members, ["pivot"]),
        spread_by="node",
    )
    assignments = join_oversized("left").withColumn("block", F.explode(block_ids))
    assignments = assignments.select(
        F.xxhash64("pivot", "block").alias("task"),
        "node",
        "mask",
        F.col("node").alias("label"),
    )
    labels = connected_components(_verify_candidates(assignments, words, minhash))
    if not n_oversized:
        return labels

    split_members = join_oversized("semi").join(labels, "node", "left")
    split_members = materialize(
        split_members.withColumn("label", F.coalesce("component", "node")), "split"
    )
    unresolved, n_unresolved = materialize_and_count(
        _filter_cross_cluster_candidates(split_members, words, minhash), "unsettled"
    )
    if not n_unresolved:
        return labels
    label_mapping = connected_components(
        _verify_candidates(
            _build_cross_block_tasks(unresolved, split_threshold), words, minhash
        )
    )
    merged = lookup_join(
        labels,
        label_mapping.toDF("component", "merged"),
        ["component"],
        spread_by="node",
    )
    return (
        merged.select("node", F.coalesce("merged", "component").alias("component"))
        .union(label_mapping)
        .distinct()
    )


def _block_count(n_words: Column, block_words: int) -> Column:
    """Return the number of blocks needed for the given word counts, capped at half the number of texts (rounded up)."""
    return F.least(F.ceil(F.sum(n_words) / block_words), F.ceil(F.count(n_words) / 2))


def _assigned_block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0), n_blocks - 1)


def _verify_candidates(
    assignments: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return edges between labels that each `task` finds to be in the same cluster, at most one per member."""

    def find_edges(batches: Batches) -> Iterator[list]:
        for chunk in chunk_by_key(batches, "task", "words", CHUNK_BYTES):
            task_ids, masks, labels = (
                chunk[name].to_numpy() for name in ("task", "mask", "label")
            )
            texts = [
                np.frombuffer(value, "<u4") for value in chunk["words"].to_pylist()
            ]
            blocks = (slice(*bounds) for bounds in pairwise(run_offsets(task_ids)))
            new_labels = np.concatenate(
                [
                    CandidateBlock(
                        minhash, texts[block], masks[block], labels[block]
                    ).link()
                    for block in blocks
                ]
            )
            yield [new_labels[new_labels != labels], labels[new_labels != labels]]

    tasks = assignments.join(words, "node").repartition(
        get_shuffle_partitions(assignments), "task"
    )
    return map_batches(
        tasks.sortWithinPartitions("task", "node"), find_edges, "left long, right long"
    )


def _filter_cross_cluster_candidates(
    members: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Keep members that share enough shingles with other clusters to potentially have a near-duplicate there."""

    def explode_shingles(batches: Batches) -> Iterator[list]:
        for batch in batches:
            shingles = [
                minhash.shingles(np.frombuffer(value, "<u4"))
                for value in batch["words"].to_pylist()
            ]
            *min_overlaps, is_first = zip(*map(minhash.overlap_needed, shingles))
            node_columns, lengths = [
                batch["node"].to_numpy(),
                batch["label"].to_numpy(),
                *min_overlaps,
            ], list(map(len, shingles))
            repeated = (np.repeat(column, lengths) for column in node_columns)
            yield [
                *repeated,
                np.concatenate(shingles).view(np.int64),
                np.concatenate(is_first),
            ]

    texts = members.select("node", "label").distinct().join(words, "node")
    schema = "node long, label long, needed long, firsts_needed long, shingle long, is_first boolean"
    shingles = materialize(map_batches(texts, explode_shingles, schema), "shingles")
    cross_cluster = (
        shingles.groupBy("shingle")
        .agg((F.min("label") < F.max("label")).alias("crosses"))
        .filter("crosses")
    )
    meets_threshold = F.expr(
        "count(*) >= max(needed) and count_if(is_first) >= max(firsts_needed) as enough"
    )
    overlaps = (
        lookup_join(shingles, cross_cluster, ["shingle"], "semi", spread_by="node")
        .groupBy("node")
        .agg(meets_threshold)
    )
    return members.join(overlaps.filter("enough"), "node", "semi")


def _build_cross_block_tasks(members: DataFrame, block_words: int) -> DataFrame:
    """Build tasks that compare each member outside its group's largest cluster with every other member of the group."""
    clusters = members.groupBy("pivot", "label").agg(F.sum("n_words").alias("n_words"))
    groups = clusters.groupBy("pivot").agg(
        F.max(F.struct("n_words", "label"))["label"].alias("largest"),
        F.ceil(F.sum("n_words") / block_words).alias("rows"),
        F.ceil((F.sum("n_words") - F.max("n_words")) / block_words).alias("columns"),
    )
    n_rows, n_cols = F.col("rows"), F.col("columns")
    row_tasks = F.transform(
        _all_block_ids(n_cols),
        lambda col: F.xxhash64("pivot", _assigned_block_id(n_rows), col),
    )
    col_tasks = F.transform(
        _all_block_ids(n_rows),
        lambda row: F.xxhash64("pivot", row, _assigned_block_id(n_cols)),
    )
    task_ids = F.when(F.col("label") == F.col("largest"), row_tasks).otherwise(
        F.array_union(row_tasks, col_tasks)
    )
    groups = materialize(groups.filter(n_cols > 0), "mixed-groups")
    joined = lookup_join(members, groups, ["pivot"], "inner", spread_by="node")
    return joined.select(F.explode(task_ids).alias("task"), "node", "mask", "label")


def _assign_clusters(
    sketches: DataFrame, texts: DataFrame, labels: DataFrame
) -> DataFrame:
    duplicates = texts.join(labels, "node", "left").filter(
        F.isnotnull("component") | (F.col("copies") > 1)
    )
    duplicates = duplicates.select(
        "wording", "key", "copies", F.coalesce("component", "node").alias("label")
    )
    duplicates = materialize(duplicates, "copied")
    clusters = duplicates.groupBy("label").agg(
        _min_key().alias("first"), F.sum("copies").alias("class_size")
    )
    cluster_lookup = lookup_join(
        duplicates, clusters, ["label"], spread_by="wording"
    ).select("wording", "first", "class_size")
    hot_keys = HotKeys(duplicates, ["wording"], weight="copies")
    canonical_key = F.coalesce("first", "key")
    return lookup_join(
        sketches.select("key", "wording"),
        cluster_lookup,
        ["wording"],
        hot=hot_keys,
        spread_by="key",
    ).select(
        "key.*",
        canonical_key["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (canonical_key == F.col("key")).alias("kept"),
    )
