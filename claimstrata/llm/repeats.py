"""Exact substring deduplication using many small suffix arrays.

A window is a byte string of the minimum length that counts as a duplicate. A suffix array of the whole corpus
would make identical windows adjacent. Small arrays do the same if identical windows go to the same partition:

1. A window's `anchor` is its minimizer, the minimum hash of its shorter substrings. Identical windows have the same
   anchor, and adjacent windows usually do. A window with a unique anchor cannot be a duplicate and is skipped.
2. Every other anchor is assigned one `owner` among the text segments (`piece`) that contain it. Consecutive windows
   with the same owner are merged into one passage, so duplicated text is shuffled once rather than once per window.
3. Each owner's passages are suffix-sorted. Every occurrence of a window except the earliest is a duplicate.
4. A skewed owner is split into parts that are sorted separately. The earliest occurrences in each part go through
   the same steps again, using whole windows as anchors. Each further pass at least halves the remaining data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstrata.llm.arrays import (
    GOLDEN_RATIO,
    flatten_bytes,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from claimstrata.llm.documents import KEY_TYPE, document_key, repartition_if_small
from claimstrata.llm.suffix_sorting import adjacent_common_prefixes, sort_suffixes
from claimstrata.llm.tasks import (
    Batches,
    group_split_threshold,
    map_batches,
    map_chunks,
    chunk_by_key,
)
from claimstrata.operators.joins import HotKeys, equi_join, lookup_join
from claimstrata.operators.sizes import get_shuffle_partitions
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import materialize, new_scratch_path, scratch_scope

# Sized so that the working arrays fit in the CPU cache.
_BUNDLE_BYTES = 1 << 17
_BYTE_HASHES = mix64(np.arange(1, 257))
_ANCHOR_SCHEMA = "anchor long, piece long, first int, windows int, recurs boolean"
_KEY_FIELD = f"key {KEY_TYPE}"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, group_bytes: int = 1 << 20
) -> DataFrame:
    """Remove duplicate substrings from the UTF-8 bytes of each document.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` and the remaining bytes (`kept`) for each input row.

    A byte is removed if it is part of a substring of length `min_bytes` that also starts earlier, either in a
    document with a smaller ID or in the same document. Substrings are matched against the original input and never
    cross documents. A span boundary may split a multi-byte character. Null text is treated as empty and null IDs
    sort last. Duplicate rows count as one document and get the same result; different texts with the same ID are
    ordered by hash. Empty input returns an empty DataFrame. Each suffix array is limited to roughly `group_bytes`,
    regardless of text length or number of copies.
    """
    if not 0 < 4 * min_bytes <= group_bytes:
        raise ValueError(
            "min_bytes must be positive and at most a quarter of group_bytes"
        )
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = repartition_if_small(docs).select(
        document_key().alias("key"), text.alias("text")
    )
    repeats = _find_repeated_windows(
        _split_into_segments(texts, min_bytes, group_bytes // (4 * min_bytes)),
        min_bytes,
        group_bytes,
    )
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + min_bytes - 1).alias("end")
    )
    spans_by_doc = repeats.groupBy("key").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    return map_chunks(
        equi_join(texts, spans_by_doc, ["key"]), _remove_spans, _RESULT_SCHEMA
    )


def _split_into_segments(
    texts: DataFrame, window: int, windows_per_segment: int
) -> DataFrame:
    """Split texts into overlapping segments so that each window is contained in exactly one segment."""
    starts = F.sequence(F.lit(0), F.length("text") - window, F.lit(windows_per_segment))
    segment = F.substring("text", F.col("start") + 1, windows_per_segment + window - 1)
    exploded = texts.filter(F.length("text") >= window).withColumn(
        "start", F.explode(starts)
    )
    return exploded.select("key", F.col("start").cast("long"), segment.alias("text"))


def _find_repeated_windows(
    pieces: DataFrame, window: int, group_bytes: int
) -> DataFrame:
    """Return runs of duplicate windows, each with a document `key`, a `start` offset and a count of `windows`."""
    duplicate_dfs, anchor_bytes = [], -(-window // 3)
    while True:
        path = new_scratch_path(pieces.sparkSession, "repeats")
        with scratch_scope():
            passages = materialize(_passages(pieces, window, anchor_bytes), "passages")
            # Later passes need little load balancing, and require full-size parts to halve the remaining data.
            part_bytes = (
                group_bytes
                if duplicate_dfs
                else group_split_threshold(passages, F.length("text"), group_bytes)
            )
            runs = write_table(_sort_by_owner(passages, window, part_bytes), path)
        duplicate_dfs.append(runs.filter(F.isnull("text")))
        pieces = runs.filter(F.isnotnull("text")).drop("windows")
        anchor_bytes = window
        if pieces.isEmpty():
            return reduce(DataFrame.union, duplicate_dfs)


def _passages(pieces: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Extract the passages whose anchors occur more than once, each tagged with the `owner` of those anchors."""
    pieces = pieces.withColumn("piece", F.xxhash64("key", "start"))
    find_anchors = partial(_find_anchor_runs, window=window, anchor_bytes=anchor_bytes)
    anchors = map_chunks(
        pieces.select("piece", "text"), find_anchors, _ANCHOR_SCHEMA, _BUNDLE_BYTES
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.min("piece").alias("owner"),
        (F.count("*") + F.count_if("recurs")).alias("times"),
    )
    owners = materialize(anchor_counts.filter("times > 1"), "owners")
    hot_keys = HotKeys(owners, ["anchor"], weight="times")
    candidate_runs = lookup_join(
        anchors, owners, ["anchor"], "inner", hot=hot_keys, spread_by="piece"
    )
    candidate_runs = materialize(
        candidate_runs.select("piece", "first", "windows", "owner"), "runs"
    )
    segment_runs = candidate_runs.groupBy("piece").agg(
        F.collect_set(F.struct("first", "windows", "owner")).alias("runs")
    )
    candidates = equi_join(pieces, segment_runs, ["piece"], "inner")
    passages = map_chunks(
        candidates,
        partial(_merge_adjacent_runs, window=window),
        f"owner long, {_KEY_FIELD}, start long, text binary",
    )
    return passages.withColumn("passage", F.monotonically_increasing_id())


def _find_anchor_runs(pieces: pa.RecordBatch, window: int, anchor_bytes: int) -> list:
    """Find runs of consecutive windows with the same anchor.

    `recurs` flags runs that contain their anchor more than once, as happens in periodic text.
    """
    text, offsets = flatten_bytes(pieces["text"])
    hashes, covered_bytes = _BYTE_HASHES.take(text), 1
    # Each step combines two overlapping substrings: the first loop merges their hashes, the second takes the minimum.
    while covered_bytes < anchor_bytes:
        step = min(covered_bytes, anchor_bytes - covered_bytes)
        combined = hashes[:-step] * GOLDEN_RATIO
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes = combined
        covered_bytes = covered_bytes + step
    substring_hashes = hashes
    while covered_bytes < window:
        step = min(covered_bytes - anchor_bytes + 1, window - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes = covered_bytes + step
    last_window_starts = offsets[1:] - window
    boundaries = np.sort(
        np.concatenate([run_offsets(hashes), offsets[:-1], last_window_starts + 1])
    )
    boundaries = boundaries[run_offsets(boundaries)[:-1]]
    starts = boundaries[:-1]
    n_windows = np.diff(boundaries)
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts <= last_window_starts[rows]
    starts = starts[in_bounds]
    n_windows = n_windows[in_bounds]
    rows = rows[in_bounds]
    # A run can continue past a window that starts with its anchor only if the anchor occurs again.
    anchor_starts = np.flatnonzero(substring_hashes[: len(hashes)] == hashes)
    recurs = np.searchsorted(anchor_starts, starts) < np.searchsorted(
        anchor_starts, starts + n_windows - 1
    )
    return [
        hashes[starts].view(np.int64),
        pieces["piece"].take(rows),
        starts - offsets[rows],
        n_windows,
        recurs,
    ]


def _merge_adjacent_runs(pieces: pa.RecordBatch, window: int) -> list:
    """Extract each segment's runs as passages, merging adjacent runs that have the same owner."""
    text, offsets = flatten_bytes(pieces["text"])
    rows = np.repeat(np.arange(len(pieces)), pieces["runs"].value_lengths())
    starts, n_windows, owners = (
        field.to_numpy() for field in pieces["runs"].flatten().flatten()
    )
    starts = starts + offsets[rows]
    # Drop runs that extend past the end of the segment; these can only come from a segment hash collision.
    order = np.flatnonzero(starts + n_windows + window - 1 <= offsets[rows + 1])
    order = order[np.argsort(starts[order])]
    rows = rows[order]
    starts = starts[order]
    n_windows = n_windows[order]
    owners = owners[order]
    group_offsets = run_offsets(rows, owners, starts + n_windows - np.cumsum(n_windows))
    first_runs = group_offsets[:-1]
    last_runs = group_offsets[1:] - 1
    doc_offsets = (
        pieces["start"].to_numpy()[rows[first_runs]]
        + starts[first_runs]
        - offsets[rows[first_runs]]
    )
    passages = _substrings(
        text, starts[first_runs], starts[last_runs] + n_windows[last_runs] + window - 1
    )
    return [
        owners[first_runs],
        pieces["key"].take(rows[first_runs]),
        doc_offsets,
        passages,
    ]


def _sort_by_owner(passages: DataFrame, window: int, group_bytes: int) -> DataFrame:
    """Suffix-sort passages by owner, salting skewed owners.

    Returns runs of duplicate windows with null `text`, and runs that need another pass with their `text`.
    """

    def process_partition(batches: Batches) -> Iterator[list]:
        for chunk in chunk_by_key(batches, "group", "text", _BUNDLE_BYTES):
            yield from _compare_windows(chunk, window)

    part_counts = passages.groupBy("owner").agg(
        F.ceil(F.sum(F.length("text")) / group_bytes).alias("parts")
    )
    skewed_owners = materialize(part_counts.filter("parts > 1"), "crowded")
    salted = lookup_join(
        passages, skewed_owners, ["owner"], spread_by="passage"
    ).select(
        F.xxhash64("owner", F.pmod(F.xxhash64("passage"), F.col("parts"))).alias(
            "group"
        ),
        F.isnotnull("parts").alias("is_part"),
        *("key", "start", "text"),
    )
    partitioned = salted.repartition(
        get_shuffle_partitions(salted), "group"
    ).sortWithinPartitions("group")
    return map_batches(
        partitioned,
        process_partition,
        f"{_KEY_FIELD}, start long, windows long, text binary",
    )


def _compare_windows(passages: pa.RecordBatch, window: int) -> Iterator[list]:
    text, offsets = flatten_bytes(passages["text"])
    suffix_array = sort_suffixes(text, window)
    group_ids = np.cumsum(adjacent_common_prefixes(text, suffix_array, window) < window)
    passage_ids = offsets_to_segment_ids(offsets)
    is_window = np.ones(len(text), bool)
    is_window[
        concat_ranges(offsets[1:] - window + 1, np.full(len(passages), window - 1))
    ] = False
    suffix_array, group_offsets = suffix_array[is_window[suffix_array]], run_offsets(
        group_ids[is_window[suffix_array]]
    )

    offset_deltas = passages["start"].to_numpy() - offsets[:-1]
    sort_keys = ((_document_ranks(passages["key"]) << 32) + offset_deltas)[
        passage_ids[suffix_array]
    ] + suffix_array
    is_duplicate = sort_keys > np.repeat(
        np.minimum.reduceat(sort_keys, group_offsets[:-1]), np.diff(group_offsets)
    )
    # Duplicate input rows produce the same document position more than once; keep one representative.
    earliest = np.maximum.reduceat(
        np.where(is_duplicate, -1, suffix_array), group_offsets[:-1]
    )
    unresolved = earliest[
        passages["is_part"].to_numpy(zero_copy_only=False)[passage_ids[earliest]]
    ]

    for positions, include_text in (
        (suffix_array[is_duplicate], False),
        (unresolved, True),
    ):
        mask = np.zeros(len(text) + 2, bool)
        mask[positions + 1] = True
        boundaries = np.union1d(np.flatnonzero(np.diff(mask)), offsets)
        starts = boundaries[:-1][mask[boundaries[:-1] + 1]]
        ends = boundaries[1:][mask[boundaries[:-1] + 1]]
        rows = passage_ids[starts]
        texts = (
            _substrings(text, starts, ends + window - 1)
            if include_text
            else [None] * len(starts)
        )
        yield [
            passages["key"].take(rows),
            starts + offset_deltas[rows],
            ends - starts,
            texts,
        ]


def _document_ranks(keys: pa.StructArray) -> np.ndarray:
    doc_ids, text_hashes = keys.flatten()
    columns = [
        text_hashes.to_numpy(),
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(False),
    ]
    order = np.lexsort(columns)
    ranks = np.empty_like(order)
    ranks[order] = offsets_to_segment_ids(
        run_offsets(*(column[order] for column in columns))
    )
    return ranks


def _substrings(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    content = text.tobytes()
    return [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _remove_spans(documents: pa.RecordBatch) -> list:
    texts = documents["text"].to_pylist()
    spans = [
        _merge_spans(raw_spans or ()) for raw_spans in documents["spans"].to_pylist()
    ]
    deduplicated_texts = []
    for text, doc_spans in zip(texts, spans):
        boundaries = [0, *(offset for span in doc_spans for offset in span), len(text)]
        deduplicated_texts.append(
            b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
    return [
        documents["key"].field("doc_id"),
        [len(text) for text in texts],
        spans,
        deduplicated_texts,
    ]


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged
