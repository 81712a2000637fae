"""Merge rows into a stored table. Each function makes a single commit, so a failure leaves the table unchanged."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstrata.operators.bloom import BatchKeyFilter
from claimstrata.operators.grouping import max_row_per_key
from claimstrata.operators.joins import HotKeys, lookup_join
from claimstrata.operators.positions import (
    group_files_for_broadcast,
    build_position_bitmaps,
    split_by_bitmaps,
    with_row_position,
)
from claimstrata.operators.sizes import estimate_size_bytes, is_broadcastable
from claimstrata.sources.scratch import materialize, scratch_scope
from claimstrata.sources.stored import LoadId, StagedPart, StoredTable

Transformation = Callable[[DataFrame], DataFrame]

_PENDING_COMPACTION_MARKER = (
    "UNFOLDED-UPSERTS-run-compaction-before-reading-as-Parquet.json"
)
_COMPACTION_THRESHOLD_RATIO = 0.1


@dataclass(frozen=True)
class MergeKey:
    """The key columns used to match rows in a merge. Only the `null_safe` columns use null-safe equality."""

    columns: tuple[str, ...]
    null_safe: tuple[str, ...] = ()

    def look_up(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        how: str = "left",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join the rows to a lookup that has one row per key."""
        return lookup_join(rows, lookup_df, self.columns, how, self.null_safe, hot=hot)

    def matched(self, rows: DataFrame, other_df: DataFrame) -> DataFrame:
        """Return the rows whose key exists in `other_df`, keeping duplicates."""
        return self.look_up(rows, self._keys_of(other_df), "semi")

    def unmatched(
        self, rows: DataFrame, other_df: DataFrame, hot: HotKeys | None = None
    ) -> DataFrame:
        """Return the rows whose key does not exist in `other_df`, keeping duplicates."""
        return self.look_up(rows, self._keys_of(other_df), "anti", hot)

    def _keys_of(self, rows: DataFrame) -> DataFrame:
        """Select the key columns, deduplicated unless broadcastable, because duplicates would skew a shuffle."""
        keys_df = rows.select(*self.columns)
        return keys_df if is_broadcastable(rows) else keys_df.distinct()


def insert_new(
    table: StoredTable, rows: DataFrame, key: MergeKey, load: LoadId | None = None
) -> int:
    """Insert the rows with a new key, creating the table if needed, and return the inserted row count.

    Existing rows never change, and rows that share a new key are all inserted. Only the table's key columns are read.
    """
    if table.exists:
        rows = key.unmatched(rows, prefilter_by_batch_keys(table, rows, key.columns))
    return table.append(rows, load)


def upsert(
    table: StoredTable, rows: DataFrame, key: MergeKey, load: LoadId | None = None
) -> int:
    """Upsert `rows` (one per key), replacing all existing rows with the same keys, and return the upserted row count.

    Files containing a matching key are rewritten, unless a `MergeOnReadTable` defers the rewrite for a small batch.
    """
    return (
        0 if table.has(load) else upsert_staged(table, table.stage(rows), key, [load])
    )


def upsert_staged(
    table: StoredTable,
    staged: StagedPart,
    key: MergeKey,
    loads: Sequence[LoadId | None] = (),
) -> int:
    """Like `upsert`, but for rows that are already staged and may cover several loads."""
    if not (table.exists and staged.row_count):
        table.commit([staged], loads=loads)
    elif isinstance(table, MergeOnReadTable):
        table.revise(staged, key, loads)
    else:
        _replace_files(table, staged, key, loads)
    return staged.row_count


def rewrite_affected_files(
    table: StoredTable,
    filter_fn: Transformation,
    update_fn: Transformation | None,
    load: LoadId | None = None,
) -> int:
    """Rewrite the files containing rows selected by `filter_fn`, and return the affected row count.

    `filter_fn` must preserve its input columns. `update_fn` updates or deletes the selected rows; if it is None,
    they are all deleted. Unaffected rows are copied to the new files without a shuffle.
    """
    parts, affected_counts = _stage_rewritten(
        table, compact_revisions(table).read(), filter_fn, update_fn
    )
    if affected_counts or load:
        table.commit(
            parts or [table.stage(table.read_files([]))], affected_counts, [load]
        )
    return sum(affected_counts.values())


def delete_rows(
    table: StoredTable, filter_fn: Transformation, load: LoadId | None = None
) -> int:
    """Delete the rows selected by `filter_fn` by rewriting their files, and return the deleted row count."""
    return rewrite_affected_files(table, filter_fn, None, load)


def prefilter_by_batch_keys(
    table: StoredTable, batch_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the table rows that match the batch on `key_cols`. The result may include false positives."""
    key_filter = partial(BatchKeyFilter(batch_df).narrow, keys=key_cols)
    return (
        table.read(key_filter)
        if isinstance(table, MergeOnReadTable)
        else key_filter(table.read())
    )


def compact_revisions(table: StoredTable) -> StoredTable:
    """Compact any pending revisions into the base files and return the table."""
    return table.fold() if isinstance(table, MergeOnReadTable) else table


class MergeOnReadTable(StoredTable):
    """A stored table that uses merge-on-read to avoid write amplification on small upserts.

    Even a few scattered keys can touch every file, so their rows are appended to the `_revisions` table instead
    and override the base rows at read time. Revisions are compacted once they reach 10% of the size of the base
    files. Until then the directory contains a non-Parquet marker file, so that external readers fail instead of
    returning stale rows.
    """

    def refresh(self) -> MergeOnReadTable:
        """Reload the state of the base files and the revisions."""
        super().refresh()
        self._note, self._key = f"{self.path}/{_PENDING_COMPACTION_MARKER}", None
        self._revisions = (
            StoredTable(self.spark, f"{self.path}/_revisions") if self.version else None
        )
        if self.version and self._files.exists(self._note):
            self._key = MergeKey(
                *map(tuple, json.loads(self._files.read_text(self._note)))
            )
        return self

    def has(self, load: LoadId | None) -> bool:
        """Return whether the load has been committed to the base table or the revisions."""
        return (
            super().has(load)
            or self._revisions is not None
            and self._revisions.has(load)
        )

    def read(self, key_filter: Transformation = lambda rows: rows) -> DataFrame:
        """Read the current snapshot. `key_filter` may filter rows by key before the revisions are merged."""
        if not self._key:
            return key_filter(super().read())
        base_df = key_filter(self._unrevised())
        if not self._revisions.exists:
            return base_df
        latest_df = self._latest_revisions()
        return self._key.look_up(
            base_df, latest_df.select(*self._key.columns), "anti"
        ).unionByName(key_filter(latest_df))

    def overwrite(self, rows: DataFrame, load: LoadId | None = None) -> None:
        """Replace all rows, including pending revisions."""
        if not self.has(load):
            part = self.stage(rows)
            self.commit([part], self.fold().data_files(), [load])

    def data_files(self) -> dict[str, int]:
        """Return the size of each base file, keyed by file name."""
        return {
            name: size
            for name, size in super().data_files().items()
            if name != _PENDING_COMPACTION_MARKER
        }

    def unused_files(self) -> list[str]:
        """Return the unused files of both the base table and the revisions."""
        return super().unused_files() + (
            self._revisions.unused_files() if self._revisions else []
        )

    def revise(
        self, staged: StagedPart, key: MergeKey, loads: Sequence[LoadId | None]
    ) -> None:
        """Upsert staged rows as revisions if the batch is small or revisions are pending; otherwise rewrite files."""
        if self._key not in (None, key):
            self.fold()
        file_sizes = self.data_files()
        threshold_bytes = (
            _COMPACTION_THRESHOLD_RATIO
            * sum(file_sizes.values())
            * all(name.endswith(".parquet") for name in file_sizes)
        )
        if not self._key and estimate_size_bytes(staged.rows) >= threshold_bytes:
            _replace_files(self, staged, key, loads)
            return
        if not self.version:
            self.append(staged.rows.limit(0), LoadId("taken over"))
        revisions = self._revisions = self._revisions or StoredTable(
            self.spark, f"{self.path}/_revisions"
        )
        part = revisions.stage(
            staged.rows.withColumn("_revision", F.lit(revisions.version))
        )
        staged.folder.remove()
        if not self._key:
            self._files.publish_text(self._note, json.dumps(astuple(key)))
            self._key = key
        revisions.commit([part], loads=loads)
        if estimate_size_bytes(revisions.read()) >= threshold_bytes:
            self.fold()

    def fold(self) -> MergeOnReadTable:
        """Compact revisions into the base files, restoring a plain Parquet directory. Each step is idempotent."""
        if self._key:
            if self._revisions.exists:
                _replace_files(
                    self,
                    self.stage(self._latest_revisions()),
                    self._key,
                    stored=self._unrevised(),
                )
                self._revisions.overwrite(self._revisions.read().limit(0))
            archive_dir = self._files.new_folder(f"{self.path}/_replaced", "note")
            self._files.move(
                self._note, f"{archive_dir.path}/{_PENDING_COMPACTION_MARKER}"
            )
            self._key = None
        return self

    def _unrevised(self) -> DataFrame:
        return (
            self.spark.read.schema(self._schema)
            .option("pathGlobFilter", "*.parquet")
            .parquet(self.path)
        )

    def _latest_revisions(self) -> DataFrame:
        value_cols = [
            name for name in self._schema.names if name.lower() not in self._key.columns
        ]
        return max_row_per_key(
            self._revisions.read(), self._key.columns, ["_revision", *value_cols]
        ).drop("_revision")


def _replace_files(
    table: StoredTable,
    staged: StagedPart,
    key: MergeKey,
    loads: Sequence[LoadId | None] = (),
    stored: DataFrame | None = None,
) -> None:
    staged_keys_df = staged.rows.select(*key.columns)
    batch_filter = BatchKeyFilter(staged.rows)
    stored = table.read() if stored is None else stored
    retained_parts, affected_counts = _stage_rewritten(
        table,
        stored,
        lambda rows: key.look_up(
            batch_filter.narrow(rows, key.columns), staged_keys_df, "semi"
        ),
    )
    table.commit([staged, *retained_parts], affected_counts, loads)


def _stage_rewritten(
    table: StoredTable,
    stored: DataFrame,
    filter_fn: Transformation,
    update_fn: Transformation | None = None,
) -> tuple[list[StagedPart], dict[str, int]]:
    """Stage replacements for files with rows selected by `filter_fn`; return them and the affected row count per file.

    Filtering shuffles only the row positions and the columns being compared.
    """
    parts, affected_counts = [], {}
    with scratch_scope():
        for files, bitmaps_df in group_files_for_broadcast(
            materialize(
                build_position_bitmaps(filter_fn(with_row_position(stored))), "marks"
            )
        ):
            affected_df, unaffected_df = split_by_bitmaps(
                table.read_files(files), bitmaps_df
            )
            parts.append(
                table.stage(
                    unaffected_df.unionByName(update_fn(affected_df))
                    if update_fn
                    else unaffected_df
                )
            )
            affected_counts |= files
    return parts, affected_counts
