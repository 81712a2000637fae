"""Tables with atomic commits, stored as plain Parquet folders that any tool can read.

A plain append or overwrite can fail partway through. Each change is therefore written to `_staged/` and committed
by recording it in a numbered file under `_commits/`. The new files are then moved into place and the replaced
files to `_replaced/`. If this is interrupted, the next process to open the table completes it.
"""

from __future__ import annotations

import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimstrata.sources.files import HadoopFileSystem, OwnedFolder
from claimstrata.sources.parquet import write_and_count


class LoadId(NamedTuple):
    """Idempotency key that ensures a change, or one of its inputs, is applied only once."""

    source: str
    number: int = 0


class StagedPart(NamedTuple):
    """Rows written to a table's staging folder. They are not part of the table until committed."""

    folder: OwnedFolder
    rows: DataFrame
    row_count: int


class StoredTable:
    """A single-writer table at `path`. A commit fails if another writer has committed since the last refresh.

    The table is considered missing only if the path has no data, so a corrupt table raises an error and is never
    silently recreated. Replaced files are not deleted; `unused_files` lists them for a retention job.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.version = 0
        self._files = HadoopFileSystem(spark, self.path)
        self._schema: StructType | None = None
        self._file_count = 0
        self.refresh()

    def refresh(self) -> StoredTable:
        """Update to the latest committed version and return the table."""
        fs = self._files
        is_folder = not self._files.is_file(self.path)
        if is_folder and self._is_behind():
            self.version = bisect_left(
                range(1, 2**32), True, key=lambda n: not fs.exists(self._commit_file(n))
            )
            self._finish(json.loads(fs.read_text(self._commit_file(self.version))))
        elif is_folder and not self.version and fs.exists(f"{self.path}/_delta_log"):
            raise ValueError(
                f"{self.path} is a Delta table; copy it with `claimstrata import`"
            )
        elif not self.exists and fs.has_entries(self.path):
            self._schema = self.spark.read.parquet(self.path).schema
        return self

    @property
    def exists(self) -> bool:
        """Whether the table exists, even if it is empty."""
        return self._schema is not None

    def has(self, load_id: LoadId | None) -> bool:
        """Return whether the load has already been committed."""
        return (
            load_id is not None
            and self.version > 0
            and self._files.exists(self._mark_of(load_id))
        )

    def read(self) -> DataFrame:
        """Read the table. Raises `FileNotFoundError` if it does not exist or a data file is missing."""
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.path}")
        df = self.spark.read.schema(self._schema).parquet(self.path)
        if len(df._jdf.inputFiles()) < self._file_count and not self._is_behind():
            raise FileNotFoundError(
                f"{self.path} has lost some of its {self._file_count} files"
            )
        return df

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it does not exist."""
        return (
            self.read()
            if self.exists
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def read_files(self, file_names: Iterable[str]) -> DataFrame:
        """Read a subset of the table's `data_files`."""
        return self.spark.read.schema(self._schema).parquet(
            *(f"{self.path}/{name}" for name in file_names)
        )

    def data_files(self) -> dict[str, int]:
        """Return the size of each data file, keyed by file name."""
        return {entry.name: entry.size for entry in self._files.entries(self.path)}

    def unused_files(self) -> list[str]:
        """Return the paths of replaced and uncommitted files, including those of a load in progress."""
        parents = (f"{self.path}/_replaced", f"{self.path}/_staged")
        folders = [
            f"{parent}/{entry.name}"
            for parent in parents
            for entry in self._files.entries(parent)
        ]
        return [
            f"{folder}/{entry.name}"
            for folder in folders
            for entry in self._files.entries(folder)
        ]

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> int:
        """Append rows, creating the table if needed. Return the row count, or 0 if the load is already committed."""
        return (
            0 if self.has(load_id) else self.commit([self.stage(df)], loads=[load_id])
        )

    def overwrite(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Replace all rows, unless the load is already committed. `df` may be derived from this table."""
        if not self.has(load_id):
            self.commit([self.stage(df)], self.data_files(), [load_id])

    def stage(self, df: DataFrame) -> StagedPart:
        """Stage `df` for a later `commit`. Its column names and types must match the table's schema."""
        if not self.version and self._files.is_file(self.path):
            raise ValueError(
                f"{self.path} is a single file, which can only be read; put it into a folder"
            )
        if not self.version and any(
            entry.is_folder for entry in self._files.entries(self.path)
        ):
            raise ValueError(
                f"{self.path} is a partitioned folder, which can only be read"
            )
        if self.exists and _get_column_types(df.schema) != _get_column_types(
            self._schema
        ):
            raise ValueError(
                f"{self.path} holds {self._schema.simpleString()}, not {df.schema.simpleString()}"
            )
        folder = self._files.new_folder(f"{self.path}/_staged", "part")
        return StagedPart(
            folder,
            *write_and_count(
                df.select(self._schema.names) if self.exists else df, folder.path
            ),
        )

    def commit(
        self,
        parts: list[StagedPart],
        replacing: Collection[str] = (),
        loads: Iterable[LoadId | None] = (),
    ) -> int:
        """Atomically add `parts`, remove the data files in `replacing` and record `loads`; return the added row count."""
        added_parts, loads = [part for part in parts if part.row_count], list(
            filter(None, loads)
        )
        retained_count = (
            len(self.data_files()) - len(replacing)
            if replacing or not self.version
            else self._file_count
        )
        if not (added_parts or retained_count):
            # Keep one empty file so that the table stays readable.
            added_parts = parts[:1]
        if added_parts or replacing or loads:
            new_files = [
                f"{folder.name}/{file.name}"
                for folder, *_ in added_parts
                for file in self._files.entries(folder.path)
            ]
            manifest = {
                "adding": new_files,
                "replacing": list(replacing),
                "loads": loads,
                "files": retained_count + len(new_files),
            }
            manifest["schema"] = parts[0].rows.schema.jsonValue()
            self._files.publish_text(
                self._commit_file(self.version + 1), json.dumps(manifest, indent=1)
            )
            self.version += 1
            self._finish(manifest)
        for part in parts:
            part.folder.remove()
        return sum(part.row_count for part in added_parts)

    def _finish(self, manifest: dict) -> None:
        self._schema, done_marker = (
            StructType.fromJson(manifest["schema"]),
            f"{self._commit_file(self.version)}.done",
        )
        self._file_count = manifest["files"]
        if self._files.exists(done_marker):
            return
        for name in manifest["adding"]:
            self._files.move(
                f"{self.path}/_staged/{name}", f"{self.path}/{name.partition('/')[2]}"
            )
        for name in manifest["replacing"]:
            self._files.move(
                f"{self.path}/{name}",
                f"{self.path}/_replaced/{self.version}/{name}.old",
            )
        for marker in (
            *(self._mark_of(LoadId(*load_id)) for load_id in manifest["loads"]),
            done_marker,
        ):
            self._files.make_folder(marker)

    def _is_behind(self) -> bool:
        return self._files.exists(self._commit_file(self.version + 1))

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"

    def _mark_of(self, load_id: LoadId) -> str:
        slug = re.sub(r"[^\w.]+", "-", load_id.source, flags=re.ASCII)
        digest = hashlib.sha256(load_id.source.encode())
        return (
            f"{self.path}/_loads/{slug[:80]}-{digest.hexdigest()[:16]}/{load_id.number}"
        )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}
