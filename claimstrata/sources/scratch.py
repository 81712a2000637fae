"""Intermediate tables, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage, survives the loss of any executor and gives the optimizer its true size.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimstrata.session import default_settings
from claimstrata.sources.files import HadoopFileSystem, OwnedFolder
from claimstrata.sources.parquet import write_and_count, write_table

# Shuffle files are not needed once a table is written. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_folders_to_remove: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "folders_to_remove", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. In local mode only, fall back to a temporary folder deleted on exit."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="claimstrata-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the scratch root."""
    scratch_root = get_scratch_root(spark)
    folder = HadoopFileSystem(spark, scratch_root).new_folder(
        scratch_root, f"claimstrata-{label}"
    )
    if (tracked_folders := _folders_to_remove.get()) is not None:
        tracked_folders.append(folder)
    return folder.path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once, write it to a scratch table and return that table."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_table(df, new_scratch_path(df.sparkSession, label))


def materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_and_count(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Folders created outside a scope are kept, because a returned DataFrame may still read from them.
    """
    tracked_folders: list[OwnedFolder] = []
    token = _folders_to_remove.set(tracked_folders)
    try:
        yield
    finally:
        _folders_to_remove.reset(token)
        for folder in tracked_folders:
            folder.remove()
