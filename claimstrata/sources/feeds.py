"""Readers for the claim and contract CSV feeds.

`read_extract` is the fast path for files known to be well-formed. The line readers keep every line as raw text
so that malformed lines can be quarantined; `claimstrata.operators.lines` handles the parsing.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstrata.operators.joins import HotKeys, lookup_join
from claimstrata.operators.lines import cast_to_storage_types
from claimstrata.sources.declarations import DeclaredTable
from claimstrata.sources.files import FileEntry, HadoopFileSystem
from claimstrata.sources.scratch import materialize

Paths = str | list[str]


def read_extract(
    spark: SparkSession,
    path: Paths,
    table: DeclaredTable,
    multi_line: bool = False,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read CSV files in one pass, casting numbers to their declared types and leaving dates in the source format.

    Columns are matched by name against the header, which must be the same in all files; extra columns are ignored.
    Empty and unparseable fields become null, as do `optional_columns` missing from the header. A line whose field
    count differs from the header's fails the job.
    `multi_line` allows line breaks inside quoted fields, but prevents splitting a file across tasks.
    """
    raw_df = _read_csv(
        spark,
        path,
        enforceSchema=False,
        mode="FAILFAST",
        columnPruning=False,
        multiLine=multi_line,
    )
    missing_columns = set(table.names) - set(raw_df.columns)
    if missing_required := missing_columns - set(optional_columns):
        raise ValueError(f"the header of {path} lacks {sorted(missing_required)}")
    return raw_df.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    ).select(cast_to_storage_types(table))


def read_with_inferred_schema(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with no declared schema, lowercasing the header names and inferring types in an extra pass."""
    return _read_csv(spark, path, inferSchema=True, multiLine=multi_line)


def _read_csv(spark: SparkSession, path: Paths, **options: bool | str) -> DataFrame:
    df = spark.read.options(header=True, escape='"', **options).csv(path)
    return df.toDF(*(name.lower() for name in df.columns))


def list_files(spark: SparkSession, paths: Paths) -> dict[str, FileEntry]:
    """List the files at or directly under `paths`, keyed by a glob-escaped path that matches only that file."""
    entries_by_path = {}
    for path in [paths] if isinstance(paths, str) else paths:
        fs = HadoopFileSystem(spark, path)
        if not fs.exists(path):
            raise FileNotFoundError(path)
        folder = path.rpartition("/")[0] if fs.is_file(path) else path
        entries_by_path |= {
            f"{folder}/{entry.name}": entry
            for entry in fs.entries(path)
            if not entry.is_folder
        }
    return {
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path): entry
        for path, entry in entries_by_path.items()
    }


class TextFiles(NamedTuple):
    """Materialized `lines`, plus one row per file in `headers` with its `file_name` and first line (`header`).

    Spark's CSV reader can skip headers too, but it also drops blank lines, which must be accounted for.
    """

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, paths: Paths) -> TextFiles:
        """Read the files at `paths` in a single scan."""
        return cls.of(with_file_metadata(spark.read.text(paths)))

    @classmethod
    def of(cls, lines_with_metadata: DataFrame) -> TextFiles:
        """Materialize the lines of complete files. The input must come from `with_file_metadata`, in read order."""
        lines = _materialize_numbered_lines(lines_with_metadata)
        file_stats = lines.groupBy("file_path").agg(
            F.min(F.when(F.col("split_start") == 0, F.col("read_no"))).alias(
                "header_no"
            ),
            F.count("*").alias("lines"),
        )
        file_stats = materialize(file_stats, "first-lines")
        headers = file_stats.join(
            lines.selectExpr("read_no as header_no", "line_text as header"), "header_no"
        )
        return cls(
            lines, headers.withColumn("file_name", _file_name(F.col("file_path")))
        )

    def data_lines(self, *file_columns: Column) -> DataFrame:
        """Return `file_name` and `line_text` for all non-header lines, plus `file_columns` computed per file."""
        files = materialize(
            self.headers.select(
                "file_path", "header_no", "lines", "file_name", *file_columns
            ),
            "files",
        )
        hot_keys = HotKeys(files, ["file_path"], weight="lines")
        lines = lookup_join(self.lines, files, ["file_path"], "inner", hot=hot_keys)
        return lines.filter("read_no != header_no").select(
            "file_name", "line_text", *files.columns[4:]
        )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each `line_text` of a batch or streaming text scan with its `file_path` and `split_start` offset."""
    metadata_columns = (
        "_metadata.file_path",
        "_metadata.file_block_start as split_start",
    )
    return text_df.selectExpr(*metadata_columns, "value as line_text")


def read_data_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `file_name` and `line_text` for all non-header lines, including blank lines."""
    return TextFiles.read(spark, paths).data_lines()


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line at `path`, including blank lines, as `file_name`, `line_no` (1-based) and `line_text`.

    Only one row per split is sorted, so a large file stays distributed across many tasks.
    """
    lines = _materialize_numbered_lines(with_file_metadata(spark.read.text(path)))
    split_key = ["file_path", "split_start"]
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    splits = (
        lines.groupBy(split_key)
        .agg(F.count("*").alias("lines"), F.max("read_no").alias("last_read_no"))
        .select(
            *split_key,
            _file_name(F.col("file_path")).alias("file_name"),
            (F.sum("lines").over(cumulative_window) - F.col("last_read_no")).alias(
                "shift"
            ),
        )
    )
    line_no = F.col("read_no") + F.col("shift")
    return lines.join(materialize(splits, "splits"), split_key).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def _file_name(url: Column) -> Column:
    name = F.substring_index(url, "/", -1)
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)


def _materialize_numbered_lines(lines: DataFrame) -> DataFrame:
    """Number the lines in each partition and materialize them, since two scans may split a file differently."""
    return materialize(
        lines.withColumn("read_no", F.monotonically_increasing_id()), "lines"
    )
