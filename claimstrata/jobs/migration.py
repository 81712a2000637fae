"""Migrate a digest or silver table from another system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstrata.sources.declarations import DeclaredTable
from claimstrata.sources.stored import StoredTable

# Digest tables loaded directly from service responses use the service's names for these two columns.
_SERVICE_COLUMN_MAPPING = {"type": "digest_type", "key": "digest_key"}


def import_table(
    source_df: DataFrame, declaration: DeclaredTable, target: StoredTable
) -> int:
    """Copy all rows into a new table with the declared column names and storage types, and return the row count.

    Column names are case-insensitive. Raises if a column is missing or undeclared, or if the target already exists.
    """
    if target.exists:
        raise FileExistsError(f"there is a table at {target.path} already")
    column_names = [
        _SERVICE_COLUMN_MAPPING.get(name.lower(), name.lower())
        for name in source_df.columns
    ]
    if sorted(column_names) != sorted(declaration.names):
        raise ValueError(
            f"{declaration.name} has the columns {declaration.names}, not {column_names}"
        )
    typed_columns = [
        F.col(column.name).cast(column.type) for column in declaration.as_stored.columns
    ]
    return target.append(source_df.toDF(*column_names).select(typed_columns))
