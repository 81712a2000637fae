"""Preview the rows of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREVIEW_ROWS = 20


def preview(
    df: DataFrame, num_rows: int = PREVIEW_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `num_rows` rows by `order_by` (arbitrary if omitted), with the full count as `total_rows`."""
    preview_df = df.orderBy(*order_by) if order_by else df
    return preview_df.limit(num_rows).withColumn(
        "total_rows", df.agg(F.count("*")).scalar()
    )
