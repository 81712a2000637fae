"""Multiplicative rating factors for claim severity, fitted by the method of marginal totals.

Each level of type, direction and source system gets a relativity, such that their products reproduce the total
amount of every level. Given the other two factors, a system's relativity can be computed from its own rows. The
solver therefore only estimates the six type and direction relativities, and each iteration is a single
aggregation over the source systems, regardless of their number.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstrata.functions.claims import (
    COINSURANCE,
    CORPORATE,
    PRIVATE,
    REINSURANCE,
    UNKNOWN,
    direction,
    type_label,
)
from claimstrata.functions.columns import sum_if
from claimstrata.functions.numbers import total
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import materialize, new_scratch_path
from claimstrata.sources.tables import read_table

FACTORS = ["transaction_type", "transaction_direction", "source_system"]

_TYPES = (PRIVATE, CORPORATE, UNKNOWN)
_DIRECTIONS = (COINSURANCE, REINSURANCE, None)
# A rating class is a (type, direction) pair; its row in the design matrix one-hot encodes both levels.
_RATING_CLASSES = list(product(_TYPES, _DIRECTIONS))
_DESIGN_MATRIX = np.array(
    [[level in pair for level in _TYPES + _DIRECTIONS] for pair in _RATING_CLASSES],
    float,
)

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 100


def _level_index(col_name: str, levels: tuple[str | None, ...]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col(col_name).eqNullSafe(level), index)
            for index, level in enumerate(levels)
        )
    )


def _sum_weighted_share_products(
    systems: DataFrame, class_relativities: np.ndarray
) -> np.ndarray:
    """Sum amount * share_i * share_j over all source systems, using the fitted shares of each class pair (i, j)."""
    weights = F.zip_with(
        "rows",
        F.lit(class_relativities),
        lambda row_count, relativity: row_count * relativity,
    )
    norm = F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight)
    pair_sums = (
        systems.withColumn("weights", weights)
        .select(
            "weights",
            (F.col("amount") / norm**2).alias("scale"),
            F.posexplode("weights").alias("one", "weight"),
        )
        .select(
            "one",
            "scale",
            "weight",
            F.posexplode("weights").alias("other", "other_weight"),
        )
        .groupBy("one", "other")
        .agg(F.sum(F.col("scale") * F.col("weight") * F.col("other_weight")))
    )
    matrix = np.zeros((len(_RATING_CLASSES), len(_RATING_CLASSES)))
    for i, j, value in pair_sums.collect():
        matrix[i, j] = value
    return matrix


def _solve_relativities(cells: DataFrame) -> np.ndarray:
    """Fit relativities by damped Newton iteration on the Poisson likelihood. Returns types first, then directions."""
    class_idx = F.col("class_no")
    amounts = np.zeros(len(_RATING_CLASSES))
    row_counts = np.zeros(len(_RATING_CLASSES))
    for i, amount, count in (
        cells.groupBy(class_idx).sum("amount", "claim_rows").collect()
    ):
        amounts[i], row_counts[i] = amount, count
    is_observed = row_counts @ _DESIGN_MATRIX > 0
    design = _DESIGN_MATRIX[:, is_observed]
    relativities = np.ones(len(is_observed))
    actual = amounts @ design
    log_relativities = np.log(actual / (row_counts @ design))

    rows_by_class = (
        sum_if(class_idx == i, F.col("claim_rows")) for i in range(len(_RATING_CLASSES))
    )
    systems = cells.groupBy("source_system").agg(
        F.array(*rows_by_class).alias("rows"), F.sum("amount").alias("amount")
    )
    systems = materialize(systems, "systems")
    for _ in range(_MAX_ITERATIONS):
        share_products = _sum_weighted_share_products(
            systems, np.exp(design @ log_relativities)
        )
        fitted = share_products.sum(axis=1)
        residuals = 1 - fitted @ design / actual
        if np.abs(residuals).max(initial=0) < _TOLERANCE:
            relativities[is_observed] = np.exp(log_relativities)
            return relativities
        jacobian = (
            design.T @ (np.diag(fitted) - share_products) @ design / actual[:, None]
        )
        step = np.linalg.lstsq(jacobian, residuals, rcond=1e-12)[0]
        step_range = max(np.ptp(design @ step), np.finfo(float).tiny)
        log_relativities += step * np.log1p(step_range) / step_range
    raise ArithmeticError(
        f"the relativities did not balance within {_MAX_ITERATIONS} steps"
    )


def severity_relativities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the actual and fitted mean of positive claim amounts by type, direction and source system.

    Each level's relativity is written to `output` with columns `factor`, `level` and `relativity`. Type and
    direction relativities are normalized to a maximum of 1, so the source system's carries the monetary scale.
    """
    type_idx = _level_index("transaction_type", _TYPES)
    dir_idx = _level_index("transaction_direction", _DIRECTIONS)
    cells = (
        read_table(spark, data_dir, "bronze_claim")
        .filter(F.col("amount") > 0)
        .withColumn("transaction_type", type_label(F.col("claim_type")))
        .withColumn("transaction_direction", direction(F.col("claim_id")))
        .groupBy(FACTORS)
        .agg(
            F.count("*").alias("claim_rows"),
            total(F.col("amount")).cast("double").alias("amount"),
        )
        .withColumn("class_no", type_idx * len(_DIRECTIONS) + dir_idx)
    )
    cells = materialize(cells, "rating-cells")
    by_type, by_direction = (
        F.lit(part / part.max())
        for part in np.split(_solve_relativities(cells), [len(_TYPES)])
    )

    # Window partitions stay small: a source system has at most one cell per rating class.
    window = Window.partitionBy("source_system")
    type_rel = by_type[type_idx]
    direction_rel = by_direction[dir_idx]
    system_rel = F.sum("amount").over(window) / F.sum(
        F.col("claim_rows") * type_rel * direction_rel
    ).over(window)
    rated = cells.withColumn(
        "relativities", F.array(type_rel, direction_rel, system_rel)
    )

    levels = rated.select(
        F.inline(F.arrays_zip(F.lit(FACTORS), F.array(FACTORS), "relativities"))
    )
    write_table(
        levels.toDF("factor", "level", "relativity").distinct(),
        output or new_scratch_path(spark, "relativities"),
    )
    relativities = F.col("relativities")
    return rated.select(
        *FACTORS,
        "claim_rows",
        (F.col("amount") / F.col("claim_rows")).alias("actual_mean"),
        (relativities[0] * relativities[1] * relativities[2]).alias("fitted_mean"),
    )
