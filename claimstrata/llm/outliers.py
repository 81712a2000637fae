"""Robust Mahalanobis distances from minimum covariance determinant (MCD) estimates, fitted per group in Spark SQL.

Based on Rousseeuw and Van Driessen, "A fast algorithm for the minimum covariance determinant estimator" (1999).
All groups are fitted together. A concentration step (C-step) recomputes the mean and covariance from the rows
closest to the current estimate, which lowers the determinant. To avoid sorting a group's rows, each task
aggregates them into narrow distance bins. Bins are then included in ascending order of distance, the last with a
fractional weight. Because C-steps can converge to a local minimum, the first few run from several initializations
in parallel and only the best estimate is refined further.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from claimstrata.operators.joins import HotKeys, lookup_join
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import (
    materialize,
    materialize_and_count,
    new_scratch_path,
    scratch_scope,
)

_INITIAL_C_STEPS = 2
_BINS_PER_LOG_UNIT = 12
_MIN_BIN_DISTANCE = 0.01
_ESTIMATES_PER_TASK = 4000
_IQR_TO_STDDEV_RATIO = 1.349


def fit_robust_estimates(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = 0.75,
    min_rows: int = 30,
    random_starts: int = 7,
    tolerance: float = 0.02,
    max_steps: int = 20,
) -> DataFrame:
    """Fit a robust location and covariance of `vector` for each `stratum` with at least `min_rows` rows.

    Vectors must be finite. Each estimate uses the most concentrated `support_fraction` of the stratum's rows and
    is scaled for consistency with normal data. The search is initialized from the quartiles and from
    `random_starts` small subsets sampled by hash. The squares of `min_stddevs` are added to the variances to keep
    the covariance invertible despite ties and constant features. Iteration stops once no log-determinant decreases
    by more than `tolerance`.
    """
    if (
        not 0.5 <= support_fraction < 1
        or min(*min_stddevs, random_starts, max_steps) <= 0
    ):
        raise ValueError(
            "support must be at least 0.5 and under 1, and spreads, starts and steps positive"
        )
    output_path = new_scratch_path(points.sparkSession, "estimates")
    with scratch_scope():
        estimates, n_estimates = materialize_and_count(
            _initial_estimates(points, min_stddevs, min_rows, random_starts),
            "estimates",
        )
        # Write few files so that file overhead does not inflate the on-disk size Spark uses to choose a broadcast join.
        n_partitions = max(1, math.ceil(n_estimates / _ESTIMATES_PER_TASK))
        hot_keys = HotKeys(estimates, ["stratum"], weight="size")
        for step in range(1, _INITIAL_C_STEPS + max_steps if n_estimates else 0):
            joined, observation = (
                lookup_join(points, estimates, ["stratum"], "inner", hot=hot_keys),
                Observation(),
            )
            estimates = _run_c_step(joined, min_stddevs, support_fraction)
            if step == _INITIAL_C_STEPS:
                rank = F.row_number().over(
                    Window.partitionBy("stratum").orderBy(
                        F.round("log_det", 9), "start"
                    )
                )
                estimates = (
                    estimates.withColumn("place", rank)
                    .filter("place = 1")
                    .drop("place")
                )
            max_decrease = F.max(F.col("log_det_before") - F.col("log_det")).alias(
                "fall"
            )
            estimates = materialize(
                estimates.coalesce(n_partitions).observe(observation, max_decrease),
                "estimates",
            )
            if step >= _INITIAL_C_STEPS and observation.get["fall"] <= tolerance:
                break
        return write_table(estimates.drop("start", "log_det_before"), output_path)


def squared_distance(n_features: int, prefix: str = "") -> Column:
    """Return the squared Mahalanobis distance of `vector` from the row's estimate, whose columns start with `prefix`."""
    deviations = [f"(vector[{i}] - {prefix}centre[{i}])" for i in range(n_features)]
    terms = (
        f"{1 if i == j else 2} * {prefix}precision[{index}] * {deviations[i]} * {deviations[j]}"
        for index, (i, j) in enumerate(_upper_triangle_indices(n_features))
    )
    return F.abs(F.expr(" + ".join(terms)))


def _upper_triangle_indices(n_features: int) -> list[tuple[int, int]]:
    """Return the (row, column) indices of a symmetric matrix's upper triangle, including the diagonal."""
    return list(combinations_with_replacement(range(n_features), 2))


def _moment_expressions(n_features: int) -> dict[str, str]:
    first_moments = {f"m{i}": f"vector[{i}]" for i in range(n_features)}
    return first_moments | {
        f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in _upper_triangle_indices(n_features)
    }


def _initial_estimates(
    points: DataFrame, min_stddevs: Sequence[float], min_rows: int, random_starts: int
) -> DataFrame:
    axes = range(len(min_stddevs))
    quartiles = (
        F.expr(f"percentile_approx(vector[{i}], array(0.25, 0.5, 0.75), 1000) as q{i}")
        for i in axes
    )
    groups = (
        points.groupBy("stratum")
        .agg(F.count("*").alias("size"), *quartiles)
        .filter(F.col("size") >= min_rows)
    )
    groups = materialize(groups, "quartiles")
    variances = [f"pow((q{i}[2] - q{i}[0]) / {_IQR_TO_STDDEV_RATIO}, 2)" for i in axes]
    covariance = {
        (i, j): variances[i] if i == j else "0D"
        for i, j in _upper_triangle_indices(len(axes))
    }
    quartile_estimates = _build_estimates(
        groups.withColumn("start", F.lit(-1)),
        [f"q{i}[1]" for i in axes],
        covariance,
        min_stddevs,
    )

    subset_size = len(axes) + 1
    vector_hash = F.xxhash64("vector")
    moments = (
        points.groupBy(
            "stratum", F.pmod(vector_hash, random_starts * subset_size).alias("seat")
        )
        .agg(
            F.array(*(F.min_by(F.col("vector")[i], vector_hash) for i in axes)).alias(
                "vector"
            )
        )
        .groupBy("stratum", F.expr(f"seat div {subset_size} as start"))
        .agg(
            *(
                F.expr(f"avg({term}) as {name}")
                for name, term in _moment_expressions(len(axes)).items()
            )
        )
    )
    return quartile_estimates.union(
        _estimates_from_moments(moments.join(groups, "stratum"), min_stddevs, 1.0)
    )


def _run_c_step(
    points_with_estimates: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float,
) -> DataFrame:
    n_features = len(min_stddevs)
    moment_exprs = _moment_expressions(n_features)
    group_cols = ["stratum", "start", "size", "log_det_before"]
    distance_bin = F.floor(
        _BINS_PER_LOG_UNIT * F.log(squared_distance(n_features) + _MIN_BIN_DISTANCE)
    )
    bins = (
        points_with_estimates.withColumn("log_det_before", F.col("log_det"))
        .groupBy(*group_cols, distance_bin.alias("ring"))
        .agg(
            F.count("*").alias("rows"),
            *(F.expr(f"sum({term}) as {name}") for name, term in moment_exprs.items()),
        )
    )
    support_size = F.ceil(support_fraction * F.col("size"))
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("stratum", "start").orderBy("ring")
    ) - F.col("rows")
    weight = (
        F.greatest(
            F.lit(0), F.least(F.lit(1), (support_size - preceding_rows) / F.col("rows"))
        )
        / support_size
    )
    weighted_bins = bins.withColumn("weight", weight).groupBy(group_cols)
    moments = weighted_bins.agg(
        *(F.expr(f"sum(weight * {name}) as {name}") for name in moment_exprs)
    )
    return _estimates_from_moments(
        moments,
        min_stddevs,
        _consistency_factor(support_fraction, n_features),
        "log_det_before",
    )


def _estimates_from_moments(
    moments: DataFrame, min_stddevs: Sequence[float], scale: float, *keep_cols: str
) -> DataFrame:
    covariance = {
        (i, j): f"{scale}D * (m{i}_{j} - m{i} * m{j})"
        for i, j in _upper_triangle_indices(len(min_stddevs))
    }
    return _build_estimates(
        moments,
        [f"m{i}" for i in range(len(min_stddevs))],
        covariance,
        min_stddevs,
        *keep_cols,
    )


def _build_estimates(
    groups: DataFrame,
    centre: list[str],
    covariance: dict[tuple[int, int], str],
    min_stddevs: Sequence[float],
    *keep_cols: str,
) -> DataFrame:
    """Compute each group's `centre`, `precision` and `log_det`, inverting its covariance with the sweep operator."""

    def cell_name(i: int, j: int) -> str:
        return f"c{min(i, j)}_{max(i, j)}"

    def sweep_cell(i: int, j: int, pivot: int) -> str:
        if pivot in (i, j):
            return f"{-1 if i == j else cell_name(i, j)} / {cell_name(pivot, pivot)}"
        return f"{cell_name(i, j)} - {cell_name(i, pivot)} * {cell_name(j, pivot)} / {cell_name(pivot, pivot)}"

    keep_cols = ("stratum", "start", "size", *keep_cols)
    cell_exprs = (
        f"{value} + {min_stddevs[i] ** 2 * (i == j)}D as {cell_name(i, j)}"
        for (i, j), value in covariance.items()
    )
    groups = groups.selectExpr(
        *keep_cols,
        f"array({', '.join(centre)}) as centre",
        "0D as log_det",
        *cell_exprs,
    )
    for pivot in range(len(centre)):
        cell_exprs = (
            f"{sweep_cell(i, j, pivot)} as {cell_name(i, j)}" for i, j in covariance
        )
        groups = groups.selectExpr(
            *keep_cols,
            "centre",
            f"log_det + ln({cell_name(pivot, pivot)}) as log_det",
            *cell_exprs,
        )
    precision = ", ".join(f"-{cell_name(i, j)}" for i, j in covariance)
    return groups.selectExpr(
        *keep_cols, "centre", "log_det", f"array({precision}) as precision"
    )


def _consistency_factor(support_fraction: float, n_features: int) -> float:
    """Return the correction for the underestimated covariance of trimmed normal data (Croux and Haesbroeck, 1999)."""

    def approximate_chi2_cube_root(dof: int) -> NormalDist:
        """Return the Wilson-Hilferty normal approximation to the distribution of (chi-squared / dof) ** (1 / 3)."""
        return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))

    chi2_quantile = (
        n_features
        * approximate_chi2_cube_root(n_features).inv_cdf(support_fraction) ** 3
    )
    return support_fraction / approximate_chi2_cube_root(n_features + 2).cdf(
        math.cbrt(chi2_quantile / (n_features + 2))
    )
