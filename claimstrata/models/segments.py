"""K-means segmentation of contracts by claim experience."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.claims import CORPORATE, REINSURANCE
from claimstrata.sources.scratch import materialize, new_scratch_path
from claimstrata.sources.tables import read_table

log = logging.getLogger(__name__)

FEATURES = ["log_rows", "mean_log_value", "corporate_share", "reinsurance_share"]

# Values at or above this threshold are placeholders, outside the valid range for an amount.
_OUTLIER_THRESHOLD = 1e11
# Accept a clustering if it leaves at most this fraction of the variance unexplained.
_MAX_UNEXPLAINED_VARIANCE_RATIO = 0.5
_MAX_FIT_ATTEMPTS = 8


def build_experience_features(silver: DataFrame) -> DataFrame:
    """Aggregate per-contract features from transactions with a positive value below the outlier threshold."""

    def label_share(col_name: str, label: str) -> Column:
        return F.count_if(F.col(col_name) == label) / F.count("*")

    value = F.col("conformed_value")
    return (
        silver.filter(
            F.col("contract_source_system_id").isNotNull()
            & (value > 0)
            & (value < _OUTLIER_THRESHOLD)
        )
        .groupBy("contract_source_system_id")
        .agg(
            F.ln(F.count("*")).alias("log_rows"),
            F.avg(F.ln(value)).alias("mean_log_value"),
            label_share("transaction_type", CORPORATE).alias("corporate_share"),
            label_share("transaction_direction", REINSURANCE).alias(
                "reinsurance_share"
            ),
        )
    )


def _fit_kmeans(scaled: DataFrame, k: int, num_varying_features: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if it reaches a poor local optimum or leaves a cluster empty."""
    attempts: list[tuple[int, float, KMeansModel]] = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            featuresCol="scaled",
            predictionCol="segment",
            seed=seed,
            maxIter=100,
            tol=5e-3,
        )
        model = kmeans.fit(scaled)
        sizes, cost = model.summary.clusterSizes, model.summary.trainingCost
        num_empty = k - sum(size > 0 for size in sizes)
        attempts.append((num_empty, cost, model))
        if (
            not num_empty
            and cost
            <= _MAX_UNEXPLAINED_VARIANCE_RATIO * num_varying_features * (sum(sizes) - 1)
        ):
            return model
    log.warning(
        "none of %d clusterings fills all %d segments and explains %.0f%% of the variance; the best one is used",
        *(_MAX_FIT_ATTEMPTS, k, 100 * (1 - _MAX_UNEXPLAINED_VARIANCE_RATIO)),
    )
    return min(attempts, key=lambda attempt: attempt[:2])[2]


def fit_segments(features: DataFrame, path: str, segments: int) -> None:
    """Standardize the features, cluster the contracts, and save the fitted pipeline to `path`."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="unscaled")
    vectors = assembler.transform(features)
    scaler = StandardScaler(inputCol="unscaled", outputCol="scaled", withMean=True).fit(
        vectors
    )
    if num_varying_features := scaler.std.numNonzeros():
        cluster_model = _fit_kmeans(
            scaler.transform(vectors), segments, num_varying_features
        )
    else:
        # k-means cannot handle input where every feature is constant, so assign a single segment.
        cluster_model = SQLTransformer(statement="select *, 0 as segment from __THIS__")
    PipelineModel([assembler, scaler, cluster_model]).save(path)


def assign_segments(features: DataFrame, path: str) -> DataFrame:
    """Add `segment`, the nearest centroid in the model saved at `path`. Also works for unseen contracts."""
    return (
        PipelineModel.load(path)
        .transform(features)
        .select(*features.columns, "segment")
    )


def contract_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, segments: int = 5
) -> DataFrame:
    """Return each contract's four claim experience features and its segment, saving the model to `output`."""
    output = output or new_scratch_path(spark, "segments")
    features = materialize(
        build_experience_features(read_table(spark, data_dir, "silver_transaction")),
        "experience",
    )
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    fit_segments(features, output, segments)
    return assign_segments(features, output)
