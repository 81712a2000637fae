"""Claim type and severity models, trained on earlier deliveries and evaluated on a holdout set of later ones.

Each query saves its model to `output`, scores the holdout set with the saved model, and writes evaluation
metrics to the log and to `<output>/quality.json`.
"""

from __future__ import annotations

import json
import logging
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.claims import (
    CORPORATE,
    CORPORATE_CODE,
    PRIVATE,
    PRIVATE_CODE,
)
from claimstrata.models.credibility import BINOMIAL, GAUSSIAN, CredibilityModel
from claimstrata.models.features import build_contract_features, with_rating_features
from claimstrata.operators.joins import lookup_join
from claimstrata.sources.files import HadoopFileSystem
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import new_scratch_path
from claimstrata.sources.tables import read_tables

log = logging.getLogger(__name__)

# Deliveries before this date form the training set; the rest form the holdout set.
HOLDOUT_START = date(2024, 7, 1)

_SHARED_FEATURES = (
    "source_system",
    "transaction_direction",
    "contract_type",
    "log_lag",
    "no_lag",
)
TYPE_MODEL = CredibilityModel(
    (*_SHARED_FEATURES, "log_amount", "no_amount"), BINOMIAL, prior_weight=1.0
)
SEVERITY_MODEL = CredibilityModel(
    (*_SHARED_FEATURES, "transaction_type"), GAUSSIAN, prior_weight=5.0
)


def fit_and_score(
    model: CredibilityModel,
    label: Column,
    claims: DataFrame,
    contracts: DataFrame,
    holdout_start: date,
    path: str,
) -> DataFrame:
    """Fit the model on the training set and return the holdout claims with `label` (nullable) and `estimate`."""
    dataset = with_rating_features(claims).withColumn("label", label)
    contract_dim = build_contract_features(contracts)
    is_holdout = F.col("delivered_on") >= holdout_start
    model.fit(dataset.filter(~is_holdout & F.isnotnull("label")), contract_dim, path)
    scored = model.predict(dataset.filter(is_holdout), contract_dim, path, "estimate")
    return write_table(
        scored.select(*claims.columns, "label", "estimate"), f"{path}/scores"
    )


def _write_quality_metrics(
    spark: SparkSession, path: str, metrics: dict[str, float | None]
) -> None:
    log.info("model at %s: %s", path, metrics)
    HadoopFileSystem(spark, path).publish_text(
        f"{path}/quality.json", json.dumps(metrics)
    )


def _area_under_roc(scored: DataFrame, score_col: str) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
        scored.select("label", F.col(score_col).cast("double"))
    )


def claim_type_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Return the holdout claims with their probability of being corporate and their predicted type.

    Reports ROC AUC for the model and for a baseline that uses only the amount.
    """
    output = output or new_scratch_path(spark, "type-model")
    claims, contracts = read_tables(spark, data_dir, "bronze_claim", "bronze_contract")
    label = F.when(F.col("claim_type") == CORPORATE_CODE, 1.0).when(
        F.col("claim_type") == PRIVATE_CODE, 0.0
    )
    scored = fit_and_score(TYPE_MODEL, label, claims, contracts, holdout_start, output)

    eval_data = scored.dropna(subset=["label", "amount"])
    metrics = {
        "auc": _area_under_roc(eval_data, "estimate"),
        "amount_auc": _area_under_roc(eval_data, "amount"),
    }
    _write_quality_metrics(spark, output, metrics)
    suggested_type = (
        F.when(F.col("estimate") >= 0.5, CORPORATE)
        .otherwise(PRIVATE)
        .alias("suggested_type")
    )
    return scored.select(
        *claims.columns, F.col("estimate").alias("p_corporate"), suggested_type
    )


def claim_severity_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Return the holdout claims with the predicted natural log of their amount, as an initial loss estimate.

    Reports RMSE for the model and for a baseline that predicts the training mean for each claim type.
    """
    output = output or new_scratch_path(spark, "severity-model")
    claims, contracts = read_tables(spark, data_dir, "bronze_claim", "bronze_contract")
    label = F.when(F.col("amount") > 0, F.ln("amount"))
    scored = fit_and_score(
        SEVERITY_MODEL, label, claims, contracts, holdout_start, output
    )

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((prediction - F.col("label")) ** 2))

    training_data = claims.filter(F.col("delivered_on") < holdout_start)
    type_means = training_data.groupBy("claim_type").agg(
        F.avg(label).alias("type_mean")
    )
    baseline = F.coalesce("type_mean", training_data.agg(F.avg(label)).scalar())
    metrics = (
        lookup_join(scored, type_means, ["claim_type"], null_safe=["claim_type"])
        .withColumn("baseline", baseline)
        .agg(
            rmse(F.col("estimate")).alias("rmse"),
            rmse(F.col("baseline")).alias("baseline_rmse"),
        )
    )
    _write_quality_metrics(spark, output, metrics.first().asDict())
    return scored.select(
        *claims.columns, F.col("estimate").alias("predicted_log_amount")
    )
