"""A generalized linear model (GLM) over all claims, with a per-contract credibility correction.

The GLM captures portfolio-wide effects. Each contract's residual is added back, weighted by its credibility:
close to 1 for a contract with many claims, close to 0 for one with few, and 0 for an unseen contract.
Corrections are stored as a table with one row per contract, so the model scales to any number of contracts.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstrata.functions.columns import all_not_null
from claimstrata.operators.contracts import CONTRACT_KEY
from claimstrata.operators.joins import lookup_join
from claimstrata.sources.parquet import write_and_count
from claimstrata.sources.scratch import materialize, new_scratch_path, scratch_scope

log = logging.getLogger(__name__)

# Feature hashing bounds the model size regardless of the cardinality of the string features.
_NUM_HASHED_FEATURES = 2048


class Family(NamedTuple):
    """A GLM family: its Spark ML name, inverse link function (`mean`) and variance function."""

    name: str
    mean: Callable[[Column], Column]
    variance: Callable[[Column], Column]


BINOMIAL = Family(
    "binomial", lambda log_odds: 1 / (1 + F.exp(-log_odds)), lambda p: p * (1 - p)
)
GAUSSIAN = Family("gaussian", lambda score: score, lambda _: F.lit(1.0))


@dataclass(frozen=True)
class CredibilityModel:
    """Fits and applies a credibility-adjusted GLM.

    Attributes:
        features: claim and contract feature columns. Nulls and unseen values contribute nothing.
        family: the GLM family of the label.
        prior_weight: the total claim variance at which a contract reaches 50% credibility.
    """

    features: Sequence[str]
    family: Family
    prior_weight: float

    def fit(self, claims: DataFrame, contracts: DataFrame, path: str) -> None:
        """Train on claims with a `label` column and save the model to `path`. Expects one row per contract."""
        with scratch_scope():
            enriched = lookup_join(claims, contracts, CONTRACT_KEY)
            examples = materialize(
                enriched.select(*CONTRACT_KEY, *self.features, "label"), "examples"
            )
            self._fit_regression(examples).save(f"{path}/regression")
            prediction = F.col("prediction")
            weight = F.sum(self.family.variance(prediction)) + self.prior_weight
            (
                PipelineModel.load(f"{path}/regression")
                .transform(examples.filter(all_not_null(CONTRACT_KEY)))
                .groupBy(CONTRACT_KEY)
                .agg((F.sum(F.col("label") - prediction) / weight).alias("correction"))
                .write.parquet(f"{path}/contracts")
            )

    def _fit_regression(self, examples: DataFrame) -> PipelineModel:
        """Fit the GLM on claims grouped by feature values, for the same fit without rescanning them each iteration."""
        cells = examples.groupBy(*self.features).agg(
            F.avg("label").alias("label"), F.count("*").alias("claims")
        )
        cells, cell_count = write_and_count(
            cells, new_scratch_path(examples.sparkSession, "rating-cells")
        )
        if not cell_count:
            log.warning(
                "there are no claims to learn from, so all will get the same neutral estimate"
            )
            neutral = (
                cells.sparkSession.range(1)
                .select(self.family.mean(F.lit(0.0)), F.lit(1))
                .toDF("label", "claims")
            )
            cells = cells.unionByName(neutral, allowMissingColumns=True)
        stages = [
            FeatureHasher(
                inputCols=list(self.features),
                outputCol="hashed",
                numFeatures=_NUM_HASHED_FEATURES,
            ),
            VarianceThresholdSelector(featuresCol="hashed", outputCol="features"),
            GeneralizedLinearRegression(
                family=self.family.name,
                weightCol="claims",
                linkPredictionCol="score",
                regParam=1e-3,
                tol=1e-2,
            ),
        ]
        return Pipeline(stages=stages).fit(cells)

    def predict(
        self, claims: DataFrame, contracts: DataFrame, path: str, name: str
    ) -> DataFrame:
        """Score claims with the model saved at `path`, adding the prediction as column `name`."""
        lookup = contracts.join(
            claims.sparkSession.read.parquet(f"{path}/contracts"), CONTRACT_KEY, "full"
        )
        scored = PipelineModel.load(f"{path}/regression").transform(
            lookup_join(claims, lookup, CONTRACT_KEY)
        )
        return scored.select(
            *claims.columns,
            self.family.mean(F.col("score") + F.zeroifnull("correction")).alias(name),
        )
