"""Per-contract anomaly scoring of claims, used to prioritize manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.columns import all_not_null
from claimstrata.models.features import with_claim_features
from claimstrata.operators.contracts import CONTRACT_KEY, with_insured_period
from claimstrata.operators.grouping import max_row_per_key
from claimstrata.operators.joins import HotKeys, lookup_join
from claimstrata.sources.scratch import materialize
from claimstrata.sources.tables import read_tables

_MEASURES = ("log_amount", "log_lag", "is_negative", "is_zero")
# Deduplication key for claims. Rows without a claim id share a key only if their contents match.
_CLAIM_KEY = [*CONTRACT_KEY, "source_system", "claim_name"]
# Weight of the portfolio prior, in pseudo-claims per contract. Stabilizes estimates for contracts with few claims.
_PRIOR_CLAIMS = 5
# Score, in standard deviations, for a loss recorded before it occurred or dated before or after all coverage.
_INVALID_TIMING_SCORE = 3.0
# Overdispersion: the approximate relative variance of a contract's monthly claim rate, beyond sampling noise.
_MONTHLY_VARIATION = 0.1


def _aggregate_contract_stats(claims: DataFrame) -> DataFrame:
    """Compute each contract's dated claim count, active month count, and the moments of each measure."""
    agg_exprs = {
        "claims": F.count("loss_month"),
        "months": F.count_distinct("loss_month"),
    }
    for measure in _MEASURES:
        agg_exprs |= {
            f"{measure}_count": F.count(measure),
            f"{measure}_sum": F.sum(measure),
            f"{measure}_squares": F.sum(F.col(measure) * F.col(measure)),
        }
    return claims.groupBy(CONTRACT_KEY).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def _leave_one_out_mean(measure: str, portfolio_mean: float, power: int = 1) -> Column:
    """Return the contract's leave-one-out mean of a measure (or its square), shrunk toward the portfolio mean."""
    own_value = F.col(f"counted_{measure}")
    other_sum = F.zeroifnull(
        f"{measure}_{'sum' if power == 1 else 'squares'}"
    ) - F.zeroifnull(own_value**power)
    other_count = F.zeroifnull(f"{measure}_count") - own_value.isNotNull().cast("int")
    return (other_sum + _PRIOR_CLAIMS * portfolio_mean) / (other_count + _PRIOR_CLAIMS)


def _rarity_score(flag: str, portfolio_rate: float) -> Column:
    """Convert the flag's rate within the contract to a roughly equivalent z-score, or 0 if the flag is not set."""
    rate = F.least(
        F.greatest(_leave_one_out_mean(flag, portfolio_rate), F.lit(1e-9)), F.lit(1.0)
    )
    return F.when(F.col(flag) == 1, F.sqrt(F.abs(2 * F.ln(rate)))).otherwise(0.0)


def _z_score(measure: str, portfolio_mean: float, portfolio_variance: float) -> Column:
    """Return the claim's absolute z-score against the contract's other claims, or 0 if the measure is null."""
    value = F.col(measure)
    mean = _leave_one_out_mean(measure, portfolio_mean)
    variance = (
        _leave_one_out_mean(measure, portfolio_variance + portfolio_mean**2, power=2)
        - mean * mean
    )
    # Floor the variance so that rounding errors are not flagged when all of a contract's values are equal.
    return F.zeroifnull(F.abs(value - mean) / F.sqrt(F.greatest(variance, F.lit(0.01))))


def _frequency_spike_score() -> Column:
    """Return how far the month's claim count exceeds the contract's other active months, in standard deviations."""
    mean = F.try_divide(F.col("claims") - F.col("month_claims") + 1, F.col("months"))
    return F.greatest(
        2
        * (F.sqrt("month_claims") - F.sqrt(mean))
        / F.sqrt(1 + _MONTHLY_VARIATION * mean),
        F.lit(0.0),
    )


def with_anomaly_scores(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add amount, timing and frequency scores, the combined `anomaly_score`, and the `main_reason`.

    Each score is in standard deviations from the contract's baseline, and `anomaly_score` is the Euclidean norm
    of the three. Claims with an incomplete contract key are scored against the portfolio. Baselines use the
    latest row per claim and exclude the claim being scored, so redelivering a claim does not change any score.
    The amount score covers both the magnitude and the rarity of a negative or zero amount.
    """
    fallback_id = F.to_json(
        F.struct("claim_type", "date_of_loss", "amount", "creation_date")
    )
    features = with_claim_features(claims).withColumns(
        {
            "loss_month": F.trunc("loss_day", "month"),
            "is_negative": (F.col("amount") < 0).cast("double"),
            "is_zero": (F.col("amount") == 0).cast("double"),
            "claim_name": F.when(F.col("claim_id") != "", F.col("claim_id")).otherwise(
                fallback_id
            ),
        }
    )
    latest = materialize(
        max_row_per_key(
            features, _CLAIM_KEY, ["delivered_on", *_MEASURES, "loss_month"]
        ),
        "claims",
    )
    portfolio_stats = latest.agg(
        *(
            F.struct(F.zeroifnull(F.avg(name)), F.zeroifnull(F.var_pop(name))).alias(
                name
            )
            for name in _MEASURES
        )
    ).first()
    coverage = (
        with_insured_period(contracts)
        .groupBy(CONTRACT_KEY)
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    )
    keyed_claims = latest.filter(all_not_null(CONTRACT_KEY))
    month_key = [*CONTRACT_KEY, "loss_month"]
    own_values = keyed_claims.select(
        *_CLAIM_KEY, *(F.col(name).alias(f"counted_{name}") for name in _MEASURES)
    )
    monthly_counts = keyed_claims.groupBy(month_key).agg(
        F.count("*").alias("month_claims")
    )
    contract_stats = _aggregate_contract_stats(keyed_claims).join(
        coverage, CONTRACT_KEY, "left"
    )
    enriched = features
    hot_keys = HotKeys(features, _CLAIM_KEY, month_key, CONTRACT_KEY)
    for lookup, join_keys in (
        (own_values, _CLAIM_KEY),
        (monthly_counts, month_key),
        (contract_stats, CONTRACT_KEY),
    ):
        enriched = lookup_join(
            enriched, lookup, join_keys, null_safe=["source_system"], hot=hot_keys
        )

    uncovered = ~F.col("loss_day").between(F.col("first_day"), F.col("last_day"))
    timing_penalty = F.when(
        uncovered | (F.isnotnull("lag_days") & F.isnull("log_lag")),
        _INVALID_TIMING_SCORE,
    )
    sign_score = F.greatest(
        *(
            _rarity_score(flag, portfolio_stats[flag][0])
            for flag in ("is_negative", "is_zero")
        )
    )
    scores = {
        "amount_score": F.hypot(
            _z_score("log_amount", *portfolio_stats["log_amount"]), sign_score
        ),
        "timing_score": F.greatest(
            _z_score("log_lag", *portfolio_stats["log_lag"]), timing_penalty
        ),
        "frequency_score": _frequency_spike_score(),
    }
    max_score = F.greatest(*scores)
    return enriched.withColumns(scores).select(
        *claims.columns,
        *scores,
        F.sqrt(sum(F.col(name) * F.col(name) for name in scores)).alias(
            "anomaly_score"
        ),
        F.coalesce(
            *(F.when(F.col(name) == max_score, name.split("_")[0]) for name in scores)
        ).alias("main_reason"),
    )


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every claim row with anomaly scores relative to its contract."""
    return with_anomaly_scores(
        *read_tables(spark, data_dir, "bronze_claim", "bronze_contract")
    )
