"""Tests that evaluate each model on holdout claims or verify the defining property of its fit."""

import json
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimstrata.models import claims as claim_models
from claimstrata.models import segments
from claimstrata.models.anomalies import claim_anomaly_scores, with_anomaly_scores
from claimstrata.models.claims import (
    HOLDOUT_START,
    claim_severity_model,
    claim_type_model,
)
from claimstrata.models.features import build_contract_features, with_rating_features
from claimstrata.models.relativities import FACTORS, severity_relativities
from claimstrata.sources.tables import read_table, read_tables
from tests import plain
from tests.comparing import assert_same_rows
from tests.samples import OCTOBER, write_data_folder, make_df


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_type_model_outperforms_amount_only_baseline(spark, medium_dir, tmp_path):
    scored = to_pandas(claim_type_model(spark, medium_dir, str(tmp_path)))
    assert ((scored.suggested_type == "Corporate") == (scored.p_corporate >= 0.5)).all()
    corporate, private = (
        scored[(scored.claim_type == code) & scored.amount.notna()] for code in (2, 1)
    )
    auc, amount_auc = (
        plain.area_under_roc(corporate[col], private[col])
        for col in ("p_corporate", "amount")
    )
    assert auc > amount_auc + 0.04
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics == pytest.approx({"auc": auc, "amount_auc": amount_auc}, abs=0.002)


def test_severity_model_outperforms_per_type_mean_baseline(spark, medium_dir, tmp_path):
    def with_log_amount(claims):
        positive_claims = claims[claims.amount.astype(float) > 0].fillna(
            {"claim_type": -1}
        )
        return positive_claims.assign(
            logarithm=np.log(positive_claims.amount.astype(float))
        )

    claims = with_log_amount(pd.read_parquet(f"{medium_dir}/bronze_claim.parquet"))
    train = claims[claims.delivered_on < HOLDOUT_START]
    holdout = with_log_amount(
        to_pandas(claim_severity_model(spark, medium_dir, str(tmp_path)))
    )
    means = holdout.claim_type.map(train.groupby("claim_type").logarithm.mean()).fillna(
        train.logarithm.mean()
    )
    rmse, baseline = (
        ((pred - holdout.logarithm) ** 2).mean() ** 0.5
        for pred in (holdout.predicted_log_amount, means)
    )
    assert rmse < 0.95 * baseline
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics == pytest.approx({"rmse": rmse, "baseline_rmse": baseline})


@pytest.mark.parametrize(
    ("report", "model", "answer"),
    [
        (claim_type_model, claim_models.TYPE_MODEL, "claim_type"),
        (claim_severity_model, claim_models.SEVERITY_MODEL, "amount"),
    ],
)
def test_edge_case_claims_are_scored_without_label_leakage(
    spark, odd_dir, tmp_path, report, model, answer
):
    claims, contracts = read_tables(spark, odd_dir, "bronze_claim", "bronze_contract")
    holdout = claims.where(F.col("delivered_on") >= HOLDOUT_START)
    scored = report(spark, odd_dir, str(tmp_path))
    score_col = scored.columns[len(claims.columns)]
    assert_same_rows(scored.select(claims.columns), holdout)
    assert np.isfinite(to_pandas(scored)[score_col]).all()

    label_masked = with_rating_features(holdout.withColumn(answer, F.lit(1)))
    rescored = model.predict(
        label_masked, build_contract_features(contracts), str(tmp_path), score_col
    )
    assert_same_rows(
        rescored.select("claim_id", score_col), scored.select("claim_id", score_col)
    )


@pytest.mark.parametrize(
    ("report", "neutral"), [(claim_type_model, 0.5), (claim_severity_model, 0.0)]
)
def test_model_fits_single_claim_and_is_neutral_without_training_data(
    spark, tmp_path, caplog, report, neutral
):
    holdout = {"delivered_on": OCTOBER}
    assert (
        report(
            spark, write_data_folder(tmp_path / "one", bronze_claim=[{}, holdout])
        ).first()[9]
        > neutral
    )
    assert report(
        spark, write_data_folder(tmp_path / "none", bronze_claim=[holdout])
    ).first()[9] == pytest.approx(neutral)
    assert caplog.text.count("no claims to learn from") == 1


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_relativities_reproduce_marginal_totals_and_fitted_means(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    cells = to_pandas(
        severity_relativities(spark, data_dir, str(tmp_path / "levels"))
    ).fillna("no level")
    positive_claims = read_table(spark, data_dir, "bronze_claim").where("amount > 0")
    assert cells.claim_rows.sum() == positive_claims.count()

    levels = pd.read_parquet(tmp_path / "levels").fillna("no level")
    product = 1.0
    for factor in FACTORS:
        totals = (
            cells[["actual_mean", "fitted_mean"]]
            .mul(cells.claim_rows, axis=0)
            .groupby(cells[factor])
            .sum()
        )
        assert np.allclose(totals.fitted_mean, totals.actual_mean, rtol=1e-9)
        product *= cells[factor].map(
            levels[levels.factor == factor].set_index("level").relativity
        )
    assert np.allclose(product, cells.fitted_mean) and (levels.relativity > 0).all()


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_segments_are_non_empty_compact_and_match_saved_model(
    spark, request, tmp_path, folder
):
    result = segments.contract_segments(
        spark, request.getfixturevalue(folder), str(tmp_path / "model")
    )
    contracts = to_pandas(result)
    features = contracts[segments.FEATURES]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(contracts.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == contracts.segment).mean() >= 0.98
    assert (
        squared_distances[contracts.index, contracts.segment].sum()
        <= 0.5 * (scaled.to_numpy() ** 2).sum()
    )
    assert_same_rows(
        segments.assign_segments(result.drop("segment"), str(tmp_path / "model")),
        result,
    )


@pytest.mark.parametrize("contracts", [0, 1, 3])
def test_fewer_contracts_than_segments(spark, tmp_path, contracts):
    rows = [
        {"contract_source_system_id": contract_id, "conformed_value": 1.0}
        for contract_id in range(contracts)
    ]
    result = segments.contract_segments(
        spark, write_data_folder(tmp_path, silver_transaction=rows)
    )
    assert_same_rows(
        result,
        [(contract_id, 0.0, 0.0, 1.0, 0.0, 0) for contract_id in range(contracts)],
    )


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    rng = random.Random(3)

    def make_claim(claim_id, month, **overrides):
        creation_date = f"{rng.randint(10, 20)}.{month:02}.2021 08:00"
        defaults = {
            "date_of_loss": f"01.{month:02}.2021",
            "creation_date": creation_date,
        }
        return (
            {"claim_id": claim_id, "amount": Decimal(rng.randint(800, 1200))}
            | defaults
            | overrides
        )

    claims = [
        make_claim(f"usual {n}", n % 12 + 1, contract_id=10 + n % 5) for n in range(600)
    ]
    claims += [
        make_claim(
            f"rich {n}", n % 12 + 1, contract_id=20, amount=rng.randint(8, 12) * 10**4
        )
        for n in range(60)
    ]
    claims += [
        make_claim("amount", 1, amount=10**5),
        make_claim("timing late", 2, creation_date="01.02.2024 08:00"),
    ]
    claims += [make_claim("timing early", 3, creation_date="01.01.2021 08:00")]
    claims += [make_claim(f"frequency {n}", 4, contract_id=11) for n in range(40)]
    scored = with_anomaly_scores(
        make_df(spark, "bronze_claim", claims), make_df(spark, "bronze_contract", [{}])
    )

    flagged = scored.where("anomaly_score >= 2.5").collect()
    # The ten normal claims in the contract's high-frequency month are indistinguishable from the injected ones.
    reasons = {(row.claim_id.split()[0], row.main_reason) for row in flagged} - {
        ("usual", "frequency")
    }
    assert reasons == {(reason, reason) for reason in ("amount", "timing", "frequency")}
    assert len(flagged) == 43 + 10


def test_anomaly_scores_ignore_duplicates_and_flag_amount_outliers(spark):
    normal_claims = [
        {"claim_id": f"CL_{number}", "amount": 900 + 5 * number} for number in range(40)
    ]
    outliers = [
        {"claim_id": name, "amount": amount}
        for name, amount in (("A", 10**6), (None, -1000), ("C", 0))
    ]

    def collect_scores(claims):
        scored = with_anomaly_scores(
            make_df(spark, "bronze_claim", claims),
            make_df(spark, "bronze_contract", [{}]),
        )
        return {
            (row.claim_id, round(row.amount_score, 9), round(row.anomaly_score, 9))
            for row in scored.collect()
        }

    baseline_scores = collect_scores(normal_claims + outliers)
    assert (
        collect_scores(normal_claims + normal_claims[:7] + outliers * 3)
        == baseline_scores
    )
    assert {
        claim_id for claim_id, amount_score, _ in baseline_scores if amount_score > 3
    } == {"A", None, "C"}


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_every_claim_has_a_finite_anomaly_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    claims = read_table(spark, data_dir, "bronze_claim")
    scored = claim_anomaly_scores(spark, data_dir)
    assert_same_rows(scored.select(claims.columns), claims)
    assert to_pandas(scored).anomaly_score.between(0, 1e6).all()
