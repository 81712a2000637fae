"""Resample a corpus to target weights when domain membership is probabilistic.

A document with `t` tokens sampled at rate `r` contributes `r * t * p` tokens to a domain with posterior `p`, and
`r * t` tokens to its source. Sampling rates are fitted by projected-gradient least squares so that these totals
meet the targets. Each step is one aggregation over a narrow table, producing a small update vector for the domains
and an offset for each source. Sources are kept in a DataFrame, so their cardinality is unbounded. A document's rate
is recomputed from the step history and its own memberships, so no per-document state is stored.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstrata.llm.documents import (
    document_key,
    repartition_if_small,
    with_struct_fields,
)
from claimstrata.llm.domains import DomainClassifier
from claimstrata.llm.tasks import Batches, map_batches, map_texts, sum_arrays
from claimstrata.operators.joins import HotKeys, equi_join, lookup_join, repeat_rows
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import materialize, new_scratch_path, scratch_scope

log = logging.getLogger(__name__)

# The fit has stalled when a step changes every total by less than this fraction of the tolerance.
_STALL_THRESHOLD = 1e-3
# Posterior variance below this threshold is treated as rounding error.
_EPSILON = 1e-9
_POSTERIORS_SCHEMA = "n_tokens long, posteriors array<double>"


@dataclass(frozen=True)
class MixtureTargets:
    """Target composition of the mixture. Weights are relative, and tokens are normalised words.

    A domain with no weight gets no tokens. If `sources` is unset, each source is weighted by its size raised to
    `source_exponent`: 1 preserves the proportions and 0 makes them uniform. If it is set, the None key is the combined
    weight of all unlisted sources. The weight of a domain or source with no tokens is redistributed to the others.
    """

    domains: Mapping[str, float]
    sources: Mapping[str | None, float] | None = None
    source_exponent: float = 0.5
    # Mixture size as a multiple of the corpus size, and the maximum expected number of copies per document.
    size: float = 1.0
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        if (
            min(
                [
                    self.size,
                    self.max_rate,
                    *self.domains.values(),
                    *(self.sources or {}).values(),
                ]
            )
            < 0
        ):
            raise ValueError("weights, size and max_rate must not be negative")


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates: domain updates in `steps`, and a `sources` table with one `_offsets` entry per step."""

    classifier: DomainClassifier
    sources: DataFrame
    targets: MixtureTargets
    steps: tuple[np.ndarray, ...] = ()


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixtureTargets,
    tolerance: float = 5e-4,
    max_steps: int = 60,
) -> Mixture:
    """Fit sampling rates for `docs` (`text`, `source`) until no error exceeds `tolerance` times the mixture size.

    Errors are summed across sources, so many small errors count as much as one large one. Infeasible targets are
    approximated as closely as the steps allow, and a warning is logged. A null source is treated as its own source,
    or as an unlisted one if the targets list sources. Duplicate rows are each counted, and a corpus with no tokens
    needs no steps. The result is backed by a scratch table.
    """
    predictions = map_texts(
        docs, lambda texts: list(zip(*classifier.predict(texts))), _POSTERIORS_SCHEMA
    )
    classified = repartition_if_small(docs).select(
        _source_key(targets).alias("_source_key"), predictions.alias("text")
    )
    offsets_path = new_scratch_path(docs.sparkSession, "source-offsets")
    with scratch_scope():
        memberships = materialize(
            classified.select("_source_key", "text.*"), "memberships"
        ).filter("n_tokens > 0")
        sources = _source_targets(memberships, len(classifier.domains), targets)
        mixture = _run_gradient_descent(
            memberships, Mixture(classifier, sources, targets), tolerance, max_steps
        )
        return replace(
            mixture,
            sources=write_table(
                mixture.sources.select("_source_key", "_offsets"), offsets_path
            ),
        )


def with_sampling_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add `n_tokens`, `posteriors` (in domain order), the sampling `rate` and the number of sampled `copies`.

    `copies` is the rate rounded up or down based on a hash of the document, so reruns and duplicate rows get the
    same result. Texts with no words, including nulls, have rate 0. Sources not seen during fitting are weighted
    by domain only. Existing columns with the same names are overwritten.
    """
    classifier = mixture.classifier
    targets = mixture.targets
    steps = mixture.steps

    def score_batch(texts: list[str | None], offsets: pa.Array) -> list[tuple]:
        n_tokens, posteriors = classifier.predict(texts)
        return list(
            zip(
                n_tokens,
                posteriors,
                _compute_rates(targets, steps, posteriors, offsets) * (n_tokens > 0),
            )
        )

    joined = _with_offsets(
        repartition_if_small(docs).withColumn("_source_key", _source_key(targets)),
        mixture,
    )
    scores = map_texts(
        docs, score_batch, f"{_POSTERIORS_SCHEMA}, rate double", F.col("_offsets")
    )
    scored_docs = with_struct_fields(joined, scores).drop("_source_key", "_offsets")
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(document_key(), F.lit(seed)), 32) / 2**32
    )
    return scored_docs.withColumn("copies", F.floor(F.col("rate") + uniform_hash))


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Emit each row unchanged `copies` times (see `with_sampling_rates`). No shuffle if sources can be broadcast."""
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    sampled = (
        with_sampling_rates(packed, mixture, seed)
        .select("row", "copies")
        .filter("copies > 0")
    )
    return repeat_rows(sampled, F.col("copies")).select("row.*")


def _source_key(targets: MixtureTargets) -> Column:
    """Return the grouping key for source targets. Unlisted sources that share one weight map to null."""
    source = F.col("source").cast("string")
    return (
        F.when(source.isin(sorted(targets.sources.keys() - {None})), source)
        if targets.sources
        else source
    )


def _source_weight(targets: MixtureTargets) -> Column:
    if not targets.sources:
        return F.pow("tokens", F.lit(targets.source_exponent))
    source_names = sorted(targets.sources.keys() - {None})
    weights = F.lit(
        [float(targets.sources.get(source, 0)) for source in (None, *source_names)]
    )
    position = F.array_position(
        F.lit(source_names).cast("array<string>"), F.col("_source_key")
    )
    return weights[F.zeroifnull(position).cast("int")]


def _source_targets(
    memberships: DataFrame, n_domains: int, targets: MixtureTargets
) -> DataFrame:
    """Compute each source's `tokens`, domain `shares`, target token count (`wanted`) and initial optimiser state."""
    shares = _to_vector(
        F.sum(F.col("n_tokens") * F.col("posteriors")[i]) / F.sum("n_tokens")
        for i in range(n_domains)
    )
    sizes = memberships.groupBy("_source_key").agg(
        F.sum("n_tokens").alias("tokens"), shares.alias("shares")
    )
    sizes = materialize(sizes, "source-sizes")
    tokens = F.col("tokens")
    weight = _source_weight(targets)
    total_tokens, total_weight = _collect_sums(sizes, tokens, weight)
    expected = tokens * _initial_rate(targets)
    return sizes.select(
        "*",
        (
            targets.size
            * (weight * (total_tokens / total_weight) if total_weight else tokens)
        ).alias("wanted"),
        _to_vector([]).alias("_offsets"),
        *(expected.alias(name) for name in ("before", "expected")),
        _to_vector(expected * F.col("shares")[i] for i in range(n_domains)).alias(
            "by_domain"
        ),
    )


def _allocate_by_weight(
    token_counts: np.ndarray, weights: Sequence[float]
) -> np.ndarray:
    """Redistribute tokens by weight across non-empty groups; return the counts unchanged if none has a weight."""
    active_weights = np.where(token_counts > 0, weights, 0)
    return (
        token_counts.sum() * active_weights / active_weights.sum()
        if active_weights.any()
        else token_counts
    )


def _to_vector(columns: Iterable[Column]) -> Column:
    return F.array(*columns).cast("array<double>")


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def _collect_sums(df: DataFrame, *columns: Column) -> np.ndarray:
    return np.array(
        df.agg(_to_vector(F.zeroifnull(F.sum(column)) for column in columns)).first()[0]
    )


def _with_offsets(
    df: DataFrame, mixture: Mixture, hot: HotKeys | None = None
) -> DataFrame:
    offsets = mixture.sources.select("_source_key", "_offsets")
    joined = lookup_join(
        df, offsets, ["_source_key"], null_safe=["_source_key"], hot=hot
    )
    return joined.withColumn(
        "_offsets",
        F.coalesce("_offsets", F.array_repeat(F.lit(0.0), len(mixture.steps))),
    )


def _initial_rate(targets: MixtureTargets) -> float:
    return float(min(targets.size, targets.max_rate))


def _momentum(step: int) -> float:
    return step / (step + 3)


def _compute_rates(
    targets: MixtureTargets,
    steps: Sequence[np.ndarray],
    posteriors: np.ndarray,
    offsets: pa.Array,
) -> np.ndarray:
    """Replay the gradient steps from uniform rates with Nesterov momentum, clipping to the allowed range."""
    rates = lookahead = np.full(len(posteriors), _initial_rate(targets))
    for step_idx, (step, offset) in enumerate(
        zip(steps, _to_matrix(offsets, len(steps)).T)
    ):
        prev_rates = rates
        rates = np.clip(lookahead - posteriors @ step - offset, 0, targets.max_rate)
        lookahead = rates + _momentum(step_idx) * (rates - prev_rates)
    return rates


def _compute_preconditioner(
    memberships: DataFrame, sources: DataFrame, n_domains: int, total_tokens: float
) -> np.ndarray:
    """Compute the pseudo-inverse of the token-weighted, within-source scatter matrix of the posteriors.

    Sources are disjoint, so this Schur complement is the only part of the membership Gram matrix that needs inverting.
    """

    def compute_partial_grams(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            posteriors = _to_matrix(batch["posteriors"], n_domains)
            yield (posteriors.T * batch["n_tokens"].to_numpy() @ posteriors).ravel()

    df = memberships.select("n_tokens", "posteriors").union(
        sources.select(-F.col("tokens"), "shares")
    )
    eigvals, eigvecs = np.linalg.eigh(
        sum_arrays(df, compute_partial_grams, n_domains**2).reshape(
            n_domains, n_domains
        )
    )
    nonzero = eigvals > _EPSILON * total_tokens
    return eigvecs[:, nonzero] / eigvals[nonzero] @ eigvecs[:, nonzero].T


def _with_expected_tokens(
    memberships: DataFrame, mixture: Mixture, hot: HotKeys
) -> DataFrame:
    """Update each source's `expected` and `by_domain` tokens for the latest step; `before` keeps the previous total."""
    targets = mixture.targets
    steps = mixture.steps
    n_domains = len(mixture.classifier.domains)

    def sum_by_source(batches: Batches) -> Iterator[list]:
        for batch in batches:
            posteriors = _to_matrix(batch["posteriors"], n_domains)
            expected = (
                _compute_rates(targets, steps, posteriors, batch["_offsets"])
                * batch["n_tokens"].to_numpy()
            )
            sources = batch["_source_key"].dictionary_encode(null_encoding="encode")
            sums = np.zeros((len(sources.dictionary), 1 + n_domains))
            np.add.at(
                sums,
                sources.indices.to_numpy(),
                np.column_stack([expected, expected[:, None] * posteriors]),
            )
            yield [sources.dictionary, sums[:, 0], sums[:, 1:].tolist()]

    joined = _with_offsets(memberships, mixture, hot)
    partial_sums = map_batches(
        joined, sum_by_source, "_source_key string, drawn double, parts array<double>"
    )
    by_domain = _to_vector(F.sum(F.col("parts")[i]) for i in range(n_domains))
    totals = partial_sums.groupBy("_source_key").agg(
        F.sum("drawn").alias("expected"), by_domain.alias("by_domain")
    )
    prev_totals = mixture.sources.drop("before", "by_domain").withColumnRenamed(
        "expected", "before"
    )
    return materialize(
        equi_join(totals, prev_totals, ["_source_key"], null_safe=["_source_key"]),
        "source-totals",
    )


def _run_gradient_descent(
    memberships: DataFrame, mixture: Mixture, tolerance: float, max_steps: int
) -> Mixture:
    targets = mixture.targets
    domains = mixture.classifier.domains
    hot = HotKeys(memberships, ["_source_key"])
    shares, by_domain = (
        [F.col(name)[i] for i in range(len(domains))]
        for name in ("shares", "by_domain")
    )
    total_tokens, *domain_tokens = _collect_sums(
        mixture.sources, F.col("tokens"), *(F.col("tokens") * share for share in shares)
    )
    target_tokens = targets.size * _allocate_by_weight(
        np.array(domain_tokens), [targets.domains.get(domain, 0) for domain in domains]
    )
    # Preconditioning the residuals with the inverse Gram matrix makes a step size of 1 work for groups of any size.
    preconditioner = _compute_preconditioner(
        memberships, mixture.sources, len(domains), total_tokens
    )
    abs_tol = tolerance * targets.size * total_tokens
    prev_expected = _initial_rate(targets) * np.array(domain_tokens)
    residual = F.col("expected") - F.col("wanted")
    delta = F.col("expected") - F.col("before")
    # Sum the positive and negative parts of the source residuals and last-step deltas separately.
    deviations = [
        F.greatest(diff, F.lit(0.0)) for diff in (residual, -residual, delta, -delta)
    ]
    while True:
        momentum = _momentum(max(len(mixture.steps) - 1, 0))
        lookahead_residual = residual + momentum * delta
        sums = _collect_sums(
            mixture.sources,
            *deviations,
            *by_domain,
            *(lookahead_residual * share for share in shares),
        )
        source_errors, source_deltas, expected, source_term = np.split(
            sums, [2, 4, 4 + len(domains)]
        )
        max_error = max(*source_errors, *np.abs(expected - target_tokens))
        max_delta = (
            max(*source_deltas, *np.abs(expected - prev_expected))
            if mixture.steps
            else math.inf
        )
        if max_error <= abs_tol:
            return mixture
        if len(mixture.steps) == max_steps or max_delta < _STALL_THRESHOLD * abs_tol:
            log.warning(
                "the mixture misses a target by %.0f tokens after %d steps",
                max_error,
                len(mixture.steps),
            )
            return mixture
        step = preconditioner @ (
            expected
            + momentum * (expected - prev_expected)
            - target_tokens
            - source_term
        )
        # The source offsets absorb any constant shift. Centre the step so it also suits sources with no offsets.
        step -= step @ domain_tokens / total_tokens
        offset = lookahead_residual / F.col("tokens") - sum(
            share * float(coef) for share, coef in zip(shares, step)
        )
        sources = mixture.sources.withColumn(
            "_offsets", F.concat("_offsets", _to_vector([offset]))
        )
        mixture = replace(mixture, sources=sources, steps=(*mixture.steps, step))
        mixture = replace(
            mixture, sources=_with_expected_tokens(memberships, mixture, hot)
        )
        prev_expected = expected
