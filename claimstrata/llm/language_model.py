"""Perplexity scoring with a log-bilinear language model trained on the full corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Token counts are stored in a
table that grows with the corpus. The network uses a bounded set of symbols: one for each of the most frequent tokens,
plus suffix-hash buckets for the rest. A token's probability is its symbol's probability given the preceding symbols,
times its share of the symbol's add-one smoothed counts. Each bucket reserves one extra count for unknown tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstrata.llm.arrays import lengths_to_offsets, flatten_bytes, mix64
from claimstrata.llm.documents import repartition_if_small
from claimstrata.llm.log_bilinear import Architecture, LogBilinear, Trainer
from claimstrata.llm.tasks import (
    BATCH_BYTES,
    Batches,
    chunks,
    map_chunks,
    broadcast_with_code,
    sum_arrays,
)
from claimstrata.operators.joins import lookup_join
from claimstrata.sources.scratch import materialize

# Only tokens above this relative frequency and within this length are broadcast, capping the vocabulary at 50 MB.
_FREQUENT_TOKEN_THRESHOLD = 1e-6
_MAX_FREQUENT_TOKEN_BYTES = 32
_SUFFIX_BYTES = 3
_SYMBOLS_PER_BUCKET = 6
_CHUNK_BYTES = 1 << 21
_PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<string>"


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts. The end token is the empty string."""

    distinct: pa.Array
    numbers: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Frequent tokens sorted by descending count. The first `shortlist` tokens each have a dedicated symbol."""

    tokens: pa.Array
    counts: np.ndarray
    shortlist: int
    buckets: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for out-of-vocabulary tokens."""
        ranks = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        data, offsets = flatten_bytes(tokens)
        data = np.append(data, np.uint8(0))
        suffixes = np.zeros(len(tokens), np.int64)
        for i in range(1, _SUFFIX_BYTES + 1):
            suffixes = (
                suffixes << 8
                | data[np.where(np.diff(offsets) >= i, offsets[1:] - i, -1)]
            )
        buckets = self.shortlist + (mix64(suffixes) % self.buckets).astype(np.int32)
        return (
            np.where(ranks < self.shortlist, ranks, buckets),
            np.append(self.counts, 0)[ranks],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. `counts` is a DataFrame of (`token`, `count`); all other fields are bounded in size."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Vocabulary
    symbol_counts: np.ndarray
    network: LogBilinear


def fit_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    slices: int = 3,
    epochs: int = 1,
    learning_rate: float = 0.2,
) -> LanguageModel:
    """Count tokens and train the network on the full corpus with noise-contrastive estimation.

    Each epoch splits the corpus into `slices` shards. For each shard, every task trains a replica of the network on
    its partition, and the replicas are averaged, weighted by token count. The weights therefore vary slightly with
    partitioning. Null texts are treated as empty, duplicate rows are counted each time, and empty input produces a
    model with an empty vocabulary.
    """
    partial_counts = map_chunks(
        repartition_if_small(docs).select("text"),
        _count_tokens,
        "token string, count long",
        BATCH_BYTES,
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    n_tokens, n_distinct = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    vocab = _build_vocabulary(counts.filter(_is_frequent(n_tokens)), architecture)
    symbol_counts = _count_symbols(counts, vocab)
    network = LogBilinear(symbol_counts, architecture)
    for step in range(slices * epochs):
        texts = docs.filter(
            F.pmod(F.xxhash64("doc_id"), slices) == step % slices
        ).select("text")
        _train(texts, vocab, network, learning_rate / math.sqrt(1 + step), step)
    return LanguageModel(counts, n_tokens, n_distinct, vocab, symbol_counts, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, the log10 probability `score` and `perplexity` for each input row.

    `base_score` is a baseline: the log10 probability under an add-one smoothed unigram model. Texts are scored in
    full, and a null or empty text contains only the end token. Rows are scored independently, regardless of id. Only
    rare tokens are shuffled, to join them with their counts.
    """
    model_bc = broadcast_with_code(
        docs.sparkSession, (model.lexicon, model.network, np.log10(model.symbol_counts))
    )
    texts = repartition_if_small(docs).select(F.col("doc_id").cast("long"), "text")
    scored = map_chunks(
        texts,
        lambda chunk: _score_chunk(chunk, *model_bc.value),
        _PARTIAL_SCORE_SCHEMA,
        _CHUNK_BYTES,
    )
    scored = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "partly-scored"
    )
    rare_tokens = scored.select("row", F.explode("rare").alias("token"))
    rare_stats = (
        lookup_join(
            rare_tokens,
            model.counts.filter(~_is_frequent(model.train_tokens)),
            ["token"],
            "inner",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    n_tokens = F.col("n_tokens")
    rare_log_counts = F.zeroifnull("rare_log_counts")
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    score = F.col("score") + rare_log_counts
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        (F.col("log_counts") + rare_log_counts - n_tokens * log_total).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> _Tokens:
    # Arrow's split emits an empty string for trailing whitespace, which serves as the end token.
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.fill_null("")), empty, space
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    encoded = token_lists.flatten().dictionary_encode()
    return _Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        token_lists.value_lengths().to_numpy(),
    )


def _count_tokens(chunk: pa.RecordBatch) -> list:
    tokens = _tokenize(chunk["text"])
    return [tokens.distinct, np.bincount(tokens.numbers)]


def _is_frequent(train_tokens: int) -> Column:
    return (F.col("count") > _FREQUENT_TOKEN_THRESHOLD * train_tokens) & (
        F.octet_length("token") <= _MAX_FREQUENT_TOKEN_BYTES
    )


def _build_vocabulary(
    frequent_tokens: DataFrame, architecture: Architecture
) -> Vocabulary:
    table = frequent_tokens.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    max_symbols = architecture.classes * architecture.class_size
    n_buckets = math.ceil(max_symbols / _SYMBOLS_PER_BUCKET)
    shortlist_size = min(max_symbols - n_buckets, len(table))
    return Vocabulary(
        table["token"].combine_chunks(),
        table["count"].to_numpy(),
        shortlist_size,
        n_buckets,
    )


def _count_symbols(counts: DataFrame, vocab: Vocabulary) -> np.ndarray:
    n_symbols = vocab.shortlist + vocab.buckets
    vocab_bc = broadcast_with_code(counts.sparkSession, vocab)

    def sum_by_symbol(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.bincount(
                vocab_bc.value.look_up(batch["token"])[0],
                batch["count"].to_numpy() + 1,
                n_symbols,
            )

    return sum_arrays(counts, sum_by_symbol, n_symbols) + (
        np.arange(n_symbols) >= vocab.shortlist
    )


def _train(
    texts: DataFrame,
    vocab: Vocabulary,
    network: LogBilinear,
    learning_rate: float,
    seed: int,
) -> None:
    model_bc = broadcast_with_code(texts.sparkSession, (vocab, network))

    def compute_weighted_update(batches: Batches) -> Iterator[np.ndarray]:
        task_vocab, initial_network = model_bc.value
        trainer = Trainer(
            initial_network,
            learning_rate,
            np.random.default_rng([seed, TaskContext.get().partitionId()]),
        )
        n_tokens = 0
        for chunk in chunks(batches, _CHUNK_BYTES):
            tokens = _tokenize(chunk["text"])
            symbols = task_vocab.look_up(tokens.distinct)[0][tokens.numbers]
            trainer.learn(initial_network.contexts(symbols, tokens.lengths), symbols)
            n_tokens += len(symbols)
        yield n_tokens * np.append(trainer.parameters - initial_network.parameters, 1.0)

    update_sum = sum_arrays(texts, compute_weighted_update, network.parameters.size + 1)
    network.parameters += (update_sum[:-1] / max(update_sum[-1], 1)).reshape(
        network.parameters.shape
    )
    model_bc.destroy()


def _score_chunk(
    chunk: pa.RecordBatch,
    vocab: Vocabulary,
    network: LogBilinear,
    log_symbol_counts: np.ndarray,
) -> list:
    """Return each text's partial scores, treating rare tokens as unknown, along with its list of rare tokens."""
    tokens = _tokenize(chunk["text"])
    symbols, counts = vocab.look_up(tokens.distinct)
    log_counts = np.log10(counts + 1)
    symbols, log_counts, is_known = (
        values[tokens.numbers] for values in (symbols, log_counts, counts > 0)
    )
    symbol_log_probs = network.log_probabilities(
        network.contexts(symbols, tokens.lengths), symbols
    ) / math.log(10)
    starts = lengths_to_offsets(tokens.lengths)[:-1]
    n_known = np.add.reduceat(is_known, starts, dtype=np.int64)
    scores = np.add.reduceat(
        symbol_log_probs + log_counts - log_symbol_counts[symbols], starts
    )
    rare_tokens = tokens.distinct.take(tokens.numbers[~is_known])
    rare_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(tokens.lengths - n_known), rare_tokens
    )
    return [
        chunk["doc_id"],
        tokens.lengths,
        n_known,
        np.add.reduceat(log_counts, starts),
        scores,
        rare_lists,
    ]
