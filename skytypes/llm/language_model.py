"""Train a hashed maximum-entropy language model on a corpus and use it to score documents.

Counting all training tokens gives a smoothed unigram model. The maximum-entropy weights
(:mod:`~skytypes.llm.maxent`) start at zero and learn a context-dependent correction to it. In each
round, workers take gradient steps on their own partitions and Spark averages their updates. Each
document is used in exactly one round.

Only fixed-size tables are broadcast: the weights and the counts of the most frequent tokens. All
other token counts are looked up with a shuffle join.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from skytypes.frames import get_shuffle_partitions
from skytypes.llm.maxent import (
    BRANCHES,
    ClassTree,
    MaxEnt,
    hash_context_features,
    tokenize_texts,
)
from skytypes.llm.tasks import (
    select_id_and_text,
    pack_binary,
    cache_per_worker,
    slice_batches,
    text_or_empty,
    unpack_binary,
)
from skytypes.operators.lookup import join_lookup
from skytypes.reporting import report
from skytypes.storage.workspace import snapshot

_TOKEN_COUNT_BATCH_SIZE = 1 << 22
_TOKENS_PER_WORKER = 3_000_000
_WEIGHT_BLOCKS = 256


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters of the language model.

    Each entry in ``features`` lists lookback offsets; the default is two n-grams and two
    skip-grams. The weight matrix has ``2 ** hash_bits`` rows. The ``class_words`` most frequent
    tokens are predicted individually; the rest share one class, whose probability is split by
    token count. ``smoothing`` is added to every count. ``broadcast_words`` only affects the query
    plan, provided it is well above ``class_words``.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    hash_bits: int = 18
    class_words: int = 65_535
    smoothing: float = 0.1
    rounds: int = 3
    learning_rate: float = 0.1
    broadcast_words: int = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``tokens`` and ``counts`` hold the most frequent tokens in descending order of count.
    ``rare_counts`` (``token``, ``count``) holds the rest. ``total`` and ``distinct`` cover both.
    """

    settings: ModelSettings
    total: int
    distinct: int
    tokens: np.ndarray
    counts: np.ndarray
    rare_counts: DataFrame
    tree: ClassTree
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    settings: ModelSettings = ModelSettings(),
    *,
    text_column: str = "text",
) -> LanguageModel:
    """Train a language model on the full text of every document.

    Texts are tokenized into words, with A-Z lowercased, plus an end token. A null or empty text
    has only the end token. Duplicate rows are counted each time. With empty input, every token
    maps to the unknown token and has probability 1. The weights vary slightly with partitioning.
    """
    texts = docs.select(text_or_empty(text_column).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    counts = snapshot(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram = counts.groupBy("count").agg(count("*").alias("tokens")).toArrow()
    freqs, tokens_per_freq = (
        c.to_numpy() for c in histogram.sort_by([("count", "descending")]).columns
    )
    total = int(freqs @ tokens_per_freq)
    distinct = int(tokens_per_freq.sum())
    max_rare_count = int(
        freqs[np.cumsum(tokens_per_freq) > settings.broadcast_words].max(initial=0)
    )
    common = counts.filter(col("count") > max_rare_count).toArrow()
    common = common.sort_by([("count", "descending"), ("token", "ascending")])
    common_tokens = common["token"].to_numpy().view(np.uint64)
    common_counts = common["count"].to_numpy()

    masses = common_counts[: settings.class_words] + settings.smoothing
    tail_mass = (
        total
        - common_counts[: len(masses)].sum()
        + settings.smoothing * (distinct - len(masses) + 1)
    )
    tree = ClassTree.of(np.append(masses, tail_mass))
    weights = np.zeros((1 << settings.hash_bits, BRANCHES), np.float32)
    n_workers = math.ceil(total / settings.rounds / _TOKENS_PER_WORKER)
    for round_index in range(settings.rounds if total else 0):
        shard = texts.filter(
            pmod(xxhash64("text"), lit(settings.rounds)) == round_index
        )
        shard = shard.coalesce(
            min(n_workers, get_shuffle_partitions(docs.sparkSession))
        )
        weights += _compute_mean_update(
            shard, common_tokens[: len(masses)], tree, weights, settings
        )
    report(train_tokens=total, distinct_tokens=distinct)
    rare_counts = counts.filter(col("count") <= max_rare_count)
    return LanguageModel(
        settings,
        total,
        distinct,
        common_tokens,
        common_counts,
        rare_counts,
        tree,
        weights,
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    Both scores are log10 probabilities of the entire text: ``base_score`` under the unigram model
    and ``score`` under the full model. Out-of-vocabulary tokens map to a single unknown token.
    Each input row produces one output row, including duplicates and rows with a null ID. A null
    or empty text has only the end token. Other columns are ignored.
    """
    smoothing = model.settings.smoothing
    scored = snapshot(
        _score_with_rare_as_unknown(
            select_id_and_text(docs, id_column, text_column), model
        )
    )
    scored = scored.withColumn("row", monotonically_increasing_id())
    unmatched_tokens = scored.select("row", explode("others").alias("token"))
    log_ratio_to_unknown = log10(col("count") / smoothing + 1)
    corrections = (
        join_lookup(unmatched_tokens, model.rare_counts, "token")
        .groupBy("row")
        .agg(count("*").alias("rare"), F.sum(log_ratio_to_unknown).alias("more"))
    )
    log_total = math.log10(model.total + smoothing * (model.distinct + 1))
    base_score = (
        col("log_counts") + coalesce("more", lit(0)) - col("n_tokens") * log_total
    )
    doc_totals = scored.withColumn("n_common", col("n_tokens") - size("others")).drop(
        "others"
    )
    return doc_totals.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + coalesce("rare", lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain")).alias("score"),
    )


def _score_with_rare_as_unknown(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Sum the score terms per document, treating non-broadcast tokens (``others``) as unknown."""

    def build_state(
        tokens: np.ndarray,
        log_counts: np.ndarray,
        tree_fields: tuple,
        weights: np.ndarray,
    ):
        return pd.Index(tokens), log_counts, MaxEnt(ClassTree(*tree_fields), weights)

    smoothed_log_counts = np.log10(
        np.append(model.counts, 0) + model.settings.smoothing
    )
    tables = (model.tokens, smoothed_log_counts, astuple(model.tree), model.weights)
    get_state = cache_per_worker(texts.sparkSession, build_state, *tables)
    patterns = model.settings.features
    tail_id = len(model.tree.starts) - 2

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, log_counts, maxent = get_state()
        for batch in slice_batches(batches, "text"):
            tokens, bounds = tokenize_texts(batch["text"])
            ranks = vocab.get_indexer(tokens)
            features = hash_context_features(tokens, bounds, patterns)
            gains = maxent.context_gains(_ranks_to_word_ids(ranks, tail_id), features)
            unmatched_indices = np.flatnonzero(ranks < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "log_counts": np.add.reduceat(log_counts[ranks], bounds[:-1]),
                    "gain": np.add.reduceat(gains, bounds[:-1]) / math.log(10),
                    "others": pa.ListArray.from_arrays(
                        np.searchsorted(unmatched_indices, bounds),
                        tokens[unmatched_indices].view(np.int64),
                    ),
                }
            )

    schema = (
        "doc_id long, n_tokens long, log_counts double, gain double, others array<long>"
    )
    return texts.mapInArrow(score_partition, schema)


def _ranks_to_word_ids(ranks: np.ndarray, tail_id: int) -> np.ndarray:
    """Map token ranks to class tree word IDs, using ``tail_id`` for tail and unknown (-1) ranks."""
    return np.where(ranks < 0, tail_id, np.minimum(ranks, tail_id))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    buffer = []
    for batch in slice_batches(batches, "text"):
        buffer.append(tokenize_texts(batch["text"])[0])
        if sum(map(len, buffer)) >= _TOKEN_COUNT_BATCH_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _compute_mean_update(
    texts: DataFrame,
    class_tokens: np.ndarray,
    tree: ClassTree,
    weights: np.ndarray,
    settings: ModelSettings,
) -> np.ndarray:
    """Train on each partition and return the mean weight update, weighted by token count."""
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        (class_tokens, astuple(tree), weights)
    )
    block_bounds = np.linspace(
        0, weights.size, min(_WEIGHT_BLOCKS, len(weights)) + 1, dtype=np.int64
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_tokens, tree_fields, initial_weights = broadcast_state.value
        vocab = pd.Index(vocab_tokens)
        maxent = MaxEnt(ClassTree(*tree_fields), initial_weights)
        n_tokens = 0
        for batch in slice_batches(batches, "text"):
            tokens, bounds = tokenize_texts(batch["text"])
            word_ids = _ranks_to_word_ids(vocab.get_indexer(tokens), len(vocab_tokens))
            features = hash_context_features(tokens, bounds, settings.features)
            maxent.learn(word_ids, features, settings.learning_rate)
            n_tokens += len(tokens)
        if n_tokens:
            deltas = pack_binary(
                (maxent.weights - initial_weights).astype(np.float16).ravel(),
                block_bounds,
            )
            columns = [block_bounds[:-1], np.full(len(deltas), n_tokens), deltas]
            yield pa.record_batch(columns, ["start", "tokens", "change"])

    def average_block(block: pa.Table) -> pa.Table:
        deltas = unpack_binary(block["change"].combine_chunks(), np.float16)[0].reshape(
            len(block), -1
        )
        token_shares = block["tokens"].to_numpy() / block["tokens"].to_numpy().sum()
        mean = sum(share * delta for share, delta in zip(token_shares, deltas)).astype(
            np.float32
        )
        return pa.table({"start": block["start"][:1], "change": [mean.tobytes()]})

    blocks = (
        texts.mapInArrow(train_partition, "start long, tokens long, change binary")
        .groupBy("start")
        .applyInArrow(average_block, "start long, change binary")
        .collect()
    )
    broadcast_state.destroy()
    if not blocks:
        return np.zeros_like(weights)
    update_bytes = b"".join(delta for _, delta in sorted(blocks))
    return np.frombuffer(update_bytes, np.float32).reshape(weights.shape)
