import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from skytypes.llm import jobs
from skytypes.llm.language_model import (
    ModelSettings,
    score_documents,
    train_language_model,
)
from skytypes.llm.maxent import (
    BRANCHES,
    END_TOKEN,
    ClassTree,
    MaxEnt,
    hash_context_features,
)
from skytypes.llm.words import GOLDEN_RATIO_64, mix64
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_prose,
    make_texts_df,
)

SMALL_MODEL_SETTINGS = ModelSettings(
    hash_bits=12, class_words=40, broadcast_words=60, rounds=2
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def make_unigram_scorer(training_texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        frequencies = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in frequencies
        )
        return (
            len(frequencies),
            sum(map(bool, frequencies)),
            pytest.approx(base_score, rel=1e-10, abs=1e-10),
        )

    return counts.total(), score


def test_job_counts_and_scores_match_brute_force(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    held_out_ids = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    num_train_tokens, score = make_unigram_scorer(
        text for i, text in texts.items() if i not in held_out_ids
    )
    rows = jobs.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            num_train_tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == score(texts[row.doc_id])
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_edge_case_rows_and_rare_tokens_are_scored_exactly(spark):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *[make_prose(0, 300)] * 2,
        make_prose(1, 40_000),
    ]
    model = train_language_model(
        make_texts_df(spark, enumerate(training_texts), ["token", "count"]),
        SMALL_MODEL_SETTINGS,
    )
    rows = [
        (None, "no id"),
        *enumerate([*training_texts, make_prose(2, 500)]),
        *[(99, "one")] * 2,
    ]
    scored_df = score_documents(
        make_texts_df(spark, rows, ["row", "score"]), model
    ).sort("doc_id")
    _, score = make_unigram_scorer(training_texts)
    assert len(model.tokens) <= 60 < model.distinct
    for row, (doc_id, text) in zip(scored_df.collect(), rows, strict=True):
        assert row[:4] == (doc_id, *score(text)) and -math.inf < row.score < 0


def test_learns_word_order_from_skip_grams(spark):
    def make_words(seed):
        rng = random.Random(seed)
        topics = rng.choices(range(8), k=150)
        return [
            w
            for n in topics
            for w in (f"open{n}", f"any{rng.randrange(20)}", f"shut{n}")
        ]

    training_df = make_texts_df(
        spark, ((seed, " ".join(make_words(seed))) for seed in range(600))
    )
    held_out_words = make_words(-1000)
    rows = [
        (0, " ".join(held_out_words)),
        (1, " ".join(random.Random(0).sample(held_out_words, len(held_out_words)))),
    ]
    scored_df = score_documents(
        make_texts_df(spark, rows),
        train_language_model(training_df, SMALL_MODEL_SETTINGS),
    )
    ordered, shuffled = sorted(scored_df.collect())
    assert shuffled.score < shuffled.base_score == pytest.approx(ordered.base_score)
    assert ordered.score > -150 * math.log10(8 * 20 * 2)


@pytest.mark.parametrize("words", [1, 2, 16, 17, 300])
def test_probabilities_sum_to_one_with_random_weights(words):
    rng = np.random.default_rng(words)
    frequencies = rng.pareto(1, words) + 0.1
    model = MaxEnt(
        ClassTree.of(frequencies), rng.normal(size=(64, BRANCHES)).astype(np.float32)
    )
    gains = model.context_gains(
        np.arange(words), np.array([[5], [41]]).repeat(words, axis=1)
    )
    assert np.exp(gains) @ frequencies / frequencies.sum() == pytest.approx(1, rel=1e-5)


@pytest.mark.parametrize("method, arguments", [("learn", [0.1]), ("context_gains", [])])
def test_batch_peak_memory_is_below_size_of_weights_read(method, arguments):
    rng = np.random.default_rng(0)
    model = MaxEnt(
        ClassTree.of(np.ones(BRANCHES**3)), np.zeros((1 << 18, BRANCHES), np.float32)
    )
    word_ids = rng.integers(BRANCHES**3, size=2048)
    features = rng.integers(1 << 32, size=(4, 2048))
    getattr(model, method)(word_ids, features, *arguments)
    tracemalloc.start()
    try:
        getattr(model, method)(word_ids, features, *arguments)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * features.size * model.weights[0].nbytes


@pytest.mark.parametrize(
    "layers, count", [(0, 9), (1, 1), (2, 64), (4, 2048), (20, 2048)]
)
def test_gradient_updates_accumulate_for_duplicate_weight_rows(layers, count):
    rng = np.random.default_rng(layers)
    tree = ClassTree.of(rng.uniform(1, 2, BRANCHES**2))
    initial_weights = rng.normal(size=(256, BRANCHES)).astype(np.float32)
    word_ids = rng.integers(BRANCHES**2, size=count)
    features = rng.integers(99, size=(layers, count))
    model = MaxEnt(tree, initial_weights)
    model.learn(word_ids, features, 0.1)

    path_indices = np.concatenate(
        [np.arange(*tree.starts[word_id : word_id + 2]) for word_id in word_ids]
    )
    row_indices = features.repeat(2, axis=1) + tree.classes[path_indices]
    exp_logits = np.exp(
        initial_weights[row_indices].sum(axis=0).clip(-8, 8)
        + tree.priors[tree.classes[path_indices]]
    )
    gradient = np.eye(BRANCHES)[
        tree.branches[path_indices]
    ] - exp_logits / exp_logits.sum(axis=1, keepdims=True)
    sq_gradient_sums = 1 + np.bincount(
        row_indices.ravel(), np.tile((gradient**2).sum(axis=1), layers)
    )
    expected = initial_weights.astype(float)
    np.add.at(
        expected,
        row_indices,
        0.1 * gradient / np.sqrt(sq_gradient_sums[row_indices, None]),
    )
    assert model.weights == pytest.approx(expected, abs=2e-5)


def test_context_features_do_not_cross_document_boundaries():
    offsets = np.array([0, 1, 3, 8191, 8193, 20_000])
    patterns = SMALL_MODEL_SETTINGS.features
    tokens = np.random.default_rng(0).integers(2, 1 << 64, offsets[-1], np.uint64)
    padded_docs = [
        np.append([END_TOKEN] * 3, doc) for doc in np.split(tokens, offsets[1:-1])
    ]
    for i, actual in enumerate(hash_context_features(tokens, offsets, patterns)):
        hashes = np.full(len(tokens), i + 1, np.uint64)
        for lag in patterns[i]:
            hashes = hashes * GOLDEN_RATIO_64 + np.concatenate(
                [doc[3 - lag : -lag] for doc in padded_docs]
            )
        assert actual.tolist() == (mix64(hashes) >> 32).tolist()


def test_handles_empty_input(spark):
    model = train_language_model(make_texts_df(spark, []), SMALL_MODEL_SETTINGS)
    (row,) = score_documents(make_texts_df(spark, [(1, "a b")]), model).collect()
    assert row == pytest.approx((1, 3, 0, 0, 0))
    assert score_documents(make_texts_df(spark, []), model).count() == 0
