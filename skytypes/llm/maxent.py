"""Numerical routines for a hashed maximum-entropy language model with a hierarchical softmax.

Words are grouped by frequency into a tree of classes with a branching factor of 16. A word's
probability is a product of small softmaxes, one per decision on the path from the root. The logits
of a decision are its unigram log-probabilities plus one weight row per context feature. Rows are
indexed by hashing the feature and class, so the model has a fixed size.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skytypes.llm.tasks import lengths_to_bounds, lengths_to_segment_ids, concat_ranges
from skytypes.llm.words import GOLDEN_RATIO_64, Words, mix64

BRANCHES = 16
# Sentinel hash for the end-of-text token.
END_TOKEN = np.uint64(1)

_BATCH_TOKENS = 2048
# Tokens per hashing batch, sized so that their contexts fit in a CPU core's cache.
_HASH_BATCH_SIZE = 1 << 13
_ROW_DTYPE = np.dtype((np.void, BRANCHES * 4))
_MAX_WEIGHT = 8.0
_MASKED_LOGIT = -1e4


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes (lowercased words plus an end token per text) and the text boundaries."""
    words = Words.of(texts, lower=True)
    tokens = np.insert(words.hashes(), words.bounds[1:], END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def hash_context_features(
    tokens: np.ndarray, bounds: np.ndarray, patterns: Sequence[Sequence[int]]
) -> np.ndarray:
    """Hash the context at every token position, returning one row per lookback offset pattern."""
    offsets = {offset for pattern in patterns for offset in pattern}
    lagged_tokens = {offset: np.roll(tokens, offset) for offset in offsets}
    for offset, shifted in lagged_tokens.items():
        shifted[concat_ranges(bounds[:-1], np.clip(offset, 0, np.diff(bounds)))] = (
            END_TOKEN
        )
    features = np.empty((len(patterns), len(tokens)), np.int64)
    for start in range(0, len(tokens), _HASH_BATCH_SIZE):
        batch = slice(start, start + _HASH_BATCH_SIZE)
        for feature_index, pattern in enumerate(patterns):
            hashes = features[feature_index, batch].view(np.uint64)
            hashes[:] = feature_index + 1
            for offset in pattern:
                hashes *= GOLDEN_RATIO_64
                hashes += lagged_tokens[offset][batch]
            np.right_shift(mix64(hashes), 32, out=hashes)
    return features


@dataclass(frozen=True)
class ClassTree:
    """The tree of word classes used by the hierarchical softmax.

    The path to word w consists of decisions ``starts[w]`` to ``starts[w + 1]`` (exclusive). Each
    decision is a (class, branch) pair. ``priors`` holds the context-independent log-probabilities
    of each class's branches.
    """

    starts: np.ndarray
    classes: np.ndarray
    branches: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(cls, masses: np.ndarray) -> "ClassTree":
        """Build a Huffman tree, so that the most frequent words have the shortest paths."""
        heap = [(mass, word, [word]) for word, mass in enumerate(masses.tolist())]
        heapq.heapify(heap)
        paths, priors = [[] for _ in masses], []
        while len(heap) > 1 or not priors:
            n_children = min(len(heap), (len(heap) - 2) % (BRANCHES - 1) + 2)
            child_masses, _, child_words = zip(
                *(heapq.heappop(heap) for _ in range(n_children))
            )
            for branch, words in enumerate(child_words):
                for word in words:
                    paths[word].append((len(priors), branch))
            priors.append(np.full(BRANCHES, _MASKED_LOGIT, np.float32))
            priors[-1][:n_children] = np.log(np.divide(child_masses, sum(child_masses)))
            merged = [word for words in child_words for word in words]
            heapq.heappush(heap, (sum(child_masses), len(masses) + len(priors), merged))
        classes, branches = np.array(
            [decision for path in paths for decision in path]
        ).T.copy()
        return cls(
            lengths_to_bounds([len(path) for path in paths]),
            classes,
            branches,
            np.array(priors),
        )


class _DecisionPaths(NamedTuple):
    """Tree decisions for a batch of words. ``rows`` holds the weight row indices for each feature,
    and ``chosen`` indexes the target branches in the flattened logits."""

    owners: np.ndarray
    classes: np.ndarray
    rows: np.ndarray
    chosen: np.ndarray


def _allocate_aligned_rows(n_rows: int) -> np.ndarray:
    """Allocate uninitialized, cache-line-aligned rows so each takes one memory access, not two."""
    buffer = np.empty((n_rows + 1) * BRANCHES, np.float32)
    return buffer[-buffer.ctypes.data % 64 // 4 :][: n_rows * BRANCHES].reshape(
        n_rows, BRANCHES
    )


def _scale_rows(
    rows: np.ndarray, factors: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Multiply each row by its factor. ``out`` must not alias ``rows``.

    Once the factors are padded with a second column of zeros, a matrix product expands them faster
    than NumPy broadcasting.
    """
    padded = factors.astype(np.complex64).view(np.float32).reshape(-1, 2)
    expanded = np.matmul(padded, np.ones((2, BRANCHES), np.float32), out=out)
    return np.multiply(expanded, rows, out=expanded)


class MaxEnt:
    """A maximum-entropy model over a class tree, with its own copy of the weights.

    The number of weight rows must be a power of two.

    The computation is memory-bound, so each batch is processed one feature at a time in a scratch
    buffer reused across batches. ``take`` only writes directly to that buffer in "wrap" or "clip"
    mode.
    """

    def __init__(self, tree: ClassTree, weights: np.ndarray):
        self.weights = _allocate_aligned_rows(len(weights))
        self._priors = _allocate_aligned_rows(len(tree.priors))
        self.weights[:], self._priors[:] = weights, tree.priors
        self._starts = tree.starts.astype(np.int32)
        self._paths = (tree.classes * BRANCHES + tree.branches).astype(np.int32)
        priors = tree.priors[tree.classes, tree.branches]
        self._log_priors = np.add.reduceat(priors, tree.starts[:-1], dtype=float)
        self._squares = np.ones(len(weights), np.float32)
        self._writers = np.empty(len(weights), np.uint32)
        self._ones = np.ones(BRANCHES, np.float32)
        self._room = _allocate_aligned_rows(0)

    def context_gains(self, word_ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return ``ln(model probability / unigram probability)`` for each word."""
        log_probs = []
        for segment_ids, classes, rows, targets in self._choices(word_ids, features):
            logits, _ = self._logits(classes, rows, keep=False)
            target_log_probs = logits.ravel()[targets]
            target_log_probs -= np.log(np.exp(logits, out=logits) @ self._ones)
            log_probs.append(np.bincount(segment_ids, target_log_probs))
        return np.concatenate(log_probs) - self._log_priors[word_ids]

    def learn(
        self, word_ids: np.ndarray, features: np.ndarray, learning_rate: float
    ) -> None:
        """Take mini-batch AdaGrad steps to increase the likelihood of the given words."""
        for _, classes, rows, targets in self._choices(word_ids, features):
            logits, scratch, *feature_weights = self._logits(classes, rows, keep=True)
            exp_logits = np.exp(logits, out=scratch)
            gradient = _scale_rows(exp_logits, -1 / (exp_logits @ self._ones), logits)
            gradient.ravel()[targets] += 1
            squared_norms = np.square(gradient, out=scratch) @ self._ones
            for feature_rows in rows:
                np.add.at(self._squares, feature_rows, squared_norms)
            step_sizes = learning_rate / np.sqrt(self._squares.take(rows, mode="wrap"))
            for feature_rows, weights, factors in zip(
                rows, feature_weights, step_sizes
            ):
                updated = np.add(
                    _scale_rows(gradient, factors, scratch), weights, out=scratch
                )
                self.weights.view(_ROW_DTYPE).ravel()[feature_rows] = updated.view(
                    _ROW_DTYPE
                ).ravel()
            self._add_overwritten(rows.ravel(), gradient, step_sizes.ravel())

    def _add_overwritten(
        self, rows: np.ndarray, gradient: np.ndarray, step_sizes: np.ndarray
    ) -> None:
        """Reapply the updates that were overwritten because of duplicate row indices.

        Assigning whole rows is several times faster than ``add.at``, but keeps only the last update
        to each row. Only the remaining updates go through ``add.at``, two weights at a time.
        """
        update_ids = np.arange(len(rows), dtype=np.min_scalar_type(len(rows)))
        last_update_ids = self._writers.view(update_ids.dtype)
        last_update_ids[rows] = update_ids
        overwritten = np.flatnonzero(
            last_update_ids.take(rows, mode="wrap") != update_ids
        )
        updates = _scale_rows(
            gradient.take(overwritten, axis=0, mode="wrap"), step_sizes[overwritten]
        )
        pair_indices = (
            rows[overwritten] * (BRANCHES // 2) + np.arange(BRANCHES // 2)[:, None]
        )
        pairs = updates.view(np.complex64).T
        np.add.at(
            self.weights.view(np.complex64).ravel(), pair_indices.ravel(), pairs.ravel()
        )

    def _logits(
        self, classes: np.ndarray, rows: np.ndarray, *, keep: bool
    ) -> np.ndarray:
        """Return reusable buffers: logits, scratch space and, if ``keep``, per-feature weights."""
        buffers = self._scratch(2 + len(rows) * keep, len(classes))
        logits, scratch, *feature_weights = buffers
        total = np.float32(0)
        for i, feature_rows in enumerate(rows):
            weights = feature_weights[i] if keep else scratch if i else logits
            self.weights.take(feature_rows, axis=0, out=weights, mode="wrap")
            total = np.add(total, weights, out=logits) if i else weights
        np.clip(total, -_MAX_WEIGHT, _MAX_WEIGHT, out=logits)
        logits += self._priors.take(classes, axis=0, out=scratch, mode="wrap")
        return buffers

    def _scratch(self, n_buffers: int, n_rows: int) -> np.ndarray:
        if len(self._room) < n_buffers * n_rows:
            self._room = _allocate_aligned_rows(n_buffers * n_rows)
        return self._room[: n_buffers * n_rows].reshape(n_buffers, n_rows, BRANCHES)

    def _choices(
        self, word_ids: np.ndarray, features: np.ndarray
    ) -> Iterator[_DecisionPaths]:
        for start in range(0, len(word_ids), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            ends = self._starts[1:][word_ids[batch]]
            depths = ends - self._starts[word_ids[batch]]
            segment_ids = lengths_to_segment_ids(depths)
            indices = np.arange(len(segment_ids))
            paths = self._paths[(ends - depths.cumsum())[segment_ids] + indices].astype(
                np.intp
            )
            classes = paths // BRANCHES
            rows = features[:, batch].take(segment_ids, axis=1, mode="wrap")
            rows += classes
            rows &= len(self.weights) - 1
            yield _DecisionPaths(
                segment_ids, classes, rows, (indices - classes) * BRANCHES + paths
            )
