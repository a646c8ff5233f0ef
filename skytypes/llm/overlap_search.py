"""T-occurrence search over the sets of one tile, using DivideSkip (Li, Lu and Lu, ICDE 2008).

Near-duplicates share almost all their tokens, which would make every posting list as long as their
cluster. Each set is therefore indexed by how it *differs* from the tile's majority: the rare tokens
it contains and the common ones it lacks. This preserves pairwise distances. With d the weight of a
set's differences and p the minimum Jaccard similarity in percent, let

    excess = (100 + p) * d - (100 - p) * size.

Two sets match if and only if 2 * (100 + p) times the overlap of their differences is at least the
sum of their excesses. When that sum is not positive, matches are counted without being enumerated.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from skytypes.llm.tasks import lengths_to_bounds, lengths_to_segment_ids, run_bounds

# DivideSkip's coefficient: the cost of a binary search probe relative to a merge step.
_PROBE_COST = 0.05

# A posting list of ascending set ids, and the weight of each occurrence in it.
WeightedList = tuple[list[int], int]


def divide_skip(
    posting_lists: list[WeightedList],
    threshold_fn: Callable[[int], int],
    start: int = 0,
) -> Iterator[int]:
    """Yield set ids from ``start`` on whose total list weight is at least ``threshold_fn(set_id)``.

    ``threshold_fn`` must be positive and non-decreasing. The longest lists, whose combined weight
    is below the threshold, are only probed for candidates produced by merging the other lists.
    """
    short_lists = sorted(posting_lists, key=lambda entry: len(entry[0]))
    if sum(weight for _, weight in short_lists) < threshold_fn(start):
        return
    long_weight_limit = threshold_fn(start) / (
        _PROBE_COST * math.log2(len(short_lists[-1][0]) + 1) + 1
    )
    long_lists, long_weight = [], 0
    while long_weight + short_lists[-1][1] < long_weight_limit:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]
    for set_id, surplus in _merge_skip(
        short_lists, lambda set_id: threshold_fn(set_id) - long_weight, start
    ):
        for postings, weight in reversed(long_lists):
            pos = bisect_left(postings, set_id)
            if pos == len(postings) or postings[pos] != set_id:
                surplus -= weight
                if surplus < 0:
                    break
        else:
            yield set_id


def _merge_skip(
    posting_lists: list[WeightedList], threshold_fn: Callable[[int], int], start: int
) -> Iterator[tuple[int, int]]:
    """Heap-merge the lists, yielding each set id that meets its threshold and its surplus weight."""
    heap = [
        (postings[bisect_left(postings, start)], list_idx, weight)
        for list_idx, (postings, weight) in enumerate(posting_lists)
        if postings and postings[-1] >= start
    ]
    heapify(heap)
    while heap:
        set_id, popped = heap[0][0], []
        deficit = threshold_fn(set_id)
        while heap and heap[0][0] == set_id:
            popped.append(heappop(heap))
            deficit -= popped[-1][2]
        if deficit <= 0:
            yield set_id, -deficit
            target = set_id + 1
        else:
            # Lists whose combined weight is below the threshold can skip to the next list's head.
            while heap and heap[0][2] < deficit:
                popped.append(heappop(heap))
                deficit -= popped[-1][2]
            if not heap:
                return
            target = heap[0][0]
        for _, list_idx, weight in popped:
            postings = posting_lists[list_idx][0]
            if postings[-1] >= target:
                heappush(
                    heap, (postings[bisect_left(postings, target)], list_idx, weight)
                )


def compute_excess(
    distances: np.ndarray, sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Compute each set's excess from its distance to a shared center.

    Two sets are guaranteed to match if their excesses sum to 0 or less.
    """
    return (100 + percent) * distances - (100 - percent) * sizes


def search_tile(
    token_sets: list[np.ndarray],
    sizes: np.ndarray,
    multiplicities: np.ndarray,
    categories: np.ndarray,
    count_mask: np.ndarray,
    percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each set, the total multiplicity of its matches and its connected component label.

    A match between sets of categories ``a`` and ``b`` is counted only if ``count_mask[a, b]`` is
    true. Components are built from all matches.
    """
    token_postings, weights, is_common, distances = _index_majority_differences(
        token_sets, sizes
    )
    excess = compute_excess(distances, sizes, percent)
    order = np.argsort(excess, kind="stable")
    ranks = np.argsort(order)
    excess = excess[order]
    multiplicities = multiplicities[order]
    categories = categories[order]
    set_ids = np.arange(len(order))

    # Sorted by excess, set i matches the first `prefix_lengths[i]` sets regardless of overlap.
    prefix_lengths = np.searchsorted(excess, -excess, side="right")
    match_weights = count_mask[:, categories] * multiplicities
    prefix_sums = np.stack([lengths_to_bounds(row) for row in match_weights])
    counts = prefix_sums[categories, prefix_lengths] - match_weights[
        categories, set_ids
    ] * (set_ids < prefix_lengths)
    components = np.where(prefix_lengths > 0, 0, set_ids)

    lists_by_set: list[list[WeightedList]] = [[] for _ in order]
    for postings, weight, common in zip(token_postings, weights, is_common):
        differing_ids = (
            np.delete(set_ids, ranks[postings]) if common else np.sort(ranks[postings])
        )
        entry = (differing_ids.tolist(), 2 * (100 + percent) * weight)
        for set_id in entry[0]:
            lists_by_set[set_id].append(entry)

    excesses = excess.tolist()
    for query, start in enumerate(np.maximum(prefix_lengths, set_ids + 1).tolist()):
        if start == len(order) or not lists_by_set[query]:
            continue
        query_excess = excesses[query]
        if matches := list(
            divide_skip(
                lists_by_set[query],
                lambda set_id: query_excess + excesses[set_id],
                start,
            )
        ):
            counts[query] += match_weights[categories[query], matches].sum()
            counts[matches] += match_weights[categories[matches], query]
            if (components[matches] != components[query]).any():
                components[np.isin(components, components[matches])] = components[query]
    return counts[ranks], components[ranks]


def _index_majority_differences(
    token_sets: list[np.ndarray], sizes: np.ndarray
) -> tuple[list[np.ndarray], list[int], list[bool], np.ndarray]:
    """Return the posting list, weight and majority flag of each token on which two or more sets
    differ from the majority, along with each set's distance from the majority."""
    tokens = np.concatenate(token_sets)
    order = np.lexsort([tokens["weight"], tokens["id"]])
    set_ids = lengths_to_segment_ids([len(token_set) for token_set in token_sets])[
        order
    ]
    weights = tokens["weight"][order].astype(np.int64)
    bounds = run_bounds(tokens["id"][order], weights)
    frequencies = np.diff(bounds)
    token_weights = weights[bounds[:-1]]
    is_common = 2 * frequencies > len(sizes)
    majority_overlap = np.bincount(
        set_ids, weights * np.repeat(is_common, frequencies), len(sizes)
    )
    distances = (
        sizes + token_weights[is_common].sum() - 2 * majority_overlap.astype(np.int64)
    )
    indexed_tokens = np.flatnonzero(
        np.where(is_common, len(sizes) - frequencies, frequencies) > 1
    )
    token_postings = [
        set_ids[bounds[token] : bounds[token + 1]] for token in indexed_tokens
    ]
    return (
        token_postings,
        token_weights[indexed_tokens].tolist(),
        is_common[indexed_tokens].tolist(),
        distances,
    )
