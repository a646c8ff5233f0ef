"""Word shingle sets and an inverted index that reduces each set to its shared shingles.

A shingle that occurs in only one set cannot contribute to an overlap and is dropped. Shingles with
the same posting list always co-occur, so they are merged into one *token*, weighted by the number
of shingles. The overlap of two sets is then the total weight of their common tokens.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, desc

from skytypes.frames import get_shuffle_partitions
from skytypes.llm.tasks import (
    lengths_to_bounds,
    lengths_to_segment_ids,
    pack_binary,
    concat_ranges,
    run_bounds,
    slice_batches,
    unpack_binary,
)
from skytypes.llm.words import GOLDEN_RATIO_64, Words, mix64

TOKEN_DTYPE = np.dtype([("id", "u8"), ("sets", "u4"), ("weight", "u4")])

SHINGLES_PER_SHARD = 2_000_000
# A shingle that reaches this count in this fraction of the texts is hot: its posting list is too
# long for one shard.
CROWDED_SAMPLE_SHARE = 0.001
CROWDED_SAMPLE_COUNT = 100
MAX_HOT_SHINGLES = 100_000

_SET_TOKEN_DTYPE = np.dtype([("set_key", "u8"), ("token", TOKEN_DTYPE)])
_POSTING_SLICE_BYTES = 1 << 22
_MAX_SEEN_SETS = 200_000


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit shingle hashes of each text, stored as a ragged array."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build the shingle set of each text.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        words = Words.of(texts, lower=True)
        word_counts = np.diff(words.bounds)
        # Zero padding completes short texts and keeps shingles from spanning two texts.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
        window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += padded[shift : shift + len(window_hashes)]
        sizes = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = words.bounds[:-1] + np.arange(len(word_counts)) * (width - 1)
        hashes = mix64(window_hashes.take(concat_ranges(starts, sizes)))
        bounds = lengths_to_bounds(sizes)
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        distinct_indices = run_bounds(hashes, lengths_to_segment_ids(sizes))[:-1]
        return cls(
            hashes.take(distinct_indices), np.searchsorted(distinct_indices, bounds)
        )

    def keys(self) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        sets = (
            self.hashes[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64)


def summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Map each (``doc_id``, ``text``) row to ``doc_id``, ``set_key`` and ``n_shingles``."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = ShingleSets.of(batch["text"], width)
            columns = [
                batch["doc_id"],
                sets.keys().view(np.int64),
                np.diff(sets.bounds),
            ]
            yield pa.record_batch(columns, ["doc_id", "set_key", "n_shingles"])

    return texts.mapInArrow(
        summarize_batches, "doc_id long, set_key long, n_shingles long"
    )


def find_shared_tokens(texts: DataFrame, width: int, total_shingles: int) -> DataFrame:
    """Return one row per distinct set that shares a shingle: ``set_key``, the total ``shared``
    weight, and the packed ``tokens`` in ascending order of frequency.

    Postings are partitioned by shingle, and the resulting tokens are repartitioned by set.
    """
    spark = texts.sparkSession
    shards = max(
        get_shuffle_partitions(spark), math.ceil(total_shingles / SHINGLES_PER_SHARD)
    )
    hot_shingles = spark.sparkContext.broadcast(_estimate_hot_shingles(texts, width))
    emit_postings = partial(
        _emit_postings, width=width, shards=shards, crowded=hot_shingles
    )
    return (
        texts.select("text")
        .mapInArrow(
            emit_postings, "shard int, keys binary, sizes binary, hashes binary"
        )
        .repartitionById(shards, "shard")
        .mapInArrow(
            partial(_build_inverted_lists, shards=shards, crowded=hot_shingles),
            "shard int, tokens binary",
        )
        .repartitionById(shards, "shard")
        .mapInArrow(_group_tokens_by_set, "set_key long, shared long, tokens binary")
    )


def _estimate_hot_shingles(texts: DataFrame, width: int) -> pa.Table:
    """Estimate the most frequent shingles (``hash``) and their set counts (``sets``) from a sample.

    Their posting lists are never gathered on one shard: each hot shingle is its own token and is
    partitioned by set. Sampling therefore only affects load balancing and never changes an overlap.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            hashes = ShingleSets.of(batch["text"], width).hashes
            yield pa.record_batch({"hash": hashes.view(np.int64)})

    return (
        texts.select("text")
        .sample(CROWDED_SAMPLE_SHARE, seed=0)
        .mapInArrow(explode_shingles, "hash long")
        .groupBy("hash")
        .count()
        .filter(col("count") >= CROWDED_SAMPLE_COUNT)
        .orderBy(desc("count"), "hash")
        .limit(MAX_HOT_SHINGLES)
        .select("hash", ceil(col("count") / CROWDED_SAMPLE_SHARE).alias("sets"))
        .toArrow()
    )


def _locate_hot_shingles(
    hashes: np.ndarray, crowded: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the hot shingles in ``hashes`` and their estimated set counts."""
    if not crowded.num_rows:
        return np.empty(0, int), np.empty(0, int)
    row_indices = pc.index_in(hashes.view(np.int64), crowded["hash"])
    return (
        np.flatnonzero(row_indices.is_valid()),
        crowded["sets"].take(row_indices.drop_null()).to_numpy(),
    )


def _assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so that shard ids preserve hash order."""
    return ((hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, shards: int, crowded: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield one row of packed postings per slice and shard, skipping recently seen sets."""
    seen_keys: set[int] = set()
    for batch in slice_batches(batches, "text", _POSTING_SLICE_BYTES):
        sets = ShingleSets.of(batch["text"], width)
        keys, sizes = sets.keys(), np.diff(sets.bounds)
        if len(seen_keys) > _MAX_SEEN_SETS:
            seen_keys.clear()
        for row_index, key in enumerate(keys.tolist()):
            if key in seen_keys:
                sizes[row_index] = 0
            seen_keys.add(key)
        hashes = sets.hashes.take(concat_ranges(sets.bounds[:-1], sizes))
        set_keys = keys.repeat(sizes)

        shard_ids = _assign_shards(hashes, shards)
        hot_indices, _ = _locate_hot_shingles(hashes, crowded.value)
        shard_ids[hot_indices] = _assign_shards(set_keys[hot_indices], shards)
        order = np.argsort(shard_ids, kind="stable")
        shard_ids = shard_ids.take(order)
        hashes = hashes.take(order)
        set_keys = set_keys.take(order)
        set_bounds = run_bounds(shard_ids, set_keys)
        shard_bounds = run_bounds(shard_ids[set_bounds[:-1]])
        yield pa.record_batch(
            {
                "shard": shard_ids[set_bounds[shard_bounds[:-1]]].astype(np.int32),
                "keys": pack_binary(set_keys[set_bounds[:-1]], shard_bounds),
                "sizes": pack_binary(
                    np.diff(set_bounds).astype(np.int32), shard_bounds
                ),
                "hashes": pack_binary(hashes, set_bounds[shard_bounds]),
            }
        )


def _sorted_postings(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and set keys of a shard's distinct postings, sorted by hash."""
    keys, sizes, hashes = (
        np.concatenate([unpack_binary(batch[name], dtype)[0] for batch in batches])
        for name, dtype in [
            ("keys", np.uint64),
            ("sizes", np.int32),
            ("hashes", np.uint64),
        ]
    )
    keys, first_indices = np.unique(keys, return_index=True)
    hashes = hashes.take(
        concat_ranges(lengths_to_bounds(sizes)[first_indices], sizes[first_indices])
    )
    order = np.argsort(hashes)
    return hashes.take(order), keys.repeat(sizes[first_indices]).take(order)


def _build_inverted_lists(
    batches: Iterator[pa.RecordBatch], shards: int, crowded: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Build one shard's posting lists and emit their tokens, sharded by set key."""
    if not (batches := list(batches)):
        return
    hashes, set_keys = _sorted_postings(batches)
    is_shared = np.zeros(len(hashes), bool)
    duplicate_indices = np.flatnonzero(hashes[1:] == hashes[:-1])
    is_shared[duplicate_indices] = is_shared[duplicate_indices + 1] = True
    is_shared[_locate_hot_shingles(hashes, crowded.value)[0]] = True
    hashes = hashes[is_shared]
    set_keys = set_keys[is_shared]

    list_bounds = run_bounds(hashes)
    lengths = np.diff(list_bounds)
    set_tokens = np.empty(len(hashes), _SET_TOKEN_DTYPE)
    set_tokens["set_key"], tokens = set_keys, set_tokens["token"]
    tokens["id"] = np.add.reduceat(set_keys, list_bounds[:-1]).repeat(lengths)
    tokens["sets"], tokens["weight"] = lengths.repeat(lengths), 1
    hot_indices, estimated_counts = _locate_hot_shingles(hashes, crowded.value)
    tokens["id"][hot_indices] = hashes[hot_indices]
    tokens["sets"][hot_indices] = np.minimum(estimated_counts, np.iinfo(np.uint32).max)

    set_tokens = _sum_token_weights(set_tokens)
    shard_ids = _assign_shards(set_tokens["set_key"], shards)
    shard_bounds = run_bounds(shard_ids)
    columns = [
        shard_ids[shard_bounds[:-1]].astype(np.int32),
        pack_binary(set_tokens, shard_bounds),
    ]
    yield pa.record_batch(columns, ["shard", "tokens"])


def _group_tokens_by_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a shard's tokens into one row per set."""
    if chunks := [
        unpack_binary(batch["tokens"], _SET_TOKEN_DTYPE)[0] for batch in batches
    ]:
        set_tokens = _sum_token_weights(np.concatenate(chunks))
        set_bounds = run_bounds(set_tokens["set_key"])
        yield pa.record_batch(
            {
                "set_key": set_tokens["set_key"][set_bounds[:-1]].view(np.int64),
                "shared": np.add.reduceat(
                    set_tokens["token"]["weight"], set_bounds[:-1], dtype=np.int64
                ),
                "tokens": pack_binary(set_tokens["token"], set_bounds),
            }
        )


def _sum_token_weights(set_tokens: np.ndarray) -> np.ndarray:
    """Sort each set's tokens by ascending frequency and merge duplicates by summing weights."""
    set_tokens = set_tokens.take(
        np.lexsort(
            [
                set_tokens["token"]["id"],
                set_tokens["token"]["sets"],
                set_tokens["set_key"],
            ]
        )
    )
    starts = run_bounds(set_tokens["set_key"], set_tokens["token"]["id"])[:-1]
    distinct = set_tokens.take(starts)
    distinct["token"]["weight"] = np.add.reduceat(set_tokens["token"]["weight"], starts)
    return distinct
