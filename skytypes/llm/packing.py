"""Pack related documents into training sequences using lexical retrieval.

Documents are tokenized once and partitioned into evenly sized shards, co-locating those with
similar vocabulary. Each shard builds a BM25 inverted index over token ids using corpus-wide
statistics. A sequence starts with a seed document and is filled with its highest-scoring unused
neighbours. The document split at the end of a sequence seeds the next one, so only the last
sequence of an index needs padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from skytypes.llm.skew import collect_loads_by_key, with_balanced_partitions
from skytypes.llm.tasks import (
    lengths_to_bounds,
    select_id_and_text,
    pack_binary,
    cache_per_worker,
    concat_ranges,
    run_bounds,
    slice_batches,
    unpack_binary,
)
from skytypes.llm.word_tokenizer import WordTokenizer, get_id_dtype
from skytypes.storage.workspace import snapshot

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

_SEQUENCES_PER_SHARD = 1 << 32
_DOCUMENTS_PER_INDEX = 10_000
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing sequences of ``window`` tokens, with ``end_id`` ending each document.

    A shard holds about ``shard_tokens`` tokens. Neighbours are retrieved using the seed document's
    ``query_terms`` highest-weighted terms.
    """

    window: int = 2048
    end_id: int = 1
    shard_tokens: int = 1 << 21
    query_terms: int = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    settings: PackingSettings = PackingSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Split documents into pieces and pack them into sequences. Each token is in exactly one piece.

    A piece has ``doc_id``, ``start`` and ``length`` within its document's ``doc_tokens``,
    ``sequence_id`` (unique, with gaps), its ``offset`` in that sequence, and ``ids``, packed as
    little-endian unsigned 32-bit integers. The tokenizer must drop whitespace.

    A null or empty text produces only the end id, and a long text spans consecutive sequences.
    Duplicate rows and rows with a null id are packed like any other. Score ties between neighbours
    are broken by id. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = np.promote_types(
        get_id_dtype(tokenizer_json), np.min_scalar_type(settings.end_id)
    )
    texts = select_id_and_text(docs, id_column, text_column)
    tokenized = snapshot(
        _tokenize_documents(texts, tokenizer_json, dtype, settings.end_id)
    )
    tokens_by_topic = collect_loads_by_key(
        tokenized, "topic", expr(f"octet_length(ids) div {dtype.itemsize}")
    )
    doc_frequencies = _document_frequencies(tokenized, dtype)
    num_docs = doc_frequencies.get(settings.end_id, 1)
    idf = np.zeros(max(doc_frequencies, default=0) + 1, np.float32)
    idf[list(doc_frequencies)] = np.log(
        (num_docs + 1) / np.add(list(doc_frequencies.values()), 0.5)
    )
    mean_length = sum(tokens_by_topic.values()) / num_docs

    def pack_shard(
        key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = key[0].as_py() * _SEQUENCES_PER_SHARD
        for batch in _split_into_index_batches(
            batches, 4 * settings.shard_tokens * dtype.itemsize
        ):
            ids, bounds = unpack_binary(batch["ids"], dtype)
            sizes = np.diff(bounds)
            index = Bm25Index(ids, sizes, idf, mean_length)
            doc, start, length, sequence, offset = np.array(
                list(_fill_sequences(index, sizes, settings))
            ).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc),
                    "start": start,
                    "length": length,
                    "doc_tokens": sizes[doc],
                    "sequence_id": next_sequence_id + sequence,
                    "offset": offset,
                    "ids": _piece_ids(ids, bounds[doc] + start),
                }
            )
            next_sequence_id += sequence[-1] + 1

    row_hash = xxhash64("doc_id", "ids")
    sharded = with_balanced_partitions(
        tokenized, "topic", tokens_by_topic, row_hash, settings.shard_tokens, "shard"
    )
    return (
        sharded.drop("topic").groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)
    )


class Bm25Index:
    """An inverted index of documents given as concatenated token ids; ``idf`` is indexed by id."""

    def __init__(
        self, ids: np.ndarray, sizes: np.ndarray, idf: np.ndarray, mean_length: float
    ):
        docs, self._terms, counts = _count_terms(ids, sizes)
        length_norm = (K1 * (1 - B + B * sizes / mean_length)).take(docs)
        self._weights = idf.take(self._terms) * (
            (K1 + 1) * counts / (counts + length_norm)
        )
        self._doc_bounds = run_bounds(docs).tolist()
        term_order = np.argsort(self._terms, kind="stable")
        self._posted_docs, self._posted_weights = docs.take(
            term_order
        ), self._weights.take(term_order)
        self._list_lengths = np.bincount(self._terms)
        self._list_starts = lengths_to_bounds(self._list_lengths)

    def scores(self, seed_doc: int, query_terms: int) -> np.ndarray:
        """Return each document's BM25 score for the seed document's highest-weighted shared terms."""
        seed_slice = slice(self._doc_bounds[seed_doc], self._doc_bounds[seed_doc + 1])
        terms = self._terms[seed_slice]
        if len(terms) > query_terms:
            weights = self._weights[seed_slice] * (self._list_lengths.take(terms) > 1)
            terms = terms[weights >= np.partition(weights, -query_terms)[-query_terms]]
        postings = concat_ranges(
            self._list_starts.take(terms), self._list_lengths.take(terms)
        )
        docs = self._posted_docs.take(postings)
        weights = self._posted_weights.take(postings)
        return np.bincount(docs, weights, len(self._doc_bounds) - 1)


def _split_into_index_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per index, sorted by id, splitting a shard only at the byte or row limit."""
    buffer = []
    for batch in batches:
        num_bytes = sum(buffered.nbytes for buffered in buffer)
        num_rows = sum(map(len, buffer))
        if num_bytes >= max_bytes or num_rows >= _DOCUMENTS_PER_INDEX:
            yield pa.concat_batches(buffer).sort_by("doc_id")
            buffer = []
        buffer.append(batch)
    yield pa.concat_batches(buffer).sort_by("doc_id")


def _fill_sequences(
    index: Bm25Index, sizes: np.ndarray, settings: PackingSettings
) -> Iterator[tuple[int, ...]]:
    """Yield pieces as (document, start, length, sequence, offset) tuples, in sequence order."""
    used_penalty = np.zeros(len(sizes))
    doc = seed_doc = sequence = offset = 0
    scores = None
    for remaining in reversed(range(len(sizes))):
        used_penalty[doc] = np.inf
        start, size = 0, int(sizes[doc])
        while start < size:
            if offset == settings.window:
                sequence = sequence + 1
                offset = 0
                seed_doc = doc
                scores = None
            length = min(size - start, settings.window - offset)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
        if remaining:
            if scores is None:
                scores = index.scores(seed_doc, settings.query_terms) - used_penalty
            doc = int(scores.argmax())
            scores[doc] = -np.inf


def _piece_ids(ids: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Return the packed token ids of the pieces at ``starts``, which must together cover ``ids``."""
    sorted_starts = np.sort(starts)
    return pack_binary(ids.astype("<u4"), np.append(sorted_starts, len(ids))).take(
        np.searchsorted(sorted_starts, starts)
    )


def _count_terms(
    ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of document indices, terms and term frequencies, sorted by document and term."""
    bits = 8 * ids.itemsize
    docs = np.arange(
        len(sizes), dtype=np.int32 if len(sizes) << bits < 1 << 31 else np.int64
    )
    keys = np.repeat(docs << bits, sizes) | ids
    keys.sort()
    bounds = run_bounds(keys)
    keys = keys.take(bounds[:-1])
    return keys >> bits, keys.astype(ids.dtype), np.diff(bounds)


def _tokenize_documents(
    texts: DataFrame, tokenizer_json: str, dtype: np.dtype, end_id: int
) -> DataFrame:
    """Return each document's token ids, with a 16-bit MinHash of them as its ``topic``."""
    get_tokenizer = cache_per_worker(
        texts.sparkSession, WordTokenizer, tokenizer_json, dtype
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids, bounds = get_tokenizer().encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            # Every document contains the end id, so this permutation maps it to the largest hash.
            hashes = ~((ids - end_id).astype(np.uint16) * 40503)
            topics = np.minimum.reduceat(hashes, bounds[:-1]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "topic": topics,
                    "ids": pack_binary(ids, bounds),
                }
            )

    return texts.mapInArrow(tokenize, "doc_id long, topic int, ids binary")


def _document_frequencies(tokenized: DataFrame, dtype: np.dtype) -> dict[int, int]:
    """Return the number of documents containing each token id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in slice_batches(batches, "ids"):
            ids, bounds = unpack_binary(batch["ids"], dtype)
            counts = np.bincount(
                _count_terms(ids, np.diff(bounds))[1], minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        terms = np.flatnonzero(totals)
        yield pa.record_batch({"term": terms, "documents": totals[terms]})

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "term long, documents long"
    )
    return collect_loads_by_key(partial_counts, "term", col("documents"))
