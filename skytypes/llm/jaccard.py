"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal built on it.

1. Identical shingle sets are deduplicated, and each set is reduced to its shared tokens
   (:mod:`~skytypes.llm.shingles`). Sets that share too little to reach the threshold are pruned.
2. Prefix filtering: two matching sets must share a token among their rarest, their *prefixes*. Each
   set has one *primary bucket* (``own_home``), keyed by the most frequent token in its prefix, so
   near-duplicates are usually co-located. It is replicated to every higher-keyed bucket with an
   overlapping prefix. Each candidate pair is therefore counted in exactly one bucket (``home``).
3. In an oversized bucket, the sets closest to the majority center all match
   (:mod:`~skytypes.llm.cores`). The remaining pairs are partitioned into *tiles* of bounded size
   (:mod:`~skytypes.llm.tiles`).
4. T-occurrence search finds the links in each tile (:mod:`~skytypes.llm.overlap_search`). A tile
   emits only a link count and one edge per set, never the individual pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, row_number, struct

from skytypes.functions.sqltext import quoted
from skytypes.llm.components import find_connected_components
from skytypes.llm.cores import compute_core_links
from skytypes.llm.overlap_search import search_tile
from skytypes.llm.shingles import (
    TOKEN_DTYPE,
    summarize_shingle_sets,
    find_shared_tokens,
)
from skytypes.llm.skew import salted_join, salt_column
from skytypes.llm.tasks import (
    lengths_to_bounds,
    select_id_and_text,
    lengths_to_segment_ids,
    slice_batches,
    unpack_binary,
)
from skytypes.llm.tiles import TILE_COLUMNS, tiles_and_cores
from skytypes.storage.workspace import snapshot

_RESULT_ROWS = 10_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle length (``words``) and minimum Jaccard similarity (``percent``) to link documents.

    ``block_tokens`` bounds the memory used by each tile search and doesn't affect the result.
    """

    words: int = 5
    percent: int = 80
    block_tokens: int = 1 << 18

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")


def find_similarity_components(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``component_id`` is the minimum id in the row's connected component, and ``n_links`` counts the
    other rows directly linked to it. Text is split on ASCII whitespace, with A-Z lowercased. The
    result is exact except for 64-bit hash collisions, and the threshold is inclusive.

    Text shorter than a shingle yields one shingle. Null or blank text yields none and matches
    nothing. Repeated rows count as duplicates of each other. Different texts with the same id keep
    separate rows, but may merge their components. Rows with a null id are dropped. Other columns
    are ignored.
    """
    texts = select_id_and_text(docs, id_column, text_column).filter(
        "doc_id IS NOT NULL"
    )
    doc_sets = snapshot(summarize_shingle_sets(texts, similarity.words))
    doc_sets = doc_sets.withColumn("lane", salt_column(doc_sets, "doc_id"))
    sets = (
        doc_sets.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("node"),
            F.min("n_shingles").alias("size"),
            F.count("*").alias("copies"),
            collect_set("lane").alias("lanes"),
        )
    )
    total_shingles = doc_sets.agg(F.sum("n_shingles")).first()[0] or 0
    shared = find_shared_tokens(texts, similarity.words, total_shingles)
    # A broadcast join would run two Python UDFs in one task, doubling the live Python workers.
    shared = shared.join(sets.hint("merge"), "set_key")
    bucketed_sets = _replicate_to_buckets(_select_candidates(shared, similarity))
    tiles, cores = tiles_and_cores(
        bucketed_sets, similarity.percent, similarity.block_tokens
    )
    matches = snapshot(
        _search_tiles(tiles, similarity).unionByName(compute_core_links(cores))
    )

    edges = matches.filter("node != root").selectExpr("node AS high", "root AS low")
    set_components = (
        sets.join(
            matches.groupBy("set_key").agg(F.sum("links").alias("links")),
            "set_key",
            "left",
        )
        .filter("copies > 1 OR links IS NOT NULL")
        .join(find_connected_components(edges).toDF("node", "root"), "node", "left")
        .selectExpr(
            "set_key",
            "explode(lanes) AS lane",
            "coalesce(root, node) AS root",
            "coalesce(links, 0) + copies - 1 AS links",
        )
    )
    return doc_sets.join(set_components, ["set_key", "lane"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each component, preserving all its columns.

    Rows sharing an id are deduplicated to the one whose text sorts last. Null ids are dropped.
    """
    doc_id = col(quoted(id_column)).cast("long")
    components = find_similarity_components(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    canonical_ids = components.filter("doc_id = component_id").select("doc_id")
    rows = docs.select(doc_id.alias("doc_id"), struct("*").alias("row"))
    dedup_window = Window.partitionBy("doc_id").orderBy(
        col("row").getField(text_column).desc()
    )
    return (
        rows.join(canonical_ids.hint("merge"), "doc_id", "left_semi")
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )


def _select_candidates(shared: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Keep sets with enough shared ``tokens`` to match, and add ``prefix`` and ``own_home``."""
    schema = (
        "set_key long, node long, size long, copies long, tokens binary, "
        "prefix array<long>, own_home long"
    )
    return snapshot(
        shared.filter(100 * col("shared") >= similarity.percent * col("size"))
        .select("set_key", "node", "size", "copies", "tokens")
        .mapInArrow(partial(_settle, percent=similarity.percent), schema)
    )


def _settle(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "tokens"):
        tokens, bounds = unpack_binary(batch["tokens"], TOKEN_DTYPE)
        set_indices = lengths_to_segment_ids(np.diff(bounds))
        weight_cumsum = lengths_to_bounds(tokens["weight"])
        # In a matching pair, the weight from the rarest shared token onward must meet the threshold.
        suffix_weight = weight_cumsum[bounds[1:]][set_indices] - weight_cumsum[:-1]
        prefix_indices = np.flatnonzero(
            100 * suffix_weight >= percent * batch["size"].to_numpy()[set_indices]
        )
        prefixes = tokens[prefix_indices]
        prefix_bounds = np.searchsorted(prefix_indices, bounds)
        bucket_keys = (
            np.log2(prefixes["sets"]).astype(np.uint64) << 57 | prefixes["id"] >> 7
        )
        prefix_ids = pa.ListArray.from_arrays(
            prefix_bounds, prefixes["id"].astype(np.int64)
        )
        primary_buckets = pa.array(
            np.maximum.reduceat(bucket_keys, prefix_bounds[:-1]).astype(np.int64)
        )
        yield batch.append_column("prefix", prefix_ids).append_column(
            "own_home", primary_buckets
        )


def _replicate_to_buckets(candidates: DataFrame) -> DataFrame:
    """Emit each set for its primary bucket and every higher bucket with an overlapping prefix."""
    prefixes = candidates.select(
        "set_key", "own_home", explode("prefix").alias("token")
    )
    token_buckets = prefixes.selectExpr("token", "own_home AS home").distinct()
    replica_buckets = (
        salted_join(prefixes, token_buckets, "token", "set_key")
        .filter("home > own_home")
        .select("set_key", "home")
        .distinct()
    )
    sets = candidates.drop("prefix")
    primary_sets = sets.withColumn("home", col("own_home"))
    return snapshot(primary_sets.unionByName(sets.join(replica_buckets, "set_key")))


def _search_tiles(tiles: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return, per tile, each matched set's ``links`` count and its component's minimum node."""
    find_links = partial(_find_links_in_tile, percent=similarity.percent)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "tokens")
        )
        tile_results = (
            find_links(list(sets))
            for _, sets in groupby(rows, itemgetter(*TILE_COLUMNS))
        )
        for results in batched(chain.from_iterable(tile_results), _RESULT_ROWS):
            yield pa.record_batch(
                list(zip(*results)), ["set_key", "node", "links", "root"]
            )

    return (
        tiles.repartition(*TILE_COLUMNS)
        .sortWithinPartitions(TILE_COLUMNS)
        .mapInArrow(search_partition, "set_key long, node long, links long, root long")
    )


def _find_links_in_tile(
    sets: list[dict], percent: int
) -> Iterator[tuple[int, int, int, int]]:
    if len(sets) < 2:
        return
    # Count a pair only if at least one set is in its primary bucket. In a two-block tile, the pair
    # must also span both blocks.
    side, is_primary = np.divmod(np.arange(4), 2)
    is_single_block = sets[0]["low_block"] == sets[0]["high_block"]
    pair_mask = np.logical_or.outer(is_primary, is_primary) & (
        np.not_equal.outer(side, side) | is_single_block
    )
    nodes, sizes, copies, kinds = np.array(
        list(map(itemgetter("node", "size", "copies", "kind"), sets))
    ).T
    tokens = [np.frombuffer(row["tokens"], TOKEN_DTYPE) for row in sets]
    link_counts, component_ids = search_tile(
        tokens, sizes, copies, kinds, pair_mask, percent
    )
    roots = np.full(len(sets), nodes.max())
    np.minimum.at(roots, component_ids, nodes)
    for row, count, root in zip(
        sets, link_counts.tolist(), roots[component_ids].tolist()
    ):
        if count:
            yield row["set_key"], row["node"], count, root
