"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. A query visits
leaves in best-bin-first order. The number of visits is calibrated by running a brute-force search
for a sample of queries and choosing the smallest number that reaches the target recall.

Rows are ordered by leaf and partitioned into evenly sized cells, so a large leaf spans several
cells. A cell that receives many queries is replicated, and each replica handles a subset of them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from skytypes.frames import create_local_dataframe, get_shuffle_partitions
from skytypes.functions.sqltext import quoted
from skytypes.llm.kmeans_tree import KMeansTree
from skytypes.llm.skew import collect_loads_by_key, with_balanced_partitions
from skytypes.llm.tasks import (
    lengths_to_bounds,
    lengths_to_segment_ids,
    cache_per_worker,
    concat_ranges,
    run_bounds,
)
from skytypes.operators.lookup import join_lookup
from skytypes.reporting import report
from skytypes.storage.workspace import snapshot

# Maximum number of vector components in a cell, and in the queries that it processes at once.
CELL_VALUES = 1 << 20
_MIN_CELL_ROWS = 1024
_SCORES_PER_BLOCK = 1 << 20
_MIN_LEAF_SAMPLE = 16
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, the indexed ``rows`` (``id``, ``vector``, ``leaf``) and row counts by leaf."""

    tree: KMeansTree | None
    rows: DataFrame
    leaf_rows: dict[int, int]


def build_index(
    vectors: DataFrame,
    *,
    branching: int = 8,
    sample_values: int = 1 << 21,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Index all rows using a tree fitted on a sample of about ``sample_values`` vector components.

    Rows are dropped if their id is null, or if their vector is null, is all zeros, differs from the
    most common dimension, or contains a null or non-finite value. Other columns are ignored.
    """
    rows = _filter_valid_vectors(vectors, id_column, vector_column)
    dim_counts = rows.groupBy(size("vector").alias("width")).count()
    if not (most_common := dim_counts.orderBy(desc("count"), "width").first()):
        return VectorIndex(None, rows, {})
    dim, count = most_common
    rows = rows.filter(size("vector") == dim)
    sample = _to_matrix(
        _sample_rows(rows, count, max(sample_values // dim, 1))["vector"]
    )
    leaf_size = max(_MIN_LEAF_SAMPLE, round(len(sample) / (2 * math.sqrt(count))))
    tree = KMeansTree.fit(sample, branching, leaf_size, seed)
    get_tree = cache_per_worker(rows.sparkSession, KMeansTree, *astuple(tree))

    @arrow_udf("int")
    def assign_leaf(column: pa.Array) -> pa.Array:
        return pa.array(get_tree().leaves_of(_to_matrix(column)))

    indexed_df = snapshot(rows.withColumn("leaf", assign_leaf("vector")))
    return VectorIndex(
        tree, indexed_df, collect_loads_by_key(indexed_df, "leaf", lit(1))
    )


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    calibration_queries: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate neighbours: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the inner product in double precision, and ties go to the smaller id. Each query
    returns ``k`` rows, or all rows if there are fewer, excluding any with its own id. The
    calibrated number of leaf visits and the measured recall are reported.

    Queries are validated like indexed rows and deduplicated by id, keeping the smallest vector.
    Duplicate indexed rows count once. The result is empty if there are no valid rows or queries.
    """
    spark = queries.sparkSession
    if index.tree is None:
        return create_local_dataframe(spark, [], _RESULT_SCHEMA)
    dim = index.tree.centers.shape[1]
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column).filter(
        size("vector") == dim
    )
    valid_queries = snapshot(
        valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    if not (count := valid_queries.count()):
        return create_local_dataframe(spark, [], _RESULT_SCHEMA)
    query_sample = _sample_rows(valid_queries, count, calibration_queries)
    leaf_visits = _calibrate_leaf_visits(index, query_sample, k, recall)

    max_rows = max(CELL_VALUES // dim, 1)
    rows_per_partition = math.ceil(
        sum(index.leaf_rows.values()) / get_shuffle_partitions(spark)
    )
    cell_rows = min(max_rows, max(rows_per_partition, _MIN_CELL_ROWS))
    routed_queries = snapshot(
        _route_queries(index, valid_queries, leaf_visits, k, cell_rows)
    )
    replica_counts = routed_queries.groupBy("cell").agg(
        ceil(F.count("*") / max_rows).alias("lanes")
    )
    cells = with_balanced_partitions(
        index.rows, "leaf", index.leaf_rows, xxhash64("id"), cell_rows, "cell"
    )
    replicated_rows = join_lookup(cells, replica_counts, "cell").withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    salted_queries = join_lookup(routed_queries, replica_counts, "cell").withColumn(
        "lane", pmod(xxhash64("id"), "lanes")
    )
    candidates = (
        replicated_rows.unionByName(salted_queries, allowMissingColumns=True)
        .groupBy("cell", "lane")
        .applyInArrow(_make_cell_search(k), "query_id long, vec_id long, score double")
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = col(quoted(vector_column))
    if vectors.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    rows = vectors.select(
        col(quoted(id_column)).cast("long").alias("id"), vector.alias("vector")
    )
    return rows.filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> abs(x) < double('inf'))"
    )


def _sample_rows(rows: DataFrame, count: int, sample_size: int) -> pa.Table:
    """Sample about ``sample_size`` of the ``count`` rows: at least one, at most twice the target."""
    hash_bucket = pmod(xxhash64("id", "vector"), lit(count))
    sample = (
        rows.filter(hash_bucket < sample_size)
        .distinct()
        .limit(2 * sample_size)
        .toArrow()
    )
    return (
        sample.sort_by("id") if sample.num_rows else rows.limit(sample_size).toArrow()
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().astype(float).reshape(len(column), -1)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k)


def _calibrate_leaf_visits(
    index: VectorIndex, query_sample: pa.Table, k: int, recall: float
) -> int:
    """Return the minimum number of leaf visits that achieves ``recall`` on the sampled queries."""
    query_ids = query_sample["id"].to_numpy()
    queries = _to_matrix(query_sample["vector"])

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["id"].to_numpy()
            rows = _to_matrix(batch["vector"])
            score_fn = partial(_score_all_rows, queries, rows)
            query_idx, row_idx, scores = _find_nearest_rows(
                query_ids, queries, row_ids, rows, score_fn, k
            )
            columns = [
                query_ids[query_idx],
                row_ids[row_idx],
                scores,
                batch["leaf"].take(row_idx),
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score", "leaf"])

    exact_df = index.rows.mapInArrow(
        search_brute_force, "query_id long, vec_id long, score double, leaf int"
    )
    ground_truth = dict(
        _select_top_k(exact_df, k)
        .groupBy("query_id")
        .agg(collect_list("leaf"))
        .collect()
    )
    required_visits = []
    for query_id, vector in zip(query_ids.tolist(), queries):
        leaf_ranks = {
            leaf: rank for rank, leaf in enumerate(index.tree.best_bins(vector), 1)
        }
        required_visits += [leaf_ranks[leaf] for leaf in ground_truth.get(query_id, ())]
    required_visits = np.array(required_visits or [1])
    leaf_visits = int(np.quantile(required_visits, recall, method="inverted_cdf"))
    report(
        leaves=len(index.leaf_rows),
        leaf_visits=leaf_visits,
        recall=float(np.mean(required_visits <= leaf_visits)),
    )
    return leaf_visits


def _route_queries(
    index: VectorIndex, queries: DataFrame, leaf_visits: int, k: int, cell_rows: int
) -> DataFrame:
    """Return one row per query and visited ``cell``, with the ``leaves`` to search in that cell."""
    spark = queries.sparkSession
    get_tree = cache_per_worker(spark, KMeansTree, *astuple(index.tree))
    num_nodes, dim = index.tree.centers.shape
    leaf_sizes = np.array([index.leaf_rows.get(node, 0) for node in range(num_nodes)])
    bounds = lengths_to_bounds(leaf_sizes)
    first_cells = bounds[:-1] // cell_rows
    cell_counts = np.where(
        leaf_sizes > 0, (bounds[1:] - 1) // cell_rows - first_cells + 1, 0
    )
    chunk_size = max(CELL_VALUES // (dim * int(cell_counts.sum())), 1)

    def select_leaves(query: np.ndarray) -> np.ndarray:
        leaves, num_candidates = [], 0
        for leaf in get_tree().best_bins(query):
            leaves.append(leaf)
            num_candidates += leaf_sizes[leaf]
            if len(leaves) >= leaf_visits and num_candidates > k:
                break
        return np.sort(leaves).astype(np.int32)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                plans = [select_leaves(query) for query in _to_matrix(chunk["vector"])]
                leaves = np.concatenate(plans)
                spans = cell_counts[leaves]
                cells = concat_ranges(first_cells[leaves], spans)
                query_idx = np.repeat(
                    lengths_to_segment_ids([len(plan) for plan in plans]), spans
                )
                group_bounds = run_bounds(query_idx, cells)
                yield (
                    chunk.take(query_idx[group_bounds[:-1]])
                    .append_column("cell", pa.array(cells[group_bounds[:-1]]))
                    .append_column(
                        "leaves",
                        pa.ListArray.from_arrays(group_bounds, leaves.repeat(spans)),
                    )
                )

    schema = f"{queries.schema.toDDL()}, cell long, leaves array<int>"
    return queries.repartition(get_shuffle_partitions(spark), "id").mapInArrow(
        route, schema
    )


def _make_cell_search(k: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that finds a cell's top ``k`` indexed rows for each query routed to it."""

    def search(cell: pa.Table) -> pa.Table:
        query_table = cell.filter(cell["leaf"].is_null())
        indexed = cell.filter(cell["leaf"].is_valid())
        if not query_table.num_rows or not indexed.num_rows:
            return pa.schema(
                {"query_id": "int64", "vec_id": "int64", "score": "f8"}
            ).empty_table()
        indexed = indexed.sort_by([("leaf", "ascending"), ("id", "ascending")])
        indexed = indexed.take(
            run_bounds(indexed["id"].to_numpy(), *_to_matrix(indexed["vector"]).T)[:-1]
        )
        query_ids = query_table["id"].to_numpy()
        queries = _to_matrix(query_table["vector"])
        row_ids = indexed["id"].to_numpy()
        rows = _to_matrix(indexed["vector"])
        plans = query_table["leaves"].combine_chunks()
        score_fn = partial(
            _score_visited_leaves, queries, plans, rows, indexed["leaf"].to_numpy()
        )
        query_idx, row_idx, scores = _find_nearest_rows(
            query_ids, queries, row_ids, rows, score_fn, k
        )
        return pa.table(
            {
                "query_id": query_ids[query_idx],
                "vec_id": row_ids[row_idx],
                "score": scores,
            }
        )

    return search


def _score_all_rows(queries: np.ndarray, rows: np.ndarray, block: slice) -> np.ndarray:
    return queries[block] @ rows.T


def _score_visited_leaves(
    queries: np.ndarray,
    plans: pa.ListArray,
    rows: np.ndarray,
    leaves: np.ndarray,
    block: slice,
) -> np.ndarray:
    """Score a block of queries against the rows in their visited leaves. Other rows score -inf."""
    queries, plans = queries[block], plans[block]
    visited_leaves = plans.flatten().to_numpy()
    order = np.argsort(visited_leaves)
    visited_leaves = visited_leaves[order]
    query_idx = lengths_to_segment_ids(plans.value_lengths().to_numpy())[order]
    scores = np.full((len(queries), len(rows)), -np.inf)
    for start, stop in pairwise(run_bounds(leaves)):
        leaf_query_idx = query_idx[
            slice(*np.searchsorted(visited_leaves, [leaves[start], leaves[start] + 1]))
        ]
        scores[leaf_query_idx, start:stop] = (
            queries[leaf_query_idx] @ rows[start:stop].T
        )
    return scores


def _find_nearest_rows(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    score_fn: Callable[[slice], np.ndarray],
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return the query indices, row indices and scores of each query's top ``k`` rows.

    Matrix multiplication may round identical rows differently, so it is only used to select
    candidates. Their scores are then recomputed by summing in component order.
    """
    block_size = max(_SCORES_PER_BLOCK // len(rows), 1)
    kth = -min(k, len(rows))
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max()
    )
    results = []
    for start in range(0, len(queries), block_size):
        block = slice(start, start + block_size)
        approx_scores = score_fn(block)
        approx_scores[query_ids[block, None] == row_ids] = -np.inf
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance[block]
        query_idx, row_idx = np.nonzero(
            approx_scores >= np.maximum(threshold, np.finfo(float).min)[:, None]
        )
        query_idx = query_idx + start
        scores = np.zeros(len(row_idx))
        for query_component, row_component in zip(queries.T, rows.T):
            scores += query_component[query_idx] * row_component[row_idx]
        order = np.lexsort([row_ids[row_idx], -scores, query_idx])
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append((query_idx[top_k], row_idx[top_k], scores[top_k]))
    return tuple(map(np.concatenate, zip(*results)))
