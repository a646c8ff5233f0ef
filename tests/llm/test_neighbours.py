import math
from collections import defaultdict

import numpy as np
import pytest

from skytypes.frames import create_local_dataframe
from skytypes.llm import jobs, neighbours
from skytypes.llm.neighbours import build_index, search_index
from tests.llm.corpora import read_column_by_id


def run_search(spark, rows, k, query_filter="true", **index_options) -> dict[int, list]:
    df = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    df = df.selectExpr("*", "1 AS leaf", "2 AS vector", "3 AS id", "4 AS score")
    return group_by_query(
        search_index(build_index(df, **index_options), df.filter(query_filter), k)
    )


def group_by_query(results_df) -> dict[int, list]:
    results_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(results_df.collect()):
        results_by_query[query_id].append((vec_id, score))
        assert rank == len(results_by_query[query_id])
    return results_by_query


def compute_recall(
    results_by_query: dict[int, list], vectors: dict[int, list], k: int
) -> float:
    """Return recall@k, asserting that each query has k results, correctly scored and ranked."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for query_id, results in results_by_query.items():
        scores = dict(
            zip(ids.tolist(), (matrix * vectors[query_id]).cumsum(axis=1)[:, -1])
        )
        del scores[query_id]
        assert len(results) == k and all(scores[i] == score for i, score in results)
        assert results == sorted(results, key=lambda result: (-result[1], result[0]))
        hits += len(
            dict(results).keys() & sorted(scores, key=lambda i: (-scores[i], i))[:k]
        )
    return hits / (k * len(results_by_query))


def test_nearest_embeddings_meets_recall_target(spark, sample_dir):
    vectors = read_column_by_id(sample_dir, "embeddings", "embedding")
    results_df = jobs.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in results_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    results = group_by_query(results_df)
    assert results.keys() == {i for i in vectors if i % 20 == 0}
    assert compute_recall(results, vectors, 20) >= 0.9


def test_search_probes_few_leaves_for_clustered_vectors_with_varying_norms(
    spark, monkeypatch, reported
):
    monkeypatch.setattr(neighbours, "CELL_VALUES", 8 * 150)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 8)).repeat(100, axis=0) + 0.2 * rng.normal(
        size=(3000, 8)
    )
    vectors = dict(enumerate((matrix * rng.uniform(0.5, 2, (3000, 1))).tolist()))
    results = run_search(
        spark, vectors.items(), 10, "vec_id % 4 = 0", sample_values=8 * 1000
    )
    assert len(results) == 750 and compute_recall(results, vectors, 10) >= 0.9
    assert reported()["leaf_visits"] < reported()["leaves"] / 3


def test_splits_identical_vectors_and_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VALUES", 3 * 40)
    results = run_search(spark, [(i, [0.1, 0.7, 0.3]) for i in range(200)], 3)
    assert [i for i, _ in results[1]] == [0, 2, 3] and [i for i, _ in results[150]] == [
        0,
        1,
        2,
    ]


def test_ignores_invalid_rows_and_deduplicates_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 5,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    results = run_search(spark, [*rows, *enumerate(invalid_vectors, 10)], 20)
    assert results == {
        1: [(2, 2), (3, -1)],
        2: [(1, 2), (3, -2)],
        3: [(1, -1), (2, -2)],
    }


@pytest.mark.parametrize(
    "rows, queries", [([], "true"), ([(1, [1.0])], "true"), ([(1, [1.0])], "false")]
)
def test_returns_no_results_without_candidates_or_queries(spark, rows, queries):
    assert run_search(spark, rows, 5, queries) == {}
