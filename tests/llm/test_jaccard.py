import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytypes.frames import create_local_dataframe
from skytypes.llm import jaccard, jobs, shingles
from skytypes.llm.components import find_connected_components
from skytypes.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    find_similarity_components,
)
from skytypes.llm.jobs_sql import NEAR_DUPLICATE_CLASSES
from skytypes.llm.overlap_search import divide_skip
from skytypes.llm.tiles import tiles_and_cores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    apply_random_edits,
    make_prose,
    make_texts_df,
)


def make_near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicates, sliding windows, exact duplicates and mixes of shared passages."""
    rng = random.Random(0)
    words = make_prose(1, 400).split()
    passages = [make_prose(10 + i, rng.randint(5, 90)) for i in range(6)]
    texts = [
        apply_random_edits(make_prose(0, 150), seed, seed % 7) for seed in range(130)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [" ".join(rng.sample(passages, rng.randint(1, 4))) for _ in range(80)]
    texts += (
        [make_prose(2, 40)] * 60
        + [make_prose(2, 40).upper(), "a b", "A  b", "a b c"]
        + EDGE_CASE_TEXTS * 2
    )
    texts += ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g"]
    rng.shuffle(texts)
    return texts


def brute_force(texts, width: int, percent: int) -> list[tuple[int, int, int, int]]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        num_shingles = max(len(words) - width + 1, bool(words))
        shingle_sets.append(
            {tuple(words[start : start + width]) for start in range(num_shingles)}
        )
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and 100 * len(a & b) >= percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += neighbors[doc_id]
    return [
        (i, len(shingle_sets[i]), component_ids[i], len(neighbors[i]))
        for i in range(len(shingle_sets))
    ]


def test_near_duplicate_classes_match_reference_sql(spark, sample_dir):
    classes_df = jobs.near_duplicate_classes(spark, sample_dir)
    assert_matches_sql(classes_df, sample_dir, "documents", NEAR_DUPLICATE_CLASSES)


@pytest.mark.parametrize(
    "similarity, crowded_from",
    [
        (SimilaritySettings(), None),
        (SimilaritySettings(block_tokens=2000), 40),
        (SimilaritySettings(2, 55, 5000), None),
    ],
    ids=["default", "tiled and crowded", "other limits"],
)
def test_components_and_neighbor_counts_match_brute_force(
    spark, monkeypatch, similarity, crowded_from
):
    if crowded_from:
        monkeypatch.setattr(shingles, "CROWDED_SAMPLE_SHARE", 0.5)
        monkeypatch.setattr(shingles, "CROWDED_SAMPLE_COUNT", crowded_from)
    texts = make_near_duplicate_texts()
    docs_df = make_texts_df(
        spark, enumerate(texts), ["set_key", "lane", "size", "component_id"]
    )
    expected = brute_force(texts, similarity.words, similarity.percent)
    assert sorted(find_similarity_components(docs_df, similarity).collect()) == expected


def test_large_near_duplicate_groups_avoid_all_pairs_search(spark, monkeypatch):
    tile_row_counts = []

    def tiles_and_cores_spy(*args):
        tiles_df, cores_df = tiles_and_cores(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df, cores_df

    monkeypatch.setattr(jaccard, "tiles_and_cores", tiles_and_cores_spy)
    texts = [
        f"{make_prose(page, 100)} day{day}" for page in range(3) for day in range(100)
    ]
    texts += [texts[0], f"{texts[0]} {make_prose(9, 23)}"]
    docs_df = make_texts_df(spark, enumerate(texts))
    # With about one set per block, many blocks are empty and an all-pairs search needs 30,000 rows.
    components_df = find_similarity_components(
        docs_df, SimilaritySettings(block_tokens=1)
    )
    assert sorted(components_df.collect()) == brute_force(texts, 5, 80)
    assert 0 < tile_row_counts[0] < 2 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    long_text = make_prose(0, 50_000)
    rows = [
        (5, long_text),
        (-2, apply_random_edits(long_text, 0, 500)),
        (7, long_text[:100_000]),
        (None, "no id"),
    ]
    rows += [(8, "twice"), (8, "twice"), (9, "TWICE"), (10, None), (11, None)]
    deduplicated_df = drop_near_duplicates(make_texts_df(spark, rows, ["row", "place"]))
    assert deduplicated_df.columns == ["doc_id", "text", "row", "place"]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [-2, 7, 8, 10, 11]


@pytest.mark.parametrize("texts", [[], [None, " "], ["nothing in common", "at all"]])
def test_handles_input_without_similar_pairs(spark, texts):
    actual = find_similarity_components(
        make_texts_df(spark, enumerate(texts))
    ).collect()
    assert sorted(actual) == brute_force(texts, 5, 80)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 30)).map(sorted), st.integers(1, 5)),
        max_size=12,
    ),
    st.integers(1, 15),
    st.integers(0, 10),
)
def test_divide_skip_matches_brute_force(posting_lists, base_overlap, start):
    def min_overlap(set_id):
        return base_overlap + set_id // 8

    counts = Counter(
        set_id for postings, weight in posting_lists for set_id in postings * weight
    )
    expected = [
        set_id for set_id in range(start, 31) if counts[set_id] >= min_overlap(set_id)
    ]
    assert list(divide_skip(posting_lists, min_overlap, start)) == expected


def test_shuffled_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(500, leaf) for leaf in range(100, 140)]
    actual = find_connected_components(
        create_local_dataframe(spark, edges, "high long, low long")
    ).collect()
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in [*range(101, 140), 500]
    ]
    assert sorted(actual) == expected
