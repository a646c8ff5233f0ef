import pytest

from skytypes.frames import create_local_dataframe
from skytypes.llm import jobs
from skytypes.llm.jobs_sql import QUALITY_VERDICTS
from skytypes.llm.quality import apply_quality_rules
from tests.comparing import explain_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    apply_random_edits,
    make_prose,
    write_documents,
)

REPETITIVE_TEXTS = [
    "a b c",
    "a a a a",
    "a b c x a b c d y b c d",
    "Same line\nSame line\n\n\nsame line\n \n \nSame line\r",
    make_prose(1, 30) + " " + " ".join([make_prose(2, 15)] * 2),
    make_prose(1, 29) + " " + " ".join([make_prose(2, 15)] * 2),
    make_prose(3, 49),
    make_prose(3, 50),
    *(
        f"Page {i} of  {i * 7}\n{make_prose(i, 20 + i)}\nHOME\tabout"
        for i in range(10, 50)
    ),
]


def run_quality_rules(spark, rows):
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )
    return apply_quality_rules(docs_df.repartition(3)).sort("doc_id").collect()


def test_verdicts_match_reference_sql(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        write_documents(tmp_path, EDGE_CASE_TEXTS + REPETITIVE_TEXTS, ["a", None]),
    ):
        verdicts_df = jobs.quality_verdicts(spark, data_dir)
        assert_matches_sql(verdicts_df, data_dir, "documents", QUALITY_VERDICTS)


def test_removes_boilerplate_lines_per_host(spark):
    rows = [
        (i, f"Visit {i} times\n{make_prose(i, 60)}\n\nVISIT 9  times ", "busy")
        for i in range(6)
    ]
    rows += [
        (10 + i, f"Visit {i} times\n{make_prose(i, 60)}", "quiet") for i in range(5)
    ]
    results = run_quality_rules(spark, rows)
    assert [row.clean_text for row in results[:6]] == [
        make_prose(i, 60) + "\n" for i in range(6)
    ]
    assert [row.clean_text for row in results[6:]] == [text for _, text, _ in rows[6:]]
    assert all(row.kept for row in results)


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    boilerplate = make_prose(99, 70, line_words=7)
    rows = [(i, f"{boilerplate}\n{make_prose(i, 25 + i)}", "a") for i in range(7)]
    rows += [(50, make_prose(50, 80), "a")] * 9 + [(None, make_prose(50, 80), "a")]
    results = run_quality_rules(spark, rows)
    assert [row.doc_id for row in results if row.kept] == [None, 5, 6, *[50] * 9]
    assert not any(row.base_failed for row in results)


@pytest.mark.parametrize("line_words", [90, 30])
def test_removes_passage_shared_by_one_percent_of_large_host(spark, line_words):
    passage = make_prose(9000, 90, line_words)
    texts = [f"{passage}\n{make_prose(i, 20)}" for i in range(40)]
    texts += [f"{make_prose(i, 60)}\nShare this page" for i in range(40, 46)]
    texts += [make_prose(i, 60) for i in range(46, 4000)]
    results = run_quality_rules(spark, [(i, text, "a") for i, text in enumerate(texts)])
    assert [row.n_removed_words for row in results] == [90] * 40 + [3] * 6 + [0] * 3954
    assert [row.doc_id for row in results if not row.kept] == list(range(40))


@pytest.mark.parametrize("words", [150, 900])
def test_near_duplicates_lose_only_lines_shared_with_unrelated_texts(spark, words):
    texts = [apply_random_edits(make_prose(9000, words, 30), i, 2) for i in range(300)]
    texts += [make_prose(i, 60) for i in range(5)]
    results = run_quality_rules(
        spark, [(i, f"{text}\nShare this page", "a") for i, text in enumerate(texts)]
    )
    assert [row.clean_text for row in results] == texts


@pytest.mark.parametrize("groups, removed", [(5, 0), (6, 1)])
def test_counts_each_near_duplicate_group_once(spark, tmp_path, groups, removed):
    texts = [
        f"{apply_random_edits(make_prose(i % groups, 120), i, 1)}\nShare this page"
        for i in range(200)
    ]
    data_dir = write_documents(tmp_path, texts)
    verdicts_df = jobs.quality_verdicts(spark, data_dir)
    assert {row.n_removed_lines for row in verdicts_df.collect()} == {removed}
    assert_matches_sql(verdicts_df, data_dir, "documents", QUALITY_VERDICTS)


def test_word_counts_are_exact_for_very_long_text(spark):
    words = [f"w{i}" for i in range(300_000)]
    (row,) = run_quality_rules(spark, [(1, " ".join(words + words[5:9]), None)])
    assert (row.n_words, row.n_repeat_words, row.kept) == (300_004, 8, True)


def test_preserves_extra_columns_and_uses_no_python_udfs(spark, checkpointed_plans):
    extra_cols = ["host", "removed", "words", "text_hash", "a.b", "_0", "kept"]
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id",
        "'a b' AS text",
        "'s' AS source",
        *(f"'x' AS `{name}`" for name in extra_cols),
    )
    result_df = apply_quality_rules(docs_df)
    assert (
        result_df.first()[:10] == (0, "a b", "s", *"xxxxxx", 2)
        and result_df.first().kept is False
    )
    plans = "".join([*checkpointed_plans, explain_plan(result_df)])
    assert "EvalPython" not in plans and "InArrow" not in plans


def test_empty_input_returns_no_rows(spark):
    assert run_quality_rules(spark, []) == []
