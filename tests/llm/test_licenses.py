import pytest

from skytypes.llm import jobs
from skytypes.llm.jobs_sql import LICENSE_FAMILY_MENTIONS
from skytypes.llm.license_templates import NOTICES, LicenseTemplate
from skytypes.llm.licenses import scan_licenses
from tests.comparing import explain_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_prose,
    make_texts_df,
    write_documents,
)

MENTIONS = [
    "CC BY cc-by\nCC_BY-NC",
    "mit license",
    "the GNU\nGeneral  Public, LICENSE; Apache License",
    "gnu general public and general public license, submit license, mit licenses, émit license",
    "gnu general gnu general public license mit",
    make_prose(0, 30_000) + " MIT License",
]
WORDING = [f"w{i}" for i in range(20)]


def test_family_mentions_match_reference_sql(spark, sample_dir, tmp_path):
    for data_dir in (sample_dir, write_documents(tmp_path, EDGE_CASE_TEXTS + MENTIONS)):
        mentions_df = jobs.license_mentions(spark, data_dir)
        assert_matches_sql(mentions_df, data_dir, "documents", LICENSE_FAMILY_MENTIONS)


def test_scan_detects_labels_beyond_base_labels(spark, tmp_path):
    notice = NOTICES[2].text.replace("free of charge", "entirely free of charge")
    data_dir = write_documents(
        tmp_path, ["Licensed under CC BY-NC 4.0.", notice, "nothing"]
    )
    mentions_df = jobs.license_mentions(spark, data_dir).sort("doc_id")
    assert mentions_df.select("base_labels", "labels", "score").collect() == [
        ("cc-by", "cc-by,cc-by-nc", 1.0),
        ("", "mit", pytest.approx(29 / 30)),
        ("", "", 0.0),
    ]


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    cases = {
        "intact twice": ["x", *WORDING, *WORDING],
        "inserted": [*WORDING[:10], "x", "y", *WORDING[10:]],
        "left out": [*WORDING[:9], *WORDING[11:]],
        "torn apart": [*WORDING[:10], *"x" * 7, *WORDING[10:]],
        "out of order": [
            WORDING[i] for s in (3, 0, 9, 6, 15, 12) for i in range(s, s + 3)
        ],
    }
    docs_df = make_texts_df(spark, enumerate(map(" ".join, cases.values())))
    rows = (
        scan_licenses(docs_df, [LicenseTemplate("t", " ".join(WORDING), 6, 0.7)])
        .sort("doc_id")
        .collect()
    )
    spans = [
        [(s.first_word, s.last_word, s.similarity) for s in row.spans] for row in rows
    ]
    assert spans == [
        [(1, 20, 1), (21, 40, 1)],
        [(0, 21, 20 / 22)],
        [(0, 17, 18 / 20)],
        [],
        [],
    ]


def test_handles_duplicates_null_ids_and_column_name_collisions(
    spark, checkpointed_plans
):
    rows = [
        (1, "cc by"),
        (1, "cc by"),
        (1, "other words here"),
        (None, "mit license"),
        (2, None),
    ]
    scanned_df = scan_licenses(
        make_texts_df(spark, rows, ["spans", "label", "hash", "words", "n_words"])
    )
    counts_df = scanned_df.selectExpr("doc_id", "n_words", "size(spans)").sort(
        "doc_id", "n_words"
    )
    assert counts_df.collect() == [
        (None, 2, 1),
        (1, 2, 1),
        (1, 2, 1),
        (1, 3, 0),
        (2, 0, 0),
    ]
    plans = "".join([*checkpointed_plans, explain_plan(scanned_df)])
    assert "EvalPython" not in plans and "InArrow" not in plans


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.license_mentions(spark, write_documents(tmp_path, [])).count() == 0
