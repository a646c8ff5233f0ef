import subprocess
import sys

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from skytypes.frames import create_local_dataframe
from skytypes.llm.extraction import main_text
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABEL_TYPES,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_labelled_texts,
    make_prose,
    write_documents,
    write_table,
)

FOOTER = "Subscribe to our letter"


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """Write documents 0-119 with a footer (every fifth toxic), two duplicates and two low-quality texts."""
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = make_labelled_texts(120)
    extra_texts = [
        texts[1],
        apply_random_edits(texts[2], 0, 1),
        "too short",
        "again and again " * 40,
    ]
    write_table(
        data_dir, "labels", LABEL_TYPES, [(i, int(i % 5 == 0)) for i in range(120)]
    )
    return write_documents(
        data_dir, [*(f"{text}\n{FOOTER}" for text in texts), *extra_texts]
    )


def test_pipeline_applies_every_stage(spark, corpus_dir, tmp_path, reported):
    pieces_df = corpus_pipeline.run(spark, corpus_dir, output=str(tmp_path))
    assert {row.doc_id for row in pieces_df.collect()} == {
        i for i in range(120) if i % 5
    }
    row_counts = [
        reported()[f"rows_after_{name}"] for name, _ in corpus_pipeline.STAGES
    ]
    assert row_counts[:3] == [122, 98, 96]
    deduped_df = spark.read.parquet(str(tmp_path / "near_duplicates"))
    assert (
        deduped_df.dtypes
        == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
    )
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text)
        for row in deduped_df.collect()
    )


@pytest.mark.parametrize(
    "stage, ids",
    [
        (corpus_pipeline.clean, [None, 20, 20, 21]),
        (corpus_pipeline.drop_toxic, [None, *range(len(EDGE_CASE_TEXTS)), 20, 20, 21]),
        (corpus_pipeline.deduplicate, [*range(len(EDGE_CASE_TEXTS)), 20, 21]),
        (corpus_pipeline.pack, [None, *range(len(EDGE_CASE_TEXTS)), 20, 20, 21]),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, stage, ids):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, make_prose(1, 60))] * 2,
        (21, make_prose(2, 30_000)),
    ]
    rows = [
        (i, text, None, None, None) for i, text in [*texts, (None, make_prose(3, 60))]
    ]
    conflicting_cols = [
        "*",
        "0 AS kept",
        "1 AS toxicity",
        "2 AS component_id",
        "3 AS ids",
    ]
    docs_df = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        *conflicting_cols
    )
    result_df = stage(spark, docs_df, corpus_dir)
    if stage is corpus_pipeline.pack:
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
    assert [
        row.doc_id for row in result_df.select("doc_id").sort("doc_id").collect()
    ] == ids
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys; print(pickle.load(sys.stdin.buffer)('<p>a &amp; b')[0]);"
        "assert 'skytypes' not in sys.modules"
    )
    command = [sys.executable, "-I", "-c", script]
    stdout = subprocess.check_output(
        command, input=cloudpickle.dumps(main_text), cwd=tmp_path
    )
    assert stdout.strip() == b"a & b"
