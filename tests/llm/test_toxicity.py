import zlib

import pytest

from skytypes.frames import create_local_dataframe
from skytypes.llm import jobs
from skytypes.llm.compression import train_dictionaries
from skytypes.llm.toxicity import train_toxicity_model, with_toxicity
from tests.comparing import explain_plan
from tests.llm.corpora import (
    TOXIC_WORDS,
    LABEL_TYPES,
    EDGE_CASE_TEXTS,
    make_toxic_text,
    make_labelled_texts,
    make_prose,
    make_texts_df,
    write_documents,
    write_table,
)


@pytest.fixture(scope="module")
def model(spark):
    labels_df = spark.range(240).selectExpr("id AS doc_id", "id % 5 = 0 AS toxic")
    return train_toxicity_model(
        make_texts_df(spark, enumerate(make_labelled_texts())), labels_df
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    data_dir = write_documents(tmp_path, make_labelled_texts())
    held_out = [zlib.crc32(str(i).encode()) % 3 == 1 for i in range(240)]
    corrupted_labels = [
        (i, int((i % 5 == 0) != is_held_out)) for i, is_held_out in enumerate(held_out)
    ]
    write_table(tmp_path, "labels", LABEL_TYPES, corrupted_labels)
    rows = sorted(jobs.toxicity_scores(spark, data_dir).collect())
    assert [row.held_out for row in rows] == held_out
    assert [row.predicted for row in rows] == [int(i % 5 == 0) for i in range(240)]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_detects_toxicity_at_any_position_without_flagging_edge_case_texts(
    spark, model
):
    long_text = make_prose(1000, 60_000)
    unspaced_text = "日本" * 40 + "grumblesnout" * 2
    toxic_texts = [
        f"{long_text} dweezil snarkface",
        "GRUMBLEWORT, (Klonkhead)!",
        unspaced_text,
    ]
    rows = [
        *enumerate([*toxic_texts, long_text, *EDGE_CASE_TEXTS]),
        (50, "one"),
        (50, "one"),
        (None, "no id"),
    ]
    scored_df = with_toxicity(make_texts_df(spark, rows, ["toxicity", "score"]), model)
    assert scored_df.columns == ["doc_id", "text", "toxicity", "score"]
    assert scored_df.filter("toxicity BETWEEN 0 AND 1").count() == len(rows)
    assert sorted(
        row.doc_id for row in scored_df.filter("toxicity >= 0.7").collect()
    ) == [0, 1, 2]
    assert explain_plan(scored_df).count("evidence(") == 1


def test_toxic_dictionary_excludes_benign_words_from_near_duplicates():
    near_duplicates = [f"{make_toxic_text(7)} copy{i}" for i in range(10)]
    toxic_texts = [make_toxic_text(seed) for seed in range(100, 160)] + near_duplicates
    toxic_dictionary, _ = train_dictionaries(
        toxic_texts, [make_prose(seed, 120) for seed in range(200, 400)]
    )
    words = {*near_duplicates[0].split(), *TOXIC_WORDS}
    assert {word for word in words if f" {word} ".encode() in toxic_dictionary} == set(
        TOXIC_WORDS
    )


def test_toxic_dictionary_has_no_false_positives_on_large_balanced_sample():
    toxic_texts = [make_toxic_text(seed) for seed in range(1500)]
    toxic_dictionary, _ = train_dictionaries(
        toxic_texts, [make_prose(seed, 120) for seed in range(2000, 3500)]
    )
    words = {word for text in toxic_texts for word in text.split()}
    assert {word for word in words if f" {word} ".encode() in toxic_dictionary} == set(
        TOXIC_WORDS
    )


def test_training_caps_sample_size_and_ignores_invalid_labels(spark, reported):
    docs_df = make_texts_df(
        spark, [*enumerate(make_labelled_texts(40)), (40, None)] * 2, ["draw", "label"]
    )
    label_rows = [(i, int(i % 5 == 0)) for i in range(5, 41)] + [
        (0, None),
        (1, 7),
        (None, 1),
        (5, 0),
    ]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id long, toxic int")
    train_toxicity_model(docs_df, labels_df, sample_rows=20)
    assert (reported()["toxic_examples"], reported()["ordinary_examples"]) == (7, 20)


def test_empty_training_set_predicts_non_toxic(spark):
    empty_df = make_texts_df(spark, [])
    model = train_toxicity_model(
        empty_df, create_local_dataframe(spark, [], "doc_id long, toxic int")
    )
    assert (
        with_toxicity(make_texts_df(spark, [(1, make_toxic_text(1))]), model)
        .first()
        .toxicity
        < 0.1
    )
    assert with_toxicity(empty_df, model).collect() == []
