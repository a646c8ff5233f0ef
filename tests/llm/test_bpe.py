"""Tests that the prefix encoder produces exactly the same token IDs as tiktoken."""

import sys
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skytypes.frames import create_local_dataframe
from skytypes.llm import bpe, jobs
from skytypes.llm.vocabularies import read_ranks, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_prose,
    make_texts_df,
)

TEXTS = st.text(st.sampled_from("aaeeht  s'l\n\t.=0é日🙂 "), max_size=80)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(jobs.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


def make_reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def expected(ranks):
    return make_reference_encoder(ranks)


def test_token_digests_hashes_token_ids_and_original_bytes(spark, sample_dir, expected):
    texts = read_column_by_id(sample_dir, "documents", "text")
    assert sorted(jobs.token_digests(spark, sample_dir).collect()) == [
        (
            i,
            len(ids := expected(t)) // 4,
            sha256(ids).hexdigest(),
            sha256(t.encode()).hexdigest(),
        )
        for i, t in sorted(texts.items())
    ]


def test_edge_case_rows_round_trip(spark, ranks, expected):
    texts = [*EDGE_CASE_TEXTS, make_prose(0, 60_000), "q" * 40_000]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    encoded_df = bpe.encode_documents(
        make_texts_df(spark, rows, ["ids", "decoded"]), ranks
    )
    actual = bpe.with_decoded(
        encoded_df.selectExpr("*", "0 AS decoded"), ranks
    ).collect()
    assert Counter(actual) == Counter(
        (i, expected(t), (t or "").encode()) for i, t in rows
    )


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        bpe.with_decoded(
            bpe.encode_documents(make_texts_df(spark, []), ranks), ranks
        ).count()
        == 0
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_to_null(spark, ranks):
    ids_df = create_local_dataframe(
        spark, [(None,), (b"\xff\xff\xff\xff",)], "ids binary"
    )
    assert [row.decoded for row in bpe.with_decoded(ids_df, ranks).collect()] == [
        b"",
        None,
    ]


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_encode_matches_tiktoken(encoder, expected, text):
    assert encoder.encode(text) == expected(text)


def test_encode_matches_tiktoken_for_all_unicode_letters_and_digits(encoder, expected):
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = (f"{character}'s" for character in characters)
    assert [text for text in texts if encoder.encode(text) != expected(text)] == []


def test_encode_matches_tiktoken_with_alternate_vocabulary_and_full_cache(monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 5)
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    text = " ".join([*filter(None, EDGE_CASE_TEXTS), make_prose(1, 300)])
    assert bpe.Encoder(ranks).encode(text) == make_reference_encoder(ranks)(text)


def test_prefix_table_matches_tiktoken_after_append_and_truncate(ranks, encoder):
    encode_unsplit = make_reference_encoder(ranks, r"[\s\S]+")
    text = "internationalization aaaaaaaaa....."
    table = bpe.PrefixTable(encoder)
    for length, character in enumerate(text, 1):
        table.append(character.encode())
        assert np.array(table.ids(), "<u4").tobytes() == encode_unsplit(text[:length])
    table.truncate(6)
    table.append(b"et")
    assert np.array(table.ids(), "<u4").tobytes() == encode_unsplit("internet")


@settings(max_examples=300, deadline=None)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_edit_matches_full_reencode(
    encoder, expected, prefix, old, new, suffix
):
    start = len(prefix.encode())
    stop = len((prefix + old).encode())
    ids = encoder.edit(expected(prefix + old + suffix), start, stop, new)
    assert ids == expected(prefix + new + suffix)


def test_apply_edits_handles_replacements_appends_and_nulls(spark, ranks, expected):
    ids = expected("the old inter")
    rows = [
        (ids, 4, 7, "brand-new"),
        (ids, 13, 13, "net"),
        (ids, None, 2, "x"),
        (None, 0, 0, "x"),
    ]
    edits_df = create_local_dataframe(
        spark, rows, "ids binary, start long, stop long, replacement string"
    )
    expected_ids = [
        expected("the brand-new inter"),
        expected("the old internet"),
        ids,
        None,
    ]
    assert [
        row.ids for row in bpe.apply_edits(edits_df, ranks).collect()
    ] == expected_ids
