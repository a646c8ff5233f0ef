import zlib
from collections import Counter, defaultdict
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from skytypes.llm import jobs, word_tokenizer
from skytypes.llm.packing import K1, B, Bm25Index, PackingSettings, pack_documents
from skytypes.llm.vocabularies import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_prose,
    make_texts_df,
)

TOPICS = [
    "rain cloud storm wind thunder snow fog frost",
    "bread butter cheese soup salt honey flour rice",
    "violin piano drum flute choir opera guitar harp",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return vocabulary_path(jobs.PACKING_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    encode = Tokenizer.from_file(str(tokenizer_file)).encode
    return lambda text: np.array(
        [*encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def assert_contiguous(pieces, group_col: str, offset_col: str) -> dict:
    """Assert that each group's pieces are contiguous from 0 and return each group's total length."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == end_offsets[piece[group_col]] and piece.length > 0
        end_offsets[piece[group_col]] += piece.length
    return end_offsets


def assert_cached_ids_match(tokenizer: Tokenizer, *batches: list[str]) -> None:
    """Assert that cached token IDs match the reference tokenizer, reusing one cache across batches."""
    cached_tokenizer = word_tokenizer.WordTokenizer(tokenizer.to_str(), np.dtype("u2"))
    for texts in batches:
        ids, offsets = cached_tokenizer.encode(pa.array(texts))
        expected = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        for text, actual_ids, encoding in zip(
            texts, np.split(ids, offsets[1:-1]), expected, strict=True
        ):
            assert actual_ids.tolist() == encoding.ids, text


def test_packs_every_token_into_exactly_one_piece(spark, sample_dir, ids_of):
    ids_by_doc = {
        i: ids_of(text)
        for i, text in read_column_by_id(sample_dir, "documents", "text").items()
    }
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    assert assert_contiguous(pieces, "doc_id", "start") == {
        i: len(ids) for i, ids in ids_by_doc.items()
    }
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
    lengths = sorted(assert_contiguous(pieces, "sequence_id", "offset").values())
    assert set(lengths[1:]) == {2048}


def test_packs_edge_case_texts_across_shards(spark, tokenizer_file, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(0, 20_000),
        *[make_prose(1, 100)] * 150,
        *[""] * 30,
    ]
    docs_df = make_texts_df(
        spark, enumerate(texts), ["ids", "shard", "topic", "offset"]
    )
    pieces = pack_documents(
        docs_df, tokenizer_file, PackingSettings(window=64, shard_tokens=4000)
    ).collect()
    reassembled = defaultdict(bytes)
    for piece in sorted(pieces):
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == {i: ids_of(text).tobytes() for i, text in enumerate(texts)}
    assert max(assert_contiguous(pieces, "sequence_id", "offset").values()) == 64
    duplicate_pieces = [piece for piece in pieces if texts[piece.doc_id] == texts[20]]
    assert len({piece.sequence_id >> 32 for piece in duplicate_pieces}) > 3


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tokenizer_file):
    docs_df = make_texts_df(spark, [(1, "rain"), (1, "rain"), (None, "snow")])
    pieces = (
        pack_documents(docs_df, tokenizer_file).select("doc_id", "length").collect()
    )
    assert Counter(pieces) == {(1, 2): 2, (None, 2): 1}
    assert pack_documents(make_texts_df(spark, []), tokenizer_file).count() == 0


def test_groups_documents_into_sequences_by_topic(spark, tokenizer_file):
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(TOPICS[i % 3].split(), 19)) for i in range(60)]
    pieces_df = pack_documents(
        make_texts_df(spark, enumerate(texts)), tokenizer_file, PackingSettings(100)
    )
    sequence_topics = (
        pieces_df.selectExpr("sequence_id", "doc_id % 3").distinct().collect()
    )
    assert len(sequence_topics) == len(dict(sequence_topics)) == 12


def test_shard_with_many_small_documents_is_indexed_in_chunks(spark, tokenizer_file):
    docs_df = spark.range(25_000).selectExpr("id AS doc_id", "'' AS text")
    pieces = pack_documents(docs_df, tokenizer_file).collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(25_000))
    assert len(assert_contiguous(pieces, "sequence_id", "offset")) == 13


def test_scores_match_bm25_formula():
    rng = np.random.default_rng(1)
    docs = [
        rng.integers(0, 30, rng.integers(1, 40)).astype(np.uint16) for _ in range(25)
    ]
    idf = rng.random(30)
    index = Bm25Index(np.concatenate(docs), np.array(list(map(len, docs))), idf, 17.0)

    def compute_bm25(doc):
        term_freqs = np.bincount(doc, minlength=30)
        weights = (
            idf
            * term_freqs
            * (K1 + 1)
            / (term_freqs + K1 * (1 - B + B * len(doc) / 17))
        )
        return weights[np.unique(docs[4])].sum()

    assert index.scores(4, query_terms=30) == pytest.approx(
        list(map(compute_bm25, docs))
    )


def test_small_word_cache_preserves_token_ids(monkeypatch, tokenizer_file, ids_of):
    monkeypatch.setattr(word_tokenizer, "_SLOTS", 8)
    monkeypatch.setattr(word_tokenizer, "_POOL_IDS", 300)
    cached_tokenizer = word_tokenizer.WordTokenizer(
        tokenizer_file.read_text(), np.dtype("u2")
    )
    for text in [make_prose(seed % 3, 60) for seed in range(8)] + EDGE_CASE_TEXTS[1:]:
        assert (
            cached_tokenizer.encode(pa.array([text]))[0].tolist()
            == ids_of(text)[:-1].tolist()
        )


def test_word_is_tokenized_once_across_case_and_punctuation_variants(
    tokenizer_file, ids_of
):
    cached_tokenizer = word_tokenizer.WordTokenizer(
        tokenizer_file.read_text(), np.dtype("u2")
    )
    cached_tokenizer._tokenizer = spy = Mock(wraps=cached_tokenizer._tokenizer)
    for text in [
        "Drizzle, drizzle. (DRIZZLE)",
        "drizzle's “drizzle” 3drizzle drizzle-été drizzle",
    ]:
        assert (
            cached_tokenizer.encode(pa.array([text]))[0].tolist()
            == ids_of(text)[:-1].tolist()
        )
    assert str(spy.mock_calls).lower().count("drizzle") == 1


def test_lowercasing_and_word_splitting_match_reference_tokenizer(tokenizer_file):
    char_texts = [f"{c} A{c}{c}b !{c}? 1{c}'s '{c}" for c in map(chr, range(0x2200))]
    mixed_texts = list(
        map("".join, product(["'", "S", "re", "l", "7", "!", "Σ", "\u0301"], repeat=4))
    )
    assert_cached_ids_match(
        Tokenizer.from_file(str(tokenizer_file)), char_texts, mixed_texts
    )


def test_added_tokens_do_not_collide_with_cache_entries(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.add_tokens(
        [AddedToken("mizzle", normalized=False), AddedToken("Sea-Fret")]
    )
    texts = [
        "MIZZLE,",
        "mizzle",
        "Mizzle",
        "(SEA-FRET)",
        "<|ENDOFTEXT|>",
        "a<|endoftext|>b",
    ]
    assert_cached_ids_match(tokenizer, *([text] for text in texts))


@pytest.mark.parametrize(
    "step, other",
    [
        ("normalizer", normalizers.NFD()),
        ("pre_tokenizer", pre_tokenizers.WhitespaceSplit()),
    ],
)
def test_respects_custom_normalizer_and_pre_tokenizer(tokenizer_file, step, other):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    setattr(tokenizer, step, other)
    assert_cached_ids_match(tokenizer, ["Rain, rain. 2024 Été", *EDGE_CASE_TEXTS[1:]])


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        pack_documents(make_texts_df(spark, []), vocabulary_path("byte_bpe_50k.json"))
