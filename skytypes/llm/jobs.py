"""Jobs that apply the corpus operators to whole tables. Each takes a SparkSession and a source.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    char_length,
    coalesce,
    col,
    crc32,
    lit,
    size,
    sort_array,
)

from skytypes.frames import create_local_dataframe
from skytypes.llm.bpe import encode_documents, with_decoded
from skytypes.llm.extraction import extract_main_text
from skytypes.llm.jaccard import find_similarity_components
from skytypes.llm.language_model import score_documents, train_language_model
from skytypes.llm.license_templates import FAMILY_NAMES, TEMPLATES
from skytypes.llm.licenses import scan_licenses
from skytypes.llm.neighbours import build_index, search_index
from skytypes.llm.packing import pack_documents
from skytypes.llm.quality import apply_quality_rules
from skytypes.llm.toxicity import ToxicityModel, train_toxicity_model, with_toxicity
from skytypes.llm.url_rules import apply_url_rules
from skytypes.llm.vocabularies import read_ranks, vocabulary_path
from skytypes.sources.tables import SourceLike, read_table

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def token_digests(
    spark: SparkSession, source: SourceLike, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = read_ranks(vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir))
    encoded = encode_documents(read_table(spark, source, "documents"), ranks)
    return with_decoded(encoded, ranks).selectExpr(
        "doc_id",
        "octet_length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def license_mentions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Locate major license family mentions in each document and list all matched license labels.

    ``score`` is the highest similarity to any template, or 0 if none matches.
    """
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]

    def format_labels(spans_column: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_column}.label")), ",")

    return (
        scan_licenses(read_table(spark, source, "documents"), TEMPLATES)
        .withColumn(
            "base", F.filter("spans", lambda span: span.template.isin(family_indices))
        )
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.first_word").alias("first_word"),
            array_max("base.first_word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("spans").alias("labels"),
            coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
        )
    )


def packed_pieces(
    spark: SparkSession, source: SourceLike, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    tokenizer_file = vocabulary_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(
        read_table(spark, source, "documents"), tokenizer_file
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def nearest_embeddings(
    spark: SparkSession,
    source: SourceLike,
    *,
    query_every: int = 20,
    neighbours: int = 20,
) -> DataFrame:
    """Find the nearest neighbours of each id divisible by ``query_every``, excluding itself."""
    vectors = read_table(spark, source, "embeddings")
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return search_index(build_index(vectors), queries, neighbours)


def url_verdicts(
    spark: SparkSession,
    source: SourceLike,
    *,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rules_df = create_local_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    verdicts = apply_url_rules(read_table(spark, source, "pages"), rules_df)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_classes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_similarity_components(read_table(spark, source, "documents"))


def page_texts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, source, "pages")).select(
        "page_id", "url", "text", char_length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute quality and boilerplate metrics for each document, and flag whether to keep it."""
    docs = read_table(spark, source, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source", "clean_text")


def language_model_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Train a language model on 90% of the documents, then score all documents."""
    docs = read_table(spark, source, "documents")
    held_out = _fold(10) == 0
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Train a toxicity model on two thirds of the labels, then score all documents."""
    docs = read_table(spark, source, "documents")
    return with_toxicity(docs, train_toxicity_from_source(spark, source)).select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def train_toxicity_from_source(
    spark: SparkSession, source: SourceLike
) -> ToxicityModel:
    """Train a toxicity model on a source, holding out a third of the labels for evaluation."""
    labels = read_table(spark, source, "labels").filter(~_label_is_held_out())
    return train_toxicity_model(read_table(spark, source, "documents"), labels)


def _label_is_held_out() -> Column:
    return _fold(3) == 1


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
