"""Corpus pipeline that cleans, filters, deduplicates and packs documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source table directory.
All stages except the last return only the ``documents`` columns. Every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, crc32

from skytypes.llm.jaccard import drop_near_duplicates
from skytypes.llm.jobs import (
    PACKING_TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    train_toxicity_from_source,
)
from skytypes.llm.packing import pack_documents
from skytypes.llm.quality import apply_quality_rules
from skytypes.llm.toxicity import with_toxicity
from skytypes.llm.vocabularies import vocabulary_path
from skytypes.reporting import report
from skytypes.sources.tables import read_table
from skytypes.storage.workspace import resolve_output_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy documents.

    Rows with null or empty text are dropped. Nulls in other columns and duplicate rows are kept.
    ``n_chars`` is recomputed from the cleaned text.
    """
    valid_df = apply_quality_rules(docs.select(DOCUMENT_COLUMNS)).filter("kept")
    updates = {
        "text": col("clean_text"),
        "n_chars": char_length("clean_text").cast("long"),
    }
    return valid_df.withColumns(updates).select(DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Scoring uses only the text. Rows with null or empty text are kept, and duplicates are not removed.
    """
    scored_df = with_toxicity(
        docs.select(DOCUMENT_COLUMNS), train_toxicity_from_source(spark, sf_dir)
    )
    return scored_df.filter(col("toxicity") < TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact or near duplicates.

    Keeps one row per ID and drops rows with a null ID. Null and blank texts never match as
    duplicates.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 2048-token sequences and return each segment with its token IDs.

    Every row is packed; null or empty text encodes to just the end-of-document token.
    """
    segments_df = pack_documents(docs, vocabulary_path(PACKING_TOKENIZER_FILE))
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", clean),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed segments.

    Each stage's result is written as Parquet to ``output/<stage>``, which must not exist yet, and
    read back as the next stage's input. ``output`` defaults to a new directory under
    ``spark.checkpoint.dir``.
    """
    output_dir = resolve_output_folder(spark, output, "corpus").rstrip("/")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, df, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        df = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
        report(**{f"rows_after_{name}": df.count()})
    return df
