"""License detection by diagonal voting, implemented entirely in Spark SQL.

Each word n-gram in a document is joined on its hash to its occurrences in the templates. A hit at
document position p and template position t votes for the diagonal p - t. An exact match puts all
its votes on one diagonal, while insertions and deletions shift votes to nearby ones. Nearby
diagonals are merged into a span, which is verified by counting the template words matched in order.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from skytypes.frames import create_local_dataframe
from skytypes.llm.license_templates import TEMPLATES, LicenseTemplate
from skytypes.llm.tasks import select_id_and_text
from skytypes.storage.workspace import snapshot

# Matches runs of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_NGRAMS = 1_000_000

_DOCUMENT_COLUMNS = ["row", "doc_id", "n_words"]
_TEMPLATE_COLUMNS = [
    "template",
    "label",
    "template_words",
    "k",
    "slack",
    "least_similarity",
]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    ngram_size: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each document's full text and return ``doc_id``, ``n_words`` and verified ``spans``.

    Each span has ``first_word`` and ``last_word`` (zero-based), ``template`` (an index into
    ``templates``), ``label`` and ``similarity``. Spans are sorted by position and may overlap.
    Matching ignores ASCII punctuation and case. A template with fewer than ``ngram_size`` words is
    treated as a single n-gram.

    A null or empty text has no words and no spans. Each input row produces one output row,
    including duplicates and rows with a null ID. Other columns are ignored.
    """
    template_ngrams, sizes = _build_template_ngrams(
        docs.sparkSession, templates, ngram_size
    )
    # The snapshot also pins the generated row IDs, which could change on recomputation.
    hits = snapshot(
        _match_ngrams(
            select_id_and_text(docs, id_column, text_column), template_ngrams, sizes
        )
    )
    spans = _verify_runs(_merge_diagonals(hits.filter("is_hit")))
    return (
        hits.select(_DOCUMENT_COLUMNS)
        .unionByName(spans, allowMissingColumns=True)
        .groupBy(_DOCUMENT_COLUMNS)
        .agg(sort_array(collect_list("span")).alias("spans"))
        .drop("row")
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> tuple[DataFrame, list[int]]:
    """Return a DataFrame with one row per template n-gram, and the distinct n-gram sizes."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    rows, sizes = [], set()
    for template_id, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.translate(lowercase_table))
        if not words:
            raise ValueError(f"a template for {template.label!r} has no words")
        sizes.add(k := min(ngram_size, len(words)))
        metadata = (
            template_id,
            template.label,
            len(words),
            k,
            template.slack,
            float(template.similarity),
        )
        rows += [
            (*metadata, start, words[start : start + k])
            for start in range(len(words) - k + 1)
        ]
    if not 0 < len(rows) <= MAX_TEMPLATE_NGRAMS:
        raise ValueError(f"the templates must have 1 to {MAX_TEMPLATE_NGRAMS} grams")
    schema = (
        "template int, label string, template_words int, k int, slack int, "
        "least_similarity double, place int, wording array<string>"
    )
    words = [get("wording", index) for index in range(max(sizes))]
    ngrams = create_local_dataframe(spark, rows, schema).withColumn(
        "hash", _ngram_hash(words, col("k"))
    )
    return ngrams, sorted(sizes)


def _first_n_words(words: list[Column], n: Column) -> list[Column]:
    return [when(n > index, word) for index, word in enumerate(words)]


def _ngram_hash(words: list[Column], size: Column) -> Column:
    return xxhash64(size, *_first_n_words(words, size))


def _match_ngrams(
    texts: DataFrame, template_ngrams: DataFrame, sizes: list[int]
) -> DataFrame:
    """Return n-grams that match a template, plus each text's first n-gram so no text is dropped."""
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = texts.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        regexp_extract_all(lowered, lit(WORD_PATTERN), 0).alias("words"),
    )
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(f"word_{shift}")
        for shift in range(max(sizes))
    ]
    doc_ngrams = tokenized.select(
        "row",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        arrays_zip(*shifted).alias("grams"),
    ).select(*_DOCUMENT_COLUMNS, posexplode_outer("grams").alias("position", "gram"))
    words = [col(f"gram.word_{shift}") for shift in range(max(sizes))]
    is_hit = concat_ws(" ", *_first_n_words(words, col("k"))) == array_join(
        "wording", " "
    )
    return (
        doc_ngrams.withColumn("size", explode(lit(sizes)))
        .withColumn("hash", _ngram_hash(words, col("size")))
        .join(broadcast(template_ngrams), "hash", "left")
        .filter("template IS NOT NULL OR coalesce(position, 0) = 0")
        .select(
            *_DOCUMENT_COLUMNS,
            *_TEMPLATE_COLUMNS,
            "position",
            "place",
            is_hit.alias("is_hit"),
        )
    )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Merge diagonals at most ``slack`` apart into runs and collect the votes of each run."""
    diagonal = (col("position") - col("place")).alias("diagonal")
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    is_run_start = col("diagonal") - lag("diagonal").over(window) > col("slack")
    return (
        hits.groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, diagonal)
        .agg(collect_set(struct("position", "place")).alias("votes"))
        .withColumn("run", count_if(is_run_start).over(window))
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "run")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_runs(runs: DataFrame) -> DataFrame:
    """Greedily align each run to its template and keep spans that meet the similarity threshold."""
    k = col("k")

    def extend_alignment(state: Column, vote: Column) -> Column:
        n_new_words = least(k, vote.position - state.position, vote.place - state.place)
        next_state = _alignment_state(
            vote.position, vote.place, state.words + n_new_words
        )
        return when(n_new_words > 0, next_state).otherwise(state)

    n_matched = aggregate(
        "votes", _alignment_state(-k, -k, lit(0)), extend_alignment
    ).words
    first = array_min("votes.position")
    last = array_max("votes.position") + k - 1
    span = struct(
        first.cast("long").alias("first_word"),
        last.cast("long").alias("last_word"),
        "template",
        "label",
        (n_matched / greatest("template_words", last - first + 1)).alias("similarity"),
    )
    return (
        runs.withColumn("span", span)
        .filter("span.similarity >= least_similarity")
        .select(*_DOCUMENT_COLUMNS, "span")
    )


def _alignment_state(
    doc_pos: Column, template_pos: Column, n_matched: Column
) -> Column:
    return struct(
        doc_pos.alias("position"), template_pos.alias("place"), n_matched.alias("words")
    )
