"""Quality rules based on cross-document line frequency, implemented entirely in Spark SQL.

A line shared by many documents from the same host is removed as boilerplate. A document is rejected
if too little of it remains, or if the original text is too short or too repetitive.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    flatten,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from skytypes.functions.sqltext import quoted
from skytypes.llm.tasks import text_or_empty
from skytypes.operators.lookup import join_lookup
from skytypes.storage.workspace import snapshot

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_SKETCH_HASHES = 256
_MERGE_BATCH_SIZE = 64


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate removal and document filtering.

    A line is boilerplate if it occurs in more than ``line_documents`` unrelated texts from its
    host, regardless of line length or host size. Texts whose word bigram sets have a Jaccard
    similarity of at least ``copy_percent`` are near-duplicates and count once, since one of them
    should be retained.

    A document needs at least ``least_words`` words, at most ``repeat_percent`` of them in repeated
    trigrams. At least ``least_left_percent`` of its words must remain after boilerplate removal.
    """

    line_documents: int = 5
    copy_percent: int = 80
    least_words: int = 50
    repeat_percent: int = 50
    least_left_percent: int = 30


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Add quality metrics, the text without boilerplate and pass/fail flags to every row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the
    full original text, and ``base_failed`` is true if it is too short or too repetitive. Also adds
    ``n_removed_lines``, ``n_removed_words``, ``clean_text`` and ``kept``. These replace columns of
    the same names; all other columns pass through. Texts are shuffled only if they are selected.

    Line comparison ignores case, spacing and numeric values. Blank lines are preserved.
    Duplicate texts, near-duplicates and duplicate rows don't inflate line frequencies, and each
    keeps its row. For texts with over 256 word bigrams, similarity is estimated from a MinHash
    sketch of that size. A null text is treated as empty and rejected. Null hosts are grouped as one
    host; ids may be null.
    """
    added_columns = [
        *_METRIC_COLUMNS,
        "base_failed",
        "n_removed_lines",
        "n_removed_words",
        "clean_text",
        "kept",
    ]
    passthrough_columns = {
        f"_{index}": name
        for index, name in enumerate(docs.drop(*added_columns).columns)
    }
    keyed_docs = docs.select(
        *(
            col(quoted(name)).alias(alias)
            for alias, name in passthrough_columns.items()
        ),
        xxhash64(quoted(id_column)).alias("id_hash"),
        xxhash64(quoted(host_column)).alias("host"),
        xxhash64(quoted(text_column)).alias("text_hash"),
        text_or_empty(text_column).alias("text"),
    )
    removed_lines = coalesce("removed", array())
    removed_words = aggregate(
        removed_lines, lit(0).cast("long"), lambda acc, line: acc + line.words
    )
    word_count = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.repeat_percent * word_count
    base_failed = (word_count < rules.least_words) | is_repetitive
    exceeds_boilerplate_limit = (
        100 * (word_count - removed_words) < rules.least_left_percent * word_count
    )
    return (
        keyed_docs.selectExpr("*", _metrics_sql())
        .join(
            _find_boilerplate(keyed_docs, rules),
            ["id_hash", "host", "text_hash"],
            "left",
        )
        .select(
            *(col(alias).alias(name) for alias, name in passthrough_columns.items()),
            *(col(name).cast("long") for name in _METRIC_COLUMNS),
            base_failed.alias("base_failed"),
            (~base_failed & ~exceeds_boilerplate_limit).alias("kept"),
            size(removed_lines).cast("long").alias("n_removed_lines"),
            removed_words.alias("n_removed_words"),
            F.expr(_remove_boilerplate_sql()).alias("clean_text"),
        )
    )


def _find_boilerplate(keyed_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers and word counts of each affected document as ``removed``."""
    doc_keys = ["id_hash", "host", "text_hash"]
    hashed_docs = snapshot(
        keyed_docs.selectExpr(*doc_keys, f"{_hashed_lines_sql()} AS lines")
    )
    lines = hashed_docs.select(*doc_keys, inline("lines")).filter("words > 0")
    candidate_lines = snapshot(
        lines.groupBy("line")
        .agg(count_distinct("text_hash").alias("texts"))
        .filter(col("texts") > rules.line_documents)
    )
    sketches = keyed_docs.selectExpr(
        "text_hash", f"{_sketch_sql()} AS sketch"
    ).dropDuplicates(["text_hash"])
    line_text_pairs = join_lookup(
        lines.select("line", "text_hash"), candidate_lines, "line"
    ).distinct()
    max_texts = candidate_lines.agg(F.max("texts")).first()[0] or 0
    frequent_lines = snapshot(
        _find_frequent_lines(
            line_text_pairs.join(sketches, "text_hash"), max_texts, rules
        )
    )
    return (
        join_lookup(lines, frequent_lines, "line")
        .groupBy(doc_keys)
        .agg(collect_set(struct("number", "words")).alias("removed"))
    )


def _find_frequent_lines(
    line_text_pairs: DataFrame, max_texts: int, rules: QualityRules
) -> DataFrame:
    """Return the lines whose texts form more than ``line_documents`` near-duplicate clusters.

    ``line_text_pairs`` has one row per line and text. Uses leader clustering: a text starts a new
    cluster unless it is a near-duplicate of an earlier leader. Leaders are found in small
    partitions of a line's texts and then merged by tree aggregation, so no task holds all texts of
    a common line. A line is marked frequent as soon as any partition has too many leaders.
    """
    clusters = line_text_pairs.selectExpr(
        "line",
        "texts AS parts",
        "text_hash AS part",
        "array(sketch) AS leaders",
        "false AS many",
    )
    is_near_duplicate = _is_near_duplicate_sql(
        "sketch.hashes", "leader.hashes", rules.copy_percent
    )
    leaders = (
        "aggregate(sketches, slice(sketches, 1, 0), (found, sketch) -> "
        f"if(many OR size(found) > {rules.line_documents} OR exists(found, leader -> {is_near_duplicate}), "
        "found, concat(found, array(sketch))))"
    )
    num_partitions = ceil(col("parts") / _MERGE_BATCH_SIZE)
    while True:
        clusters = (
            clusters.withColumns(
                {"parts": num_partitions, "part": pmod("part", num_partitions)}
            )
            .groupBy("line", "parts", "part")
            .agg(
                sort_array(flatten(collect_list("leaders"))).alias("sketches"),
                bool_or("many").alias("many"),
            )
            .withColumn("leaders", F.expr(leaders))
            .withColumn("many", col("many") | (size("leaders") > rules.line_documents))
        )
        max_texts = math.ceil(max_texts / _MERGE_BATCH_SIZE)
        if max_texts <= 1:
            return clusters.filter("many").select("line")


def _sketch_sql() -> str:
    """Build SQL for a digest of ``text``, used as a sort key, and a bottom-k sketch of its bigrams."""
    words = f"regexp_extract_all(text, r'[^{_WHITESPACE_CHARS}]+', 0)"
    word_hashes = f"transform({words}, word -> xxhash64(lower(word)))"
    bigram_hashes = _let_sql(
        "codes",
        word_hashes,
        "transform(codes, (code, at) -> hash(code, get(codes, at + 1)))",
    )
    min_hashes = (
        f"slice(sort_array(array_distinct({bigram_hashes})), 1, {_SKETCH_HASHES})"
    )
    return f"named_struct('digest', md5(text), 'hashes', {min_hashes})"


def _is_near_duplicate_sql(left: str, right: str, percent: int) -> str:
    """Build a SQL predicate that checks whether two sketches have a Jaccard similarity of at least
    ``percent``, over the hash range that both fully cover."""
    last_index = _SKETCH_HASHES - 1
    max_hash = (
        f"least(get({left}, {last_index}), get({right}, {last_index}), 2147483647)"
    )
    union_size = (
        f"size(filter(array_union({left}, {right}), code -> code <= {max_hash}))"
    )
    return f"100 * size(array_intersect({left}, {right})) >= {percent} * {union_size}"


def _let_sql(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body`` so it is evaluated once, even if Spark inlines it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _hashed_lines_sql() -> str:
    """Build SQL for each line's number, word count, and hash of its host and normalized text."""
    single_spaced = (
        rf"regexp_replace(raw, r'[{_WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]', ' ')"
    )
    normalized = f"lower(trim(regexp_replace({single_spaced}, '[0-9]+', '0')))"
    word_count = (
        "if(form = '', 0, octet_length(form) - octet_length(replace(form, ' ')) + 1)"
    )
    line_struct = f"named_struct('number', number, 'words', {word_count}, 'line', xxhash64(host, form))"
    return rf"transform(split(text, '\n'), (raw, number) -> {_let_sql('form', normalized, line_struct)})"


def _remove_boilerplate_sql() -> str:
    retained_line_numbers = "array_except(sequence(0, size(lines) - 1), removed.number)"
    joined = rf"array_join(transform({retained_line_numbers}, number -> lines[number]), '\n')"
    cleaned = _let_sql("lines", r"split(text, '\n')", joined)
    return f"if(removed IS NULL, text, {cleaned})"


def _metrics_sql() -> str:
    """Build a single select expression that adds the metric columns for ``text``."""
    non_blank_lines = (
        rf"filter(split(text, '\n'), line -> line RLIKE r'[^{_WHITESPACE_CHARS}]')"
    )
    metric_exprs = [
        "size(words)",
        "char_length(concat_ws('', words))",
        "regexp_count(text, '[#*$%&|<>]')",
        _let_sql("lines", non_blank_lines, "size(lines) - size(array_distinct(lines))"),
        _repeated_trigram_words_sql(),
    ]
    fields = ", ".join(
        f"'{name}', {expr}"
        for name, expr in zip(_METRIC_COLUMNS, metric_exprs, strict=True)
    )
    words = f"regexp_extract_all(text, r'[^{_WHITESPACE_CHARS}]+', 0)"
    return f"inline(transform(array({words}), words -> named_struct({fields})))"


def _repeated_trigram_words_sql() -> str:
    """Build SQL that counts the ``words`` covered by a trigram occurring more than once.

    Each trigram is encoded as an integer with its hash in the high bits and its start position in
    the low bits. Sorting these finds the few candidate duplicates cheaply, and only those are
    materialized as strings and compared.
    """
    encoded_trigrams = (
        "transform(slice(words, 3, size(words)), "
        "(third, at) -> shiftleft(xxhash64(words[at], words[at + 1], third), 32) + at)"
    )
    candidates = _items_with_duplicate_key_sql(encoded_trigrams, "shiftright({}, 32)")
    candidate_trigrams = (
        f"transform(transform({candidates}, code -> int(code & 2147483647)), at -> named_struct("
        "'spelling', concat_ws(' ', words[at], words[at + 1], words[at + 2]), 'start', at))"
    )
    starts = f"sort_array({_items_with_duplicate_key_sql(candidate_trigrams, '{}.spelling')}.start)"
    newly_covered = (
        "transform(starts, (start, at) -> least(3, start - get(starts, at - 1)))"
    )
    return _let_sql(
        "starts",
        starts,
        f"aggregate({newly_covered}, 0L, (total, more) -> total + more)",
    )


def _items_with_duplicate_key_sql(items: str, key_template: str) -> str:
    """Build SQL that selects items with duplicate keys. Sorting the items must also sort the keys."""
    current_key, prev_key, next_key = map(
        key_template.format, ["item", "get(sorted, at - 1)", "get(sorted, at + 1)"]
    )
    duplicates = f"filter(sorted, (item, at) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
    return _let_sql("sorted", f"sort_array({items})", duplicates)
