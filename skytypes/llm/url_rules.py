"""URL filtering as a sort-merge range join, for rule tables of any size.

With its host labels reversed, ``www.example.net/en/a`` has the key ``net.example.www./en/a``. A
rule is then a key prefix, which defines an interval in sort order; any two such intervals are
nested or disjoint. Rules and URLs are range-partitioned and sorted together, and a single sweep
over each range tracks the active rules on a stack.

A rule with a path forms an interval only among the keys of its own host. Each URL therefore also
gets a probe key for every parent domain whose depth equals the host depth of any such rule.
"""

import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from skytypes.frames import collect_bounded, get_shuffle_partitions
from skytypes.functions.sqltext import quoted
from skytypes.llm.tasks import text_or_empty
from skytypes.storage.workspace import snapshot

MAX_HOST_DEPTHS = 1000
_SAMPLED_KEYS_PER_RANGE = 32
_RANGE_BOUNDARY_BYTES = 512
_PAGE_COLUMNS = ["row", "page_id", "url"]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Assign each URL the verdict of its longest match in ``rules`` (host, path, verdict).

    A rule matches its host and all subdomains, ignoring ASCII case, if its path is a prefix of the
    URL's path. Ties are broken by the longer host, and then in favour of ``block``.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``bare_rule`` and ``verdict``.
    ``rule`` matches the URL as written. If there is none, ``bare_rule`` matches the normalized URL:
    without user info, port or trailing dot, and with ``/`` for an empty path. If neither matches,
    the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. A null rule path is treated as
    empty, and a rule without a host or verdict matches nothing. Each input row yields one output
    row, including duplicates and rows with a null id. Other columns are ignored.
    """
    urls = pages.select(
        col(quoted(id_column)).cast("long").alias("page_id"),
        col(quoted(url_column)).cast("string").alias("url"),
    )
    # Row ids follow the snapshot's order, so they are deterministic across task retries.
    urls = snapshot(urls).withColumn("row", monotonically_increasing_id())
    intervals = _build_rule_intervals(rules)
    depths = intervals.filter("depth IS NOT NULL").select("depth").distinct()
    depths = [
        depth
        for (depth,) in collect_bounded(depths, MAX_HOST_DEPTHS, "depths of hosts")
    ]
    entries = _build_probe_keys(urls, depths).unionByName(
        intervals.drop("depth"), allowMissingColumns=True
    )
    probe_matches = (
        _assign_key_ranges(entries)
        .repartitionById(get_shuffle_partitions(pages.sparkSession), "range")
        .sortWithinPartitions("key")
        .drop("range")
        .mapInArrow(_sweep_intervals, entries.drop("key").schema)
    )
    raw_match = col("written")
    normalized_match = when(col("written").isNull(), col("bare"))
    return (
        probe_matches.groupBy(_PAGE_COLUMNS)
        .agg(
            F.max(when(col("as_written"), col("match"))).alias("written"),
            F.max("match").alias("bare"),
        )
        .select(
            "page_id",
            "url",
            *_parse_host_and_path(),
            raw_match.rule.alias("rule"),
            normalized_match.rule.alias("bare_rule"),
            coalesce(raw_match.verdict, normalized_match.verdict, lit(default)).alias(
                "verdict"
            ),
        )
    )


def _lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    return _lower(host).alias("host"), path.alias("path")


def _reversed_labels(host: str) -> Column:
    return reverse(split(host, r"\."))


def _build_sort_key(labels: Column, *suffixes: Column | str) -> Column:
    return concat(array_join(labels, "."), lit("."), *suffixes).cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Build each rule's key prefix and a ``match`` struct that sorts by rule precedence."""
    rule_text = concat("host", "path")
    match = struct(
        length(rule_text).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == "block").alias("blocks"),
        "verdict",
        rule_text.alias("rule"),
    )
    return (
        rules.select(
            _lower(text_or_empty("host")).alias("host"),
            text_or_empty("path").alias("path"),
            col("verdict").cast("string"),
        )
        .filter(
            col("host").rlike(r"\A[^/?#]+\z") & col("path").rlike(r"\A(/[^?#]*)?\z")
        )
        .filter("verdict IS NOT NULL")
        .select(
            _build_sort_key(_reversed_labels("host"), "path").alias("key"),
            match.alias("match"),
            when(col("path") != "", size(_reversed_labels("host"))).alias("depth"),
        )
    )


def _build_probe_keys(urls: DataFrame, depths: list[int]) -> DataFrame:
    """Build the probe keys for each URL.

    Each key is salted with ``#``, which no rule contains, and a hash of the row id, so that the
    rows of a hot URL can be split across ranges.
    """
    normalized_host = regexp_replace("host", r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")
    normalized_path = when(col("path") == "", "/").otherwise(col("path"))
    variants = array(
        struct("host", "path"),
        struct(normalized_host.alias("host"), normalized_path.alias("path")),
    )
    parent_depths = F.filter(
        lit(depths).cast("array<int>"), lambda depth: depth < size("labels")
    )
    salt = F.hex(xxhash64("row"))
    return (
        urls.select("*", *_parse_host_and_path())
        .select(
            *_PAGE_COLUMNS, posexplode(array_distinct(variants)).alias("number", "form")
        )
        .withColumn("labels", _reversed_labels("form.host"))
        .withColumn("depth", explode(array_append(parent_depths, size("labels"))))
        .select(
            *_PAGE_COLUMNS,
            (col("number") == 0).alias("as_written"),
            _build_sort_key(
                F.slice("labels", 1, col("depth")), "form.path", lit("#"), salt
            ).alias("key"),
        )
    )


def _assign_key_ranges(entries: DataFrame) -> DataFrame:
    """Assign each probe to a key range, and replicate each rule to every range it overlaps.

    Range boundaries come from a sample of the keys. They only affect load balancing, never results.
    """
    num_ranges = get_shuffle_partitions(entries.sparkSession)
    sample_size = num_ranges * _SAMPLED_KEYS_PER_RANGE
    sample = entries.sample(
        min(1.0, sample_size / max(entries.count(), 1)), seed=0
    ).limit(2 * sample_size)
    keys = sorted(
        key
        for (key,) in sample.select(
            substring("key", 1, _RANGE_BOUNDARY_BYTES)
        ).collect()
    )
    boundaries = sorted(
        {bytes(keys[len(keys) * i // num_ranges]) for i in range(1, num_ranges) if keys}
    )

    @arrow_udf("int")
    def find_range(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    # 0xFF never occurs in UTF-8, so this upper bound sorts after every key with the rule's prefix.
    end_key = when(col("match").isNull(), col("key")).otherwise(
        concat("key", lit(b"\xff"))
    )
    return entries.withColumn(
        "range", explode(sequence(find_range("key"), find_range(end_key)))
    )


def _sweep_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each probe to the highest-precedence rule whose interval contains its key."""
    stack: list[tuple[bytes, tuple]] = [(b"", ())]
    for batch in batches:
        probe_matches = []
        for key, match in zip(batch["key"].to_pylist(), batch["match"].to_pylist()):
            while not key.startswith(stack[-1][0]):
                stack.pop()
            prefix, best_match = stack[-1]
            if match is None:
                probe_matches.append(best_match or None)
                continue
            if prefix == key:
                stack.pop()
            stack.append((key, max(best_match, tuple(match.values()))))
        probes = batch.filter(batch["match"].is_null()).drop_columns(["key", "match"])
        yield probes.append_column(
            "match", pa.array(probe_matches, batch["match"].type)
        )
