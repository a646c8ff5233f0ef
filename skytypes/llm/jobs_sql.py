"""DuckDB SQL equivalents of the :mod:`skytypes.llm.jobs` results that can be expressed in SQL."""

import string

from skytypes.llm.jobs import URL_RULES
from skytypes.llm.license_templates import FAMILY_NAMES
from skytypes.llm.licenses import WORD_PATTERN

_BLANK = r"\x20\x09-\x0D"


def _lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _words_sql(expr: str, pattern: str = f"[^{_BLANK}]+") -> str:
    return f"regexp_extract_all(coalesce({expr}, ''), '{pattern}')"


# Covers the columns of ``license_mentions`` up to and including ``base_labels``.
LICENSE_FAMILY_MENTIONS = f"""
WITH phrases (label, phrase) AS (
    VALUES {", ".join(f"('{t.label}', {t.text.lower().split()})" for t in FAMILY_NAMES)}
), texts AS (
    SELECT doc_id, {_words_sql(_lower_sql("text"), WORD_PATTERN)} AS words FROM documents
), listed AS (
    SELECT doc_id, unnest(range(len(words))) AS position, unnest(words) AS word FROM texts
), places AS (
    SELECT doc_id, label, position AS place
    FROM (
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
        ) AS onward
        FROM listed
    ) JOIN phrases ON onward[:len(phrase)] = phrase
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

URL_VERDICTS = f"""
WITH rules (rule_host, rule_path, ruling) AS (
    VALUES {", ".join(map(str, URL_RULES))}
), urls AS (
    SELECT row_number() OVER () AS page_row, page_id,
        {_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(ruling, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_row ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[p : p + 4], ' ') FOR p IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM (SELECT doc_id, {_words_sql(_lower_sql("text"))} AS words FROM documents)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON reachable.other = links.doc_id
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE doc_id = documents.doc_id) AS n_shingles,
    (SELECT min(other) FROM reachable WHERE doc_id = documents.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE doc_id = documents.doc_id) AS n_links
FROM documents
"""

QUALITY_VERDICTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS body, {_words_sql("text")} AS words
    FROM documents
), repeated AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n
    FROM (
        SELECT doc_id, place FROM (
            SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
                unnest([words[p : p + 2] FOR p IN range(1, len(words) - 1)]) AS spelling
            FROM texts
        ) QUALIFY count(*) OVER (PARTITION BY doc_id, spelling) > 1
    ), range(3) AS shifts (shift)
    GROUP BY doc_id
), lines AS (
    SELECT *, len({_words_sql("line")}) AS size, lower(
        regexp_replace(array_to_string({_words_sql("line")}, ' '), '[0-9]+', '0', 'g')
    ) AS form
    FROM (SELECT doc_id, host, md5(body) AS digest, unnest(split(body, chr(10))) AS line FROM texts)
    WHERE size > 0
), word_pairs AS (
    SELECT digest,
        list_distinct([concat(words[p], ' ', words[p + 1]) FOR p IN range(1, len(words) + 1)])
            AS pairs
    FROM (SELECT DISTINCT md5(body) AS digest, {_words_sql("lower(body)")} AS words FROM texts)
), ungrouped AS (
    SELECT host, form, digest, 0 AS n_groups
    FROM (SELECT DISTINCT host, form, digest FROM lines)
    QUALIFY count(*) OVER (PARTITION BY host, form) > 5
    UNION ALL
    SELECT host, form, rest.digest, n_groups + 1
    FROM (SELECT *, min(digest) OVER (PARTITION BY host, form) AS head FROM ungrouped) AS rest
        JOIN word_pairs AS own ON own.digest = rest.digest
        JOIN word_pairs AS leader ON leader.digest = rest.head
    WHERE n_groups < 5 AND 100 * (len(own.pairs) + len(leader.pairs))
        < (100 + 80) * list_unique(own.pairs || leader.pairs)
), frequent AS (
    SELECT DISTINCT host, form, true AS is_removed FROM ungrouped WHERE n_groups = 5
), by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates,
        count(is_removed) AS removed, sum(size) FILTER (is_removed) AS removed_words
    FROM lines LEFT JOIN frequent USING (host, form)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[{_BLANK}]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(duplicates, 0) AS n_dup_lines,
    coalesce(repeated.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * (n_words - coalesce(removed_words, 0)) >= 30 * n_words AS kept,
    coalesce(removed, 0) AS n_removed_lines,
    coalesce(removed_words, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN repeated USING (doc_id) LEFT JOIN by_lines USING (doc_id)
"""
