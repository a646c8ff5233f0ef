"""Main-text extraction using per-host consensus.

On a single page, long comments or a long notice can outscore a short article. However, a host
generates its pages from a few templates. In the first pass, each page scores its containers and
votes for the normalised path of the best one. The second pass extracts text from every page using
its host's consensus paths.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skytypes.functions.sqltext import quoted
from skytypes.llm.html_outline import TextBlock, Container, Outline, parse_outline
from skytypes.llm.tasks import slice_batches, text_or_empty
from skytypes.operators.lookup import join_lookup
from skytypes.storage.workspace import snapshot

# Only this fraction of a container's score propagates to its parent, favouring the innermost one.
_INHERITED_SHARE = 0.6
# Score multiplier for a container that is marked as the article or contains the headline.
_ARTICLE_FACTOR = 2.0
# Score multiplier for an article nested in boilerplate, such as a form wrapping the whole page.
_ENCLOSED_FACTOR = 0.01
_MENU_LINK_SHARE = 0.7
# Siblings sharing a class that matches this pattern are treated as parts of the same text.
_TEXT_CLASS = re.compile(r"\w+\..*(article|body|chunk|para|part|story|text)")
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())


@dataclass(frozen=True)
class ConsensusSettings:
    """Thresholds for selecting a host's consensus paths.

    A path needs at least ``least_votes`` votes and ``least_share`` of the host's total votes. Its
    *approval*, the vote share among pages that contain the path, must also reach
    ``least_approval``. This allows each of a host's templates to have its own consensus path.
    """

    least_votes: int = 2
    least_share: float = 0.05
    least_approval: float = 0.4

    def __post_init__(self):
        if not 0.01 <= self.least_share <= 1:
            raise ValueError("least_share must lie between 0.01 and 1")


def extract_main_text(
    pages: DataFrame,
    consensus: ConsensusSettings = ConsensusSettings(),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and the ``path`` of that text.

    The text has one line per block, with character references decoded and whitespace collapsed.
    Each page uses the highest-approval host path it contains, falling back to its own best
    container. Ties go to the smaller path hash, and to the first container in document order.

    Returns one row per input row. Null or empty HTML yields empty text. Pages without a host use
    their own best container. Votes are deduplicated by text, so duplicate rows and site-wide
    notices don't bias the consensus. Other columns are ignored.
    """
    host = lower(regexp_extract(text_or_empty(url_column), "://([^/?#]*)", 1))
    keyed_pages = pages.select(
        col(quoted(id_column)).cast("long").alias("page_id"),
        col(quoted(url_column)).cast("string").alias("url"),
        text_or_empty(html_column).alias("html"),
        when(host != "", xxhash64(host)).alias("host"),
    )
    pages_with_paths = join_lookup(
        keyed_pages, _select_consensus_paths(keyed_pages, consensus), "host", "left"
    )
    return pages_with_paths.mapInArrow(
        _extract_batches, "page_id long, url string, text string, path string"
    )


def main_text(html: str, host_paths: Sequence[bytes] = ()) -> tuple[str, str]:
    """Return a page's main text and path, preferring the first matching hash in ``host_paths``."""
    outline = parse_outline(html)
    by_path = _containers_by_path(outline)
    paths_by_hash = {_hash(path): path for path in by_path}
    path = next(
        paths_by_hash[key]
        for key in (*host_paths, *paths_by_hash)
        if key in paths_by_hash
    )
    return _extract_text(outline, by_path[path]), path


def _hash(text: str) -> bytes:
    return xxhash.xxh3_64_digest(text.encode())


def _containers_by_path(outline: Outline) -> dict[str, list[Container]]:
    """Group candidate containers by path, with paths and containers in descending score order."""
    by_path = defaultdict(list)
    for container in _rank_containers(outline):
        by_path[" > ".join(container.path)].append(container)
    return by_path


def _extract_text(outline: Outline, candidates: list[Container]) -> str:
    best, *others = candidates
    is_split = _TEXT_CLASS.match(best.path[-1])
    siblings = [other for other in others if is_split and other.parent is best.parent]
    lines = (
        block.text
        for part in sorted([best, *siblings], key=lambda part: part.first)
        for block in outline.blocks[part.first : part.stop]
        if block.furniture == part.furniture and not _is_menu_entry(block)
    )
    return "\n".join(lines)


def _is_menu_entry(block: TextBlock) -> bool:
    return block.tag not in _PROSE_TAGS and block.link_chars > _MENU_LINK_SHARE * len(
        block.text
    )


def _rank_containers(outline: Outline) -> list[Container]:
    """Rank main-text candidates by weighted non-link character count, highest first."""
    text_scores = defaultdict(float)
    headline_containers = set()
    for block in outline.blocks:
        if block.furniture == block.container.furniture:
            text_scores[block.container] += len(block.text) - block.link_chars
            if block.tag == "h1" and block.container.parent:
                headline_containers.add(block.container)
    for container in reversed(outline.containers[1:]):
        if container.furniture == container.parent.furniture:
            share = 1.0 if container.parent.is_article else _INHERITED_SHARE
            text_scores[container.parent] += share * text_scores[container]

    def score(container: Container) -> float:
        factor = (
            _ARTICLE_FACTOR
            if container.is_article or container in headline_containers
            else 1.0
        )
        return text_scores[container] * (
            _ENCLOSED_FACTOR if container.furniture else factor
        )

    eligible = [c for c in outline.containers if c.is_article or not c.furniture]
    return sorted(eligible, key=score, reverse=True)


def _select_consensus_paths(
    pages: DataFrame, consensus: ConsensusSettings
) -> DataFrame:
    """Return each host's consensus ``paths``, best first; ``least_share`` bounds their number."""
    path_votes = (
        pages.filter("host IS NOT NULL")
        .select("host", "html")
        .mapInArrow(
            _emit_path_votes, "host long, text_hash binary, paths array<binary>"
        )
        .select("host", "text_hash", posexplode("paths").alias("place", "path"))
    )
    vote_counts = snapshot(
        path_votes.groupBy("host", "path", "text_hash")
        .agg(F.min("place").alias("place"))
        .groupBy("host", "path")
        .agg(
            expr("count_if(place = 0) AS votes"),
            expr("avg(int(place = 0)) AS approval"),
        )
        .filter("votes > 0")
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    sort_key = struct(-col("approval"), -col("votes"), "path")
    return (
        join_lookup(
            vote_counts.filter(col("votes") >= consensus.least_votes),
            host_totals,
            "host",
        )
        .filter(col("votes") >= consensus.least_share * col("turnout"))
        .filter(col("approval") >= consensus.least_approval)
        .groupBy("host")
        .agg(sort_array(collect_list(sort_key)).path.alias("paths"))
    )


def _emit_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        text_hashes, path_hashes = zip(
            *map(_compute_page_vote, batch["html"].to_pylist())
        )
        columns = [
            batch["host"],
            text_hashes,
            pa.array(path_hashes, pa.list_(pa.binary())),
        ]
        yield pa.record_batch(columns, ["host", "text_hash", "paths"])


def _compute_page_vote(html: str) -> tuple[bytes, list[bytes]]:
    """Return the hash of a page's best text and its ranked path hashes (empty if no text)."""
    outline = parse_outline(html)
    by_path = _containers_by_path(outline)
    text = _extract_text(outline, next(iter(by_path.values())))
    return _hash(text), list(map(_hash, by_path)) if text else []


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        pages = zip(batch["html"].to_pylist(), batch["paths"].to_pylist())
        texts, paths = zip(*(main_text(html, paths or ()) for html, paths in pages))
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "path": paths,
            }
        )
