"""*Cores* of the Jaccard join's oversized buckets: sets that match without pairwise comparison.

Let d be the weighted symmetric difference between a set and a center, and p the Jaccard threshold
in percent. By the triangle inequality, two sets differ by at most the sum of their d, so they match
if both satisfy

    (100 + p) * d <= (100 - p) * size.

The sets in a bucket (``home``) that satisfy this form its core, and their links are counted by
aggregation. A large cluster of near-duplicates, such as one page with varying dates, therefore
takes linear time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from skytypes.llm.overlap_search import compute_excess
from skytypes.llm.shingles import TOKEN_DTYPE
from skytypes.llm.tasks import lengths_to_bounds
from skytypes.operators.lookup import join_lookup


def with_core_flag(sets: DataFrame, percent: int) -> DataFrame:
    """Add ``in_core`` and drop the bucket's ``blocks`` count and minimum key, ``first_key``.

    A bucket's center consists of the majority tokens of the block containing that key. The choice
    of center doesn't affect the final links; a good one only reduces the remaining search.
    """
    blocked_sets = sets.withColumn("block", pmod(xxhash64("set_key"), "blocks"))
    centers = (
        blocked_sets.filter(col("block") == pmod(xxhash64("first_key"), "blocks"))
        .groupBy("home")
        .applyInArrow(_compute_majority_center, "home long, blocks long, tokens binary")
        .selectExpr("home", "explode(sequence(0, blocks - 1)) AS block", "tokens")
    )
    passthrough_schema = sets.drop("blocks", "first_key").schema

    def flag_core_sets(block: pa.Table, center: pa.Table) -> pa.Table:
        excess = compute_excess(
            _distances_to_center(block, center), block["size"].to_numpy(), percent
        )
        return block.select(passthrough_schema.names).append_column(
            "in_core", pa.array(excess <= 0)
        )

    return (
        blocked_sets.groupBy("home", "block")
        .cogroup(centers.groupBy("home", "block"))
        .applyInArrow(flag_core_sets, f"{passthrough_schema.toDDL()}, in_core boolean")
    )


def compute_core_links(cores: DataFrame) -> DataFrame:
    """Return each set's ``links`` count within its core, and the core's minimum node as ``root``.

    A pair is counted only if the core's bucket is the primary bucket of at least one of its sets.
    """
    totals = cores.groupBy("home").agg(
        F.sum("copies").alias("all_copies"),
        expr("sum(if(home = own_home, copies, 0)) AS resident_copies"),
        F.min("node").alias("root"),
    )
    links_expr = "if(home = own_home, all_copies - copies, resident_copies) AS links"
    link_counts = join_lookup(cores, totals, "home").selectExpr(
        "set_key", "node", links_expr, "root"
    )
    return link_counts.filter("links > 0")


def _flatten_tokens(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all sets and the offsets that delimit each set."""
    buffers = sets["tokens"].to_pylist()
    return (
        np.frombuffer(b"".join(buffers), TOKEN_DTYPE),
        lengths_to_bounds(list(map(len, buffers))) // TOKEN_DTYPE.itemsize,
    )


def _compute_majority_center(block: pa.Table) -> pa.Table:
    tokens, _ = _flatten_tokens(block)
    _, first_indices, set_counts = np.unique(
        tokens["id"], return_index=True, return_counts=True
    )
    majority_tokens = tokens[first_indices[2 * set_counts > len(block)]]
    return block.select(["home", "blocks"])[:1].append_column(
        "tokens", [[majority_tokens.tobytes()]]
    )


def _distances_to_center(block: pa.Table, center: pa.Table) -> np.ndarray:
    """Return the weighted symmetric difference between each set and the center."""
    (tokens, bounds), (center_tokens, _) = _flatten_tokens(block), _flatten_tokens(
        center
    )
    overlap_cumsum = lengths_to_bounds(
        tokens["weight"] * np.isin(tokens["id"], center_tokens["id"])
    )
    overlap = np.diff(overlap_cumsum[bounds])
    return block["size"].to_numpy() + int(center_tokens["weight"].sum()) - 2 * overlap
