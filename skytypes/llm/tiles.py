"""Partition the candidate pairs in each Jaccard join bucket (``home``) into bounded-size *tiles*.

A small bucket is a single tile. A hot bucket is split into blocks, with separate blocks for its
core (:mod:`~skytypes.llm.cores`) and for the remaining sets, its *fringe*. Each pair of blocks is
a tile, unless both belong to the core.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, greatest, least, lit, sqrt, try_divide

from skytypes.frames import get_shuffle_partitions
from skytypes.llm.cores import with_core_flag
from skytypes.llm.shingles import TOKEN_DTYPE
from skytypes.operators.lookup import join_lookup
from skytypes.storage.workspace import snapshot

TILE_COLUMNS = ["home", "low_block", "high_block"]

# Fixed overhead that each set adds to its bucket's load, measured in tokens.
_SET_LOAD_OVERHEAD = 64
_LOAD_SQL = f"octet_length(tokens) div {TOKEN_DTYPE.itemsize} + {_SET_LOAD_OVERHEAD}"
_MIN_SHARED_BLOCK = 64


def tiles_and_cores(
    bucketed_sets: DataFrame, percent: int, block_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return each bucket's sets replicated to every tile that needs them, and the core sets.

    Within a tile, ``kind`` is odd if the bucket is the set's ``own_home``, and at least 2 if the
    set is in the higher block.
    """
    num_partitions = get_shuffle_partitions(bucketed_sets.sparkSession)
    load = expr(f"sum({_LOAD_SQL})")
    count = F.count("*")
    load_per_partition = (bucketed_sets.agg(load).first()[0] or 1) / num_partitions

    def estimate_block_count(searched_fraction: Column) -> Column:
        """Estimate the number of blocks needed for each to fit in memory. A bucket above the mean
        partition load is split further, until its searched pairs can keep all partitions busy.
        """
        blocks_for_memory = least(load / block_tokens, count)
        blocks_for_parallelism = 2 * sqrt(
            try_divide(lit(num_partitions), searched_fraction)
        )
        return greatest(
            blocks_for_memory,
            least(
                load / load_per_partition,
                blocks_for_parallelism,
                count / _MIN_SHARED_BLOCK,
            ),
        )

    bucket_sizes = bucketed_sets.groupBy("home").agg(
        ceil(estimate_block_count(lit(1))).alias("blocks"),
        F.min("set_key").alias("first_key"),
    )
    sets = join_lookup(bucketed_sets, bucket_sizes.filter("blocks > 1"), "home", "left")
    small_bucket_sets = sets.filter("blocks IS NULL").select(bucketed_sets.columns)
    hot_bucket_sets = snapshot(
        with_core_flag(sets.filter("blocks IS NOT NULL"), percent)
    )

    core_fraction = expr(f"sum(if(in_core, {_LOAD_SQL}, 0))") / load
    total_blocks = estimate_block_count(1 - core_fraction * core_fraction)
    block_counts = hot_bucket_sets.groupBy("home").agg(
        ceil(total_blocks * (1 - core_fraction)).alias("fringe_blocks"),
        ceil(total_blocks * core_fraction).alias("core_blocks"),
    )
    candidate_sets = join_lookup(
        hot_bucket_sets, block_counts.filter("fringe_blocks > 0"), "home"
    ).unionByName(
        small_bucket_sets.selectExpr(
            "*", "false AS in_core", "1 AS fringe_blocks", "0 AS core_blocks"
        )
    )
    return _assign_to_tiles(candidate_sets), hot_bucket_sets.filter("in_core")


def _assign_to_tiles(sets: DataFrame) -> DataFrame:
    """Assign each set to a block and replicate it to that block's tiles.

    A bucket's fringe blocks are numbered first, and core blocks are paired only with fringe blocks.
    """
    core_block = "fringe_blocks + pmod(xxhash64(set_key), core_blocks)"
    return sets.selectExpr(
        "*",
        f"if(in_core, {core_block}, pmod(xxhash64(set_key), fringe_blocks)) AS block",
        "explode(sequence(0, fringe_blocks + if(in_core, 0, core_blocks) - 1)) AS other",
    ).selectExpr(
        "home",
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
        "int(home = own_home) + 2 * int(block > other) AS kind",
        *("set_key", "node", "size", "copies", "tokens"),
    )
