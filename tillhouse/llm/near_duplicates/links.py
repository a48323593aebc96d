"""Link similar documents that share a posting list, avoiding all-pairs comparison on long lists.

Both steps take the *candidates*: materialized rows with a ``node``, its shared ``tokens`` sorted rarest first,
their frequency score ``typical``, and its ``shingles``. Any pair of nodes that meets the match threshold must
share one of its leading tokens, the *prefix*, so only those tokens are indexed (prefix filtering).
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.near_duplicates.sketches import Similarity
from tillhouse.llm.near_duplicates.tiles import links_in_tile
from tillhouse.llm.tasks import map_groups
from tillhouse.operators.balance import broadcast_if_small, skew_safe_join
from tillhouse.sources.scratch import ScratchFolder

# In posting lists of at least this length, every member is compared with the list's hub.
LONG_LIST = 100
# Bounds on block weight, measured as the number of shingles and tokens (eight bytes each).
MIN_BLOCK_WEIGHT = 1 << 12
MAX_BLOCK_WEIGHT = 1 << 20
_TILES_PER_TASK = 2


def link_to_hubs(
    candidates: DataFrame, similarity: Similarity, scratch: ScratchFolder
) -> DataFrame:
    """Link each ``node`` to the hubs (``other``) of its posting lists that meet the similarity threshold.

    A list's hub is the member with the highest ``typical`` score. Each node is compared with its top-scoring hub
    and the hubs of its long lists. This connects a group of close duplicates of any size with a few comparisons
    per document. The ``hub`` column orders a node's links by ascending hub score.
    """
    postings = candidates.select("node", "typical", _explode_prefix_tokens(similarity))
    token_stats = postings.groupBy("token").agg(
        F.max(struct("typical", "node")).alias("hub"), count("*").alias("length")
    )
    hubs_to_compare = array_union(
        array(F.max("hub")), collect_set(when(col("length") >= LONG_LIST, col("hub")))
    )
    pairs = scratch.keep(
        skew_safe_join(postings, token_stats, "token")
        .groupBy("node")
        .agg(explode(hubs_to_compare).alias("hub"))
        .withColumn("other", col("hub.node"))
        .filter(col("node") != col("other"))
    )
    paired_candidates = candidates.join(broadcast_if_small(pairs), "node")
    hubs = candidates.select(
        col("node").alias("other"),
        struct("tokens", "shingles", "n_shingles").alias("theirs"),
    )
    hubs = hubs.join(
        broadcast_if_small(pairs.select("other").distinct()), "other", "left_semi"
    )
    overlap = size(array_intersect("shingles", "theirs.shingles")).cast("long")
    return (
        skew_safe_join(paired_candidates, hubs, "other")
        .filter(
            size(array_intersect("tokens", "theirs.tokens")) >= similarity.min_matches
        )
        .filter(
            similarity.is_reached(overlap, col("n_shingles"), col("theirs.n_shingles"))
        )
        .select("node", "other", "hub")
    )


def find_remaining_links(
    candidates: DataFrame,
    hub_links: DataFrame,
    similarity: Similarity,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return enough links (node, other) to connect all similar nodes that have different hubs.

    Posting lists that still contain multiple labels are pooled by their most frequent label, since the lists
    of one group overlap heavily. The pools are then pruned and split into tiles.
    """
    pooled_nodes = scratch.keep(
        _build_candidate_pools(candidates, hub_links, similarity)
    )
    candidates = candidates.join(
        broadcast_if_small(pooled_nodes.select("node")), "node", "left_semi"
    )
    members = scratch.keep(
        _prune_unmatchable_nodes(pooled_nodes, candidates, similarity)
    )
    tile_keys = ("pool", "first_block", "second_block")
    replicated_members = (
        _in_blocks(members, similarity)
        .join(candidates.select("node", "tokens", "shingles"), "node")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {
                "first_block": least("block", "partner"),
                "second_block": greatest("block", "partner"),
            }
        )
    )
    tiles = replicated_members.repartition(
        _get_shuffle_partitions(members), *tile_keys
    ).groupBy(*tile_keys)
    return map_groups(
        tiles, partial(links_in_tile, similarity), "node long, other long"
    )


def _explode_prefix_tokens(similarity: Similarity) -> Column:
    return explode(
        F.slice("tokens", 1, size("tokens") - similarity.min_matches + 1)
    ).alias("token")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _build_candidate_pools(
    candidates: DataFrame, hub_links: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the nodes in each ``pool``. A node's ``label`` is its top-scoring hub, or the node itself if it has none."""
    hubs = hub_links.groupBy("node").agg(max_by("other", "hub").alias("hub"))
    labelled_nodes = candidates.join(hubs, "node", "left").withColumn(
        "label", coalesce("hub", "node")
    )
    postings = labelled_nodes.select(
        "node", "label", "n_shingles", _explode_prefix_tokens(similarity)
    )
    multi_label_tokens = (
        postings.groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(
            F.max(struct("count", "label"))["label"].alias("pool"),
            count("*").alias("labels"),
        )
        .filter(col("labels") > 1)
    )
    return (
        skew_safe_join(postings, multi_label_tokens, "token")
        .select("pool", "node", "label", "n_shingles")
        .distinct()
    )


def _prune_unmatchable_nodes(
    pooled_nodes: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop nodes with too many unshared shingles to match even the smallest set in their pool.

    This eliminates pairs just below the threshold, and any number of pages that share only a template.
    """
    unshared_counts = (
        candidates.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("uses"))
        .filter(col("uses") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    min_set_sizes = pooled_nodes.groupBy("pool").agg(
        F.min("n_shingles").alias("smallest")
    )
    set_size = col("n_shingles")
    max_overlap = set_size - coalesce("own", lit(0))
    return (
        skew_safe_join(
            pooled_nodes.join(unshared_counts, "node", "left"), min_set_sizes, "pool"
        )
        .filter(
            similarity.is_reached(
                max_overlap, set_size, greatest(max_overlap, col("smallest"))
            )
        )
        .select(*pooled_nodes.columns)
    )


def _in_blocks(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each member a ``block`` within its pool, to be compared with blocks 0 to ``partners - 1``.

    Members with the pool's main label go in the last blocks, which need no comparison with each other.
    Blocks are made as large as possible while still producing enough tiles for all tasks.
    """
    weight = col("n_shingles") + similarity.coordinates
    is_main = col("label") == col("pool")
    pool_weights = members.groupBy("pool").agg(
        F.sum(when(is_main, weight).otherwise(0)).alias("main"),
        F.sum(when(~is_main, weight)).alias("rest"),
    )
    pool_weights = pool_weights.dropna(subset="rest")
    total_cost = (
        pool_weights.agg(
            F.sum(col("rest").cast("double") * (col("main") + col("rest") / 2))
        ).first()[0]
        or 0
    )
    block_weight = min(
        max(
            math.sqrt(
                total_cost / (_TILES_PER_TASK * _get_shuffle_partitions(members))
            ),
            MIN_BLOCK_WEIGHT,
        ),
        MAX_BLOCK_WEIGHT,
    )

    main_blocks, other_blocks = (
        ceil(col(name) / block_weight) for name in ("main", "rest")
    )
    node_hash = xxhash64("node")
    return skew_safe_join(members, pool_weights, "pool").select(
        "pool",
        "node",
        "label",
        when(is_main, other_blocks + pmod(node_hash, main_blocks))
        .otherwise(pmod(node_hash, other_blocks))
        .alias("block"),
        when(is_main, other_blocks)
        .otherwise(other_blocks + main_blocks)
        .alias("partners"),
    )
