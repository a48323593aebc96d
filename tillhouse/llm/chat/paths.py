"""Select the best root-to-leaf paths in reply trees.

Uses pointer jumping: each self-join doubles the distance to a message's known ancestor, so depth ``d`` takes
``log2(d)`` joins of narrow rows. A tree takes part only in the joins its depth requires. Leaves are then
ranked, and the selected ones are expanded into paths using the same tables in reverse. Texts are attached last.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    first,
    floor,
    inline,
    isnull,
    lit,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
)

from tillhouse.llm.chat.reply_trees import ReplyTrees
from tillhouse.operators import running
from tillhouse.operators.balance import broadcast_if_small, skew_safe_join
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.sources.scratch import ScratchFolder, materialize

# Trees whose combined text and step rows exceed this threshold are distributed across multiple tasks.
LARGE_TREE_ROWS = 10_000

# Aggregates over the path from a message (inclusive) to its ``ancestor`` (exclusive).
_PATH_TOTAL_COLUMNS = ("length", "score_sum", "scores")


@dataclass(frozen=True)
class Paths:
    """Selected paths, not yet joined to the ``texts`` of their ``ReplyTrees``.

    ``steps`` is a materialized table with one row per message per path: ``tree_id``, ``branch_rank`` (1-based),
    ``leaf_id``, ``branch_score``, the path's ``n_turns``, ``position`` (0 at the root), and ``content``.
    """

    steps: DataFrame
    texts: DataFrame

    def messages(self) -> DataFrame:
        """Join the steps to their texts, replacing ``content`` with ``role`` and ``text``."""
        texts = get_latest_per_key(self.texts.drop("tree_id"), ["content"], ["role"])
        return skew_safe_join(self.steps, texts, "content").drop("content")

    def in_parts(self, turns_per_part: int) -> DataFrame:
        """Return ``messages`` with a 0-based ``part`` index within each path, partitioned by ``tree_id`` and ``lane``.

        A regular tree has a single ``lane``, so one shuffle colocates its texts with their steps and with
        each other. A large tree's texts are joined to their steps first, and each part gets its own ``lane``.
        """
        steps = self.steps.withColumn("part", floor(col("position") / turns_per_part))
        regular_paths, large_paths = _split_by_tree_size(steps, self.texts)
        partitioned = (
            large_paths.messages()
            .withColumn("lane", struct("branch_rank", "part"))
            .unionByName(regular_paths.steps, allowMissingColumns=True)
            .unionByName(regular_paths.texts, allowMissingColumns=True)
            .repartition("tree_id", "lane")
        )
        # Use a window, since a join would shuffle again on the full join key.
        content_window = Window.partitionBy("tree_id", "lane", "content")
        filled_cols = {
            name: coalesce(name, first(name, ignorenulls=True).over(content_window))
            for name in ("role", "text")
        }
        return (
            partitioned.withColumns(filled_cols)
            .filter(col("position").isNotNull())
            .drop("content")
        )


def best_paths(trees: ReplyTrees, paths_per_tree: int | None = 1) -> Paths:
    """Return the top ``paths_per_tree`` paths of each tree, or all paths if it is None.

    A branch's score is the mean of its messages' scores. Unscored branches rank last. Ties go to the
    longer branch, then to the smaller leaf id.

    Messages in or below a cycle have no root and produce no path. Empty input yields an empty table.
    """
    links = trees.links
    with ScratchFolder(links.sparkSession) as scratch:
        rooted, levels = _accumulate_to_roots(links, scratch)
        steps = _expand_ancestors(
            scratch.keep(
                _select_best_branches(_find_leaves(rooted, links), paths_per_tree)
            ),
            levels,
        )
        return Paths(
            materialize(
                steps.join(links, "node").select("branch.*", "position", "content")
            ),
            trees.texts,
        )


def _split_by_tree_size(steps: DataFrame, texts: DataFrame) -> tuple[Paths, Paths]:
    """Split paths into those of regular trees and those of trees larger than ``LARGE_TREE_ROWS``."""
    tree_sizes = (
        steps.select("tree_id")
        .union(texts.select("tree_id"))
        .groupBy(col("tree_id").alias("large_id"))
        .count()
    )
    large_trees = broadcast_if_small(
        materialize(tree_sizes.filter(col("count") > LARGE_TREE_ROWS))
    )
    is_large = col("tree_id").eqNullSafe(col("large_id"))

    def join_large_trees(how: str) -> Paths:
        return Paths(
            steps.join(large_trees, is_large, how),
            texts.join(large_trees, is_large, how),
        )

    return join_large_trees("left_anti"), join_large_trees("left_semi")


def _accumulate_to_roots(
    links: DataFrame, scratch: ScratchFolder
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's path totals to its root and, for each ``k``, the nodes with an ancestor ``2 ** k`` hops up."""
    level = links.select(
        "node",
        col("parent").alias("ancestor"),
        lit(1).cast("long").alias("length"),
        coalesce("score", lit(0.0)).alias("score_sum"),
        col("score").isNotNull().cast("long").alias("scores"),
    )
    reached_root = col("ancestor").isNull()
    rooted = level.filter(reached_root)
    pending = level.filter(~reached_root)
    candidate_ancestors = level
    levels = []
    prev_pending_count = None
    # Each join resolves at least one message to its root, unless only cycles remain.
    while (pending_count := pending.count()) not in (0, prev_pending_count):
        levels.append(pending)
        prev_pending_count = pending_count
        ancestors = candidate_ancestors.select(
            col("node").alias("ancestor"), struct("*").alias("above")
        )
        totals = (
            (col(name) + col("above")[name]).alias(name) for name in _PATH_TOTAL_COLUMNS
        )
        rooted_ancestor = when(isnull("above.ancestor"), col("above")).alias(
            "arrived_by"
        )
        joined = scratch.keep(
            pending.join(ancestors, "ancestor").select(
                "node", "above.ancestor", *totals, rooted_ancestor
            )
        )
        level = joined.drop("arrived_by")
        rooted = rooted.unionByName(level.filter(reached_root))
        pending = level.filter(~reached_root)
        # A previously resolved node can be an ancestor in the next join only if it matched in this one.
        candidate_ancestors = level.unionByName(
            joined.filter(reached_root).select("arrived_by.*").distinct()
        )
    return rooted, levels


def _find_leaves(rooted: DataFrame, links: DataFrame) -> DataFrame:
    """Return nodes with no children. Avoids an anti join, which Spark would repeat for each level in ``rooted``."""
    parents = links.select("parent").distinct()
    return rooted.join(parents, col("node") == col("parent"), "left").filter(
        col("parent").isNull()
    )


def _select_best_branches(leaves: DataFrame, paths_per_tree: int | None) -> DataFrame:
    """Rank the branches of each tree and return the leaf step of each selected path."""
    branches = leaves.select(
        "node",
        "node.tree_id",
        col("node.id").alias("leaf_id"),
        try_divide("score_sum", "scores").alias("branch_score"),
        col("length").alias("n_turns"),
    )
    sort_order = (desc_nulls_last("branch_score"), desc("n_turns"), asc("leaf_id"))
    if paths_per_tree is None:
        rank = {"branch_rank": running.row_number()}
        ranked = running.with_running_measures(
            branches, rank, order=sort_order, group=["tree_id"]
        )
    else:
        # Spark also applies this limit before the shuffle, so trees with many leaves don't cause skew.
        rank = row_number().over(Window.partitionBy("tree_id").orderBy(*sort_order))
        ranked = branches.withColumn("branch_rank", rank).filter(
            col("branch_rank") <= paths_per_tree
        )
    ranked = ranked.withColumn("branch_rank", col("branch_rank").cast("long"))
    branch = struct("tree_id", "branch_rank", "leaf_id", "branch_score", "n_turns")
    return ranked.select(
        branch.alias("branch"), "node", (col("n_turns") - 1).alias("position")
    )


def _expand_ancestors(leaf_steps: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Add all ancestors of each leaf. Each appears once, as its distance is a unique sum of distinct powers of two.

    A path enters the loop at the highest power of two within its depth, so short paths skip the higher-level joins.
    """
    steps = leaf_steps.filter(lit(False))
    for power, level in reversed(list(enumerate(levels))):
        ancestor_step = struct(
            col("ancestor").alias("node"),
            (col("position") - 2**power).alias("position"),
        )
        steps = (
            steps.union(leaf_steps.filter(shiftright("position", power) == 1))
            .join(
                level.select("node", "ancestor").filter(col("ancestor").isNotNull()),
                "node",
                "left",
            )
            .select("branch", inline(array(struct("node", "position"), ancestor_step)))
            .filter(col("node").isNotNull())
        )
    return steps.union(leaf_steps.filter(col("position") == 0))
