"""Build reply trees from messages linked by parent id or ordered by turn."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    least,
    lit,
    nanvl,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.llm.documents import sanitize_text
from tillhouse.operators import running
from tillhouse.operators.balance import broadcast_if_small
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.sources.scratch import ScratchFolder, materialize

# Chunk size for exploding and numbering the duplicates of a row.
_COPIES_PER_RUN = 1024


@dataclass(frozen=True)
class ReplyTrees:
    """Messages split into structure and text, so that tree traversal never shuffles or materializes text.

    ``links`` is a materialized table of each message's ``node``, ``parent`` (null for a root), ``score``
    and ``content``. ``content`` is the join key to ``texts``, which holds ``tree_id``, ``role`` and ``text``
    and may contain duplicate rows.
    """

    links: DataFrame
    texts: DataFrame


def thread_by_parent(messages: DataFrame) -> ReplyTrees:
    """Build reply trees from ``messages`` (tree_id, message_id, parent_id, role, text, score).

    A message with a null or missing parent is a root. Rows are deduplicated by id, keeping the highest score.
    Null tree and message ids are valid keys, a null role or text becomes empty, and a NaN score becomes null.
    """
    messages = messages.select(
        *_build_message_columns(_build_node_key("tree_id", "message_id")),
        when(
            col("parent_id").isNotNull(), _build_node_key("tree_id", "parent_id")
        ).alias("answers"),
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
    )
    with ScratchFolder(messages.sparkSession) as scratch:
        nodes = scratch.keep(
            get_latest_per_key(
                messages.drop("role", "text"), ["node"], ["score", "answers", "content"]
            )
        )
        parent_lookup = nodes.select(
            col("node").alias("answers"), col("node").alias("parent")
        )
        replies = nodes.filter(col("answers").isNotNull()).join(
            parent_lookup, "answers", "left"
        )
        links = replies.unionByName(
            nodes.filter(col("answers").isNull()), allowMissingColumns=True
        )
        return ReplyTrees(materialize(links.drop("answers")), _select_texts(messages))


def thread_by_turn(turns: DataFrame) -> ReplyTrees:
    """Build unscored reply trees from flat conversations (conv_id, turn, role, text), linking consecutive turns.

    Every row becomes a message, with ids starting at 1. Null turns sort last, and ties are ordered by
    role and text, with nulls treated as empty. Long conversations are numbered across multiple tasks, and
    duplicate rows are aggregated into counts before the shuffle.
    """
    turns = turns.select(*_build_message_columns(_build_node_key("conv_id", "turn")))
    with ScratchFolder(turns.sparkSession) as scratch:
        duplicate_keys = broadcast_if_small(
            scratch.keep(
                turns.groupBy("node").count().filter(col("count") > 1).drop("count")
            )
        )
        unique_turns = turns.join(duplicate_keys, "node", "left_anti").select(
            "content", lit(1).alias("count")
        )
        duplicate_groups = turns.join(duplicate_keys, "node", "left_semi").groupBy(
            "content", struct("role", "text").alias("tiebreak")
        )
        turn_counts = unique_turns.unionByName(
            duplicate_groups.count(), allowMissingColumns=True
        ).select("content.*", "tiebreak", "count")
        sort_order = (asc_nulls_last("id"), "tiebreak")
        numbered = running.with_running_measures(
            turn_counts,
            {"last": running.total("count")},
            order=sort_order,
            group=["tree_id"],
        )
        links = _explode_copies(numbered.drop("tiebreak")).select(
            _build_node_key("tree_id", "number").alias("node"),
            when(
                col("number") > 1, _build_node_key("tree_id", col("number") - 1)
            ).alias("parent"),
            lit(None).cast("double").alias("score"),
            struct("tree_id", "id", "hash").alias("content"),
        )
        return ReplyTrees(materialize(links), _select_texts(turns))


def _explode_copies(df: DataFrame) -> DataFrame:
    """Explode each row into ``count`` rows, with consecutive ``number`` values ending at ``last``."""
    count = col("count")
    last = col("last")
    start = col("start")
    copies = (
        df.filter(count > 1)
        .withColumn(
            "start", explode(sequence(last - count + 1, last, lit(_COPIES_PER_RUN)))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "tree_id", start)
        .withColumn(
            "number", explode(sequence(start, least(start + _COPIES_PER_RUN - 1, last)))
        )
    )
    return (
        df.filter(count == 1)
        .withColumn("number", last)
        .unionByName(copies.drop("start"))
    )


def _build_node_key(tree_id: str, message_id: ColumnOrName) -> Column:
    """Build a message's composite key. It is null-safe because null struct fields compare equal."""
    return struct(col(tree_id).alias("tree_id"), as_column(message_id).alias("id"))


def _build_message_columns(node: Column) -> list[Column]:
    """Build ``node``, ``role``, ``text`` and ``content``. The content hash only needs to be unique within a node."""
    role = sanitize_text("role")
    text = sanitize_text()
    content_key = node.withField("hash", xxhash64(role, text))
    return [
        node.alias("node"),
        role.alias("role"),
        text.alias("text"),
        content_key.alias("content"),
    ]


def _select_texts(messages: DataFrame) -> DataFrame:
    return messages.select("node.tree_id", "content", "role", "text")
