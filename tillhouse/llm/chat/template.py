r"""Format and parse conversations with the ChatML template.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. To prevent marker injection, ``<|`` in message text is
escaped as ``<\|``. If backslashes already separate the two characters, one more is added, which keeps
the escaping reversible. Other backslashes are unchanged. Roles are percent-encoded.
"""

import re
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    decode,
    encode,
    instr,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from tillhouse.llm.chat.paths import Paths
from tillhouse.llm.expressions import let

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 256

# Columns that uniquely identify a conversation.
BRANCH_KEY = ("tree_id", "branch_rank")


def format_paths(
    paths: Paths,
    trained_role: str = "assistant",
    train_on_turn_end: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format each path from ``best_paths`` as a ChatML conversation.

    Returns the branch columns, the ``formatted`` text and its ``loss_spans``. Each span holds the 0-based
    ``start`` and ``end`` code point offsets of a ``trained_role`` message's text, including the end marker if
    ``train_on_turn_end`` is set. An empty text has an empty span.

    Conversations are never truncated, but each row holds at most ``turns_per_part`` turns. Longer ones are
    split into ``n_parts`` rows; concatenating them in ``part`` order (0-based) gives the full text.
    """
    if turns_per_part < 1:
        raise ValueError("A part has at least one turn.")
    header, body = col("head"), col("body")
    part_window = Window.partitionBy(*BRANCH_KEY, "lane", "part").orderBy("position")
    body_end = (
        F.sum(length(header) + length(body) + len(TURN_END) + 1).over(part_window)
        - len(TURN_END)
        - 1
    )
    span_end = col("body_end") + (len(TURN_END) if train_on_turn_end else 0)
    span = struct(
        (col("body_end") - length(body)).alias("start"), span_end.alias("end")
    )
    turn = struct(
        "position",
        concat(header, body, lit(f"{TURN_END}\n")).alias("text"),
        when(col("role") == trained_role, span).alias("span"),
    )
    group_cols = (*BRANCH_KEY, "leaf_id", "branch_score", "n_turns", "part")
    return (
        paths.in_parts(turns_per_part)
        .withColumn("head", concat(lit(TURN_START), url_encode("role"), lit("\n")))
        .withColumn("body", _escape(col("text")))
        .select(*group_cols, "lane", "position", "role", header, body)
        .withColumn("body_end", body_end)
        .groupBy(*group_cols, "lane")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            *group_cols,
            ceil(col("n_turns") / turns_per_part).alias("n_parts"),
            array_join("turns.text", "").alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into each turn's original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        newline_pos = instr(turn, "\n")
        body = turn.substr(
            newline_pos + 1, length(turn) - newline_pos - len(TURN_END) - 1
        )
        return struct(
            url_decode(substring_index(turn, "\n", 1)).alias("role"),
            _unescape(body).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span."""

    # Slice fixed-width UTF-32, since UTF-8 would need a scan from the start of the conversation for every span.
    def extract_span(utf32: Column, span: Column) -> Column:
        span_with_newline = utf32.substr(
            4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
        )
        # Decode with the preceding newline so that a leading byte order mark in the text isn't stripped.
        return _unescape(substr(decode(span_with_newline, "UTF-32"), lit(2)))

    return let(
        encode(formatted, "UTF-32"),
        lambda utf32: transform(loss_spans, partial(extract_span, utf32)),
    )


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")
