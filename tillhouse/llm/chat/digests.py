"""Content digests of formatted conversations, used to verify that formatting is lossless."""

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.functions.columns import with_columns_computed_once
from tillhouse.llm.chat.template import BRANCH_KEY, parse_turns, trained_texts
from tillhouse.llm.tasks import Columns, map_batches

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
# Maps each digest column to the text column it hashes.
_DIGEST_COLUMNS = {"turns_sha256": "said", "loss_sha256": "trained"}


def conversation_digests(conversations: DataFrame) -> DataFrame:
    r"""Compute one digest row per ``format_paths`` conversation, using only its formatted text and loss spans.

    Returns ``tree_id``, ``branch_rank``, ``n_turns``, ``turns_sha256`` over every turn's ``role\ntext\n``,
    ``loss_chars`` and ``loss_sha256`` over all text in the loss spans, and ``formatted_chars``.

    SHA-256 is sequential, so a multipart conversation streams through a single task, one part at a time.
    """
    is_single_part = col("n_parts") == 1
    digests = (
        sha2(text_col, 256).alias(name) for name, text_col in _DIGEST_COLUMNS.items()
    )
    single_part = _parse_formatted_parts(conversations.filter(is_single_part)).select(
        *BRANCH_KEY, *_COUNT_COLUMNS, *digests
    )
    multipart = (
        _parse_formatted_parts(conversations.filter(~is_single_part))
        .repartition(*BRANCH_KEY)
        .sortWithinPartitions(*BRANCH_KEY, "part")
    )
    return single_part.union(
        map_batches(multipart, _digest_conversations, single_part.schema.toNullable())
    ).select(
        *BRANCH_KEY,
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _parse_formatted_parts(parts: DataFrame) -> DataFrame:
    formatted = col("formatted")
    parsed_cols = {
        "turns": parse_turns(formatted),
        "trained": array_join(trained_texts(formatted, parts.loss_spans), ""),
    }
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return with_columns_computed_once(
        parts.select(*BRANCH_KEY, "part", "n_parts", formatted, "loss_spans"),
        parsed_cols,
    ).select(
        *BRANCH_KEY,
        "part",
        "n_parts",
        size("turns").cast("long").alias("n_turns"),
        length("trained").cast("long").alias("loss_chars"),
        length(formatted).cast("long").alias("formatted_chars"),
        array_join(serialized_turns, "").alias("said"),
        "trained",
    )


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the counts and digests of each conversation. Its parts must be contiguous and in order."""
    for part in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        if part["part"] == 0:
            counts, hashers = dict.fromkeys(_COUNT_COLUMNS, 0), {
                text_col: sha256() for text_col in _DIGEST_COLUMNS.values()
            }
        for name in counts:
            counts[name] += part[name]
        for text_col, hasher in hashers.items():
            hasher.update(part[text_col].encode())
        if part["part"] == part["n_parts"] - 1:
            values = (
                *map(part.get, BRANCH_KEY),
                *counts.values(),
                *(hasher.hexdigest() for hasher in hashers.values()),
            )
            yield [[value] for value in values]
