"""Test reply trees against a Python traversal, and chat template round trips. All messages are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.checking import sort_rows, rows_of
from tests.llm.made_up import EDGE_CASE_TEXTS, TABLES, with_clashing_columns
from tests.made_up import create_df
from tillhouse.llm import chat

MESSAGE_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
PATH_COLUMNS = ("tree_id", "branch_rank", "position", "text")


def compute_reference_paths(
    messages: list[tuple], paths_per_tree: int | None
) -> list[tuple]:
    messages_by_key = {row[:2]: row for row in messages}
    parent_keys = {(row[0], row[2]) for row in messages}
    branches_by_tree = defaultdict(list)
    for tree_id, leaf_id in messages_by_key.keys() - parent_keys:
        path = [messages_by_key[tree_id, leaf_id]]
        while (tree_id, path[0][2]) in messages_by_key:
            path.insert(0, messages_by_key[tree_id, path[0][2]])
        scores = [row[5] for row in path if row[5] is not None]
        branches_by_tree[tree_id].append(
            (not scores, -sum(scores) / max(len(scores), 1), -len(path), leaf_id, path)
        )
    return sort_rows(
        (tree_id, rank, position, row[4])
        for tree_id, branches in branches_by_tree.items()
        for rank, (*_, path) in enumerate(sorted(branches)[:paths_per_tree], 1)
        for position, row in enumerate(path)
    )


@pytest.mark.parametrize("paths_per_tree", [2, None])
def test_best_paths_match_reference_traversal(spark, monkeypatch, paths_per_tree):
    rng = random.Random(3)
    messages = [
        (
            tree_id,
            i,
            rng.randint(i - lookback, i - 1),
            "user",
            f"{tree_id}/{i}",
            rng.choice(scores),
        )
        for tree_id, lookback, scores in [
            (None, 1, [1.0]),
            (1, 3, [None]),
            (2, 3, [None, 0.0, 1.0]),
            (3, 30, [-2.0, 0.5]),
        ]
        for i in range(37)
    ]
    trees = chat.thread_by_parent(
        with_clashing_columns(create_df(spark, messages, MESSAGE_SCHEMA))
    )
    paths = chat.best_paths(trees, paths_per_tree)
    assert rows_of(paths.messages(), *PATH_COLUMNS) == compute_reference_paths(
        messages, paths_per_tree
    )
    # Some trees, including the one with a null id, are treated as large at one or both thresholds.
    for threshold in (70, 100):
        monkeypatch.setattr(chat.paths, "LARGE_TREE_ROWS", threshold)
        assert rows_of(paths.in_parts(4), *PATH_COLUMNS) == compute_reference_paths(
            messages, paths_per_tree
        )


def test_excludes_cycles_and_deduplicates_message_ids(spark):
    cycles = [(1, 1, 2), (1, 2, 1), (1, 3, 2), (1, 4, 4), (1, 5, 4)]
    messages = [(*edge, "user", "lost", 9.0) for edge in cycles] + [
        (1, 6, None, None, None, float("nan"))
    ]
    messages += [
        (1, 7, 6, "assistant", text, score)
        for text, score in [("good", 2.0), ("good", 2.0), ("poor", 1.0)]
    ]
    paths = chat.best_paths(
        chat.thread_by_parent(create_df(spark, messages, MESSAGE_SCHEMA)), 5
    )
    actual = rows_of(paths.messages(), "leaf_id", "branch_score", "role", "text")
    assert actual == [(7, 2, "", ""), (7, 2, "assistant", "good")]
    (conversation,) = chat.format_paths(paths, train_on_turn_end=True).collect()
    assert (
        conversation.formatted
        == "<|im_start|>\n<|im_end|>\n<|im_start|>assistant\ngood<|im_end|>\n"
    )
    assert [
        conversation.formatted[start:end] for start, end in conversation.loss_spans
    ] == ["good<|im_end|>"]


def test_template_round_trips_turns_and_escapes_special_tokens(spark):
    rng = random.Random(4)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "😀",
        "<\\|",
        "$1",
        "%41+",
        "\ufeff",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(500)]
        + ["é<|" * 100_000]
    )
    roles = ["user", "assistant", "assistant", None, "a\n<|im_end|> %41+é"]
    rows = [
        (
            rng.choice([None, *range(70)]),
            rng.choice([None, 0, 1, 5]),
            rng.choice(roles),
            t,
        )
        for t in texts
    ]
    rows += rows[:20]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    trees = chat.thread_by_turn(
        with_clashing_columns(create_df(spark, rows, TABLES["conversations"]))
    )
    formatted = col("formatted")
    parsed_df = chat.format_paths(chat.best_paths(trees)).select(
        "tree_id",
        formatted,
        chat.parse_turns(formatted),
        chat.trained_texts(formatted, col("loss_spans")),
    )
    conversations = parsed_df.collect()
    assert len(conversations) == len(expected)
    for conv_id, output, turns, loss_texts in conversations:
        assert turns == expected[conv_id]
        assert loss_texts == [text for role, text in turns if role == "assistant"]
        assert output.count("<|") == 2 * len(turns)


def test_long_conversation_is_split_across_tasks_preserving_all_turns_in_order(
    spark, many_tasks
):
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id", "-id AS turn", "'assistant' AS role", "'é' || id AS text"
    )
    formatted_df = chat.format_paths(
        chat.best_paths(chat.thread_by_turn(turns_df)), turns_per_part=100
    )
    texts = chat.trained_texts(col("formatted"), col("loss_spans")).alias("texts")
    parts = sorted(
        formatted_df.select(
            "part", "n_parts", texts, spark_partition_id().alias("task")
        ).collect()
    )
    assert [text for part in parts for text in part.texts] == [
        f"é{i}" for i in reversed(range(20_000))
    ]
    assert {(part.n_parts, len(part.texts)) for part in parts} == {(200, 100)}
    assert len({part.task for part in parts}) == 8


def test_heavily_duplicated_rows_get_sequential_ids_across_tasks(spark):
    df = spark.range(30_002).selectExpr(
        "1 AS conv_id", "ceil(id / 30000) AS turn", "'user' AS role", "'hi' AS text"
    )
    links_df = chat.thread_by_turn(df).links
    id_pairs = sorted(map(tuple, links_df.select("node.id", "content.id").collect()))
    assert id_pairs == list(enumerate([0, *[1] * 30_000, 2], 1))
    assert (
        max(
            count
            for _, count in links_df.groupBy("_metadata.file_name").count().collect()
        )
        < 20_000
    )


def test_digests_are_independent_of_turns_per_part(spark):
    turns_by_conv = {
        conv_id: [
            ("assistant" if turn % 2 else "user", f"é{turn} <|im_end|>" * turn)
            for turn in range(length)
        ]
        for conv_id, length in [(None, 5), (1, 1), (2, 2), (3, 4), (4, 7)]
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in turns_by_conv.items()
        for i, turn in enumerate(turns)
    ]

    def compute_digests(turns: list[tuple[str, str]]) -> tuple:
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        length = (
            len(full_text)
            + len("<|im_start|><|im_end|>") * len(turns)
            + full_text.count("<|")
        )
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        return len(turns), full_digest, len(loss_text), loss_digest, length

    paths = chat.best_paths(
        chat.thread_by_turn(create_df(spark, rows, TABLES["conversations"]))
    )
    for turns_per_part in (1, 2, 7):
        df = chat.conversation_digests(
            chat.format_paths(paths, turns_per_part=turns_per_part)
        )
        assert rows_of(df, *df.columns) == sort_rows(
            (key, 1, *compute_digests(turns)) for key, turns in turns_by_conv.items()
        )


def test_empty_input_returns_no_conversations(spark):
    trees = chat.thread_by_turn(create_df(spark, [], TABLES["conversations"]))
    conversations_df = chat.format_paths(chat.best_paths(trees))
    assert (
        conversations_df.isEmpty()
        and chat.conversation_digests(conversations_df).isEmpty()
    )
