"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.checking import sort_rows, rows_of
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_words,
)
from tillhouse import plain_sql
from tillhouse.llm import queries
from tillhouse.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    duplicate_groups,
    links,
)
from tillhouse.llm.near_duplicates.sketches import sketch
from tillhouse.operators import balance


def compute_brute_force_groups(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets, groups = list(map(get_shingles, texts)), list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if (
            groups[left_id] != groups[right_id]
            and left
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted((groups[left_id], groups[right_id]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def mutate_words(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words


@pytest.fixture(scope="module")
def tangled_texts() -> list[str | None]:
    """Generate noisy copies, a long transitive chain, shared passages, and pairs around the similarity threshold."""
    rng = random.Random(6)
    base = generate_words(rng, 90)
    passage = generate_words(rng, 40)
    chain_words = generate_words(rng, 400)
    long_doc = generate_words(rng, 30_000)
    word_lists = [mutate_words(rng, base, rng.randrange(7)) for _ in range(250)]
    word_lists += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    word_lists += [passage + generate_words(rng, rng.randrange(12)) for _ in range(80)]
    for n_extra in (9, 10, 11):
        words = generate_words(rng, 44 + n_extra)
        word_lists += [words, words[:44]]
    word_lists += [
        long_doc,
        mutate_words(rng, long_doc, 100),
        long_doc[:15_000] + generate_words(rng, 15_000),
    ]
    texts = (
        EDGE_CASE_TEXTS * 2
        + [" ".join(words) for words in word_lists]
        + ["A B", "a\n b", "a b a", "É", "é"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("as_if_large", [False, True])
def test_groups_match_brute_force(
    spark, tangled_texts, monkeypatch, configure, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(links, "MAX_BLOCK_WEIGHT", 2000)
        monkeypatch.setattr(links, "LONG_LIST", 5)
        monkeypatch.setattr(balance, "MAX_BROADCAST_ROWS", 0)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    groups_df = duplicate_groups(documents(spark, tangled_texts))
    assert rows_of(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == compute_brute_force_groups(tangled_texts, 5)


def test_dense_clusters_and_templated_pages_avoid_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(17)
    original_in_blocks = links._in_blocks
    remaining_label_counts = []
    version_a = generate_words(rng, 200)
    template = generate_words(rng, 170)
    version_b = version_a[:170] + generate_words(rng, 30)
    word_lists = [
        version + generate_words(rng, 1)
        for version, copies in ((version_a, 1500), (version_b, 1000))
        for _ in range(copies)
    ]
    word_lists += [template + generate_words(rng, 30) for _ in range(2000)]

    def in_blocks_spy(members_df, similarity):
        remaining_label_counts.append(members_df.select("label").distinct().count())
        return original_in_blocks(members_df, similarity)

    monkeypatch.setattr(links, "_in_blocks", in_blocks_spy)
    groups = rows_of(
        duplicate_groups(documents(spark, map(" ".join, word_lists))),
        "doc_id",
        "component_id",
    )
    assert [group for _, group in groups] == [0] * 1500 + [1500] * 1000 + list(
        range(2500, 4500)
    )
    assert remaining_label_counts[0] <= 2


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "SAME"),
        (None, "same"),
        (2, "other"),
        (None, "third"),
        (None, "Third"),
    ]
    docs_df = create_documents_df(spark, [*rows, (5, None), (6, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    lowercased_rows = [
        (doc_id, text and text.lower())
        for doc_id, text in rows_of(deduplicated_df, "doc_id", "text")
    ]
    assert lowercased_rows == [
        (None, "third"),
        (1, "same"),
        (2, "other"),
        (5, None),
        (6, None),
    ]


def test_signature_matches_follow_binomial_distribution():
    rng = random.Random(7)
    similarity = Similarity(shingle_words=1)
    texts = [
        " ".join(words)
        for _ in range(2000)
        for pool in [generate_words(rng, 50)]
        for words in (pool[5:], pool[:-5])
    ]
    signatures = np.array(sketch(similarity, pa.array(texts))[2].to_pylist())
    matches = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(128 * 0.8, rel=0.01)
    assert matches.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.15)
    assert similarity.min_matches < matches.min()


@pytest.mark.parametrize(
    "settings", [{"shingle_words": 0}, {"min_percent": 101}, {"coordinates": 4}]
)
def test_rejects_invalid_similarity_settings(settings):
    with pytest.raises(ValueError):
        Similarity(**settings)


def test_corpus_groups_match_reference_sql(spark, corpus, corpus_in_duckdb):
    expected = corpus_in_duckdb.sql(
        plain_sql.statement("near_duplicate_groups")
    ).fetchall()
    assert rows_of(queries.near_duplicate_groups(spark, corpus)) == sort_rows(expected)
