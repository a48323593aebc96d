"""Test cross-entropy difference scores against pure-Python target and background bigram models."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from tests.checking import rows_of
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_words,
)
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.cross_entropy import PAIR_RARITY, cross_entropy_difference


def compute_reference_entropies(
    texts: list[str | None], target_mask: list[bool], smoothing: float
) -> list[list[float]]:
    tokenized = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for text in texts
    ]
    target_counts = Counter(
        word
        for words, is_target in zip(tokenized, target_mask, strict=True)
        if is_target
        for word in words
    )
    vocab = {word for word, count in target_counts.items() if count > 1}
    bigrams_by_doc = [
        list(
            pairwise(
                ["edge", *(word if word in vocab else "?" for word in words), "edge"]
            )
        )
        for words in tokenized
    ]
    target_size = sum(
        len(bigrams)
        for bigrams, is_target in zip(bigrams_by_doc, target_mask, strict=True)
        if is_target
    )

    def compute_entropies(train_mask: list[bool]) -> list[float]:
        counts = Counter(
            bigram
            for bigrams, in_train in zip(bigrams_by_doc, train_mask, strict=True)
            if in_train
            for bigram in bigrams
        )
        context_counts = Counter(prev for prev, _ in counts.elements())
        weight = smoothing * counts.total() / target_size
        entropies = []
        for bigrams, in_train in zip(bigrams_by_doc, train_mask, strict=True):
            doc_counts = Counter(bigrams * in_train)
            doc_context_counts = Counter(prev for prev, _ in bigrams * in_train)
            bits = 0.0
            for prev, word in bigrams:
                prior = (context_counts[word] + 1) / (counts.total() + len(vocab) + 2)
                leave_one_out_count = counts[prev, word] - doc_counts[prev, word]
                bits -= math.log2(
                    (leave_one_out_count + weight * prior)
                    / (context_counts[prev] - doc_context_counts[prev] + weight)
                )
            entropies.append(bits / len(bigrams))
        return entropies

    return [compute_entropies(target_mask), compute_entropies([True] * len(texts))]


@pytest.mark.parametrize("pair_rarity", [1, 1000, PAIR_RARITY])
def test_scores_match_reference_for_any_bigram_broadcast_threshold(spark, pair_rarity):
    rng = random.Random(15)
    words = generate_words(rng, 300)
    weights = [1 / rank for rank in range(1, 301)]
    texts = [
        " ".join(rng.choices(words, weights, k=length))
        for length in [*range(200), 20_000]
    ] + EDGE_CASE_TEXTS * 2
    target, background = compute_reference_entropies(
        texts, [doc_id % 3 == 0 for doc_id in range(len(texts))], 20
    )

    docs_df = documents(spark, texts).repartition(3)
    scores = sorted(
        cross_entropy_difference(
            docs_df, col("doc_id") % 3 == 0, 20, pair_rarity
        ).collect()
    )
    assert [row.target_entropy for row in scores] == pytest.approx(target, abs=1e-5)
    assert [row.background_entropy for row in scores] == pytest.approx(
        background, abs=1e-5
    )
    assert all(
        row.score == pytest.approx(row.target_entropy - row.background_entropy)
        for row in scores
    )


def test_large_target_vocabulary_includes_words_seen_twice(spark):
    texts = [
        "a " * 2_000_001,
        "rare word",
        "rare word",
        "rare word",
        "other thing",
        "other thing",
    ]
    target, background = compute_reference_entropies(
        texts, [doc_id < 3 for doc_id in range(len(texts))], 20
    )

    scores = sorted(
        cross_entropy_difference(
            documents(spark, texts), col("doc_id") < 3, 20
        ).collect()
    )
    assert [row.target_entropy for row in scores] == pytest.approx(target, abs=1e-5)
    assert [row.background_entropy for row in scores] == pytest.approx(
        background, abs=1e-5
    )


@pytest.mark.parametrize(
    ("head_words", "pair_rarity"), [(0, 1), (40, 1000), (40, PAIR_RARITY)]
)
def test_scores_match_reference_for_any_broadcast_vocabulary_size(
    spark, configure, head_words, pair_rarity
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(16)
    words = generate_words(rng, 900)
    weights = [1 / rank for rank in range(1, 901)]
    texts = [" ".join(rng.choices(words, weights, k=length)) for length in range(151)]
    texts += ["elsewhere " * 500, *texts[-6:], *EDGE_CASE_TEXTS * 2]
    target, background = compute_reference_entropies(
        texts, [doc_id % 3 == 0 for doc_id in range(len(texts))], 20
    )

    docs_df = documents(spark, texts).repartition(3)
    scores = sorted(
        cross_entropy_difference(
            docs_df, col("doc_id") % 3 == 0, 20, pair_rarity, head_words
        ).collect()
    )
    assert [row.target_entropy for row in scores] == pytest.approx(target, abs=1e-5)
    assert [row.background_entropy for row in scores] == pytest.approx(
        background, abs=1e-5
    )


def test_scores_are_null_when_target_is_empty(spark):
    docs_df = create_documents_df(spark, [(None, "a b"), (None, "a b"), (1, None)])
    scores_df = cross_entropy_difference(docs_df, lit(None).cast("boolean"))
    assert rows_of(scores_df, "doc_id", "n_words", "score") == [
        (None, 2, None),
        (None, 2, None),
        (1, 0, None),
    ]


def test_held_out_high_quality_documents_score_lower_than_low_quality(spark, samples):
    docs_df, labels_df = (
        read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_target = (col("quality") == 1) & (col("doc_id") % 2 == 0)
    scores_df = cross_entropy_difference(
        docs_df.join(labels_df, "doc_id", "left").repartition(8), is_target
    )
    ranked = [
        label
        for _, label in rows_of(
            scores_df.filter("doc_id % 2 = 1").join(labels_df, "doc_id"),
            "score",
            "quality",
        )
    ]
    concordant_pairs = sum(
        sum(ranked[:rank]) for rank, label in enumerate(ranked) if label == 0
    )
    assert concordant_pairs / (ranked.count(0) * ranked.count(1)) > 0.8


def test_scores_every_corpus_document(spark, corpus):
    scores = queries.cross_entropy_scores(spark, corpus).collect()
    assert sorted(row.doc_id for row in scores) == list(range(1000))
    assert all(
        math.isfinite(row.score) and row.background_entropy > 0 for row in scores
    )
