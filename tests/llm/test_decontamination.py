"""Test contamination detection against brute-force alignment. The benchmark items are synthetic."""

import random
from itertools import combinations

import pytest

from tests.checking import rows_of
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TABLES,
    documents,
    create_documents_df,
    generate_words,
    with_clashing_columns,
)
from tests.made_up import create_df
from tillhouse.llm import decontamination, queries
from tillhouse.llm.decontamination import (
    OverlapCriteria,
    measure_contamination,
    drop_contaminated,
    find_overlaps,
)


def benchmark(spark, items):
    return with_clashing_columns(create_df(spark, list(items), TABLES["benchmark"]))


def has_benchmark_overlap(words: list[str], item: list[str]) -> bool:
    min_matches = [1, 1, 2, 3, 4, 5, 5, 5, 6, 7, 8, 9, 10, 11][min(len(item), 13)]
    for offset in range(-len(item), len(words)):
        matches = [
            0 <= pos + offset < len(words) and words[pos + offset] == word
            for pos, word in enumerate(item)
        ]
        if any(
            sum(matches[start : start + 13]) >= min_matches
            for start in range(len(item))
        ):
            return True
    return False


@pytest.mark.parametrize("table_power", [6, decontamination.MAX_TABLE_POWER])
def test_contamination_matches_brute_force_for_any_table_size(
    spark, monkeypatch, table_power
):
    monkeypatch.setattr(decontamination, "MAX_TABLE_POWER", table_power)
    rng = random.Random(12)
    items = [generate_words(rng, length) for length in (0, 6, 7, 10, 12, 13, 14, 30)]
    word_lists = []
    for _ in range(600):
        item = rng.choice(items)[rng.choice([0, 0, 1, 3]) :]
        noisy_copy = [word if rng.random() > 0.15 else "replaced" for word in item]
        word_lists.append(
            generate_words(rng, rng.choice([0, 1, 9]))
            + noisy_copy
            + generate_words(rng, rng.choice([0, 1, 9]))
        )
    expected = [
        (doc_id, any(has_benchmark_overlap(words, item) for item in items))
        for doc_id, words in enumerate(word_lists)
    ]
    assert 100 < sum(is_contaminated for _, is_contaminated in expected) < 500

    result_df = measure_contamination(
        documents(spark, map(" ".join, word_lists)),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    assert rows_of(result_df, "doc_id", "contaminated") == expected


def test_locates_edited_passage_at_end_of_long_document(spark):
    rng = random.Random(13)
    item = generate_words(rng, 40)
    text = (
        " ".join(generate_words(rng, 200_000))
        + "\n"
        + ", ".join([*item[5:20], "other", *item[21:35]]).upper()
        + "!"
    )
    benchmark_df = benchmark(
        spark, [(8, " ".join(item)), (9, " ".join(item)), (10, None)]
    )
    overlaps_df = find_overlaps(documents(spark, [text]), benchmark_df)
    expected = [(8, 200_000, 200_030, 5), (9, 200_000, 200_030, 5)]
    assert (
        rows_of(overlaps_df, "item_id", "start_word", "end_word", "item_start_word")
        == expected
    )


def test_counts_every_item_containing_shared_passage(spark):
    passage = generate_words(random.Random(17), 60)
    benchmark_df = benchmark(
        spark,
        [(item_id, " ".join(["question"] * item_id + passage)) for item_id in range(3)],
    )
    result_df = measure_contamination(
        documents(spark, [" ".join(passage[20:40])]), benchmark_df
    )
    assert rows_of(result_df, "n_items", "longest_overlap") == [(3, 20)]


def test_detects_short_items_with_substitutions_at_any_position(spark):
    items = [
        [f"item{length}word{pos}" for pos in range(length)] for length in range(1, 13)
    ]
    texts, expected = [], []
    for item, max_substitutions in zip(
        items, [0, 0, 0, 0, 0, 1, 2, 2, 2, 2, 2, 2], strict=True
    ):
        for n_substitutions in range(max_substitutions + 2):
            for replaced in combinations(item, n_substitutions):
                texts.append(
                    " ".join("other" if word in replaced else word for word in item)
                )
                expected.append(int(n_substitutions <= max_substitutions))
    result_df = measure_contamination(
        documents(spark, texts), benchmark(spark, enumerate(map(" ".join, items)))
    )
    assert rows_of(result_df, "doc_id", "n_items") == list(enumerate(expected))


def test_items_without_words_are_reported(spark):
    benchmark_df = benchmark(spark, [(1, None), (2, "?!"), (3, "word")])
    with pytest.warns(UserWarning, match="2 benchmark items have no words"):
        find_overlaps(documents(spark, ["text"]), benchmark_df)
    assert rows_of(decontamination.unchecked_items(benchmark_df)) == [(1,), (2,)]


def test_drops_only_contaminated_rows_when_ids_are_null_or_duplicated(spark):
    item = " ".join(generate_words(random.Random(14), 20))
    clean_rows = [
        (1, "clean"),
        (None, "clean"),
        (None, "clean"),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    docs_df = create_documents_df(
        spark, [(1, item), (None, item), (None, item), *clean_rows]
    )
    filtered_df = drop_contaminated(docs_df, benchmark(spark, [(None, item)]))
    assert rows_of(filtered_df) == rows_of(create_documents_df(spark, clean_rows))
    assert (
        drop_contaminated(docs_df, benchmark(spark, [])).count() == len(clean_rows) + 3
    )


def test_rejects_masks_that_allow_false_negatives():
    OverlapCriteria(window=13, max_substitutions=2, masks=("1111",))
    with pytest.raises(ValueError, match="miss a window"):
        OverlapCriteria(window=13, max_substitutions=2, masks=("11111",))


def test_flags_corpus_documents_containing_benchmark_items(
    spark, corpus, corpus_in_duckdb
):
    normalise_expr = (
        r"trim(regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g')) AS plain"
    )
    expected = corpus_in_duckdb.sql(
        f"SELECT DISTINCT doc_id FROM (SELECT doc_id, {normalise_expr} FROM documents) docs, "
        f"(SELECT {normalise_expr} FROM benchmark) items WHERE contains(docs.plain, items.plain) ORDER BY 1"
    ).fetchall()
    contaminated_df = queries.benchmark_contamination(spark, corpus).filter(
        "contaminated"
    )
    assert expected and rows_of(contaminated_df, "doc_id") == expected
