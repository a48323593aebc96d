"""Test text statistics against reference SQL, and learned quality rules against held-out labels."""

import random

from pyspark.sql.functions import avg, col

from tests.checking import get_final_plan, sort_rows, rows_of
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TABLES,
    documents,
    generate_fuzz_texts,
    create_documents_df,
    generate_words,
)
from tests.made_up import create_df
from tillhouse import plain_sql
from tillhouse.llm import decision_lists, quality, queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decision_lists import Condition, DecisionList

UPPERCASE_RULES = DecisionList(
    ((Condition("capital_share", ">", 0.5),), (Condition("capital_share", ">", 0.1),))
)


def assert_statistics_match_sql(verdicts_df, connection) -> None:
    expected = connection.sql(plain_sql.statement("text_statistics"))
    assert rows_of(verdicts_df, *expected.columns) == sort_rows(expected.fetchall())


def test_edge_case_statistics_match_reference_sql(spark, corpus_in_duckdb):
    rng = random.Random(8)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\r\n"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    docs_df = documents(
        spark, EDGE_CASE_TEXTS + generate_fuzz_texts(300, 9) + repetitive_texts
    )
    cursor = corpus_in_duckdb.cursor()
    cursor.register("documents", docs_df.select("doc_id", "text").toArrow())
    assert_statistics_match_sql(
        quality.evaluate_quality(docs_df, DecisionList()), cursor
    )


def test_corpus_statistics_match_reference_sql(spark, corpus, corpus_in_duckdb):
    assert_statistics_match_sql(
        queries.quality_verdicts(spark, corpus), corpus_in_duckdb
    )


def test_statistics_match_hand_computed_values(spark):
    long_doc = " ".join(map(str, range(100_000))) + " 0 1 2 3 4 5"
    verdicts_df = quality.evaluate_quality(
        documents(spark, ["a a a a a a B\n \nÉ<1\nÉ<1\nÉ<1 ", long_doc]), DecisionList()
    )
    short_doc, long_doc = sorted(verdicts_df.collect())
    assert (
        short_doc.asDict().items()
        >= {
            **{
                "n_words": 10,
                "n_distinct_words": 3,
                "n_doubled_words": 7,
                "n_repeat_words": 6,
            },
            **{
                "word_chars": 16,
                "n_capitals": 4,
                "n_non_letters": 6,
                "n_symbols": 3,
                "n_lines": 4,
                "n_dup_lines": 1,
            },
        }.items()
    )
    assert (short_doc.base_failed, long_doc.base_failed, long_doc.n_repeat_words) == (
        True,
        False,
        12,
    )


def test_learned_rules_generalize_to_held_out_labels(spark, samples):
    docs_df, labels_df = (
        read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    rules = quality.learn_rules(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=1500
    )
    held_out_df = labels_df.where("doc_id % 2 = 1")
    verdicts_df = (
        quality.evaluate_quality(docs_df.join(held_out_df, "doc_id"), rules)
        .where("NOT base_failed")
        .join(held_out_df, "doc_id")
    )
    pass_rate_by_label = dict(
        verdicts_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.1


def test_learns_conjunctions_despite_label_noise():
    def generate_examples(count: int) -> tuple[dict, list]:
        features = {name: [rng.random() for _ in range(count)] for name in "xyz"}
        return features, [
            (x > 0.6 and y <= 0.5) or z > 0.9
            for x, y, z in zip(*features.values(), strict=True)
        ]

    rng = random.Random(10)
    features, is_bad = generate_examples(4000)
    rules = decision_lists.fit_decision_list(
        features, [label != (rng.random() < 0.03) for label in is_bad]
    ).rules
    features, is_bad = generate_examples(2000)
    is_rejected = [
        any(
            all(
                condition.holds_for(features[condition.feature][i])
                for condition in rule
            )
            for rule in rules
        )
        for i in range(2000)
    ]
    assert sum(map(bool.__eq__, is_rejected, is_bad)) > 1940 and len(rules) <= 5


def test_first_matching_rule_is_the_rejection_reason(spark):
    text = " ".join(generate_words(random.Random(11), 20))
    docs_df = create_documents_df(
        spark,
        [(None, text), (None, text), (1, text.upper()), (2, text.title()), (3, None)],
    )
    assert rows_of(
        quality.evaluate_quality(docs_df, UPPERCASE_RULES),
        "doc_id",
        "kept",
        "learned_reason",
    ) == [
        *[(None, True, None)] * 2,
        (1, False, "capital_share > 0.5"),
        (2, False, "capital_share > 0.1"),
        (3, False, None),
    ]
    assert (
        quality.filter_by_quality(docs_df, UPPERCASE_RULES).collect()
        == docs_df.where("doc_id IS NULL").collect()
    )


def test_null_and_conflicting_labels_produce_no_rules(spark):
    texts = [
        " ".join(generate_words(random.Random(i), 20)) + " $$$" * (i % 2)
        for i in range(60)
    ]
    labels = [
        (doc_id, label, 0)
        for doc_id in range(60)
        for label in ((0, 1) if doc_id % 2 else (1, None))
    ]
    labels = create_df(spark, [*labels, (None, 0, 0)], TABLES["labels"])
    assert quality.learn_rules(documents(spark, texts), labels) == DecisionList()


def test_filter_plan_has_no_shuffle_or_python_udf_and_splits_text_once(
    spark, corpus, capsys
):
    plan = get_final_plan(
        quality.filter_by_quality(
            read_table(spark, corpus, "documents"), UPPERCASE_RULES
        ),
        capsys,
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Pandas"))
    assert plan.count("array_remove(split(") == 1
