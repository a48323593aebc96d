"""Filter out low-quality documents with rules on text statistics, using native Spark expressions.

Two fixed rules apply first: a minimum word count and a repetition limit. The remaining rules form a decision
list learned from labelled documents. All statistics are computed per row, so applying the rules
requires no shuffle and no Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    greatest,
    lit,
    struct,
    xxhash64,
)

from tillhouse.llm import decision_lists
from tillhouse.llm.decision_lists import DecisionList
from tillhouse.llm.text_statistics import with_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_EXAMPLES = 20_000

# Features available to the rules in addition to word count, as (numerator, denominator) statistics.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rejection rules from ``labels`` (doc_id, quality), where a quality of 0 marks a bad document.

    Trains on at most ``max_examples`` labelled documents, sampled by id hash, excluding any that fail the
    fixed rules. Null ids, null labels and conflicting labels are ignored, and duplicate rows count once.
    Returns an empty decision list if there are no examples.
    """
    sample_order = (xxhash64("doc_id"), "doc_id")
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            bool_and(col("quality") == 0).alias("is_bad"),
            bool_or(col("quality") == 0).alias("ever_bad"),
        )
        .filter(col("is_bad") == col("ever_bad"))
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    examples = (
        with_statistics(
            documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        )
        .filter(~_fails_fixed_rules())
        .select(
            "doc_id",
            "is_bad",
            *(column.alias(name) for name, column in _build_features().items()),
        )
        .distinct()
        .orderBy(*sample_order, *_build_features())
        .limit(max_examples)
        .collect()
    )
    features = {
        name: [example[name] for example in examples] for name in _build_features()
    }
    return decision_lists.fit_decision_list(
        features, [example.is_bad for example in examples]
    )


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, ``text_statistics`` columns, ``base_failed``, ``kept`` and ``learned_reason``, if any.

    Null, empty and blank texts have all-zero statistics and fail the fixed rules. Long texts are not truncated.
    Rows with null ids and duplicate rows are evaluated like any others. Empty input produces empty output.
    """
    return _with_quality_decision(
        with_statistics(documents.select("doc_id", "text")), rules
    )


def filter_by_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the documents that ``evaluate_quality`` marks as kept, with all their columns."""
    evaluated_df = _with_quality_decision(
        with_statistics(documents.select(struct("*").alias("document"), "text")), rules
    )
    return evaluated_df.filter("kept").select("document.*")


def _fails_fixed_rules() -> Column:
    word_count = col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )


def _build_features() -> dict[str, Column]:
    ratios = {
        name: col(numerator) / greatest(col(denominator), lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {**ratios, "n_words": col("n_words")}


def _with_quality_decision(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    base_failed = _fails_fixed_rules()
    reason = rules.reason(_build_features())
    decision_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & reason.isNull(),
        "learned_reason": reason,
    }
    return stats_df.withColumns(decision_cols)
