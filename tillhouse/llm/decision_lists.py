"""Learn an ordered list of threshold rules by sequential covering.

Based on Fürnkranz and Widmer, "Incremental Reduced Error Pruning" (1994), and Cohen, "Fast Effective Rule
Induction" (1995). Each rule is grown one condition at a time on two thirds of the examples, then pruned
on the held-out third. The examples it covers are removed before the next rule is learned.
Sets of examples are stored as integer bitsets, with one bit per example.
"""

import math
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import compress, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

MAX_THRESHOLDS_PER_FEATURE = 128
_COMPARISONS = {">": operator.gt, "<=": operator.le}


@dataclass(frozen=True)
class Condition:
    """A comparison of one feature with a threshold."""

    feature: str
    comparison: str
    threshold: float

    def holds_for(self, value: float | Column) -> bool | Column:
        """Evaluate the condition on a scalar or a column."""
        return _COMPARISONS[self.comparison](value, self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:g}"


type Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. The first matching rule is the rejection reason; rows that match none are kept."""

    rules: tuple[Rule, ...] = ()

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Build a single CASE expression that returns the first matching rule as text, or null."""
        case_expr = F
        for rule in self.rules:
            predicate = reduce(
                operator.and_,
                (
                    condition.holds_for(features[condition.feature])
                    for condition in rule
                ),
            )
            case_expr = case_expr.when(predicate, _format_rule(rule))
        return case_expr if self.rules else lit(None).cast("string")

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"reject if {_format_rule(rule)}" for rule in self.rules),
                "otherwise keep",
            ]
        )


def fit_decision_list(
    features: Mapping[str, Sequence[float]],
    is_bad: Sequence[bool],
    min_precision: float = 0.75,
) -> DecisionList:
    """Fit rules that reject bad examples. ``features`` maps each feature to values aligned with ``is_bad``.

    A rule is accepted only if its Laplace-smoothed precision on the held-out examples is at least
    ``min_precision``. Too few examples therefore produce an empty list.
    """
    coverage = {}
    for feature, values in features.items():
        coverage.update(
            _generate_conditions(
                feature, values, _find_candidate_thresholds(values, is_bad)
            )
        )
    indices = range(len(is_bad))
    bad_examples = _to_bitset(compress(indices, is_bad))
    held_out = _to_bitset(indices[2::3])
    remaining, rules = _to_bitset(indices), []

    def get_covered_examples(rule: Rule) -> int:
        return reduce(operator.and_, map(coverage.get, rule), remaining)

    def held_out_precision(rule: Rule) -> float:
        examples = get_covered_examples(rule) & held_out
        return ((examples & bad_examples).bit_count() + 1) / (examples.bit_count() + 2)

    while grown_rule := _grow_rule(coverage, remaining & ~held_out, bad_examples):
        pruned_rule = max(
            (grown_rule[:length] for length in range(1, len(grown_rule) + 1)),
            key=held_out_precision,
        )
        if held_out_precision(pruned_rule) < min_precision:
            break
        rules.append(pruned_rule)
        remaining &= ~get_covered_examples(pruned_rule)
    return DecisionList(tuple(rules))


def _grow_rule(
    coverage: Mapping[Condition, int], examples: int, bad_examples: int
) -> Rule:
    """Greedily add conditions by information gain until only bad examples are covered or no gain is positive."""

    def information_gain(condition: Condition) -> float:
        covered = examples & coverage[condition]
        true_positives = (covered & bad_examples).bit_count()
        precision_before = (examples & bad_examples).bit_count() / examples.bit_count()
        return true_positives and true_positives * math.log2(
            true_positives / covered.bit_count() / precision_before
        )

    rule = ()
    while coverage and examples & bad_examples and examples & ~bad_examples:
        best_condition = max(coverage, key=information_gain)
        if information_gain(best_condition) <= 0:
            break
        rule += (best_condition,)
        examples &= coverage[best_condition]
    return rule


def _find_candidate_thresholds(
    values: Sequence[float], is_bad: Sequence[bool]
) -> list[float]:
    """Return midpoints between adjacent values where the label changes, evenly downsampled if there are many."""
    labels = {}
    for value, label in zip(values, is_bad, strict=True):
        labels.setdefault(value, set()).add(label)
    midpoints = [
        (low + high) / 2
        for low, high in pairwise(sorted(labels))
        if len(labels[low] | labels[high]) > 1
    ]
    return [
        float(f"{midpoint:.4g}")
        for midpoint in midpoints[:: len(midpoints) // MAX_THRESHOLDS_PER_FEATURE + 1]
    ]


def _generate_conditions(
    feature: str, values: Sequence[float], thresholds: Sequence[float]
) -> Iterator[tuple[Condition, int]]:
    """Yield the ``>`` and ``<=`` conditions per threshold with their coverage bitsets. Thresholds must be ascending."""
    indices_desc = sorted(range(len(values)), key=values.__getitem__, reverse=True)
    all_examples = _to_bitset(indices_desc)
    at_or_below = 0
    for threshold in thresholds:
        while indices_desc and values[indices_desc[-1]] <= threshold:
            at_or_below |= 1 << indices_desc.pop()
        yield Condition(feature, ">", threshold), all_examples ^ at_or_below
        yield Condition(feature, "<=", threshold), at_or_below


def _to_bitset(indices: Iterable[int]) -> int:
    return sum(1 << index for index in indices)


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))
