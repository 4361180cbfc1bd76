"""Learn an ordered list of threshold rules by sequential covering with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, values):
        """Evaluate the condition on a Spark column or an array of the statistic's values."""
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in the order they were learned. A rule matches when all of its conditions hold."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Build a SQL expression that returns the text of the first matching rule, or null if none matches."""
        predicates = [" AND ".join(map(str, rule)) for rule in self.rules]
        branches = " ".join(
            f"WHEN {predicate} THEN '{predicate}'" for predicate in predicates
        )
        return f"CASE {branches} END" if predicates else "CAST(NULL AS string)"

    def first_rule(self) -> Column:
        """Return ``sql`` as a column. The input must have a column named after each statistic."""
        return F.expr(self.sql())


def learn_decision_list(
    examples: pd.DataFrame,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that cover the positive examples with few false positives.

    Each rule is grown on two thirds of the examples not yet covered, and pruned on the remaining holdout set.
    Training stops when a rule's holdout precision is below 50%, or when, on both sets combined, it falls short of
    ``min_precision`` or covers fewer than ``min_support`` positives. Returns no rules unless both classes are present.
    """
    rules = []
    while labels.any() and not labels.all():
        is_holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        unpruned_rule = _grow_rule(examples[~is_holdout], labels[~is_holdout])
        rule = _prune_rule(unpruned_rule, examples[is_holdout], labels[is_holdout])
        covered = _coverage_mask(rule, examples)
        meets_thresholds = rule and labels[covered].sum() >= max(
            min_support, min_precision * covered.sum()
        )
        if (
            not meets_thresholds
            or 2 * labels[covered & is_holdout].sum() < (covered & is_holdout).sum()
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        labels = labels[~covered]
    return DecisionList(tuple(rules))


def _coverage_mask(rule: Sequence[Condition], examples: pd.DataFrame) -> np.ndarray:
    covered = np.ones(len(examples), dtype=bool)
    for condition in rule:
        covered &= condition.holds(examples[condition.statistic].to_numpy())
    return covered


def _grow_rule(examples: pd.DataFrame, labels: np.ndarray) -> Rule:
    """Greedily add conditions by information gain until only positives are covered or no split yields a gain."""
    rule = []
    while not labels.all():
        candidates = [
            split
            for name in examples
            for split in _find_best_splits(name, examples[name].to_numpy(), labels)
        ]
        if not candidates:
            break
        rule.append(max(candidates, key=lambda split: split[0])[1])
        covered = _coverage_mask(rule[-1:], examples)
        examples, labels = examples[covered], labels[covered]
    return tuple(rule)


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the best condition in each direction, scored by information gain with margin width as the tiebreaker."""
    order = np.argsort(values)
    values, labels = values[order], labels[order]
    split_indices = np.flatnonzero(np.diff(values))
    positives_below = np.cumsum(labels)[split_indices]
    candidates = []
    for above, true_positives, n_covered in (
        (True, labels.sum() - positives_below, len(values) - split_indices - 1),
        (False, positives_below, split_indices + 1),
    ):
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / n_covered / labels.mean()
        )
        if gains.max(initial=0) > 1e-9:
            low, high = values[split_indices[gains.argmax()] + np.array([0, 1])]
            margin = (high - low) / (values[~labels].std() + 1e-3 * values.std())
            candidates.append(
                (
                    (gains.max(), margin),
                    Condition(name, above, _round_between(float(low), float(high))),
                )
            )
    return candidates


def _round_between(low: float, high: float) -> float:
    """Return a value near the midpoint with the fewest significant digits, to keep rules readable."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(rule: Rule, examples: pd.DataFrame, labels: np.ndarray) -> Rule:
    """Return the rule prefix that scores best on the holdout set, or the full rule if no prefix covers any example."""

    def score_prefix(length: int) -> tuple[float, int]:
        covered_labels = labels[_coverage_mask(rule[:length], examples)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2), (
            -length if covered_labels.any() else length
        )

    return rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]
