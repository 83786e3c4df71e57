"""Learn a decision list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples, one condition at a time by information gain, and
pruned on the remaining third. The examples it covers are removed before the next rule is learned
(Cohen, "Fast effective rule induction", 1995).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PRECISION = 0.8
MIN_SUPPORT = 2


@dataclass(frozen=True)
class Condition:
    feature: str
    is_above: bool
    threshold: float

    def test(self, values):
        """Evaluate the condition on a struct column or a NumPy structured array."""
        value = values[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rejection rule that matches records satisfying all of its conditions."""

    conditions: tuple[Condition, ...]

    def test(self, values):
        return reduce(and_, (condition.test(values) for condition in self.conditions))

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Column) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.test(features), str(rule))
    return case_expr


def learn_rules(
    examples: np.ndarray,
    is_bad: np.ndarray,
    min_precision: float = MIN_PRECISION,
    min_support: int = MIN_SUPPORT,
) -> list[Rule]:
    """Learn rules that cover the bad examples.

    The examples must be in random order and include both classes. Learning stops at the first rule
    that falls below ``min_support`` or ``min_precision``.
    """
    rules = []
    while is_bad.any() and not is_bad.all():
        is_holdout = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        conditions = _grow_rule(examples[~is_holdout], is_bad[~is_holdout])
        if not conditions:
            break
        rule = _prune_rule(conditions, examples[is_holdout], is_bad[is_holdout])
        covered = rule.test(examples)
        if is_bad[covered].sum() < max(min_support, min_precision * covered.sum()):
            break
        rules.append(rule)
        examples = examples[~covered]
        is_bad = is_bad[~covered]
    return rules


def _grow_rule(examples: np.ndarray, is_bad: np.ndarray) -> tuple[Condition, ...]:
    conditions = ()
    while not is_bad.all():
        splits = (
            _find_best_split(feature, is_above, examples[feature], is_bad)
            for feature in examples.dtype.names
            for is_above in (True, False)
        )
        (gain, _), condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions += (condition,)
        covered = condition.test(examples)
        examples, is_bad = examples[covered], is_bad[covered]
    return conditions


def _find_best_split(
    feature: str, is_above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Return ``((gain, relative gap), condition)`` for the best midpoint of two adjacent values."""
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return (0.0, 0.0), None
    n_covered, n_bad = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, is_bad)
    )
    if is_above:
        n_covered = len(values) - n_covered
        n_bad = is_bad.sum() - n_bad
    gains = np.round(
        n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean()), 9
    )
    gaps = np.diff(uniques) / (np.abs(uniques[1:]) + np.abs(uniques[:-1]))
    best = np.lexsort((gaps, gains))[-1]
    threshold = float(uniques[best] + uniques[best + 1]) / 2
    return (gains[best], gaps[best]), Condition(feature, is_above, threshold)


def _prune_rule(
    conditions: tuple[Condition, ...], examples: np.ndarray, is_bad: np.ndarray
) -> Rule:
    """Return the shortest prefix with holdout precision within one standard error of the best."""
    rules = [Rule(conditions[:length]) for length in range(1, len(conditions) + 1)]
    covered = np.array([rule.test(examples) for rule in rules])
    n_covered = covered.sum(axis=1) + 2
    precisions = ((covered & is_bad).sum(axis=1) + 1) / n_covered
    std_errors = np.sqrt(precisions * (1 - precisions) / n_covered)
    return rules[np.argmax(precisions >= (precisions - std_errors).max())]
