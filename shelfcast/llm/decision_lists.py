"""Decision lists of interpretable threshold rules, learned by sequential covering.

Based on Cohen, "Fast Effective Rule Induction" (1995): each rule is grown one condition at a time
on two thirds of the examples and pruned on the remaining third. The examples it covers are removed
before the next rule is learned.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class Condition(NamedTuple):
    """A threshold test (``>`` or ``<=``) on one statistic."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, values):
        """Evaluate the condition on ``values``, a Spark column or an array."""
        return values > self.threshold if self.above else values <= self.threshold


class Rule(NamedTuple):
    """A conjunction of conditions, with its true (``right``) and false (``wrong``) training positives."""

    conditions: Sequence[Condition]
    right: int
    wrong: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def applies(self) -> Column:
        """Return the rule as a predicate over columns named after the statistics."""
        return reduce(
            operator.and_,
            (cond.holds(F.col(cond.statistic)) for cond in self.conditions),
        )


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the first matching rule as SQL text, or null."""
    if not rules:
        return F.lit(None).cast("string")
    case_expr = F.when(rules[0].applies(), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.applies(), str(rule))
    return case_expr


def learn_rules(
    examples: pd.DataFrame,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules that predict the boolean ``labels`` from ``examples``.

    Stops at the first rule with fewer than ``min_support`` true positives or with precision below
    ``min_precision`` on the remaining examples. Ties go to the earlier column, the lower threshold
    and the shorter rule.
    """
    rules = []
    while labels.any():
        # Stratified split: hold out every third example per class so a rare class is in both sets.
        holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        unpruned = _grow_rule(examples[~holdout], labels[~holdout])
        if not unpruned:
            break
        conditions = _prune_rule(unpruned, examples[holdout], labels[holdout])
        covered = _coverage_mask(conditions, examples)
        true_positives = int(labels[covered].sum())
        false_positives = int((~labels[covered]).sum())
        if true_positives < max(
            min_support, min_precision * (true_positives + false_positives)
        ):
            break
        rules.append(Rule(conditions, true_positives, false_positives))
        examples = examples[~covered]
        labels = labels[~covered]
    return rules


def _coverage_mask(
    conditions: Sequence[Condition], examples: pd.DataFrame
) -> np.ndarray:
    return np.all(
        [cond.holds(examples[cond.statistic].to_numpy()) for cond in conditions], axis=0
    )


def _grow_rule(examples: pd.DataFrame, labels: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives remain or there is no gain."""
    conditions = []
    while labels.any() and not labels.all():
        splits = (
            _find_best_split(name, examples[name].to_numpy(), labels)
            for name in examples
        )
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = _coverage_mask([condition], examples)
        examples, labels = examples[covered], labels[covered]
    return conditions


def _find_best_split(
    name: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain for one statistic and the condition that achieves it."""
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return 0.0, None
    positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    totals_below = np.cumsum(np.bincount(inverse))[:-1]
    positives = np.stack([positives_below, labels.sum() - positives_below], axis=1)
    totals = np.stack([totals_below, len(values) - totals_below], axis=1)
    gains = positives * np.log2(np.maximum(positives, 1) / totals / labels.mean())
    split, above = np.unravel_index(gains.argmax(), gains.shape)
    return gains.max(), Condition(
        name, bool(above), _round_midpoint(uniques[split], uniques[split + 1])
    )


def _round_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint of ``low`` and ``high`` with the fewest decimal places."""
    midpoint = float(low + high) / 2
    candidates = (round(midpoint, digits) for digits in range(16))
    return next(
        (x for x in candidates if abs(x - midpoint) < (high - low) / 4), float(low)
    )


def _prune_rule(
    unpruned: list[Condition], examples: pd.DataFrame, labels: np.ndarray
) -> list[Condition]:
    """Return the rule prefix with the highest Laplace-smoothed precision on held-out examples."""

    def smoothed_precision(conditions: list[Condition]) -> float:
        covered = _coverage_mask(conditions, examples)
        return (labels[covered].sum() + 1) / (covered.sum() + 2)

    return max(
        (unpruned[:length] for length in range(1, len(unpruned) + 1)),
        key=smoothed_precision,
    )
