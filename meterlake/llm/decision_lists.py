"""Learning an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples that earlier rules left, and pruned on the other
third. See Cohen, "Fast Effective Rule Induction" (1995).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A feature is above a threshold, or else not above it."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """The test on arrays or on columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Conjunction = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules for one class, tried in order. What none of them covers belongs to the other class."""

    rules: tuple[Conjunction, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """A ``CASE`` expression that gives the text of the first rule that holds, or null."""
        cases = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            cases = cases.when(_covers(rule, features), " and ".join(map(str, rule)))
        return cases


def learn_decision_list(
    examples: Examples,
    positive: np.ndarray,
    *,
    min_precision: float = 0.6,
    seed: int = 0,
) -> DecisionList:
    """Add rules for the ``positive`` examples until one falls below ``min_precision`` on unseen ones."""
    generator = np.random.default_rng(seed)
    left, rules = np.ones(len(positive), bool), []
    while (left & positive).any():
        pruning = np.zeros_like(left)
        for members in (left & positive, left & ~positive):
            pruning[generator.permutation(np.flatnonzero(members))[1::3]] = True
        grown = _grow_rule(examples, positive, left & ~pruning)
        prefixes = [grown[:length] for length in range(1, len(grown) + 1)]
        precisions = [
            _precision(positive[pruning & _covers(rule, examples)]) for rule in prefixes
        ]
        if max(precisions, default=0) < min_precision:
            break
        rules.append(prefixes[np.argmax(precisions)])
        left &= ~_covers(rules[-1], examples)
    return DecisionList(tuple(rules))


def _covers(rule: Conjunction, features: Mapping):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _precision(positive: np.ndarray) -> float:
    """With Laplace's correction, which prefers the rule that covers more."""
    return (positive.sum() + 1) / (len(positive) + 2)


def _grow_rule(
    examples: Examples, positive: np.ndarray, covered: np.ndarray
) -> Conjunction:
    """Add the condition with the greatest information gain until no negative is covered."""
    rule: Conjunction = ()
    while (covered & ~positive).any():
        options = [
            _find_best_split(name, values[covered], positive[covered])
            for name, values in examples.items()
        ]
        gain, condition = max(options, key=lambda option: option[0])
        if gain <= 0:
            break
        rule += (condition,)
        covered = covered & condition.holds(examples)
    return rule


def _find_best_split(
    feature: str, values: np.ndarray, positive: np.ndarray
) -> tuple[float, Condition | None]:
    """The best condition on one feature and its gain, trying every gap between two of its values."""
    levels, level_of = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return 0.0, None
    hits_below = np.bincount(level_of, positive).cumsum()[:-1]
    all_below = np.bincount(level_of).cumsum()[:-1]
    hits = np.stack([hits_below, positive.sum() - hits_below])
    sizes = np.stack([all_below, len(values) - all_below])
    gains = hits * np.log2(np.maximum(hits, 1) / sizes / positive.mean())
    above, gap = np.unravel_index(gains.argmax(), gains.shape)
    return gains[above, gap], Condition(
        feature, bool(above), _round_between(levels[gap], levels[gap + 1])
    )


def _round_between(low: float, high: float) -> float:
    """A number of few digits in the middle half of a gap."""
    middle = (low + high) / 2
    rounded = (float(f"{middle:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - middle) < (high - low) / 4 and value < high
        ),
        float(low),
    )
