"""Decision lists learned by sequential covering, based on Cohen, "Fast Effective Rule Induction" (1995).

Each rule is grown on two thirds of the rows not covered by earlier rules, by adding the condition with the highest
information gain until it covers no negative examples. It is then pruned to the prefix that performs best on the
held-out third. Training stops at the first rule that misses the minimum precision on that holdout set.
"""

import functools
import operator
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctive rules that predict the target class. Rows that match no rule are classified as negative."""

    rules: tuple[Rule, ...]

    @classmethod
    def learn(
        cls, statistics: Statistics, is_target: np.ndarray, min_precision: float = 0.8
    ) -> "DecisionList":
        """Fit a decision list, adding rules while their holdout precision is at least ``min_precision``."""
        rules, uncovered = [], np.arange(len(is_target))
        while is_target[uncovered].any():
            rows_by_class = uncovered[np.argsort(is_target[uncovered], kind="stable")]
            is_holdout = (np.arange(len(rows_by_class)) + len(rules)) % 3 == 0
            unpruned_rule = _grow_rule(
                statistics, is_target, rows_by_class[~is_holdout]
            )
            rule = _prune_rule(
                unpruned_rule, statistics, is_target, rows_by_class[is_holdout]
            )
            matched = _filter_by_rule(rule, statistics, rows_by_class[is_holdout])
            if (
                not rule
                or not len(matched)
                or is_target[matched].mean() < min_precision
            ):
                break
            rules.append(rule)
            uncovered = np.setdiff1d(
                uncovered, _filter_by_rule(rule, statistics, uncovered)
            )
        return cls(tuple(rules))

    def first_match(self) -> Column:
        """Build a ``CASE`` expression over the statistic columns giving the first matching rule as text, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            conditions = (
                condition.holds(col(condition.statistic)) for condition in rule
            )
            case_expr = case_expr.when(
                functools.reduce(operator.and_, conditions),
                " AND ".join(map(str, rule)),
            )
        return case_expr


def _filter_by_rule(rule: Rule, statistics: Statistics, rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows[condition.holds(statistics[condition.statistic][rows])]
    return rows


def _grow_rule(statistics: Statistics, is_target: np.ndarray, rows: np.ndarray) -> Rule:
    rule = ()
    while 0 < is_target[rows].sum() < len(rows):
        splits = (
            _find_best_split(name, values[rows], is_target[rows])
            for name, values in statistics.items()
        )
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        rule, rows = (*rule, condition), _filter_by_rule((condition,), statistics, rows)
    return rule


def _find_best_split(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain and its condition, trying every split point in both directions."""
    order = np.argsort(values)
    values = values[order]
    target_cumsum = np.cumsum(is_target[order])
    split_indices = np.flatnonzero(values[:-1] < values[1:])
    if not len(split_indices):
        return 0.0, None
    row_counts = np.stack([split_indices + 1, len(values) - split_indices - 1])
    target_counts = np.stack(
        [target_cumsum[split_indices], target_cumsum[-1] - target_cumsum[split_indices]]
    )
    gains = target_counts * np.log2(
        np.maximum(target_counts, 1) / row_counts / is_target.mean()
    )
    above, best_split = np.unravel_index(gains.argmax(), gains.shape)
    lower_index = split_indices[best_split]
    return gains.max(), Condition(
        name, bool(above), _round_between(values[lower_index], values[lower_index + 1])
    )


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        float(low),
    )


def _prune_rule(
    rule: Rule, statistics: Statistics, is_target: np.ndarray, rows: np.ndarray
) -> Rule:
    """Return the rule prefix that maximises true positives minus false positives, preferring the shortest on ties."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: (
            2 * is_target[_filter_by_rule(prefix, statistics, rows)] - 1
        ).sum(),
        default=(),
    )
