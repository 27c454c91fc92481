"""Learn an ordered list of threshold rules by sequential covering (Fürnkranz and Widmer 1994; Cohen 1995).

A rule is grown on two thirds of the examples, one condition at a time, and pruned on the held-out third. The
examples that it covers are removed, and the next rule is learned from the rest. Every step is one Spark
aggregation that collects only a histogram or a row of counts to the driver.
"""

import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Candidate thresholds lie between log-scale bins, down to this resolution.
# The range of doubles bounds the number of bins, regardless of the number of examples.
_BINS_PER_DOUBLING = 8
_RESOLUTION = 1e-4
# Cost of a false positive relative to a false negative. Later rules can correct only false negatives.
_FALSE_POSITIVE_COST = 2


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column]) -> Column:
        """Return the predicate as a boolean column that is false when the feature is null."""
        value = features[self.feature]
        return F.coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            F.lit(False),
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def covers(self, features: Mapping[str, Column]) -> Column:
        """Return a boolean column that is true when all conditions hold."""
        return reduce(
            operator.and_,
            (condition.holds(features) for condition in self.conditions),
            F.lit(True),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that cover the examples whose boolean ``label_col`` is true.

    Learning stops when the next rule covers fewer than ``min_support`` positive examples, or misclassifies over a
    third of the held-out examples it covers. Examples with a null label are ignored, and the list is empty
    if none are labelled. ``examples`` is scanned many times, so it should be materialised.
    """
    features = {name: F.col(name).cast("double") for name in feature_cols}
    is_positive = F.col(label_col)
    is_holdout = F.pmod(F.xxhash64(*feature_cols), F.lit(3)) == 0
    rules: list[Rule] = []
    while True:
        uncovered = examples.filter(
            is_positive.isNotNull() & first_matching_rule(rules, features).isNull()
        )
        grown_rule = _grow_rule(uncovered.filter(~is_holdout), features, is_positive)
        rule = _prune_rule(
            grown_rule, uncovered, features, is_positive, is_holdout, min_support
        )
        if rule is None:
            return rules
        rules.append(rule)


def _grow_rule(
    examples: DataFrame, features: Mapping[str, Column], is_positive: Column
) -> Rule:
    """Greedily add the highest-gain condition until no negative example is covered or no split has positive gain."""
    rule = Rule()
    while True:
        histogram = _collect_histogram(
            examples.filter(rule.covers(features)), features, is_positive
        )
        best_split = max(
            _candidate_splits(histogram),
            key=lambda split: (split.gain, split.margin),
            default=None,
        )
        if best_split is None or best_split.gain <= 0:
            return rule
        rule = Rule((*rule.conditions, best_split.condition))
        if best_split.pure:
            return rule


@dataclass(frozen=True)
class _Split:
    condition: Condition
    gain: float
    margin: int
    pure: bool


def _collect_histogram(
    examples: DataFrame, features: Mapping[str, Column], is_positive: Column
) -> list[Row]:
    wide_df = examples.select(
        is_positive.alias("_positive"),
        *(column.alias(name) for name, column in features.items()),
    )
    value = F.col("_value")
    long_df = wide_df.unpivot("_positive", list(features), "feature", "_value").filter(
        F.abs(value) < math.inf
    )
    log_magnitude = F.log2(F.abs(value) + _RESOLUTION) - math.log2(_RESOLUTION)
    bins = long_df.groupBy(
        "feature",
        F.floor(F.signum(value) * log_magnitude * _BINS_PER_DOUBLING).alias("bin"),
    )
    counts = bins.agg(
        F.count("*").alias("rows"),
        F.count_if("_positive").alias("positives"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    return sorted(counts.collect())


def _candidate_splits(histogram: Sequence[Row]) -> Iterator[_Split]:
    """Yield candidate splits on both sides of each bin boundary, with their FOIL gain (Quinlan 1990)."""
    for feature, group in groupby(histogram, key=lambda row: row.feature):
        bins = list(group)
        total_rows = sum(row.rows for row in bins)
        total_positives = sum(row.positives for row in bins)
        rows_below = positives_below = 0
        for lower, upper in pairwise(bins):
            rows_below += lower.rows
            positives_below += lower.positives
            sides = (False, rows_below, positives_below), (
                True,
                total_rows - rows_below,
                total_positives - positives_below,
            )
            for above, rows, positives in sides:
                if positives:
                    gain = positives * math.log2(
                        positives * total_rows / (rows * total_positives)
                    )
                    condition = Condition(
                        feature, above, lower.high / 2 + upper.low / 2
                    )
                    yield _Split(
                        condition, gain, upper.bin - lower.bin, positives == rows
                    )


def _prune_rule(
    grown_rule: Rule,
    examples: DataFrame,
    features: Mapping[str, Column],
    is_positive: Column,
    is_holdout: Column,
    min_support: int,
) -> Rule | None:
    """Return the shortest rule prefix with the best holdout score, or None if no prefix qualifies."""
    prefixes = [
        Rule(grown_rule.conditions[:length])
        for length in range(1, len(grown_rule.conditions) + 1)
    ]
    if not prefixes:
        return None
    predicates = (
        is_positive,
        ~is_positive,
        is_positive & is_holdout,
        ~is_positive & is_holdout,
    )
    counts = examples.agg(
        *(
            F.array(
                *(
                    F.count_if(rule.covers(features) & predicate)
                    for predicate in predicates
                )
            )
            for rule in prefixes
        )
    )
    scores = {}
    for rule, (tp, fp, holdout_tp, holdout_fp) in zip(
        prefixes, counts.first(), strict=True
    ):
        if tp >= min_support and tp > _FALSE_POSITIVE_COST * fp:
            scores[rule] = holdout_tp - _FALSE_POSITIVE_COST * holdout_fp
    best_rule = max(scores, key=scores.get, default=None)
    return best_rule if best_rule and scores[best_rule] >= 0 else None
