"""Tests for the rule learner against a brute-force sequential covering reference that tries every threshold."""

import math
import random
import struct
from itertools import pairwise, product

from metricloom.llm.decision_lists import Condition, Rule, learn_rules
from metricloom.runtime import create_literal_df
from tests.llm.corpora import reference_xxhash64

FEATURES = ("x", "y", "z")


def filter_covered_examples(examples: list[dict], *conditions: Condition) -> list[dict]:
    return [
        row
        for row in examples
        if all(
            (row[condition.feature] > condition.threshold) == condition.above
            for condition in conditions
        )
    ]


def positives(examples: list[dict]) -> int:
    return sum(row["label"] for row in examples)


def score_examples(examples: list[dict]) -> int:
    return positives(examples) - 2 * (len(examples) - positives(examples))


def is_for_pruning(row: dict) -> bool:
    unsigned_hash = reference_xxhash64(
        *(struct.pack("<q", row[name]) for name in FEATURES)
    )
    return (unsigned_hash - (unsigned_hash >> 63 << 64)) % 3 == 0


def reference_grow_rule(examples: list[dict]) -> list[Condition]:
    gains = {}
    for feature in FEATURES:
        for (low, high), above in product(
            pairwise(sorted({row[feature] for row in examples})), (False, True)
        ):
            covered = filter_covered_examples(
                examples, condition := Condition(feature, above, (low + high) / 2)
            )
            if (
                lift := positives(covered)
                * len(examples)
                / max(len(covered) * positives(examples), 1)
            ) > 1:
                gains[condition] = positives(covered) * math.log2(lift), high / low
    best = max(gains, key=gains.get, default=None)
    return (
        [best, *reference_grow_rule(filter_covered_examples(examples, best))]
        if best
        else []
    )


def reference_learn_rules(examples: list[dict], min_support: int) -> list[Rule]:
    conditions = reference_grow_rule(
        [row for row in examples if not is_for_pruning(row)]
    )
    scores = {}
    for length in range(1, len(conditions) + 1):
        covered = filter_covered_examples(examples, *conditions[:length])
        if positives(covered) >= min_support and score_examples(covered) > 0:
            scores[tuple(conditions[:length])] = score_examples(
                list(filter(is_for_pruning, covered))
            )
    best = max(scores, key=scores.get, default=None)
    if best is None or scores[best] < 0:
        return []
    return [
        Rule(best),
        *reference_learn_rules(
            [row for row in examples if not filter_covered_examples([row], *best)],
            min_support,
        ),
    ]


def test_learned_rules_match_brute_force(spark):
    # Each integer up to 8 gets its own bin, so the histograms preserve every candidate threshold.
    rng = random.Random(0)
    points = [rng.choices(range(1, 9), k=3) for _ in range(1500)]
    rows = [
        (x, y, z, (x > 5 and y <= 3 or z == 1) != (rng.random() < 0.04))
        for x, y, z in points
    ]
    expected = reference_learn_rules(
        [dict(zip([*FEATURES, "label"], row, strict=True)) for row in rows], 10
    )
    examples_df = create_literal_df(
        spark, [*rows, (1, 1, 1, None)], "x long, y long, z long, label boolean"
    )
    assert learn_rules(examples_df, FEATURES, "label", min_support=10) == expected
    assert len(expected) >= 2
