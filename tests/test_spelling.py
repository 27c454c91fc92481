"""Tests for spelling correction against a brute-force, all-pairs reference implementation."""

import random
from collections import Counter
from string import ascii_lowercase

from pyspark.sql import functions as F

from metricloom.operators.spelling import generate_candidate_pairs, find_repairs
from metricloom.plans.pricing.queries import brand_spelling_repair
from metricloom.runtime import create_literal_df
from metricloom.sources.files import read_table
from tests.comparing import assert_same_rows


def edits(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[j - 1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def get_spelling_corrections(frequencies: dict[str, int]) -> dict[str, str]:
    corrections = {}
    for spelling, frequency in frequencies.items():
        candidates = (
            (edits(spelling, other), -count, other)
            for other, count in frequencies.items()
            if count >= 10 * frequency
        )
        distance, _, target = min(candidates, default=(3, 0, None))
        if distance <= 2:
            corrections[spelling] = target
    return corrections


def test_brand_corrections_match_brute_force(spark, data_dir):
    brands = read_table(spark, data_dir, "cars").select("car_id", "brand").collect()
    spellings = {
        car_id: (brand or "").strip(" ").lower() or None for car_id, brand in brands
    }
    corrections = get_spelling_corrections(Counter(filter(None, spellings.values())))
    expected = [
        (car_id, brand, corrections.get(brand, brand), brand in corrections)
        for car_id, brand in spellings.items()
    ]
    assert_same_rows(brand_spelling_repair(spark, data_dir).collect(), expected)


def test_finds_all_corrections_across_string_lengths(spark):
    rng = random.Random(6)
    alphabet = "abя🙂"
    frequencies = {}
    # Generate random words, each with misspelled variants.
    for length in (1, 2, 3, 8, 22, 23, 24, 25, 26, 27, 60):
        word = "".join(rng.choices(alphabet, k=length))
        for _ in range(25):
            variant = word
            for _ in range(rng.randint(1, 3)):
                pos = rng.choice([0, len(variant), rng.randint(0, len(variant))])
                variant = (
                    variant[:pos]
                    + rng.choice(["", *alphabet])
                    + variant[pos + rng.randint(0, 1) :]
                )
            frequencies[variant or "a"] = rng.choice([1, 1, 1, 1, 2, 10, 11])
        frequencies[word] = 100
    frequency_df = create_literal_df(
        spark, frequencies.items(), "spelling string, frequency bigint"
    )
    assert dict(
        find_repairs(frequency_df, max_edits=2, dominance=10).collect()
    ) == get_spelling_corrections(frequencies)


def test_common_prefix_does_not_cause_all_pairs_comparison(spark):
    rng = random.Random(7)
    # Generate random names, each with one misspelled variant.
    names = [
        "common-start-of-" + "".join(rng.choices(ascii_lowercase, k=14))
        for _ in range(300)
    ]
    typos = {
        name[:pos] + "?" + name[pos + pos % 2 :]: name
        for name in names
        for pos in [rng.randrange(30)]
    }
    rows = [(name, 10) for name in names] + [(typo, 1) for typo in typos]
    frequency_df = create_literal_df(spark, rows, "spelling string, frequency bigint")
    pairs = generate_candidate_pairs(
        frequency_df, max_edits=2, min_target_frequency=10
    ).filter("spelling != target")
    assert pairs.distinct().count() < 2 * len(rows)
    assert (
        dict(
            pairs.filter(F.levenshtein("spelling", "target") <= 2)
            .select("spelling", "target")
            .collect()
        )
        == typos
    )
