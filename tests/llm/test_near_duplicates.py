"""Test near-duplicate grouping against a brute-force pairwise comparison of shingle sets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from metricloom.llm.link_search import LinkSearch
from metricloom.llm.minhash import SimilarityConfig
from metricloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from metricloom.llm.shipping import distribute_package
from metricloom.runtime import create_literal_df, materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    words_of,
)


def extract_shingles(text: str | None) -> set:
    words = words_of(text, lower=True)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_duplicate_groups(rows: list) -> Counter:
    sets, groups = [extract_shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            groups[a] != groups[b]
            and sets[a]
            and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    min_id_by_group = {}
    for doc_id, group in sorted(
        (doc_id, group)
        for (doc_id, _), group in zip(rows, groups)
        if doc_id is not None
    ):
        min_id_by_group.setdefault(group, doc_id)
    annotated_rows = zip(rows, sets, map(min_id_by_group.get, groups))
    return Counter(
        (doc_id, len(shingles), min_id, min_id == doc_id)
        for (doc_id, _), shingles, min_id in annotated_rows
    )


def generate_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_sketches_estimate_similarity_and_accept_pairs_at_threshold():
    config = SimilarityConfig()

    def compute_distances(n_words: int) -> np.ndarray:
        texts = [
            generate_numbered_words(f"t{pair}-", 0, end)
            for pair in range(300)
            for end in (104, n_words)
        ]
        shingles, offsets = config.shingle_sets(pa.array(texts))
        sketches = config.odd_sketches(config.sample(shingles, offsets[:-1])).view(
            np.uint64
        )
        return np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)

    estimates = 1 + 1024 / (4 * 512) * np.log(1 - 2 * compute_distances(99) / 1024)
    assert abs(estimates.mean() - 0.95) < 0.003 and estimates.std() < 0.012
    assert (
        compute_distances(79).max() <= config.max_distance < compute_distances(44).min()
    )


def test_groups_match_brute_force(spark, no_broadcast):
    original = generate_text(500, 150)
    passage = generate_text(501, 60)
    texts = [generate_text(seed, 40) for seed in range(20)]
    texts += [original] * 150 + [
        apply_random_edits(original, seed, 1 + seed % 6) for seed in range(100)
    ]
    texts += [
        f"{passage} {generate_text(600 + seed // 2, 14)} end{seed}"
        for seed in range(80)
    ]
    texts += [f"{passage} {generate_text(700 + seed, 5 + seed)}" for seed in range(30)]
    texts += [
        generate_numbered_words("chain", start, start + 60)
        for start in range(0, 140, 7)
    ]
    texts += [
        generate_numbered_words("on", 0, 104),
        generate_numbered_words("on", 0, 79),
        generate_numbered_words("under", 0, 104),
        generate_numbered_words("under", 0, 78),
    ]
    texts += [
        "Few  WORDS",
        "few\twords",
        "few words more",
        "É",
        "é",
        generate_text(502, 30_000),
        generate_text(502, 29_000),
    ]
    rows = with_edge_case_rows(
        zip(random.Random(0).sample(range(1000), len(texts)), texts)
    )
    rows.append((None, original.upper()))
    actual = group_near_duplicates(
        with_conflicting_columns(create_corpus_df(spark, rows)), tile=4
    ).collect()
    assert Counter(map(tuple, actual)) == reference_duplicate_groups(rows)


def test_large_bucket_prunes_only_texts_that_cannot_reach_threshold(spark):
    # Each text has the passage's 75 shingles plus a number of unique shingles equal to its node id.
    texts = [
        (
            n_unique,
            f"{generate_numbered_words('passage', 0, 79)} {generate_numbered_words(f'own{n_unique}-', 0, n_unique)}",
        )
        for n_unique in (0, 25, 26, 200)
    ]
    candidates_df = create_literal_df(spark, texts, "node long, text string")
    members_df = candidates_df.selectExpr(
        "0 AS bucket", "node", "75 + node AS n_shingles", "75 AS shortest"
    )
    distribute_package(spark)
    pruned_df = LinkSearch(
        candidates_df, members_df, SimilarityConfig(), materialize
    ).misfits(members_df)
    assert {row.node for row in pruned_df.collect()} == {26, 200}


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    rows = [
        (7, text),
        (3, apply_random_edits(text, 0, 1)),
        (3, apply_random_edits(text, 0, 1)),
        (None, text),
        (None, other_text),
        (None, other_text),
    ]
    documents_df = with_conflicting_columns(
        create_corpus_df(spark, [*rows, (8, None), (9, None)])
    )
    deduplicated = drop_near_duplicates(documents_df)
    assert deduplicated.columns == documents_df.columns
    deduplicated = deduplicated.collect()
    assert Counter(row[:2] for row in deduplicated) == Counter(
        [rows[1], (None, other_text), (8, None), (9, None)]
    )
    assert all(
        row[name] == name for row in deduplicated for name in CONFLICTING_COLUMNS
    )
