"""Test text statistics against brute force, and learned rules against known ground-truth rules."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from metricloom.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from metricloom.llm.frames import materialize, hash_uniform
from metricloom.llm.quality import (
    REPORTED_COUNTS,
    apply_quality_rules,
    learn_quality_rules,
)
from metricloom.llm.text_statistics import quality_features, text_statistics
from metricloom.runtime import create_literal_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
    with_edge_case_rows,
    words_of,
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
        not failed,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(
            rng.choices(["a ", "A ", "a\n", "\n", "#\r\n", " "], k=rng.randrange(60))
        )
        for _ in range(150)
    ]
    boundary_texts = [
        f"v w x y z {generate_text(size, size)} v w x y z" for size in (39, 40)
    ]
    rows = with_edge_case_rows(
        enumerate(
            [
                *random_texts,
                *boundary_texts,
                generate_text(1, 9),
                generate_text(1, 10),
                f"{generate_text(2, 30_000)} " * 2,
            ]
        )
    )
    result = apply_quality_rules(
        with_conflicting_columns(create_corpus_df(spark, rows)).withColumn(
            "kept", F.lit("replaced")
        ),
        [],
    )
    assert not uses_python_worker(result)
    result = result.collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert tuple(
            row[name] for name in (*REPORTED_COUNTS, "base_failed", "kept")
        ) == reference_quality_metrics(row.text)
        assert all(row[name] == name for name in CONFLICTING_COLUMNS)


def test_features_match_hand_computed_values(spark):
    features = quality_features(text_statistics(F.lit("No no no!\n42 42\n42 42")))
    assert spark.range(1).withColumns(features).drop("id").first().asDict() == {
        "n_words": 7,
        "mean_word_length": 15 / 7,
        "symbol_share": 0,
        "capital_share": 1 / 15,
        "digit_share": 8 / 15,
        "exclamations_per_word": 1 / 7,
        "duplicate_lines_per_word": 1 / 7,
        "doubled_word_share": 3 / 7,
        "repeated_word_share": 0,
    }


def test_recovers_decision_list_with_conjunction_from_noisy_labels(spark):
    points_df = spark.range(8000).withColumns(
        {name: hash_uniform(F.lit(name), "id") for name in ("x", "y", "z", "noise")}
    )
    points_df = points_df.withColumn(
        "truth", F.expr("x > 0.5 AND y <= 0.3 OR z <= 0.1")
    )
    train_df = points_df.filter("id < 4000").withColumn(
        "label", F.expr("truth != (noise < 0.03)")
    )
    rules = learn_rules(
        materialize(train_df, "examples"), ["x", "y", "z"], "label", min_support=20
    )
    predicted = first_matching_rule(
        rules, {name: F.col(name) for name in "xyz"}
    ).isNotNull()
    assert (
        points_df.filter("id >= 4000").filter(predicted != F.col("truth")).count() < 80
    )
    assert len(rules) <= 4 and any(
        {"x", "y"} <= {condition.feature for condition in rule.conditions}
        for rule in rules
    )


def test_first_matching_rule_returns_name_and_null_never_matches(spark):
    rules = [
        Rule((Condition("x", True, 5), Condition("x", False, 7))),
        Rule((Condition("x", True, 1),)),
    ]
    values_df = create_literal_df(spark, [(7,), (8,), (1,), (None,)], "x int")
    actual = values_df.select(first_matching_rule(rules, {"x": F.col("x")})).collect()
    assert [name for (name,) in actual] == ["x > 5 and x <= 7", "x > 1", None, None]


def test_rules_learned_from_partial_labels_keep_only_clean_texts(spark):
    # Deliberately corrupt some texts by inserting symbols or converting them to uppercase.
    corruptions = {0: lambda text: text.replace(" ", "## "), 1: str.upper}
    rows = [
        (doc_id, corruptions.get(doc_id % 6, str)(generate_text(doc_id, 20 + doc_id)))
        for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 6 > 1)) for doc_id in range(150)] + [
        (2, 0),
        (2, 1),
        (3, None),
        (None, 0),
        (999, 0),
    ]
    documents_df = create_corpus_df(spark, rows)
    rules = learn_quality_rules(
        documents_df,
        create_literal_df(spark, labels, "doc_id long, quality int"),
        max_examples=120,
    )
    accepted_rows = apply_quality_rules(documents_df, rules).filter("kept").collect()
    assert len(rules) == 2
    assert {row.doc_id for row in accepted_rows} == {
        doc_id for doc_id in range(240) if doc_id % 6 > 1
    }


def test_learns_no_rules_without_low_quality_examples(spark):
    labels_df = create_literal_df(spark, [(1, 1)], "doc_id long, quality int")
    assert (
        learn_quality_rules(
            create_corpus_df(spark, [(1, generate_text(1, 50))]), labels_df
        )
        == []
    )
