"""Filter documents with interpretable rules learned from labeled examples, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.decision_lists import Rule, first_matching_rule, learn_rules
from metricloom.llm.frames import materialize
from metricloom.llm.text_statistics import quality_features, text_statistics

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def learn_quality_rules(
    documents_df: DataFrame, labels_df: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn an ordered list of rules that reject documents similar to those with ``quality`` 0 in ``labels_df``.

    Training uses at most ``max_examples`` labeled ids, sampled by hash. An id with multiple labels is marked
    bad by majority vote; null ids and labels are ignored. Documents that fail the base test are always
    rejected, so they are excluded from training. Returns no rules if there are no bad examples.
    """
    majority_labels_df = (
        labels_df.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.avg("quality") < 0.5).alias("bad"))
    )
    sampled_df = majority_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labeled_df = documents_df.select("doc_id", "text").join(
        F.broadcast(sampled_df), "doc_id"
    )
    stats_df = labeled_df.select(
        "bad", _evaluate_once(text_statistics()).alias("statistics")
    )
    features = quality_features(F.col("statistics"))
    examples_df = (
        stats_df.filter(~_fails_base_test(F.col("statistics")))
        .withColumns(features)
        .drop("statistics")
    )
    return learn_rules(
        materialize(examples_df, "quality-examples"), list(features), "bad"
    )


def apply_quality_rules(documents_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``REPORTED_COUNTS``, ``base_failed``, ``kept`` and the first matching ``rule`` to every row.

    A text fails the base test if it is null, has fewer than ten words, or has over 20% of its words in
    repeated runs. Other rows are kept unless a rule matches. Rows are evaluated independently, without a
    shuffle, so duplicates are preserved. Input columns with the same names as the new ones are overwritten.
    """
    # Store the struct in the first count column temporarily, so no extra name can collide with an input column.
    temp_col_name = REPORTED_COUNTS[0]
    statistics = F.col(temp_col_name)
    base_failed = _fails_base_test(statistics)
    rule = first_matching_rule(rules, quality_features(statistics))
    counts = {name: statistics[name] for name in REPORTED_COUNTS}
    stats_df = documents_df.withColumn(temp_col_name, _evaluate_once(text_statistics()))
    return stats_df.withColumns(
        {
            **counts,
            "base_failed": base_failed,
            "kept": ~base_failed & rule.isNull(),
            "rule": rule,
        }
    )


def _fails_base_test(statistics: Column) -> Column:
    num_words = statistics["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * num_words
    )


def _evaluate_once(column: Column) -> Column:
    """Wrap ``column`` in a generator expression so the optimizer does not inline it into each filter that uses it."""
    return F.explode(F.array(column))
