"""Tests for the counting, join and ranking operators against brute-force results on skewed data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from metricloom.operators.counting import RollUp, count_distinct_ids
from metricloom.operators.grids import fill_gaps
from metricloom.operators.joins import spread_join
from metricloom.operators.ranking import (
    exact_quantile,
    top_items,
    compute_value_ranks,
    with_quantile_scores,
)
from metricloom.operators.users import select_segment
from metricloom.runtime import create_literal_df
from tests.comparing import assert_same_rows

IDS = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_distinct_counts_are_exact_for_any_id(spark, id_type):
    rng = random.Random(1)
    rows = [(rng.randrange(6), rng.choice(IDS), rng.choice(IDS)) for _ in range(60)] + [
        (9, None, None)
    ]
    df = create_literal_df(spark, rows, "cell int, a bigint, b bigint").withColumn(
        "a", F.col("a").cast(id_type)
    )

    def expected_counts(group_key):
        groups = {group_key(row[0]) for row in rows}
        return [
            (
                group,
                *(
                    len({row[i] for row in rows if group_key(row[0]) == group} - {None})
                    for i in (1, 2)
                ),
            )
            for group in groups
        ]

    id_cols = {"count_a": "a", "count_b": "b"}
    assert_same_rows(
        count_distinct_ids(df, id_cols, ["cell"]).collect(),
        expected_counts(lambda cell: cell),
    )
    parity_rollup = RollUp(F.array(F.struct((F.col("cell") % 2).alias("parity"))))
    assert_same_rows(
        count_distinct_ids(df, id_cols, ["cell"], parity_rollup).collect(),
        expected_counts(lambda cell: cell % 2),
    )


def test_additive_counts_roll_up_with_single_sum(spark):
    rows = [(0, 1, 1), (0, 2, None), (1, 3, 2), (2, None, None), (None, 4, 3)]
    df = create_literal_df(spark, rows * 2, "cell int, a bigint, b bigint")
    pair_rollup = RollUp(
        F.array(F.struct(F.expr("cell DIV 2").alias("pair"))), additive=["a", "b"]
    )
    counts = count_distinct_ids(df, {"a": "a", "b": "b"}, ["cell"], pair_rollup)
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert_same_rows(counts.collect(), [(0, 3, 2), (1, 0, 0), (None, 1, 1)])


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows share one hot key and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 != 1, F.col("id") % 1000)
    return spark.range(0, 60_000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(0, 1200, 7).select(
        F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_matches_unsalted_join(skewed_facts, lookup, how):
    expected = skewed_facts.join(lookup, "key", how)
    assert Counter(
        spread_join(skewed_facts, lookup, ["key"], how).collect()
    ) == Counter(expected.collect())


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_distributes_hot_key_across_partitions(
    skewed_facts, lookup, settings
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    joined = spread_join(skewed_facts, lookup, ["key"], "left")
    partition_stats = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("label"))
        .collect()
    )
    assert max(partition.rows for partition in partition_stats) < 60_000 / 6


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_is_correct_after_task_retry(skewed_facts, lookup):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise ConnectionError("lost")

    flaky = skewed_facts.coalesce(4).mapInArrow(fail_first_attempt, skewed_facts.schema)
    assert Counter(spread_join(flaky, lookup, ["key"]).collect()) == Counter(
        skewed_facts.join(lookup, "key").collect()
    )


def test_ranks_and_quantiles_are_exact(spark):
    rng = random.Random(2)
    samples = {
        "ties": [rng.choice([0.0, 0.0, -0.0, 1.5, -3.0]) for _ in range(200)],
        "one": [4.0],
    }
    samples[None] = [rng.lognormvariate(0, 5) for _ in range(301)]
    rows = [
        (group, value) for group, values in samples.items() for value in [*values, None]
    ]
    ranks = compute_value_ranks(
        create_literal_df(spark, rows, "group string, value double"), "value", ["group"]
    )

    for row in ranks.collect():
        values = samples[row.group]
        assert (row.rows_below, row.rows, row.rows_total) == (
            sum(value < row.value for value in values),
            values.count(row.value),
            len(values),
        )
    probabilities = (0, 0.25, 0.5, 0.999, 1)
    quantiles = ranks.groupBy("group").agg(
        *(exact_quantile("value", probability) for probability in probabilities)
    )
    assert_same_rows(
        quantiles.collect(),
        [
            (group, *np.quantile(values, probabilities))
            for group, values in samples.items()
        ],
    )


def test_tied_values_get_same_quantile_score(spark):
    frequencies = [1, 1, 1, 2, 2, 3, 3, 4, 5, 10, None]
    scored = with_quantile_scores(
        create_literal_df(spark, zip(frequencies), "frequency bigint"),
        {"score": "frequency"},
    )
    assert [row.score for row in scored.collect()] == [
        1,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        5,
        5,
        None,
    ]


def test_top_items_computes_share_of_grand_total(spark):
    sales = create_literal_df(
        spark, [(item, item // 2) for item in range(200)], "item int, sold int"
    )
    total_sold = sum(item // 2 for item in range(200))
    expected = [
        (198, 99, 1, 99 / total_sold),
        (199, 99, 2, 99 / total_sold),
        (196, 98, 3, 98 / total_sold),
    ]
    assert_same_rows(top_items(sales, "item", "sold", 3).collect(), expected)


def test_fills_leading_interior_and_trailing_gaps(spark):
    counts = create_literal_df(
        spark,
        [("a", 2, 5), ("a", 4, 6), (None, 5, 7)],
        "group string, step int, count int",
    )
    filled = fill_gaps(counts, ["group"], "step", F.lit(1), F.lit(5), F.lit(1)).orderBy(
        "group", "step"
    )
    assert [row["count"] for row in filled.collect()] == [0, 0, 0, 0, 7, 0, 5, 0, 6, 0]


def test_select_segment_applies_inclusion_and_exclusion_filters(spark):
    def create_users_df(*ids):
        return create_literal_df(spark, zip(ids), "user_id bigint")

    segment = select_segment(
        create_users_df(1, 2, 3, 4, 5),
        F.col("user_id") > 1,
        did=[create_users_df(1, 2, 2, 3, 4)],
        did_not=[create_users_df(3, None)],
    )
    assert sorted(row.user_id for row in segment.collect()) == [2, 4]
