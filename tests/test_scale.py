"""Tests for the query plan properties that determine scalability on a cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from metricloom.functions.periods import period_start
from metricloom.operators import joins
from metricloom.operators.cohorts import retention_by_age, retention_from_histories
from metricloom.operators.ranking import with_dense_rank
from metricloom.plans.catalog import discover_queries
from metricloom.runtime import materialize
from metricloom.sources.files import read_table
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.measuring import measure_execution

QUERIES = discover_queries()


def get_query_plan(spark, name: str, data_dir: str, capsys) -> str:
    QUERIES[name](spark, data_dir).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "aa_resplit_replicates",
        "anomaly_iqr",
        "arm_balance_check",
        "assign_split",
        "car_correlations",
        "experiment_daily_progress",
        "experiment_independence_check",
        "feed_retention_by_channel",
        "parse_event_props",
        "purchase_funnel",
        "rolling_active_users",
        "top_products",
    ],
)
def test_plans_avoid_cartesian_joins_and_python_udfs(spark, sample_dir, name, capsys):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas",
        get_query_plan(spark, name, sample_dir, capsys),
    )


@pytest.mark.parametrize(
    "name", ["cohort_revenue", "feed_metrics", "monthly_installs", "top_posts"]
)
def test_query_computes_all_metrics_in_single_scan(spark, sample_dir, name, capsys):
    assert get_query_plan(spark, name, sample_dir, capsys).count("ReadSchema") == 1


@pytest.mark.usefixtures("no_broadcast")
def test_funnel_reads_events_with_one_pruned_scan_and_one_probe(
    spark, sample_dir, tmp_path
):
    stats = measure_execution(
        spark, lambda: QUERIES["purchase_funnel"](spark, sample_dir).collect(), tmp_path
    )
    scans = [scan for scan in stats.scans if "app_events" in scan["Location"]]
    assert len(scans) == 2 and all(
        "event_type," in scan["PushedFilters"] for scan in scans
    )
    columns = {
        column for scan in scans for column in re.findall(r"(\w+):", scan["ReadSchema"])
    }
    assert columns == {"ts", "user_id", "event_type"}


@pytest.mark.parametrize(
    "name",
    [
        "attribute_purchases",
        "enrich_feed_actions",
        "experiment_unit_metrics",
        "purchase_funnel",
        "top_products",
    ],
)
@pytest.mark.usefixtures("no_broadcast")
def test_salting_preserves_results(spark, awkward_dir, name, monkeypatch, settings):
    monkeypatch.setattr(joins, "_PROBE_FRACTION", 1.0)
    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    assert_matches_reference_sql(spark, QUERIES[name], awkward_dir)


@pytest.mark.usefixtures("no_broadcast")
def test_dense_rank_is_exact_and_sends_one_row_per_range_to_single_partition(
    spark, capsys
):
    score_expr = "CASE WHEN id % 3 = 0 THEN 0D WHEN id % 50 > 0 THEN (id % 700 - 200) / 7 END AS score"
    ranked_df = with_dense_rank(
        spark.range(6000).selectExpr("id", score_expr), "score", "place"
    )
    ranked_df.explain()
    (exchange_input,) = re.findall(
        r"Exchange SinglePartition.*\n(.*)", capsys.readouterr().out
    )
    assert (
        re.search(r"HashAggregate\(keys=.*value_range", exchange_input)
        and "score" not in exchange_input
    )
    rows = ranked_df.collect()
    scores_desc = sorted({row.score for row in rows} - {None}, reverse=True)
    expected_ranks = {value: rank for rank, value in enumerate(scores_desc, 1)}
    assert len(rows) == 6000 and all(
        row.place == expected_ranks.get(row.score) for row in rows
    )


def test_retention_from_materialized_histories_avoids_shuffle_by_user(
    spark, awkward_dir, capsys
):
    orders = read_table(spark, awkward_dir, "purchases").dropna(subset="user_id")
    last_day = date(2024, 6, 30)
    buyers = materialize(
        orders.groupBy("user_id").agg(
            F.collect_set(period_start("ts", "month")).alias("months")
        )
    )
    retention = retention_from_histories(buyers, "months", "month", last_day)
    retention.explain()
    assert "hashpartitioning(user_id" not in capsys.readouterr().out
    assert_same_rows(
        retention.collect(), retention_by_age(orders, "month", last_day).collect()
    )
