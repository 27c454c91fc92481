"""Purchase analysis job: compute sales metrics, cohort retention and RFM segments from order files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.periods import DAY, in_time_range, period_start
from metricloom.jobs.orders import read_order_files
from metricloom.operators.cohorts import retention_from_histories
from metricloom.operators.purchases import filter_completed_orders, summarize_purchases
from metricloom.operators.rfm import cluster_buyers, compute_rfm_values, with_segments
from metricloom.runtime import materialize
from metricloom.sources.schemas import validate_table_schema
from metricloom.sources.tables import publish, publish_tables


def analyze_purchases(
    spark: SparkSession, input_path: str, as_of: date, output_path: str
) -> DataFrame:
    """Analyse the orders placed before ``as_of`` in a folder of CSV files; return the overview by cohort and segment.

    Writes ``parsed_orders``, ``orders_set_aside``, ``purchase_summary``, ``cohort_retention``,
    ``rfm_segments`` and ``purchase_overview``. Orders without a user ID count as sales, but are excluded
    from the buyer-level analyses.
    """
    reject_reason = F.col("reject_reason")
    orders = publish(
        read_order_files(spark, input_path, no_user=F.col("user_id").isNull()),
        output_path,
        "parsed_orders",
    )
    placed_orders = orders.filter(
        ~reject_reason.eqNullSafe("unreadable") & in_time_range("ts", end=as_of)
    )
    # Segments, cohorts and the overview share one per-buyer aggregate, so the orders are shuffled by user only once.
    active_months = F.collect_set(period_start("ts", "month")).alias("months")
    buyers = with_segments(
        materialize(
            compute_rfm_values(
                filter_completed_orders(placed_orders), as_of, active_months
            )
        )
    )
    overview, *_ = publish_tables(
        output_path,
        purchase_overview=_build_overview(buyers),
        rfm_segments=buyers.drop("months"),
        cohort_retention=retention_from_histories(
            buyers, "months", "month", as_of - DAY
        ),
        purchase_summary=summarize_purchases(placed_orders),
        orders_set_aside=orders.filter(reject_reason.isNotNull()),
    )
    return overview


def learn_buyer_clusters(
    orders: DataFrame, as_of: date, output_path: str, k: int = 5
) -> DataFrame:
    """Cluster buyers by their RFM values. Writes ``buyer_clusters`` and ``cluster_centres`` (with cluster sizes)."""
    assignments, centroids = cluster_buyers(
        filter_completed_orders(validate_table_schema(orders, "purchases")), as_of, k
    )
    published_assignments, _ = publish_tables(
        output_path, buyer_clusters=assignments, cluster_centres=centroids
    )
    return published_assignments


def _build_overview(buyers: DataFrame) -> DataFrame:
    cohort = F.array_min("months")
    return buyers.groupBy(cohort.alias("cohort"), "segment").agg(
        F.count("*").alias("users"),
        F.sum("frequency").alias("orders"),
        F.sum("monetary_cents").alias("revenue_cents"),
        F.count_if(F.col("frequency") == 1).alias("one_time_buyers"),
        F.count_if(F.array_contains("months", F.add_months(cohort, 1))).alias(
            "retained_next_month"
        ),
    )
