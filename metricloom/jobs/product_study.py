"""Product analytics from the app event log: active users, installs, retention, funnel and channel ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.numbers import safe_divide
from metricloom.functions.periods import period_start
from metricloom.operators.acquisition import (
    INSTALL_FUNNEL,
    first_installs,
    filter_in_app_events,
)
from metricloom.operators.cohorts import retention_by_age
from metricloom.operators.funnels import funnel_conversion, funnel_progress
from metricloom.operators.grids import complete
from metricloom.operators.ranking import with_row_number
from metricloom.runtime import materialize
from metricloom.sources.files import read_table
from metricloom.sources.tables import publish, publish_tables

_STEP_COUNTS = {"viewed": "view_item", "carted": "add_to_cart", "bought": "purchase"}


def analyze_product(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Analyze ``app_events`` by month and return one row per month with the key metrics from each report.

    Writes ``monthly_audience``, ``install_cohorts``, ``install_funnel``, ``channel_ranking`` and
    ``product_overview``. Users are attributed to the month and channel of their first install, and the funnel
    has no time limit on conversion.
    """
    events = read_table(spark, data_dir, "app_events").filter(
        F.col("user_id").isNotNull()
    )
    users = funnel_progress(events, INSTALL_FUNNEL).join(
        first_installs(events).drop("install_ts"), "user_id"
    )
    users = materialize(users.withColumn("month", period_start("install_ts", "month")))
    user_months = materialize(
        filter_in_app_events(events)
        .select("user_id", period_start("ts", "month").alias("ts"))
        .distinct()
    )
    (last_month,) = user_months.agg(F.max("ts")).first()

    mau = user_months.groupBy(F.col("ts").alias("month")).agg(F.count("*").alias("mau"))
    installs = users.groupBy("month").agg(F.count("*").alias("installs"))
    reports = publish_tables(
        output,
        monthly_audience=complete(mau, installs, ["installs"]),
        install_cohorts=retention_by_age(
            user_months,
            "month",
            last_month,
            users.withColumnRenamed("install_ts", "ts"),
        ),
        install_funnel=funnel_conversion(users, INSTALL_FUNNEL, ["month"]),
        channel_ranking=_rank_channels_by_month(users),
    )
    return publish(_build_overview(*reports), output, "product_overview")


def _rank_channels_by_month(users: DataFrame) -> DataFrame:
    channels = (
        users.groupBy("month", "channel")
        .agg(F.count("*").alias("installs"), F.count("purchase_ts").alias("bought"))
        .withColumn("conversion", safe_divide("bought", "installs"))
    )
    return with_row_number(
        channels,
        "channel_rank",
        [F.desc("conversion"), F.desc("installs"), "channel"],
        ["month"],
    )


def _build_overview(
    audience: DataFrame, cohorts: DataFrame, funnel: DataFrame, channels: DataFrame
) -> DataFrame:
    retained = cohorts.filter(F.col("age") == 1).select(
        F.col("cohort").alias("month"), F.col("active").alias("retained")
    )
    step_counts = funnel.groupBy("month").agg(
        *(
            F.max(F.when(F.col("step_name") == step, F.col("users"))).alias(name)
            for name, step in _STEP_COUNTS.items()
        )
    )
    best_channels = channels.filter(F.col("channel_rank") == 1).select(
        "month", F.col("channel").alias("best_channel")
    )
    monthly_metrics = complete(
        complete(audience, retained, ["retained"]), step_counts, list(_STEP_COUNTS)
    )
    return complete(
        monthly_metrics.withColumn("conversion", safe_divide("bought", "installs")),
        best_channels,
    )
