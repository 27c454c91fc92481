"""Exact ranks, quantiles and top-k lists that never sort a whole group in one task.

Running totals use range partitioning: approximate quantiles split the values into ranges of similar
size, each range is sorted independently, and the totals of the preceding ranges are added as
offsets. The boundaries only affect load balancing, so the results are exact.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.numbers import add_up, zero_if_null, safe_divide
from metricloom.operators.joins import spread_join
from metricloom.runtime import materialize, get_parallelism

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_MAX_RANGES = 10_000


def with_value_range(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``value_range``, an ascending index of roughly equal-frequency buckets of a non-null numeric column.

    ``df`` should be materialized, because finding the boundaries takes an extra scan.
    """
    num_ranges = min(get_parallelism(df.sparkSession), _MAX_RANGES)
    boundaries = df.approxQuantile(
        value_col, [i / num_ranges for i in range(1, num_ranges + 1)], 0.25 / num_ranges
    )
    # Always split at zero, because Bucketizer needs at least two buckets even for empty input.
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="value_range"
    ).transform(df)
    return bucketed_df.withColumn("value_range", F.col("value_range").cast("int"))


def compute_value_ranks(
    df: DataFrame, value_col: str, by: Sequence[str] = (), **subsets: Column
) -> DataFrame:
    """Return one row per group and distinct non-null value, with cumulative counts in ascending order.

    ``rows`` counts the rows with that value, ``rows_below`` those with a smaller value and
    ``rows_total`` all non-null rows in the group. Each condition in ``subsets`` adds the same three
    columns, named after its keyword, for the matching rows. Values must not be NaN.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*by, value_col)
    counts = counts.agg(
        F.count("*").alias("rows"),
        *(F.count_if(condition).alias(name) for name, condition in subsets.items()),
    )
    return with_cumulative_counts(
        materialize(counts), value_col, by, ["rows", *subsets]
    )


def with_cumulative_counts(
    counts_df: DataFrame, value_col: str, by: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_below`` and ``<weight>_total`` to a materialized DataFrame with one row per group and value."""
    bucketed_df = with_value_range(counts_df, value_col).withColumn(
        "_group", F.struct(F.lit(0), *by)
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_ranges = preceding_rows.partitionBy("_group").orderBy("value_range")
    preceding_values = preceding_rows.partitionBy("_group", "value_range").orderBy(
        value_col
    )

    range_totals_df = bucketed_df.groupBy("_group", "value_range").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    offsets_df = range_totals_df.select(
        "_group",
        "value_range",
        *(
            zero_if_null(F.sum(name).over(preceding_ranges)).alias(f"{name}_below")
            for name in weight_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy("_group")).alias(f"{name}_total")
            for name in weight_cols
        ),
    )
    counts_below = {
        f"{name}_below": F.col(f"{name}_below")
        + zero_if_null(F.sum(name).over(preceding_values))
        for name in weight_cols
    }
    return (
        bucketed_df.join(offsets_df, ["_group", "value_range"])
        .withColumns(counts_below)
        .drop("_group")
    )


def with_dense_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the descending dense rank of ``value_col`` as ``output_col``; null values get a null rank.

    ``df`` should be materialized, because it is scanned several times.
    """
    distinct_df = materialize(
        df.select(value_col).dropna().distinct().withColumn("_levels", F.lit(1))
    )
    rank = (F.col("_levels_total") - F.col("_levels_below")).alias(output_col)
    ranks_df = with_cumulative_counts(distinct_df, value_col, (), ["_levels"]).select(
        value_col, rank
    )
    return spread_join(df, ranks_df, [value_col], "left").select(
        *df.columns, output_col
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``; null keys form their own groups.

    Unlike the value-based ranks, this can sort by several columns of any type, using Spark's range partitioning.
    """
    partitioned_df = df.repartitionByRange(
        get_parallelism(df.sparkSession), *by, *order_by
    )
    partitioned_df = materialize(
        partitioned_df.withColumns(
            {"_group": F.struct(F.lit(0), *by), "_range": F.spark_partition_id()}
        )
    )
    partition_cols = ["_group", "_range"]
    offset = F.sum("count").over(
        Window.partitionBy("_group").orderBy("_range")
    ) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy(partition_cols)
        .count()
        .select(*partition_cols, offset.alias("_ahead"))
    )
    row_number = F.col("_ahead") + F.row_number().over(
        Window.partitionBy(partition_cols).orderBy(*order_by)
    )
    return partitioned_df.join(offsets_df, partition_cols).select(
        *df.columns, row_number.alias(output_col)
    )


def make_monotonic(
    ranks_df: DataFrame, value_col: str, raised: str, lowered: str
) -> DataFrame:
    """Make two columns of an ungrouped ``compute_value_ranks`` result non-decreasing in ``value_col``.

    ``raised`` becomes its cumulative maximum in ascending value order, and ``lowered`` its cumulative
    minimum in descending value order.
    """
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    range_extrema_df = ranks_df.groupBy("value_range").agg(
        F.max(raised).alias(raised), F.min(lowered).alias(lowered)
    )
    bounds_df = range_extrema_df.select(
        "value_range",
        F.max(raised).over(preceding_rows.orderBy("value_range")).alias("_floor"),
        F.min(lowered)
        .over(preceding_rows.orderBy(F.desc("value_range")))
        .alias("_ceiling"),
    )
    range_window = Window.partitionBy("value_range")
    monotonic_cols = {
        raised: F.greatest(
            "_floor", F.max(raised).over(range_window.orderBy(value_col))
        ),
        lowered: F.least(
            "_ceiling", F.min(lowered).over(range_window.orderBy(F.desc(value_col)))
        ),
    }
    return (
        ranks_df.join(bounds_df, "value_range")
        .withColumns(monotonic_cols)
        .drop("_floor", "_ceiling")
    )


def exact_quantile(value_col: str, probability: float) -> Column:
    """Aggregate a ``compute_value_ranks`` result to the linearly interpolated value at ``probability * (n - 1)``."""
    position = probability * (F.col("rows_total") - 1)
    low = F.max(F.when(F.col("rows_below") <= F.floor(position), F.col(value_col)))
    high = F.max(F.when(F.col("rows_below") <= F.ceil(position), F.col(value_col)))
    return low + F.max(position - F.floor(position)) * (high - low)


def with_quantile_scores(
    df: DataFrame, score_cols: Mapping[str, str], bins: int = 5
) -> DataFrame:
    """Add quantile scores from 1 to ``bins``; ``score_cols`` maps each output column to its input column.

    A value scores ``1 + floor(bins * b / n)`` if ``b`` of the column's ``n`` values are smaller, so
    ties get the same score. Nulls get a null score. ``df`` is scanned twice: once to collect the few
    score thresholds, and once to compare values against them, which avoids a join.
    """
    ranks_df = compute_value_ranks(
        df.unpivot([], list(score_cols.values()), "column", "value"),
        "value",
        ["column"],
    )
    bin_index = F.call_function("div", bins * F.col("rows_below"), F.col("rows_total"))
    thresholds_df = ranks_df.groupBy("column").agg(
        F.array(
            *(F.min(F.when(bin_index >= i, F.col("value"))) for i in range(1, bins))
        )
    )
    thresholds = dict(thresholds_df.collect())

    def compute_score(column: str) -> Column:
        indicators = [
            (F.col(column) >= cutoff).cast("int")
            for cutoff in thresholds.get(column, ())
            if cutoff is not None
        ]
        return F.when(F.col(column).isNotNull(), add_up([F.lit(1), *indicators]))

    return df.withColumns(
        {
            output_col: compute_score(input_col)
            for output_col, input_col in score_cols.items()
        }
    )


def top_items(
    df: DataFrame, item_col: str, metric_col: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top ``k`` items by ``metric_col``, with their ``rank`` and ``share`` of the group total.

    ``df`` must have one row per group and item; ties are broken by ascending item. Items are ranked
    within hash buckets first, so only each bucket's top ``k`` reach the group's final single-task sort.
    """
    order_by = [F.desc(metric_col), F.asc(item_col)]
    bucket_window = Window.partitionBy(
        *by, F.pmod(F.xxhash64(item_col), F.lit(get_parallelism(df.sparkSession)))
    )
    group_window = Window.partitionBy(*by)
    group_total = F.sum(F.when(F.col("_heat_rank") == 1, F.col("_heat_total"))).over(
        group_window
    )
    return (
        df.withColumn(
            "_heat_rank", F.row_number().over(bucket_window.orderBy(*order_by))
        )
        .withColumn("_heat_total", F.sum(metric_col).over(bucket_window))
        .filter(F.col("_heat_rank") <= k)
        .withColumn("share", safe_divide(metric_col, group_total))
        .withColumn(
            "rank", F.row_number().over(group_window.orderBy(*order_by)).cast("bigint")
        )
        .filter(F.col("rank") <= k)
        .select(*df.columns, "rank", "share")
    )
