"""Data profiling: column statistics, histograms and correlations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from metricloom.functions.numbers import finite_or_null, safe_divide, total, varies
from metricloom.operators.grids import complete
from metricloom.operators.ranking import (
    QUARTILES,
    exact_quantile,
    with_cumulative_counts,
)
from metricloom.runtime import create_literal_df, materialize


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count present, missing and distinct values per ``column_name``, with exact statistics for numeric columns.

    NaN and infinite values count as missing. The input is scanned once and aggregated to counts per column and value.
    """
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")

    def build_value_struct(name: str) -> Column:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        number, text = (
            (finite_or_null(name), null_string)
            if is_numeric
            else (null_double, F.col(name).cast("string"))
        )
        return F.struct(
            F.lit(name).alias("column_name"), number.alias("number"), text.alias("text")
        )

    unpivoted_df = df.select(F.inline(F.array(*map(build_value_struct, columns))))
    counts_df = materialize(
        unpivoted_df.groupBy(*unpivoted_df.columns).agg(F.count("*").alias("rows"))
    )

    number, weight = F.col("number"), F.col("rows")
    is_present = number.isNotNull() | F.col("text").isNotNull()
    mean = safe_divide(F.sum(number * weight), F.sum(F.when(is_present, weight)))
    summary_df = counts_df.groupBy("column_name").agg(
        total(F.when(is_present, weight)).alias("n_present"),
        total(F.when(~is_present, weight)).alias("n_missing"),
        F.count_if(is_present).alias("n_distinct"),
        F.when(varies(number), mean).otherwise(F.min(number)).alias("mean"),
    )
    ranks_df = with_cumulative_counts(
        counts_df.filter(number.isNotNull()), "number", ["column_name"], ["rows"]
    )
    column_means_df = F.broadcast(summary_df.select("column_name", "mean"))
    distribution_df = (
        ranks_df.join(column_means_df, "column_name")
        .groupBy("column_name")
        .agg(
            F.min(number).alias("min_value"),
            *(
                exact_quantile("number", probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(number).alias("max_value"),
            F.sqrt(
                safe_divide(
                    F.sum(weight * F.pow(number - F.col("mean"), 2)), F.sum(weight) - 1
                )
            ).alias("std_dev"),
        )
    )
    count_cols = ["n_present", "n_missing", "n_distinct"]
    column_names_df = create_literal_df(
        df.sparkSession, zip(columns), "column_name string"
    )
    profile_df = complete(
        complete(column_names_df, summary_df, count_cols), distribution_df
    )
    return profile_df.select(
        "column_name",
        *count_cols,
        "min_value",
        *QUARTILES,
        "max_value",
        "mean",
        "std_dev",
    )


def histogram(
    df: DataFrame,
    value_col: str,
    low: float,
    high: float,
    bins: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's ``count`` and ``share`` of non-null values in equal-width bins, including empty bins.

    Bins 1 to ``bins`` cover ``[lower_edge, upper_edge)``, except that the last one also includes ``high``.
    Bin 0 holds values below ``low`` and bin ``bins + 1`` holds values above ``high``.
    """
    value = F.col(value_col).cast("double")
    bucket = F.width_bucket(value, F.lit(float(low)), F.lit(float(high)), F.lit(bins))
    # Assign nulls to a sentinel bin that is never emitted, so all-null groups still appear in the output.
    assigned_bin = (
        F.when(value == high, bins)
        .when(value.isNull(), -1)
        .otherwise(bucket)
        .cast("int")
    )
    counts_df = (
        df.groupBy(*by, assigned_bin.alias("bin"))
        .agg(F.count(value).alias("count"))
        .groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("all"),
        )
    )
    bin_index = F.col("bin")
    count = F.coalesce(F.try_element_at("counts", bin_index), F.lit(0))
    return counts_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins + 1)))
    ).select(
        *by,
        bin_index,
        F.when(bin_index > 0, low + (bin_index - 1) * float(high - low) / bins).alias(
            "lower_edge"
        ),
        F.when(bin_index <= bins, low + bin_index * float(high - low) / bins).alias(
            "upper_edge"
        ),
        count.alias("count"),
        safe_divide(count, "all").alias("share"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered column pair ``(x, y)``, over the ``n`` rows where both are finite."""
    pairs = list(combinations_with_replacement(columns, 2))
    pair_values = F.array(
        *(
            F.struct(
                F.lit(pair_id).alias("pair"), F.col(x).alias("a"), F.col(y).alias("b")
            )
            for pair_id, (x, y) in enumerate(pairs)
        )
    )
    r = safe_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    correlations_df = (
        df.select(*(finite_or_null(name).alias(name) for name in columns))
        .select(F.inline(pair_values))
        .dropna()
        .groupBy("pair")
        .agg(F.count("*").alias("n"), F.when(varies("a") & varies("b"), r).alias("r"))
    )
    ordered_pairs = {
        (pair_id, *names)
        for pair_id, (x, y) in enumerate(pairs)
        for names in ((x, y), (y, x))
    }
    grid_df = create_literal_df(
        df.sparkSession, sorted(ordered_pairs), "pair int, x string, y string"
    )
    clipped_r = F.when(
        (F.col("x") == F.col("y")) | (F.abs("r") > 1), F.signum("r")
    ).otherwise(F.col("r"))
    return complete(grid_df, correlations_df, ["n"]).select(
        "x", "y", "n", clipped_r.alias("r")
    )
