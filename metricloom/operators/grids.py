"""Densify results by adding rows for missing periods and empty groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions import ColumnOrName, as_column
from metricloom.functions.numbers import zero_if_null


def complete(
    grid: DataFrame, figures: DataFrame, zeros: Sequence[str] = ()
) -> DataFrame:
    """Left join ``figures`` to ``grid`` on their shared columns, filling nulls in the ``zeros`` columns with 0."""
    join_keys = [name for name in grid.columns if name in figures.columns]
    return grid.join(figures, join_keys, "left").withColumns(
        {name: zero_if_null(name) for name in zeros}
    )


def fill_gaps(
    figures: DataFrame,
    by: Sequence[str],
    axis: str,
    first: Column,
    last: Column,
    step: Column,
) -> DataFrame:
    """Add zero-filled rows so each group has a row at every ``step`` of ``axis`` from ``first`` to ``last``.

    ``figures`` must have at most one row per group and position, all within those bounds, which may
    depend on the ``by`` columns. Each row is exploded to fill the gap after it, so the input is evaluated
    once and a group's size is bounded by the length of the axis.
    """
    window = Window.partitionBy(*by).orderBy(axis)
    value_cols = [name for name in figures.columns if name not in (*by, axis)]
    ranges_df = figures.withColumns(
        {
            "_from": F.when(F.row_number().over(window) == 1, first).otherwise(
                F.col(axis)
            ),
            "_to": F.coalesce(F.lead(axis).over(window) - step, last),
        }
    )
    exploded_df = ranges_df.withColumn(
        "_position", F.explode(F.sequence("_from", "_to", step))
    )
    is_observed = F.col("_position") == F.col(axis)
    return exploded_df.select(
        *by,
        F.col("_position").alias(axis),
        *(
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in value_cols
        ),
    )


def dimension_structs(
    dimensions: Mapping[str, ColumnOrName], keep: Sequence[str] = ()
) -> Column:
    """Return an array with one ``(keep..., dimension, dimension_value)`` struct per dimension.

    ``dimensions`` maps each reported dimension name to the column that holds its value.
    """
    structs = (
        F.struct(
            *keep,
            F.lit(name).alias("dimension"),
            as_column(column).alias("dimension_value"),
        )
        for name, column in dimensions.items()
    )
    return F.array(*structs)
