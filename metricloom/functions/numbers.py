"""Numeric expressions that return null for undefined results instead of an error or a rounding artifact."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.functions import ColumnOrName, as_column

AGE_EDGES = (18, 25, 35, 45, 55)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast the value to a double, replacing NaN and infinities with null."""
    value = as_column(value).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def constant(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a nested list or dict; ``F.lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bucket_index(
    value: ColumnOrName, boundaries: Sequence, data_type: str = "bigint"
) -> Column:
    """Count the ascending ``boundaries`` that are less than or equal to ``value``, using binary search."""
    boundary_array = constant(list(boundaries), f"array<{data_type}>")
    strides = constant(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) <= as_column(value),
            index + stride,
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def add_up(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of several expressions."""
    return reduce(add, terms)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Aggregate: return the sum of the non-null values, or 0 if there are none."""
    return zero_if_null(F.sum(value))


def varies(value: ColumnOrName) -> Column:
    """Aggregate: return whether there are at least two distinct values.

    Checking the variance is unreliable: merging partial aggregates leaves an error of about 1e-33 for a constant.
    """
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def sample_variance(value: ColumnOrName) -> Column:
    """Aggregate: return the sample variance, exactly 0 for a constant and null for fewer than two values."""
    return F.when(varies(value), F.var_samp(value)).when(F.count(value) > 1, 0.0)


def age_band(age: ColumnOrName, edges: Sequence[int] = AGE_EDGES) -> Column:
    """Bucket an age into ``<18``, ``18-24``, ... ``55+`` without checking plausibility; null stays null."""
    age = as_column(age)
    label = F.when(age < edges[0], f"<{edges[0]}")
    for low, high in pairwise(edges):
        label = label.when(age < high, f"{low}-{high - 1}")
    return label.when(age >= edges[-1], f"{edges[-1]}+")
