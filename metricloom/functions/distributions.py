"""Tail probabilities of the normal, t, chi-square and F distributions.

These expressions call the special functions of Commons Math, which ships with Spark, through reflection.
Spark treats such calls as non-deterministic, so apply them to test statistics and select the result as a
column before aggregating it. A null argument yields a null p-value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.functions import ColumnOrName, as_column

MIN_P_VALUE = 1e-12


def _tail_probability(class_name: str, method_name: str, *args: Column) -> Column:
    p_value = F.try_reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method_name),
        *(arg.cast("double") for arg in args),
    ).cast("double")
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def normal_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of a z-score."""
    return _tail_probability("Erf", "erfc", F.abs(z) / 2**0.5)


def chi_square_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    return _tail_probability(
        "Gamma", "regularizedGammaQ", as_column(dof) / 2, as_column(statistic) / 2
    )


def f_p_value(
    statistic: ColumnOrName, dof: ColumnOrName, residual_dof: ColumnOrName
) -> Column:
    """Return the upper-tail probability of the F distribution."""
    dof = as_column(dof)
    residual_dof = as_column(residual_dof)
    x = F.try_divide(residual_dof, residual_dof + dof * as_column(statistic))
    return _tail_probability("Beta", "regularizedBeta", x, residual_dof / 2, dof / 2)


def t_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of Student's t; the degrees of freedom may be fractional."""
    return f_p_value(F.pow(t, 2), F.lit(1.0), dof)
