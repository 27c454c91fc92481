"""Linear regression on a numeric target: fitting, scoring, model comparison and feature selection."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.functions.distributions import f_p_value, t_p_value
from metricloom.functions.numbers import (
    add_up,
    constant,
    finite_or_null,
    zero_if_null,
    safe_divide,
    varies,
)
from metricloom.operators.absorbing import INTERCEPT_SYSTEM, AbsorbedEffects
from metricloom.operators.joins import spread_join
from metricloom.operators.moments import LeastSquaresFit, Moments, Term
from metricloom.operators.ranking import with_quantile_scores, with_row_number
from metricloom.operators.significance import ALPHA
from metricloom.runtime import create_literal_df, materialize

INTERCEPT = Term("intercept")

_MAX_FINITE_VIF_R2 = 1 - 1e-9
_PIVOT_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """The intercept and numeric feature coefficients. Categorical coefficients stay in DataFrames; see ``predict``."""

    coefficients: dict[Term, float]

    @classmethod
    def of(cls, fit: LeastSquaresFit) -> "LinearModel":
        """Build a model from a fit. A model fitted on no rows has no coefficients and predicts null."""
        return cls(
            dict(zip([INTERCEPT, *fit.terms], [fit.intercept, *fit.slopes.tolist()]))
            if fit.n
            else {}
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "LinearModel":
        """Load the non-categorical terms from a DataFrame with ``feature``, ``level`` and ``coefficient``."""
        rows = df.filter(F.isnull("level")).select("feature", "coefficient").collect()
        return cls({Term(feature): coefficient for feature, coefficient in rows})

    def prediction(self) -> Column:
        """Return the prediction as a column expression."""
        terms = sorted(self.coefficients.items())
        contributions = [
            F.lit(weight) if term == INTERCEPT else weight * F.col(term.feature)
            for term, weight in terms
        ]
        return add_up(contributions) if contributions else F.lit(None).cast("double")


def predict(
    df: DataFrame,
    coefficients: DataFrame,
    categorical_cols: Sequence[str],
    output_col: str = "predicted",
) -> DataFrame:
    """Add predictions using a materialized table of ``feature``, ``level`` and ``coefficient``.

    Level effects are joined in, so ``categorical_cols`` can have any cardinality. Unseen levels contribute zero.
    """
    scored_df = df.withColumn(
        output_col, LinearModel.from_table(coefficients).prediction()
    )
    for feature in categorical_cols:
        effects_df = coefficients.filter(F.col("feature") == feature)
        effects_df = effects_df.select(
            F.col("level").alias(feature), F.col("coefficient").alias("_effect")
        )
        joined_df = spread_join(scored_df, effects_df, [feature], "left")
        scored_df = joined_df.withColumn(
            output_col, F.col(output_col) + zero_if_null("_effect")
        ).drop("_effect")
    return scored_df


def filter_complete_cases(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep rows where all ``numeric_cols`` are finite and all ``categorical_cols`` are non-null."""
    for name in numeric_cols:
        df = df.filter(F.col(name).isNotNull() & finite_or_null(name).isNotNull())
    return df.dropna(subset=list(categorical_cols)) if categorical_cols else df


def encode_features(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``features``: the numeric columns, then the one-hot encoded categoricals, each without its first level by name.

    The vector is sparse: a struct of ``size``, ascending ``indices`` and ``values`` that stores only the numeric columns
    and active indicators, so row size does not grow with cardinality. See ``as_dense_array`` and ``as_ml_vector``.
    Also returns the layout: each term with its 0-based ``position``, which is null for an ``omitted`` level.
    """
    levels_df = df.unpivot([], list(categorical_cols), "feature", "level").distinct()
    levels_df = materialize(
        with_row_number(levels_df, "number", ["level"], ["feature"])
    )
    cardinalities = dict(levels_df.groupBy("feature").count().collect())

    encoded_df = df.withColumn(
        "_indices", constant(list(range(len(numeric_cols))), "array<int>")
    )
    vector_size = len(numeric_cols)
    layout_df = create_literal_df(
        df.sparkSession, enumerate(numeric_cols), "position int, term string"
    )
    for name in categorical_cols:
        position = F.when(F.col("number") > 1, F.col("number") + vector_size - 2).cast(
            "int"
        )
        positions_df = (
            levels_df.filter(F.col("feature") == name)
            .select("level", position)
            .toDF(name, "_position")
        )
        indices = F.array_compact(F.array_append("_indices", F.col("_position")))
        encoded_df = (
            spread_join(encoded_df, positions_df, [name])
            .withColumn("_indices", indices)
            .drop("_position")
        )
        layout_df = layout_df.union(
            positions_df.select("_position", F.concat(F.lit(f"{name}="), name))
        )
        vector_size += cardinalities.get(name, 1) - 1
    ones = F.array_repeat(F.lit(1.0), F.size("_indices") - len(numeric_cols))
    values = F.concat(F.array(*numeric_cols).cast("array<double>"), ones)
    features = F.struct(
        F.lit(vector_size).alias("size"),
        F.col("_indices").alias("indices"),
        values.alias("values"),
    )
    return encoded_df.select(
        *df.columns, features.alias("features")
    ), layout_df.withColumn("omitted", F.isnull("position"))


def as_dense_array(vector_col: str) -> Column:
    """Convert a sparse vector from ``encode_features`` to a dense array."""
    entries = F.map_from_arrays(
        F.col(vector_col)["indices"], F.col(vector_col)["values"]
    )
    zeros = F.array_repeat(F.lit(0.0), F.col(vector_col)["size"])

    def densify(value_map: Column) -> Column:
        return F.transform(
            zeros,
            lambda zero, position: F.coalesce(
                F.try_element_at(value_map, position), zero
            ),
        )

    return F.transform(F.array(entries), densify)[0]


def as_ml_vector(vector_col: str) -> Column:
    """Convert a sparse vector from ``encode_features`` to an MLlib vector without using Python workers."""
    udt_struct = F.struct(F.col(vector_col).withField("type", F.lit(0)).alias("vector"))
    return F.from_json(F.to_json(udt_struct), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def coefficient_table(
    spark: SparkSession,
    moments: Moments,
    target: str,
    features: Sequence[str],
    every_error: bool = True,
) -> DataFrame:
    """Return each term's ``coefficient``, standard error and t-test, with each categorical's first level as reference.

    ``std_error``, ``t_stat`` and ``p_value`` are null if the terms are collinear or the fit has no residual error.
    When several categoricals are absorbed, the standard errors of their levels and of the intercept require solving
    one linear system per level outside the highest-cardinality categorical, which can cost far more than the fit.
    Pass ``every_error=False`` to leave those null.
    """
    fit = moments.fit(target, features)
    absorbed = moments.absorbed(features)
    is_testable = fit.unique and fit.leaves_error
    coefficients = LinearModel.of(fit).coefficients
    std_errors = (
        fit.standard_errors().tolist() if is_testable else [None] * len(coefficients)
    )
    rows = (
        (*term, coefficient, std_error)
        for (term, coefficient), std_error in zip(coefficients.items(), std_errors)
    )
    terms_df = create_literal_df(
        spark,
        rows,
        "feature string, level string, coefficient double, std_error double",
    )
    if fit.n and absorbed:
        with_std_errors = is_testable and (every_error or len(absorbed.categories) == 1)
        contrasts_df = _level_contrasts(moments, absorbed, target, fit, with_std_errors)
        terms_df = terms_df.filter(F.col("feature") != INTERCEPT.feature).unionByName(
            contrasts_df, allowMissingColumns=True
        )
    term = F.concat_ws("=", "feature", "level")
    labeled_df = terms_df.select(
        term.alias("term"), F.lit(fit.n).cast("bigint").alias("n"), "*"
    )
    t_stats_df = labeled_df.withColumn(
        "t_stat", safe_divide("coefficient", "std_error")
    )
    return t_stats_df.withColumn(
        "p_value", t_p_value("t_stat", F.lit(fit.residual_degrees))
    )


def absorbed_effects(
    moments: Moments, target: str, features: Sequence[str]
) -> DataFrame:
    """Return the ``effect`` of each absorbed ``feature`` and ``level``; each feature's row-weighted mean effect is 0."""
    weights = _residual_weights(moments, target, moments.fit(target, features))
    absorbed = moments.absorbed(features)
    # The minimum-norm solution splits the mean equally across the categorical features.
    mean = float(weights @ (moments.means - moments.origin)) / len(absorbed.categories)
    effect = (
        _dot_product(constant(weights.tolist(), "array<double>"), F.col("effects"))
        - mean
    )
    return absorbed.levels.select("feature", "level", effect.alias("effect"))


def _level_contrasts(
    moments: Moments,
    absorbed: AbsorbedEffects,
    target: str,
    fit: LeastSquaresFit,
    with_std_errors: bool,
) -> DataFrame:
    """Return the intercept at the absorbed features' reference (first) levels and the other levels' treatment contrasts."""
    spark = absorbed.levels.sparkSession
    first_level = F.min(F.struct("level", "row", "n", "effects"))
    reference_levels = {
        feature: level.asDict()
        for feature, level in absorbed.levels.groupBy("feature")
        .agg(first_level)
        .collect()
    }
    reference_map = constant(
        reference_levels,
        "map<string, struct<row: bigint, n: bigint, effects: array<double>>>",
    )
    non_reference_df = (
        absorbed.levels.withColumn("base", reference_map[F.col("feature")])
        .filter("row != base.row")
        .selectExpr(
            "row AS system",
            "feature",
            "level",
            "zip_with(effects, base.effects, (own, of_base) -> own - of_base) AS effects",
            "array((row, n, 1 AS sign), (base.row, base.n, -1 AS sign)) AS parts",
        )
    )
    intercept_effects = moments.origin + np.sum(
        [level["effects"] for level in reference_levels.values()], axis=0
    )
    intercept_parts = [
        {"row": level["row"], "n": level["n"], "sign": 1}
        for level in reference_levels.values()
    ]
    intercept_row = (
        INTERCEPT_SYSTEM,
        INTERCEPT.feature,
        None,
        intercept_effects.tolist(),
        intercept_parts,
    )
    contrasts_df = non_reference_df.union(
        create_literal_df(spark, [intercept_row], non_reference_df.schema.toNullable())
    )

    effects = F.col("effects")
    coefficient = _dot_product(
        constant(_residual_weights(moments, target, fit).tolist(), "array<double>"),
        effects,
    )
    if not with_std_errors:
        return contrasts_df.select("feature", "level", coefficient.alias("coefficient"))
    term_indices = [moments.terms.index(term) for term in fit.terms]
    inverse = np.zeros_like(moments.scatter)
    inverse[np.ix_(term_indices, term_indices)] = fit.inverse_scatter
    weighted = F.transform(
        constant(inverse.tolist(), "array<array<double>>"),
        lambda row: _dot_product(row, effects),
    )
    std_error = F.sqrt(
        fit.residual_squares
        / fit.residual_degrees
        * (F.col("variance") + _dot_product(weighted, effects))
    )
    variances_df = contrasts_df.join(
        absorbed.variances(contrasts_df.select("system", F.inline("parts"))), "system"
    )
    return variances_df.select(
        "feature",
        "level",
        coefficient.alias("coefficient"),
        std_error.alias("std_error"),
    )


def _residual_weights(
    moments: Moments, target: str, fit: LeastSquaresFit
) -> np.ndarray:
    """Return the term weights whose linear combination is the target minus the contribution of the fitted slopes."""
    slopes = dict(zip(fit.terms, fit.slopes.tolist()))
    return np.array(
        [
            1.0 if term == Term(target) else -slopes.get(term, 0.0)
            for term in moments.terms
        ]
    )


def _dot_product(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def summarize_fit(spark: SparkSession, fit: LeastSquaresFit) -> DataFrame:
    """Return a one-row goodness-of-fit summary that lists any perfectly collinear terms."""
    row = (fit.n, fit.rank, fit.r2, fit.rmse, [term.name for term in fit.collinear])
    return create_literal_df(
        spark,
        [row],
        "n bigint, rank bigint, r2 double, rmse double, collinear_terms array<string>",
    )


def prediction_errors(
    scored_df: DataFrame,
    target: str,
    prediction_col: str,
    num_terms: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute RMSE, MAE, R-squared and R-squared adjusted for ``num_terms`` over each group's ``n`` complete rows."""
    error = F.col(target) - F.col(prediction_col)
    n = F.col("n")
    metrics_df = (
        filter_complete_cases(scored_df, [target, prediction_col])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.when(
                varies(target), 1 - safe_divide(F.avg(error * error), F.var_pop(target))
            ).alias("r2"),
        )
    )
    return metrics_df.withColumn(
        "adjusted_r2",
        F.when(
            n > num_terms, 1 - (1 - F.col("r2")) * safe_divide(n - 1, n - num_terms)
        ),
    )


def residuals_by_band(df: DataFrame, target: str, num_bands: int = 10) -> DataFrame:
    """Summarize residuals per quantile ``band`` of the ``predicted`` column.

    Curvature in the means indicates that the target is not linear in the features. Growing standard
    deviations (heteroscedasticity) indicate that classical standard errors are too optimistic.
    """
    scored_df = materialize(df.select("predicted", target).dropna())
    residual = F.col(target) - F.col("predicted")
    return (
        with_quantile_scores(scored_df, {"band": "predicted"}, num_bands)
        .groupBy("band")
        .agg(
            F.count("*").alias("n"),
            F.avg("predicted").alias("mean_predicted"),
            F.avg(residual).alias("mean_residual"),
            F.stddev_samp(residual).alias("residual_sd"),
        )
    )


def variance_inflation_factors(
    spark: SparkSession, moments: Moments, features: Sequence[str]
) -> DataFrame:
    """Regress each numeric feature on the others and return its ``r2`` and variance inflation factor (``vif``)."""

    def compute_vif_row(feature: str) -> tuple:
        r2 = moments.fit(feature, set(features) - {feature}).r2
        return (
            feature,
            moments.n,
            r2,
            None if r2 is None or r2 > _MAX_FINITE_VIF_R2 else 1 / (1 - r2),
        )

    return create_literal_df(
        spark,
        map(compute_vif_row, features),
        "feature string, n bigint, r2 double, vif double",
    )


def rank_features(
    spark: SparkSession, moments: Moments, target: str, features: Sequence[str]
) -> DataFrame:
    """Rank features by the R-squared lost when each is dropped individually, with the corresponding partial F-test.

    A categorical feature's indicators are dropped together. A feature that does not increase the matrix
    rank (``df`` is 0) is not tested. The result is empty if the full model has no residual error.
    """
    full_fit = moments.fit(target, features)

    def run_partial_f_test(feature: str) -> tuple:
        reduced_fit = moments.fit(target, set(features) - {feature})
        dof = full_fit.rank - reduced_fit.rank
        rss_increase = (
            max(reduced_fit.residual_squares - full_fit.residual_squares, 0.0)
            if dof
            else 0.0
        )
        f_stat = (
            rss_increase / dof / (full_fit.residual_squares / full_fit.residual_degrees)
            if dof
            else None
        )
        return rss_increase / full_fit.total_squares, feature, dof, f_stat

    results = (
        sorted(map(run_partial_f_test, features), key=lambda row: (-row[0], row[1]))
        if full_fit.leaves_error
        else []
    )
    rows = (
        (feature, full_fit.n, dof, full_fit.r2, r2_loss, f_stat, rank)
        for rank, (r2_loss, feature, dof, f_stat) in enumerate(results, 1)
    )
    schema = "feature string, n bigint, df bigint, r2_full double, r2_loss double, f_stat double, rank bigint"
    return create_literal_df(spark, rows, schema).withColumn(
        "p_value", f_p_value("f_stat", "df", F.lit(full_fit.residual_degrees))
    )


def eliminate_backward(
    spark: SparkSession,
    moments: Moments,
    target: str,
    features: Sequence[str],
    alpha: float = ALPHA,
) -> DataFrame:
    """Repeatedly drop the least significant feature until all remaining features are significant.

    Each feature's ``p_value`` comes from the round in which it was dropped, or from the final model. A feature
    that does not increase the matrix rank has p-value 1. On ties, the first feature by name is dropped.
    """
    remaining, dropped_rows = list(features), []
    while True:
        p_values = dict(
            rank_features(spark, moments, target, remaining)
            .select("feature", "p_value")
            .fillna(1.0)
            .collect()
        )
        least_significant = min(
            p_values, key=lambda feature: (-p_values[feature], feature), default=None
        )
        if least_significant is None or p_values[least_significant] < alpha:
            break
        remaining.remove(least_significant)
        dropped_rows.append(
            (
                least_significant,
                False,
                len(dropped_rows) + 1,
                p_values[least_significant],
            )
        )
    selected_rows = [
        (feature, True, None, p_value) for feature, p_value in p_values.items()
    ]
    return create_literal_df(
        spark,
        selected_rows + dropped_rows,
        "feature string, kept boolean, dropped_in_round int, p_value double",
    )


def fit_per_group(
    df: DataFrame,
    by: Sequence[str],
    target: str,
    features: Sequence[str],
    min_rows: int = 10,
) -> DataFrame:
    """Fit a least-squares model per group, returning ``n``, ``intercept``, a slope named after each feature, and ``r2``.

    Each group is aggregated to its covariances and the normal equations are solved with column expressions,
    so this scales to many groups and to skewed group sizes. The fit is null for a group with fewer than
    ``min_rows`` rows, a constant column or collinear features.
    """
    columns = [*features, target]
    num_cols, target_idx = len(columns), len(features)

    def get_entry(row: int, column: int) -> Column:
        return F.col(f"_c{row}_{column}")

    stats_df = df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.array_min(F.array(F.count("*") >= min_rows, *map(varies, columns))).alias(
            "_solvable"
        ),
        F.array(*map(F.avg, columns)).alias("_means"),
        *(
            F.covar_pop(columns[i], columns[j]).alias(f"_c{i}_{j}")
            for i, j in combinations_with_replacement(range(num_cols), 2)
        ),
    )
    stats_df = stats_df.withColumn(
        "_variances", F.array(*(get_entry(i, i) for i in range(num_cols)))
    )
    for pivot in range(target_idx):
        is_independent = (
            get_entry(pivot, pivot) > _PIVOT_TOLERANCE * F.col("_variances")[pivot]
        )
        reduced_entries = {
            f"_c{i}_{j}": get_entry(i, j)
            - safe_divide(
                get_entry(pivot, i) * get_entry(pivot, j), get_entry(pivot, pivot)
            )
            for i, j in combinations_with_replacement(range(pivot + 1, num_cols), 2)
        }
        stats_df = stats_df.withColumns(
            {"_solvable": F.col("_solvable") & is_independent, **reduced_entries}
        )
    for i in reversed(range(target_idx)):
        rhs = add_up(
            [
                get_entry(i, target_idx),
                *(
                    -get_entry(i, j) * F.col(columns[j])
                    for j in range(i + 1, target_idx)
                ),
            ]
        )
        stats_df = stats_df.withColumn(
            columns[i], F.when(F.col("_solvable"), safe_divide(rhs, get_entry(i, i)))
        )

    means = F.col("_means")
    intercept = means[target_idx] - add_up(
        F.col(name) * means[i] for i, name in enumerate(features)
    )
    r2 = F.when(
        F.col("_solvable"),
        1
        - safe_divide(
            F.greatest(get_entry(target_idx, target_idx), F.lit(0.0)),
            F.col("_variances")[target_idx],
        ),
    )
    return stats_df.select(
        *by, "n", intercept.alias("intercept"), *features, r2.alias("r2")
    )
