"""Absorb high-cardinality categorical fixed effects in a linear model.

A model with one effect per level has the same slopes and residuals as one fitted to the terms after those effects are
partialled out (Frisch and Waugh 1933). For one category, the effects are the level means. For several, they solve a
sparse system with one row per level and one entry per pair of co-occurring levels. Levels and level pairs stay in
Spark, and only a term-by-term matrix is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import constant, total
from metricloom.operators.joins import spread_join
from metricloom.operators.sparse_systems import SparseMatrix
from metricloom.runtime import materialize

INTERCEPT_SYSTEM = -1

_ENTRY_KEYS = ["system", "row"]
_EFFECT_TOLERANCE = 1e-11
_NUM_PROBES = 2
_PROBE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class AbsorbedEffects:
    """Fixed effects of ``categories``, with the ``rank`` of their indicators and the residual ``scatter`` matrix.

    ``levels`` holds each ``feature`` and ``level`` with its row count ``n``, its ``effects`` on every term, and its
    ``row`` in ``matrix``, which is only set for multiple categories. ``unique`` indicates whether the effects are
    identified up to one constant per category.
    """

    categories: tuple[str, ...]
    rank: int
    unique: bool
    scatter: np.ndarray
    levels: DataFrame
    matrix: SparseMatrix | None = None

    def variances(self, contrasts: DataFrame) -> DataFrame:
        """Return the ``variance`` of the intercept and of each level-vs-base contrast, in units of the error variance.

        Each is a ``system`` in ``contrasts``, identified by its level's row or ``INTERCEPT_SYSTEM``, that lists the
        ``row``, ``n`` and ``sign`` of the effects it sums. The intercept sums the base levels of all categories.

        With multiple categories, only the intercept and the levels outside the largest category are solved for, so the
        cost is their count times the number of level pairs. Levels of the largest category never share a row, so by
        the normal equations the variance of each is ``1 / n`` minus its covariance with each solved term, weighted by
        the fraction of its rows that have that term.
        """
        rhs = contrasts.selectExpr("system", "row", "sign / sqrt(n) AS value")
        if self.matrix is None:
            return rhs.groupBy("system").agg(F.expr("sum(value * value) AS variance"))
        largest_feature, _ = (
            self.levels.groupBy("feature")
            .count()
            .orderBy(F.desc("count"), "feature")
            .first()
        )
        largest_feature_levels = self.levels.filter(
            F.col("feature") == largest_feature
        ).select("row", "n")
        rhs = rhs.join(
            largest_feature_levels.select(F.col("row").alias("system")),
            "system",
            "left_anti",
        )
        rhs = materialize(
            rhs.withColumn(
                "length", F.expr("sqrt(sum(value * value) OVER (PARTITION BY system))")
            )
        )
        base_level = largest_feature_levels.join(
            rhs.filter(F.col("system") == INTERCEPT_SYSTEM), "row", "left_semi"
        ).first()

        shares = materialize(
            _compute_row_shares(self.matrix, largest_feature_levels, rhs)
        )
        base_entries = rhs.select(
            "system", F.lit(base_level.row).cast("bigint").alias("row"), "length"
        ).distinct()
        solutions = _solve_at_rows(
            self.matrix,
            rhs,
            shares.select(*_ENTRY_KEYS).union(base_entries.select(*_ENTRY_KEYS)),
        )
        direct_variances = (
            solutions.join(rhs, _ENTRY_KEYS)
            .groupBy("system")
            .agg(F.expr("sum(value * length * x) AS variance"))
        )

        base_solutions = solutions.join(base_entries, _ENTRY_KEYS).select(
            "system", "length", (F.col("x") / base_level.n**0.5).alias("of_base")
        )
        terms = spread_join(
            materialize(solutions.join(shares, _ENTRY_KEYS)), base_solutions, ["system"]
        )
        variance = F.expr(
            "1 / max(n) - sum(share * length * (x / sqrt(n) - of_base)) AS variance"
        )
        derived_variances = (
            terms.filter(F.col("row") != base_level.row).groupBy("row").agg(variance)
        )
        return direct_variances.unionByName(
            derived_variances.withColumnRenamed("row", "system")
        )


def absorb(
    rows: DataFrame,
    terms: Sequence[Column],
    products: np.ndarray,
    categories: tuple[str, ...],
) -> AbsorbedEffects:
    """Regress each of the ``terms`` on the levels of ``categories``, given their uncentred cross-``products``."""
    term_names = [f"_term_{i}" for i in range(len(terms))]
    values = rows.select(
        *categories,
        *(term.alias(name) for term, name in zip(terms, term_names, strict=True)),
    )
    levels = values.unpivot(term_names, list(categories), "feature", "level").groupBy(
        "feature", "level"
    )
    levels = levels.agg(
        F.count("*").alias("n"), F.array(*map(F.sum, term_names)).alias("totals")
    )
    levels = materialize(levels.withColumn("row", F.monotonically_increasing_id()))
    if len(categories) == 1:
        levels = levels.withColumn(
            "effects", F.expr("transform(totals, total -> total / n)")
        )
        explained = _sum_outer_products(levels, "totals", "effects", len(terms))
        return AbsorbedEffects(
            categories, levels.count(), True, products - explained, levels
        )

    cells = _count_level_combinations(rows, levels, categories)
    matrix = _build_normalized_gram_matrix(cells, categories)
    levels = _with_effects(levels, matrix, np.sqrt(np.diag(products).clip(min=0)))
    # Including the residual term makes the error second order in the error of the effects.
    explained = sum(
        _sum_outer_products(levels, *pair, len(terms))
        for pair in (("totals", "effects"), ("effects", "left"))
    )
    rank = matrix.order - _compute_rank_deficiency(matrix, levels, cells, categories)
    is_unique = rank == matrix.order - len(categories) + 1
    return AbsorbedEffects(
        categories,
        rank,
        is_unique,
        products - (explained + explained.T) / 2,
        levels,
        matrix,
    )


def _count_level_combinations(
    rows: DataFrame, levels: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Return the ``count`` of each level combination. Each category column holds its level's ``row`` and ``n``."""
    cells = materialize(rows.groupBy(*categories).count())
    for name in categories:
        category_levels = (
            levels.filter(F.col("feature") == name)
            .select("level", F.struct("row", "n"))
            .toDF(name, "_level")
        )
        cells = (
            spread_join(cells, category_levels, [name])
            .drop(name)
            .withColumnRenamed("_level", name)
        )
    return materialize(cells)


def _build_normalized_gram_matrix(
    cells: DataFrame, categories: Sequence[str]
) -> SparseMatrix:
    """Build the Gram matrix of the level indicators, normalized by the square roots of the level sizes."""
    pairs = (
        F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
        for a, b in product(categories, repeat=2)
    )
    cooccurrences = cells.select("count", F.inline(F.array(*pairs)))
    cooccurrences = cooccurrences.selectExpr(
        "a.row", "b.row AS column", "sqrt(double(a.n) * b.n) AS scale", "count"
    )
    return SparseMatrix(
        materialize(
            cooccurrences.groupBy("row", "column").agg(
                F.expr("sum(count) / max(scale) AS weight")
            )
        )
    )


def _with_effects(
    levels: DataFrame, matrix: SparseMatrix, norms: np.ndarray
) -> DataFrame:
    """Add each level's ``effects`` on the terms and the near-zero residuals of its totals (``left``)."""
    scales = np.where(norms > 0, norms, 1).tolist()
    totals = levels.select("row", "n", F.posexplode("totals").alias("system", "total"))
    value = (
        F.col("total")
        / F.sqrt("n")
        / constant(scales, "array<double>")[F.col("system")]
    )
    solutions = matrix.solve(
        totals.select(F.col("system").cast("bigint"), "row", value.alias("value")),
        _EFFECT_TOLERANCE,
    )

    def pivot_by_term(column: str) -> Column:
        return F.array(
            *(
                F.expr(f"sum(if(system = {term}, {column}, 0))") * scale
                for term, scale in enumerate(scales)
            )
        )

    pivoted = solutions.groupBy("row").agg(
        pivot_by_term("x").alias("effects"), pivot_by_term("residual").alias("left")
    )
    unscale_exprs = {
        "effects": "transform(effects, x -> x / sqrt(n))",
        "left": "transform(`left`, x -> x * sqrt(n))",
    }
    return materialize(
        levels.join(pivoted, "row").withColumns(
            {name: F.expr(sql) for name, sql in unscale_exprs.items()}
        )
    )


def _compute_row_shares(
    matrix: SparseMatrix, levels: DataFrame, rhs: DataFrame
) -> DataFrame:
    """Return the ``share`` of each level's ``n`` rows in which each system's term is 1, omitting zero shares."""
    diagonal_entries = rhs.filter("system = row").selectExpr(
        "system AS column", "value"
    )
    cooccurrences = spread_join(
        materialize(spread_join(matrix.entries, levels, ["row"])),
        diagonal_entries,
        ["column"],
    )
    intercept_shares = levels.selectExpr(
        f"{INTERCEPT_SYSTEM}L AS system", "row", "n", "1D AS share"
    )
    return cooccurrences.selectExpr(
        "column AS system", "row", "n", "weight / value / sqrt(n) AS share"
    ).union(intercept_shares)


def _solve_at_rows(
    matrix: SparseMatrix, rhs: DataFrame, requested_rows: DataFrame
) -> DataFrame:
    """Solve for ``rhs`` normalized by ``length``, returning only the rows in ``rhs`` and ``requested_rows``."""
    padded = rhs.selectExpr(*_ENTRY_KEYS, "value / length AS value").union(
        requested_rows.withColumn("value", F.lit(0.0))
    )
    padded = materialize(
        padded.groupBy(*_ENTRY_KEYS).agg(F.sum("value").alias("value"))
    )
    return matrix.solve(padded, _EFFECT_TOLERANCE, given_rows_only=True)


def _compute_rank_deficiency(
    matrix: SparseMatrix, levels: DataFrame, cells: DataFrame, categories: Sequence[str]
) -> int:
    """Return the null space dimension: the number of directions in which the effects leave all predictions unchanged.

    Two categories have one free constant per connected component of levels. No such rule exists for more categories,
    so random probe vectors are projected onto the null space. This leaves one constant per category on the levels
    identified relative to a central reference cell, and the rank only has to be computed for the remaining levels.
    """
    if len(categories) == 2:
        return matrix.count_blocks()
    norm = levels.agg(F.sqrt(F.sum("n"))).first()[0]
    probes = levels.select(
        "feature",
        "row",
        "n",
        F.explode(F.expr(f"sequence(1L, {_NUM_PROBES})")).alias("system"),
    )
    probes = probes.withColumn(
        "value", F.xxhash64("feature", "row", "system") / 2.0**63 * F.sqrt("n") / norm
    )
    row_space_components = matrix.solve(
        materialize(matrix.times(probes.select("system", "row", "value"))),
        _EFFECT_TOLERANCE / 10,
    )
    null_space_components = probes.join(
        row_space_components, ["system", "row"]
    ).withColumn("free", F.expr("(value - x) / sqrt(n)") * norm)

    reference_cell = cells.orderBy(
        F.least(*(F.col(name).n for name in categories)).desc(), *categories
    ).first()
    constants: dict[str, dict] = {name: {} for name in categories}
    for probe in null_space_components.filter(
        F.col("row").isin([reference_cell[name].row for name in categories])
    ).collect():
        constants[probe.feature][probe.system] = probe.free
    expected = constant(constants, "map<string, map<string, double>>")[
        F.col("feature")
    ][F.expr("string(system)")]
    unidentified_levels = materialize(
        null_space_components.filter(F.abs(F.col("free") - expected) > _PROBE_TOLERANCE)
        .select("row")
        .distinct()
    )
    submatrix = matrix.restricted_to(unidentified_levels)
    return (
        len(categories) - 1 + (submatrix.order and submatrix.order - submatrix.rank())
    )


def _sum_outer_products(
    levels: DataFrame, left_col: str, right_col: str, size: int
) -> np.ndarray:
    """Sum the outer product of two array columns over all levels."""
    factors = levels.select(
        F.col(right_col).alias("others"), F.posexplode(left_col).alias("i", "a")
    ).filter("a != 0")
    factors = factors.select("i", "a", F.posexplode("others").alias("j", "b"))
    sums = np.zeros((size, size))
    for i, j, value in (
        factors.groupBy("i", "j").agg(total(F.col("a") * F.col("b"))).collect()
    ):
        sums[i, j] = value
    return sums
