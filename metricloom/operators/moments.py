"""Sufficient statistics for linear models, computed in one pass.

Spark reduces a table of any size to the means and cross-products of the model's terms. The size of that matrix
depends only on the number of terms, and every sub-model is solved from it without another pass.
Indicator columns are never built: their cross-products are counts and sums per category level. High-cardinality
categories get no terms and are absorbed as fixed effects, so they may have as many levels as there are rows.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metricloom.operators.absorbing import AbsorbedEffects, absorb

# Categories whose approximate cardinality exceeds this are absorbed, which bounds the number of terms.
MAX_TERM_LEVELS = 100

# Eigenvalues below this fraction of the largest are treated as exact collinearity.
_RANK_TOLERANCE = 1e-12
# A fit is treated as exact if its residual sum of squares is below this fraction of the total sum of squares.
_RESIDUAL_TOLERANCE = 1e-11


class Term(NamedTuple):
    """A numeric column, or the indicator of one ``level`` of a category."""

    feature: str
    level: str | None = None

    @property
    def name(self) -> str:
        return self.feature if self.level is None else f"{self.feature}={self.level}"


@dataclass(frozen=True)
class LeastSquaresFit:
    """A least-squares fit with an intercept. The solution is not unique if terms are collinear."""

    n: int
    terms: list[Term]
    rank: int
    intercept: float
    slopes: np.ndarray
    residual_squares: float
    total_squares: float
    means: np.ndarray
    inverse_scatter: np.ndarray
    collinear: list[Term]

    @property
    def unique(self) -> bool:
        return self.n > 0 and not self.collinear

    @property
    def residual_degrees(self) -> int:
        return self.n - self.rank

    @property
    def leaves_error(self) -> bool:
        return (
            self.residual_degrees > 0
            and self.residual_squares > _RESIDUAL_TOLERANCE * self.total_squares
        )

    @property
    def r2(self) -> float | None:
        return (
            1 - self.residual_squares / self.total_squares
            if self.total_squares
            else None
        )

    @property
    def rmse(self) -> float | None:
        return (self.residual_squares / self.n) ** 0.5 if self.n else None

    def standard_errors(self) -> np.ndarray:
        """Return the classical standard errors of the intercept and each slope, in that order."""
        intercept_variance_factor = (
            1 / self.n + self.means @ self.inverse_scatter @ self.means
        )
        return np.sqrt(
            self.residual_squares
            / self.residual_degrees
            * np.r_[intercept_variance_factor, np.diag(self.inverse_scatter)]
        )


@dataclass(frozen=True)
class Moments:
    """The ``means`` of ``terms`` over ``n`` rows, and the ``scatter`` matrix of their centred cross-products.

    ``absorb`` computes the fixed effects of a subset of ``large_categories`` and caches the result per subset.
    """

    n: int
    terms: list[Term]
    means: np.ndarray
    scatter: np.ndarray
    large_categories: Sequence[str] = ()
    absorb: Callable[[tuple[str, ...]], AbsorbedEffects] | None = None

    @property
    def origin(self) -> np.ndarray:
        """The reference point for absorbed effects: the mean for a numeric term and 0 for an indicator."""
        return np.where([term.level is None for term in self.terms], self.means, 0)

    def absorbed(self, features: Collection[str]) -> AbsorbedEffects | None:
        """Return the fixed effects of the ``large_categories`` in ``features``, or None if there are none."""
        categories = tuple(name for name in self.large_categories if name in features)
        return self.absorb(categories) if categories else None

    def fit(self, target: str, features: Collection[str]) -> LeastSquaresFit:
        """Regress the numeric ``target`` on ``features``. Absorbed fixed effects average to zero over the rows."""
        term_indices = [
            index for index, term in enumerate(self.terms) if term.feature in features
        ]
        target_index = self.terms.index(Term(target))
        num_intercepts = min(self.n, 1)
        scatter = self.scatter
        collinear_absorbed = []
        if absorbed := self.absorbed(features):
            num_intercepts = absorbed.rank
            scatter = absorbed.scatter
            collinear_absorbed = (
                [] if absorbed.unique else list(map(Term, absorbed.categories))
            )

        # Rescale to correlations so that the rank does not depend on the features' units.
        scales = np.sqrt(np.diag(self.scatter)[term_indices].clip(min=0))
        scales[scales == 0] = 1
        eigenvalues, eigenvectors = np.linalg.eigh(
            scatter[np.ix_(term_indices, term_indices)] / np.outer(scales, scales)
        )
        is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues.max(initial=1)
        whitening = (
            eigenvectors[:, is_nonzero]
            / np.sqrt(eigenvalues[is_nonzero])
            / scales[:, None]
        )
        whitened_slopes = whitening.T @ scatter[term_indices, target_index]
        slopes = whitening @ whitened_slopes

        terms = [self.terms[index] for index in term_indices]
        collinear_mask = np.linalg.norm(eigenvectors[:, ~is_nonzero], axis=1) > np.sqrt(
            _RANK_TOLERANCE
        )
        return LeastSquaresFit(
            n=self.n,
            terms=terms,
            rank=int(is_nonzero.sum()) + num_intercepts,
            intercept=float(
                self.means[target_index] - slopes @ self.means[term_indices]
            ),
            slopes=slopes,
            residual_squares=max(
                float(
                    scatter[target_index, target_index]
                    - whitened_slopes @ whitened_slopes
                ),
                0.0,
            ),
            total_squares=max(float(self.scatter[target_index, target_index]), 0.0),
            means=self.means[term_indices],
            inverse_scatter=whitening @ whitening.T,
            collinear=[
                term
                for term, is_collinear in zip(terms, collinear_mask)
                if is_collinear
            ]
            + collinear_absorbed,
        )


def compute_moments(
    rows: DataFrame, numeric_cols: Sequence[str], categories: Sequence[str] = ()
) -> Moments:
    """Compute the moments of ``numeric_cols`` and ``categories``. Values must be non-null and numbers finite.

    The highest-cardinality category is absorbed, as is any other with more than ``MAX_TERM_LEVELS`` levels. The rest
    are dummy-encoded, dropping the first level in sort order. Both treatments give the same results.
    """
    if not categories:
        return _compute_term_moments(rows, numeric_cols, ())
    num_levels = dict(
        zip(
            categories,
            rows.agg(*map(F.approx_count_distinct, categories)).first(),
            strict=True,
        )
    )
    absorbed_cols = [
        name
        for name in categories
        if num_levels[name] > MAX_TERM_LEVELS
        or name == max(num_levels, key=num_levels.get)
    ]
    moments = _compute_term_moments(
        rows, numeric_cols, [name for name in categories if name not in absorbed_cols]
    )
    term_exprs = [
        (
            F.col(term.feature) - shift
            if term.level is None
            else (F.col(term.feature) == term.level).cast("double")
        )
        for term, shift in zip(moments.terms, moments.origin.tolist(), strict=True)
    ]
    offsets = moments.means - moments.origin
    products = moments.scatter + moments.n * np.outer(offsets, offsets)
    return replace(
        moments,
        large_categories=absorbed_cols,
        absorb=cache(partial(absorb, rows, term_exprs, products)),
    )


def _compute_term_moments(
    rows: DataFrame, numeric_cols: Sequence[str], categories: Sequence[str]
) -> Moments:
    """Compute moments, shifting numeric columns by the first row so sums stay small and are exactly 0 for constants."""
    origin = np.array(
        rows.select(*numeric_cols).first() or [0] * len(numeric_cols), dtype=float
    )
    sums = _sums_by_level(rows, numeric_cols, categories, origin)
    levels = {
        Term(name, row[name])
        for row in sums
        for name in categories
        if row[name] is not None
    }
    terms = [Term(name) for name in numeric_cols]
    for name in categories:
        terms += sorted(term for term in levels if term.feature == name)[1:]

    index_by_term = {term: index for index, term in enumerate(terms)}
    num_numeric, n = len(numeric_cols), 0
    totals = np.zeros(len(terms))
    products = np.zeros((len(terms), len(terms)))
    for row in sums:
        match [
            index_by_term.get(Term(name, row[name]))
            for name in categories
            if row[name] is not None
        ]:
            case []:
                n, totals[:num_numeric] = row.n, row.totals
                products[np.triu_indices(num_numeric)] = row.products
            case [int(level_index)]:
                totals[level_index] = products[level_index, level_index] = row.n
                products[:num_numeric, level_index] = row.totals
            case [int(level_index), int(other_level_index)]:
                products[level_index, other_level_index] = row.n

    means = totals / max(n, 1)
    scatter = products + np.triu(products, 1).T - np.outer(totals, means)
    means[:num_numeric] += origin
    return Moments(n, terms, means, scatter)


def _sums_by_level(
    rows: DataFrame,
    numeric_cols: Sequence[str],
    categories: Sequence[str],
    origin: np.ndarray,
) -> list[Row]:
    """Collect counts and sums overall, per level and per pair of levels from different categories."""
    shifted = rows.select(
        *categories,
        *(
            (F.col(name) - shift).alias(name)
            for name, shift in zip(numeric_cols, origin.tolist())
        ),
    )
    agg_exprs = {"n": "count(*)"} | {
        f"total_{name}": f"sum({name})" for name in numeric_cols
    }
    agg_exprs |= {
        f"product_{x}_{y}": f"sum({x} * {y})"
        for x, y in combinations_with_replacement(numeric_cols, 2)
    }
    sums = shifted.groupBy(*categories).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    if categories:
        grouping_sets = [
            list(group) for size in range(3) for group in combinations(categories, size)
        ]
        sums = sums.groupingSets(grouping_sets, *categories).agg(
            *(F.expr(f"sum({name}) AS {name}") for name in agg_exprs)
        )

    def pack_columns(prefix: str) -> Column:
        return F.array(*(name for name in agg_exprs if name.startswith(prefix)))

    num_group_keys = F.size(F.array_compact(F.array(*categories)))
    packed_sums = sums.filter("n > 0").select(
        *categories,
        "n",
        F.when(num_group_keys < 2, pack_columns("total_")).alias("totals"),
        F.when(num_group_keys == 0, pack_columns("product_")).alias("products"),
    )
    return packed_sums.collect()
