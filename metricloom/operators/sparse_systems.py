"""Conjugate gradient solver for sparse linear systems stored as DataFrames (Hestenes and Stiefel 1952).

Each iteration computes the matrix-vector products for all systems with one join and one aggregation, so the matrix
and the vectors stay distributed. If the entry count shows that the matrix fits in a task, it is instead replicated
to tasks that each solve a subset of the systems. This gives the same solutions without a Spark job per iteration.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.numbers import total
from metricloom.operators.joins import spread_join
from metricloom.runtime import materialize, get_shared_dir, get_parallelism
from metricloom.sources import folders

MAX_ENTRIES_PER_TASK = 1 << 22

_SOLUTION_SCHEMA = "system bigint, row bigint, x double, residual double"
# In exact arithmetic, the method converges in at most one iteration per matrix row.
_MAX_ITERATIONS_PER_ROW = 10
_STALLED_MESSAGE = "conjugate gradients stalled before they converged"


class SparseMatrix:
    """A symmetric, positive semi-definite matrix with a unit diagonal.

    ``entries`` is a materialized DataFrame of ``row``, ``column`` and ``weight`` that includes the diagonal and
    both triangles.
    """

    def __init__(self, entries: DataFrame):
        self.entries = entries

    @cached_property
    def _sizes(self) -> tuple[int, int]:
        return tuple(
            self.entries.agg(F.count_if(F.expr("row = column")), F.count("*")).first()
        )

    @property
    def order(self) -> int:
        """The number of rows."""
        return self._sizes[0]

    def times(self, vectors: DataFrame) -> DataFrame:
        """Multiply the matrix by each vector. Input and output have the columns ``system``, ``row`` and ``value``."""
        terms = spread_join(
            self.entries, vectors.withColumnRenamed("row", "column"), ["column"]
        )
        return terms.groupBy("system", "row").agg(
            F.expr("sum(weight * value) AS value")
        )

    def solve(
        self, rhs: DataFrame, tolerance: float, given_rows_only: bool = False
    ) -> DataFrame:
        """Return the minimum-norm solution ``x`` of each ``system``, with a ``residual`` norm of at most ``tolerance``.

        ``rhs`` is a materialized DataFrame of right-hand sides in the vector schema of ``times``. They must have
        roughly unit norm and lie in the range of the matrix. Rows missing from ``rhs`` are treated as zero, and
        ``given_rows_only`` omits them from the result.
        """
        if self._sizes[1] <= MAX_ENTRIES_PER_TASK:
            return materialize(self._solve_in_tasks(rhs, tolerance, given_rows_only))
        solutions = self._solve_by_joins(rhs, tolerance)
        return (
            solutions.join(rhs, ["system", "row"], "left_semi")
            if given_rows_only
            else solutions
        )

    def restricted_to(self, rows: DataFrame) -> "SparseMatrix":
        """Return the principal submatrix indexed by ``rows``."""
        entries = spread_join(self.entries, rows, ["row"], "left_semi")
        return SparseMatrix(
            materialize(
                spread_join(entries, rows.toDF("column"), ["column"], "left_semi")
            )
        )

    def rank(self) -> int:
        """Compute the rank as the trace of the projection onto the matrix's range. Solves one system per row."""
        columns = self.entries.selectExpr("column AS system", "row", "weight AS value")
        projected = self.solve(columns, 1e-10, given_rows_only=True)
        return round(projected.filter("system = row").agg(total("x")).first()[0])

    def count_blocks(self) -> int:
        """Count the connected components of the graph whose vertices are the rows and whose edges are the entries.

        Uses randomised contraction: each vertex is repeatedly merged into its neighbour with the lowest hash, which
        shrinks any graph by a constant fraction per iteration (Bögeholz, Brand and Todor 2020).
        """
        num_components = 0
        edges = self.entries.select("row", "column")
        with _iteration_table_store(edges.sparkSession, at_once=3) as store:
            for salt in count():
                min_hash_neighbour = F.min_by(
                    "column", F.xxhash64("column", F.lit(salt))
                ).alias("leader")
                leaders = store(
                    edges.groupBy("row").agg(
                        min_hash_neighbour, (F.count("*") > 1).alias("linked")
                    )
                )
                num_isolated, num_linked = leaders.agg(
                    F.count_if(~F.col("linked")), F.count_if("linked")
                ).first()
                num_components += num_isolated
                if not num_linked:
                    return num_components
                for _ in range(2):
                    edges = spread_join(edges, leaders.filter("linked"), ["row"])
                    edges = edges.selectExpr("column AS row", "leader AS column")
                edges = store(edges.distinct())

    def _solve_by_joins(self, rhs: DataFrame, tolerance: float) -> DataFrame:
        """Solve with the variant of Chronopoulos and Gear (1989), which gets its step sizes from one aggregation."""
        vector_cols = ("x", "residual", "direction", "image")
        state = rhs.withColumnRenamed("value", "residual")
        state = state.withColumns(
            dict.fromkeys(
                ("x", "direction", "image", "last_size", "last_step"), F.lit(0.0)
            )
        )
        with _iteration_table_store(rhs.sparkSession, at_once=3) as store:
            for _ in range(_MAX_ITERATIONS_PER_ROW * self.order):
                products = self.times(
                    state.selectExpr("system", "row", "residual AS value")
                )
                merged = state.unionByName(products, allowMissingColumns=True).groupBy(
                    "system", "row"
                )
                state = store(
                    merged.agg(
                        *(
                            total(name).alias(name)
                            for name in (*state.columns[2:], "value")
                        )
                    )
                )
                step_sizes = store(_compute_step_sizes(state, tolerance))
                if step_sizes.filter("step > 0").isEmpty():
                    return materialize(state.select("system", "row", "x", "residual"))
                state = (
                    spread_join(state, step_sizes, ["system"])
                    .withColumn("direction", F.expr("residual + carry * direction"))
                    .withColumn("image", F.expr("value + carry * image"))
                    .withColumns(
                        {
                            "x": F.expr("x + step * direction"),
                            "residual": F.expr("residual - step * image"),
                        }
                    )
                    .selectExpr(
                        "system",
                        "row",
                        *vector_cols,
                        "size AS last_size",
                        "step AS last_step",
                    )
                )
        raise ArithmeticError(_STALLED_MESSAGE)

    def _solve_in_tasks(
        self, rhs: DataFrame, tolerance: float, given_rows_only: bool
    ) -> DataFrame:
        def solve_batch(systems: pa.Table, matrix: pa.Table) -> pa.Table:
            matrix = matrix.sort_by("row")
            rows = matrix["row"].to_numpy()
            entries = matrix["entries"].combine_chunks()
            columns, weights = (
                field.to_numpy() for field in entries.flatten().flatten()
            )
            columns = np.searchsorted(rows, columns)
            row_offsets = entries.offsets.to_numpy()[:-1]
            solutions = [(rows[:0], rows[:0], weights[:0], weights[:0])]
            for system, rhs_vector in zip(
                systems["system"].to_pylist(), systems["side"], strict=True
            ):
                rhs_rows, values = (
                    field.to_numpy() for field in rhs_vector.values.flatten()
                )
                rhs_rows, (x, residual) = np.searchsorted(rows, rhs_rows), np.zeros(
                    (2, len(rows))
                )
                residual[rhs_rows] = values
                direction = residual.copy()
                norm_sq = residual @ residual
                iterations = count()
                while norm_sq > tolerance**2:
                    if next(iterations) == _MAX_ITERATIONS_PER_ROW * len(rows):
                        raise ArithmeticError(_STALLED_MESSAGE)
                    matvec = np.add.reduceat(
                        direction.take(columns) * weights, row_offsets
                    )
                    step_size = norm_sq / (direction @ matvec)
                    x += step_size * direction
                    residual -= step_size * matvec
                    norm_sq, prev_norm_sq = residual @ residual, norm_sq
                    direction = residual + norm_sq / prev_norm_sq * direction
                indices = rhs_rows if given_rows_only else np.arange(len(rows))
                solutions.append(
                    (
                        np.full(len(indices), system),
                        rows[indices],
                        x[indices],
                        residual[indices],
                    )
                )
            return pa.table(
                list(map(np.concatenate, zip(*solutions))),
                names=["system", "row", "x", "residual"],
            )

        systems = rhs.groupBy("system").agg(
            F.collect_list(F.struct("row", "value")).alias("side")
        )
        num_tasks = max(min(get_parallelism(rhs.sparkSession), systems.count()), 1)
        systems = systems.withColumn(
            "task", F.pmod(F.xxhash64("system"), num_tasks).cast("int")
        )
        matrix = self.entries.groupBy("row").agg(
            F.collect_list(F.struct("column", "weight")).alias("entries")
        )
        replicas = matrix.withColumn(
            "task", F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1)))
        )
        rhs_groups, matrices = (
            df.repartition(4 * num_tasks, "task").groupBy("task")
            for df in (systems, replicas)
        )
        return rhs_groups.cogroup(matrices).applyInArrow(solve_batch, _SOLUTION_SCHEMA)


def _compute_step_sizes(state: DataFrame, tolerance: float) -> DataFrame:
    """Compute the coefficients ``carry`` (beta) and ``step`` (alpha) per system. Both are 0 after convergence."""
    sums = state.groupBy("system").agg(
        F.expr("sum(residual * residual) AS size"),
        F.expr("sum(residual * value) AS curvature"),
        *(F.max(name).alias(name) for name in ("last_size", "last_step")),
    )
    unconverged = F.col("size") > tolerance**2
    has_prev_step = F.col("last_step") > 0
    sums = sums.withColumn(
        "carry",
        F.when(unconverged & has_prev_step, F.expr("size / last_size")).otherwise(0.0),
    )
    denom = F.when(
        has_prev_step, F.expr("curvature - carry * size / last_step")
    ).otherwise(F.col("curvature"))
    step = (
        F.when(~unconverged, 0.0)
        .when(denom > 0, F.col("size") / denom)
        .otherwise(F.raise_error(_STALLED_MESSAGE))
    )
    return sums.select("system", "size", "carry", step.alias("step"))


@contextmanager
def _iteration_table_store(
    spark: SparkSession, at_once: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes an intermediate DataFrame to the shared directory and reads it back.

    Only the latest ``at_once`` tables are retained, and they are deleted on exit. Checkpoints are unsuitable because
    each inherits the size estimate of its joins, which quickly grows to millions of digits.
    """
    paths: list[str] = []

    def store(rows: DataFrame) -> DataFrame:
        paths.append(
            path := folders.new_unique_dir_path(get_shared_dir(spark), "iteration")
        )
        rows.write.parquet(path)
        folders.register_written_files(spark, path)
        if len(paths) > at_once:
            folders.remove_owned_dir(spark, paths.pop(0))
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield store
    finally:
        for remaining_path in paths:
            folders.remove_owned_dir(spark, remaining_path)
