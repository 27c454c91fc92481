"""Resampling-based tests: A/A replicates and the Poisson bootstrap.

Sampling is a deterministic function of the data, so partitioning and task retries do not affect results.
Replicates are aggregated in the task that generates them; only their sums are shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions import ColumnOrName, as_column
from metricloom.functions.hashing import split_hash
from metricloom.functions.numbers import safe_divide
from metricloom.operators.grids import complete
from metricloom.operators.significance import ALPHA, t_test
from metricloom.runtime import create_literal_df, repartition_for_parallelism

_WEIGHTS_PER_BATCH = 1 << 18
# Truncate at mean +/- cutoff * (stddev + 1). The remaining tail probability is below the resolution of a 53-bit draw.
_POISSON_CUTOFF = 12
# The constants of the SplitMix64 generator (Steele, Lea and Flood 2014).
_SPLITMIX_STEP = 0x9E3779B97F4A7C15
_SPLITMIX_MIXERS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def run_aa_tests(units: DataFrame, value_col: str, replicates: int = 200) -> DataFrame:
    """Split users into two groups with a different salt per ``replicate`` and run a t-test on each split.

    About 5% of the tests should be significant. This validates the hash function and the test, but
    not any existing assignments.
    """
    in_test = F.pmod("draw", F.lit(2)) == 1
    tests = t_test(
        _with_replicate_hashes(units.select("user_id", value_col), replicates),
        in_test,
        value_col,
        ["replicate"],
    )
    replicate_ids = units.sparkSession.range(1, numPartitions=1).select(
        _explode_replicate_ids(replicates)
    )
    return complete(replicate_ids, tests, ["n_control", "n_test"]).withColumn(
        "significant", F.col("p_value") < ALPHA
    )


def run_subsample_tests(
    units: DataFrame,
    in_test: Column,
    value_col: str,
    by: Sequence[str],
    replicates: int = 200,
    sample_modulus: int = 10,
) -> DataFrame:
    """Compare two existing groups on a different ``1 / sample_modulus`` sample of users per ``replicate``.

    If the groups differ, far more than 5% of the tests are significant. Replicates share users, so
    keep the subsamples small. ``units`` is scanned twice.
    """
    replicated = _with_replicate_hashes(
        units.select(*by, "user_id", value_col, in_test.alias("in_test")), replicates
    )
    subsamples = replicated.where(F.pmod("draw", F.lit(sample_modulus)) == 0)
    tests = t_test(subsamples, F.col("in_test"), value_col, [*by, "replicate"])
    replicate_grid = (
        units.select(*by).distinct().select(*by, _explode_replicate_ids(replicates))
    )
    return complete(replicate_grid, tests, ["n_control", "n_test"])


def check_false_positive_rate(
    tests: DataFrame, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Check that a splitter's false positive rate (``share``) is at most three standard errors above ``alpha``."""
    counts = tests.groupBy(*by).agg(
        F.count("p_value").alias("tested"),
        F.count_if(F.col("p_value") < alpha).alias("significant"),
    )
    max_rate = alpha + 3 * F.sqrt(safe_divide(F.lit(alpha * (1 - alpha)), "tested"))
    rates = counts.withColumns(
        {"share": safe_divide("significant", "tested"), "allowed_share": max_rate}
    )
    return rates.withColumn("splitter_ok", F.col("share") <= F.col("allowed_share"))


def bootstrap_difference(
    units: DataFrame,
    in_test: Column,
    metrics: Mapping[str, tuple[ColumnOrName, ColumnOrName]],
    replicates: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each metric's observed ``diff`` between groups and its percentile interval (``ci_low``, ``ci_high``).

    A metric is the sum of a numerator over the sum of a denominator; ``F.lit(1)`` as the denominator
    gives a mean. Each resample weights each unit by a Poisson(1) draw (Hanley and MacGibbon 2006).
    The weights of ``m`` units with identical values sum to one Poisson(m) draw, so the cost scales with
    the number of distinct values rather than users. Resamples with a zero denominator are skipped.
    """
    metric_structs = F.array(
        *(
            F.struct(
                F.lit(name).alias("metric"),
                as_column(numerator).cast("double").alias("numerator"),
                as_column(denominator).cast("double").alias("denominator"),
            )
            for name, (numerator, denominator) in metrics.items()
        )
    )
    observations = units.select(
        in_test.alias("in_test"), F.inline(metric_structs)
    ).dropna()

    def compute_ratio(in_group: Column) -> Column:
        return safe_divide(
            F.sum(F.when(in_group, F.col("numerator"))),
            F.sum(F.when(in_group, F.col("denominator"))),
        )

    difference = compute_ratio(F.col("in_test")) - compute_ratio(~F.col("in_test"))
    differences = (
        _compute_bootstrap_sums(observations, replicates, seed)
        .groupBy("metric", "replicate")
        .agg(difference.alias("diff"))
    )
    is_observed = F.col("replicate") == 0
    tail_prob = (1 - confidence) / 2
    intervals = differences.groupBy("metric").agg(
        F.max(F.when(is_observed, F.col("diff"))).alias("diff"),
        F.percentile(F.when(~is_observed, F.col("diff")), tail_prob).alias("ci_low"),
        F.percentile(F.when(~is_observed, F.col("diff")), 1 - tail_prob).alias(
            "ci_high"
        ),
    )
    return complete(
        create_literal_df(units.sparkSession, zip(metrics), "metric string"), intervals
    )


def _compute_bootstrap_sums(
    observations: DataFrame, replicates: int, seed: int
) -> DataFrame:
    """Compute per-partition weighted sums by metric, group and replicate. Replicate 0 is the original sample."""
    value_counts = (
        observations.groupBy(*observations.columns)
        .count()
        .withColumn("seed", F.xxhash64(F.lit(seed), *observations.columns))
    )

    # Nested functions are serialized with the task, so executors do not need the package installed.
    def sample_poisson_weights(seeds: np.ndarray, mean: int) -> np.ndarray:
        """Return one row of weights per seed, using inverse CDF sampling on hashes of seed and replicate."""
        hashes = (
            seeds.astype(np.uint64)[:, None]
            + np.arange(replicates + 1, dtype=np.uint64) * _SPLITMIX_STEP
        )
        for shift, factor in _SPLITMIX_MIXERS:
            hashes = (hashes ^ hashes >> shift) * factor
        half_width = int(_POISSON_CUTOFF * (mean**0.5 + 1))
        support = np.arange(max(mean - half_width, 0), mean + half_width)
        cumulative = np.cumsum(np.cumprod(np.append(1.0, mean / support[1:])))
        weights = support[0] + np.searchsorted(
            cumulative / cumulative[-1], (hashes >> 11) / 2.0**53, "right"
        )
        weights[:, 0] = mean
        return weights

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[str, bool], np.ndarray] = {}
        for batch in batches:
            chunk_ids = np.arange(len(batch)) * (replicates + 1) // _WEIGHTS_PER_BATCH
            for (metric, in_test, count, _), rows in batch.groupby(
                ["metric", "in_test", "count", chunk_ids]
            ):
                weights = sample_poisson_weights(rows.seed.to_numpy(), count)
                weighted_sums = (
                    rows[["numerator", "denominator"]].to_numpy().T @ weights
                )
                sums[metric, in_test] = sums.get((metric, in_test), 0) + weighted_sums
        for group_key, totals in sums.items():
            yield pd.DataFrame(
                [(*group_key, *totals)],
                columns=["metric", "in_test", "numerator", "denominator"],
            )

    schema = "metric string, in_test boolean, numerator array<double>, denominator array<double>"
    exploded_sums = F.posexplode(F.arrays_zip("numerator", "denominator")).alias(
        "replicate", "sums"
    )
    sums = (
        repartition_for_parallelism(value_counts, "seed")
        .mapInPandas(resample_partition, schema)
        .select("metric", "in_test", exploded_sums)
    )
    return sums.select("metric", "in_test", "replicate", "sums.*")


def _explode_replicate_ids(replicates: int) -> Column:
    if replicates < 1:
        raise ValueError("at least one replicate is needed")
    return F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate")


def _with_replicate_hashes(units: DataFrame, replicates: int) -> DataFrame:
    """Explode each unit into one row per replicate and add the hash of ``'aa<replicate>:<user_id>'`` as ``draw``."""
    repartitioned = repartition_for_parallelism(units, "user_id")
    salt = F.concat(F.lit("aa"), F.col("replicate").cast("string"))
    return repartitioned.select("*", _explode_replicate_ids(replicates)).withColumn(
        "draw", split_hash(salt, "user_id")
    )
