"""K-means on a small number of standardised features, with results independent of partitioning.

Finding good initial centres takes many restarts, and each iteration would need a full scan. The restarts
therefore run on a fixed-size histogram, and only the best solution is refined with Lloyd's algorithm on
the full dataset, where it converges within a few passes.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metricloom.functions.numbers import add_up, varies
from metricloom.runtime import create_literal_df, materialize

_MAX_CELLS = 32_768
_GRID_HALF_WIDTH = 4.0
_RESTARTS = 10
_WARM_UP_STEPS = 100
_CONVERGENCE_THRESHOLD = 0.005
# Floating-point sums vary slightly with row order; rounding to this precision keeps them deterministic.
_DECIMALS = 9


class ClusteringResult(NamedTuple):
    """The input rows with a 1-based ``cluster_id``, and each cluster's ``size`` and centre in original feature units."""

    members: DataFrame
    centres: DataFrame


def k_means(
    df: DataFrame, features: Mapping[str, Column], k: int, seed: int = 0
) -> ClusteringResult:
    """Cluster rows by non-null ``features``. Returns ``k`` clusters unless there are fewer distinct points."""
    feature_names = list(features)
    points = materialize(df.withColumns(dict(features)))
    means, scales = _compute_scaling_params(points, feature_names)
    scaled_cols = [f"_axis_{index}" for index in range(len(feature_names))]
    standardised = (
        (F.col(name) - mean) / scale
        for name, mean, scale in zip(feature_names, means, scales)
    )
    points = points.withColumns(dict(zip(scaled_cols, standardised)))

    cell_means, weights = _build_histogram(points, scaled_cols)
    cluster_id, clusters = F.lit(None).cast("int"), []
    if len(cell_means):
        centres, clusters = _run_lloyd(
            points,
            scaled_cols,
            _initialise_centres(cell_means, weights, k, np.random.default_rng(seed)),
            k,
        )
        cluster_id = _nearest_centre(scaled_cols, centres)

    centre_rows = (
        (
            cluster.cluster_id,
            cluster.size,
            *(np.array(cluster.mean) * scales + means).tolist(),
        )
        for cluster in clusters
    )
    schema = ", ".join(
        ["cluster_id int", "size bigint", *(f"{name} double" for name in feature_names)]
    )
    members = points.select(*df.columns, cluster_id.alias("cluster_id"))
    return ClusteringResult(
        members, create_literal_df(df.sparkSession, centre_rows, schema)
    )


def _compute_scaling_params(
    points: DataFrame, feature_names: Sequence[str]
) -> tuple[list[float], list[float]]:
    means = F.array(*(F.coalesce(F.avg(name), F.lit(0.0)) for name in feature_names))
    scales = F.array(
        *(
            F.when(varies(name), F.stddev_pop(name)).otherwise(1.0)
            for name in feature_names
        )
    )
    return tuple(
        [float(f"{value:.{_DECIMALS}e}") for value in values]
        for values in points.agg(means, scales).first()
    )


def _build_histogram(
    points: DataFrame, scaled_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and point count of each non-empty grid cell. The outermost cells are unbounded."""
    num_bins = max(int(_MAX_CELLS ** (1 / len(scaled_cols))) - 2, 1)
    cell_index = F.array(
        *(
            F.width_bucket(
                name, F.lit(-_GRID_HALF_WIDTH), F.lit(_GRID_HALF_WIDTH), F.lit(num_bins)
            )
            for name in scaled_cols
        )
    )
    cells = sorted(
        points.groupBy(cell_index)
        .agg(F.array(*map(F.avg, scaled_cols)), F.count("*"))
        .collect()
    )
    return np.round([mean for _, mean, _ in cells], _DECIMALS), np.array(
        [size for _, _, size in cells], dtype=float
    )


def _initialise_centres(
    cell_means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-cost centres of several weighted k-means++ runs (Arthur and Vassilvitskii 2007) on the histogram."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    def fit_centres() -> np.ndarray:
        centres = np.empty((0, cell_means.shape[1]))
        sampling_weights = weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_WARM_UP_STEPS):
            labels = squared_distances(centres).argmin(axis=1)
            new_centres = np.array(
                [
                    np.average(cell_means[labels == label], 0, weights[labels == label])
                    for label in np.unique(labels)
                ]
            )
            if np.array_equal(new_centres, centres):
                break
            centres = new_centres
        return centres

    return min(
        (fit_centres() for _ in range(_RESTARTS)),
        key=lambda centres: weights @ squared_distances(centres).min(axis=1),
    )


def _run_lloyd(
    points: DataFrame, scaled_cols: Sequence[str], centres: np.ndarray, k: int
) -> tuple[np.ndarray, list[Row]]:
    """Run Lloyd's algorithm until the fraction of reassigned rows is within the convergence threshold."""
    clusters = _compute_cluster_stats(points, scaled_cols, centres, centres)
    seen_centres = set()
    while centres.tobytes() not in seen_centres:
        seen_centres.add(centres.tobytes())
        new_centres = _update_centres(clusters, k)
        new_clusters = _compute_cluster_stats(points, scaled_cols, new_centres, centres)
        same_cluster_count = len(centres) == len(clusters) == len(new_centres)
        if same_cluster_count and sum(
            cluster.moved for cluster in new_clusters
        ) <= _CONVERGENCE_THRESHOLD * sum(cluster.size for cluster in new_clusters):
            return centres, clusters
        centres, clusters = new_centres, new_clusters
    raise ArithmeticError(
        "k-means does not settle; the points differ by little more than rounding noise"
    )


def _update_centres(clusters: Sequence[Row], k: int) -> np.ndarray:
    """Return the cluster means. With fewer than ``k``, replace the largest splittable cluster with its two extreme points."""
    splittable = [cluster for cluster in clusters if cluster.lowest != cluster.highest]
    to_split = (
        max(splittable, key=lambda cluster: cluster.size)
        if splittable and len(clusters) < k
        else None
    )
    centres = [
        np.round(cluster.mean, _DECIMALS)
        for cluster in clusters
        if cluster is not to_split
    ]
    return np.array(
        [*centres, to_split.lowest, to_split.highest] if to_split else centres
    )


def _compute_cluster_stats(
    points: DataFrame,
    scaled_cols: Sequence[str],
    centres: np.ndarray,
    previous_centres: np.ndarray,
) -> list[Row]:
    """Return each cluster's size, mean, extreme points and number of rows reassigned since ``previous_centres``."""
    labelled_df = points.withColumns(
        {
            "cluster_id": _nearest_centre(scaled_cols, centres),
            "_former": _nearest_centre(scaled_cols, previous_centres),
        }
    )
    stats_df = labelled_df.groupBy("cluster_id").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("cluster_id") != F.col("_former")).alias("moved"),
        F.array(*map(F.avg, scaled_cols)).alias("mean"),
        F.min(F.array(*scaled_cols)).alias("lowest"),
        F.max(F.array(*scaled_cols)).alias("highest"),
    )
    return sorted(stats_df.collect())


def _nearest_centre(scaled_cols: Sequence[str], centres: np.ndarray) -> Column:
    def squared_distance(centre: np.ndarray) -> Column:
        return add_up(
            (F.col(name) - coord) * (F.col(name) - coord)
            for name, coord in zip(scaled_cols, centre.tolist())
        )

    distances = F.array(*map(squared_distance, centres))
    return F.array_position(distances, F.array_min(distances)).cast("int")
