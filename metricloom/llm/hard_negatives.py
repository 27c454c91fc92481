"""Mine hard negatives for contrastive training: rows with a different label scoring just below an anchor's positives.

An extra coordinate maps all vectors onto a sphere, where the inner product is a function of distance (Bachrach et al.
2014). A score window is therefore an annulus around the anchor, which a ``Gnat`` can search. Vectors are
range-partitioned by label into segments of bounded size, each with its own tree. A task searches several segments for
one batch of anchors, narrowing the annuli as it goes, and the top results of all tasks are merged. Leaves are scored
with exact integer arithmetic.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.batches import iter_single_row_batches, run_starts
from metricloom.llm.frames import (
    Materializer,
    top_n_per_group,
    scratch_tables,
    materialize,
)
from metricloom.llm.gnat import Gnat
from metricloom.llm.shipping import distribute_package
from metricloom.llm.vectors import (
    INT64_INFO,
    clip_to_int64,
    select_exact_dtype,
    max_abs_value,
    to_weight_matrix,
)
from metricloom.runtime import get_parallelism

_PARTITION_SCHEMA = "part long, first_label long, last_label long, arrays binary"
_MATCH_SCHEMA = "anchor long, window long, vec_id long, score long"
_MIN_SEGMENT_SIZE = 1024
_MAX_SEGMENTS_PER_TASK = 32
_ANCHORS_PER_CHUNK = 1024


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    degree: int = 8,
    leaf_size: int = 512,
    segment_size: int = 1 << 15,
    batch_size: int = 1 << 16,
) -> DataFrame:
    """Return training triplets: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both inputs need a ``vec_id``, an integer ``label`` and integer ``weights``. Rows with a null in any of these are
    dropped, and other columns are ignored. A row's score is its inner product with the anchor; rows are ranked by
    descending score, then ascending ``vec_id``. An anchor's positives are the top ``positives`` rows with the same
    label and a different ID. For each positive, the result contains the top ``negatives`` rows with a different label
    whose score is within the inclusive ``percent`` range of the positive's. A positive scoring below zero therefore
    has no negatives.

    The result is exact regardless of the size parameters, except that scores are clamped to the range of a long.
    Duplicate vectors are kept, while anchors are deduplicated. Shorter vectors are zero-padded, and empty input
    produces no rows.
    """
    if (
        min(positives, negatives, degree - 1, leaf_size, segment_size, batch_size) < 1
        or percent[0] > percent[1]
    ):
        raise ValueError(
            "counts and sizes must be positive, the degree at least 2, and the percentages in order"
        )
    spark = vectors.sparkSession
    distribute_package(spark)
    with scratch_tables(spark) as write_scratch:
        anchors = write_scratch(
            _filter_valid_vectors(anchors)
            .distinct()
            .withColumn("anchor", F.monotonically_increasing_id())
        )
        num_vectors = (vectors := _filter_valid_vectors(vectors)).count()
        segment_size = min(
            segment_size, max(num_vectors // get_parallelism(spark), _MIN_SEGMENT_SIZE)
        )
        segments_df = _pack_partitions_by_label(
            vectors,
            num_vectors,
            segment_size,
            lambda rows: _tree_arrays(rows, degree, leaf_size),
            write_scratch,
        )

        def search_top_k(queries_df: DataFrame, k: int, same_label: bool) -> DataFrame:
            batches_df = _pack_partitions_by_label(
                queries_df, anchors.count(), batch_size, _anchor_arrays, write_scratch
            )
            matches_df = _search_segments(batches_df, segments_df, k, same_label)
            return top_n_per_group(
                matches_df, ["anchor", "window"], [F.desc("score"), "vec_id"], k
            )

        unbounded_windows = F.array(
            F.struct(
                F.lit(INT64_INFO.min).alias("low"), F.lit(INT64_INFO.max).alias("high")
            )
        )
        positives_df = write_scratch(
            search_top_k(
                anchors.withColumn("windows", unbounded_windows),
                positives,
                same_label=True,
            )
        )
        negatives_df = search_top_k(
            write_scratch(
                anchors.join(_build_score_windows(positives_df, percent), "anchor")
            ),
            negatives,
            same_label=False,
        )
        pairs_df = positives_df.selectExpr(
            "anchor",
            "rank - 1 AS window",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
        triplets_df = negatives_df.withColumnsRenamed(
            {"vec_id": "negative_id", "score": "negative_score"}
        )
        triplets_df = triplets_df.join(pairs_df, ["anchor", "window"]).join(
            anchors.select("anchor", "vec_id"), "anchor"
        )
        columns = (
            "vec_id AS anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
        return materialize(triplets_df.selectExpr(*columns), "hard-negatives")


class WindowSearch:
    """Track the top ``k`` rows in each score window for a batch of anchors.

    ``lows`` and ``highs`` have one row per anchor and one column per window; a window is empty if its lower bound
    exceeds its upper bound. Once a window holds ``k`` rows, its lower bound is raised to the k-th best score.
    """

    def __init__(self, anchors: dict[str, np.ndarray], k: int, same_label: bool):
        self._anchors = anchors
        self._k = k
        self._same_label = same_label
        self._lows = anchors["lows"].copy()
        self._highs = anchors["highs"]
        self._ids, self._scores = np.zeros((2, self._lows.size, k), np.int64)
        self._filled = np.zeros((self._lows.size, k), bool)
        self.scored = 0

    def visit(self, segment: dict[str, np.ndarray]) -> None:
        """Search one segment's tree. ``scored`` counts the (anchor, row) pairs that could not be pruned."""
        weights = segment["weights"]
        anchor_weights = self._anchors["weights"]
        anchor_weights = np.pad(
            anchor_weights[:, : weights.shape[1]],
            [(0, 0), (0, max(weights.shape[1] - anchor_weights.shape[1], 0))],
        )
        points = lift_to_sphere(weights)
        queries = np.pad(anchor_weights.astype(np.float64), [(0, 0), (0, 1)])
        squared_norm_sums = (
            np.einsum("ij,ij->i", queries, queries) + points[0] @ points[0]
        )

        def overlaps_any_window(
            query_ids: np.ndarray, min_dist: np.ndarray, max_dist: np.ndarray
        ) -> np.ndarray:
            max_score, min_score = (
                (squared_norm_sums[query_ids] - dist.clip(min=0) ** 2) / 2
                for dist in (min_dist, max_dist)
            )
            max_score, min_score = (
                bound.clip(INT64_INFO.min, INT64_INFO.max)[:, None]
                for bound in (max_score, min_score)
            )
            lows = self._lows[query_ids]
            highs = self._highs[query_ids]
            return ((lows <= max_score) & (highs >= min_score) & (lows <= highs)).any(
                axis=1
            )

        dtype = select_exact_dtype(
            weights.shape[1] * max_abs_value(anchor_weights) * max_abs_value(weights)
        )
        anchor_weights = anchor_weights.astype(dtype)
        tree = Gnat(*(segment[name] for name in Gnat._fields))
        for members, query_ids in tree.leaves(points, queries, overlaps_any_window):
            leaf_weights = weights[members].astype(dtype).T
            for chunk in np.split(
                query_ids, range(_ANCHORS_PER_CHUNK, len(query_ids), _ANCHORS_PER_CHUNK)
            ):
                self._offer(
                    chunk,
                    segment["ids"][members],
                    segment["labels"][members],
                    clip_to_int64(anchor_weights[chunk] @ leaf_weights),
                )

    def results(self) -> pa.RecordBatch:
        windows, slots = np.nonzero(self._filled)
        anchor_idx, window_idx = np.divmod(windows, self._lows.shape[1])
        columns = [
            self._anchors["keys"][anchor_idx],
            window_idx,
            self._ids[windows, slots],
            self._scores[windows, slots],
        ]
        return pa.record_batch(columns, names=["anchor", "window", "vec_id", "score"])

    def _offer(
        self,
        query_ids: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        self.scored += scores.size
        lows = self._lows[query_ids]
        highs = self._highs[query_ids]
        anchor_idx, row_idx = np.nonzero(scores >= lows.min(axis=1, keepdims=True))
        eligible = (
            labels[row_idx] == self._anchors["labels"][query_ids[anchor_idx]]
        ) == self._same_label
        if self._same_label:
            eligible &= ids[row_idx] != self._anchors["ids"][query_ids[anchor_idx]]
        anchor_idx = anchor_idx[eligible]
        row_idx = row_idx[eligible]
        pair_scores = scores[anchor_idx, row_idx][:, None]
        pair_idx, window_idx = np.nonzero(
            (pair_scores >= lows[anchor_idx]) & (pair_scores <= highs[anchor_idx])
        )
        if len(pair_idx):
            self._merge(
                query_ids[anchor_idx[pair_idx]] * lows.shape[1] + window_idx,
                ids[row_idx[pair_idx]],
                pair_scores[pair_idx, 0],
            )

    def _merge(self, windows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_windows = np.unique(windows)
        existing, slots = np.nonzero(self._filled[affected_windows])
        windows = np.append(windows, existing := affected_windows[existing])
        ids = np.append(ids, self._ids[existing, slots])
        scores = np.append(scores, self._scores[existing, slots])
        order = np.lexsort((ids, ~scores, windows))
        group_starts = run_starts(windows[order])
        ranks = np.arange(len(order)) - np.repeat(
            group_starts, np.diff(group_starts, append=len(order))
        )
        top_k = order[ranks < self._k]
        slots = ranks[ranks < self._k]
        kth_best = order[ranks == self._k - 1]
        for target, values in (
            (self._ids, ids[top_k]),
            (self._scores, scores[top_k]),
            (self._filled, True),
        ):
            target[windows[top_k], slots] = values
        self._lows.flat[windows[kth_best]] = scores[kth_best]


def lift_to_sphere(weights: np.ndarray) -> np.ndarray:
    """Append a coordinate to each vector so that its norm equals the maximum norm."""
    squared_norms = np.square(weights, dtype=np.float64).sum(axis=1)
    return np.column_stack([weights, np.sqrt(squared_norms.max() - squared_norms)])


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    non_null_df = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "bigint(label) AS label", "weights"
    ).dropna()
    return non_null_df.filter(~F.exists("weights", F.isnull))


def _build_score_windows(
    positives_df: DataFrame, percent: tuple[int, int]
) -> DataFrame:
    """Return each anchor's integer score ranges for negatives, one per positive, ordered by rank."""
    low, high = (F.col("score").cast("decimal(20, 0)") * pct / 100 for pct in percent)
    bounds = F.greatest(F.ceil(low), F.lit(INT64_INFO.min)), F.least(
        F.floor(high), F.lit(INT64_INFO.max)
    )
    window = F.when(
        bounds[0] <= bounds[1], F.struct(*bounds).cast("struct<low: long, high: long>")
    )
    window = window.otherwise(
        F.struct(
            F.lit(INT64_INFO.max).alias("low"), F.lit(INT64_INFO.min).alias("high")
        )
    )
    ranked_windows = F.sort_array(
        F.collect_list(F.struct("rank", window.alias("window")))
    )
    return positives_df.groupBy("anchor").agg(ranked_windows["window"].alias("windows"))


def _row_arrays(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    ids = rows["vec_id"].to_numpy()
    labels = rows["label"].to_numpy()
    return {"ids": ids, "labels": labels, "weights": to_weight_matrix(rows["weights"])}


def _tree_arrays(
    rows: pa.RecordBatch, degree: int, leaf_size: int
) -> dict[str, np.ndarray]:
    arrays = _row_arrays(rows)
    return (
        arrays
        | Gnat.build(lift_to_sphere(arrays["weights"]), degree, leaf_size)._asdict()
    )


def _anchor_arrays(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    window_counts = rows["windows"].value_lengths().to_numpy()
    has_window = np.arange(window_counts.max()) < window_counts[:, None]
    lows = np.full(has_window.shape, INT64_INFO.max)
    highs = np.full(has_window.shape, INT64_INFO.min)
    lows[has_window], highs[has_window] = (
        bound.to_numpy() for bound in rows["windows"].flatten().flatten()
    )
    return _row_arrays(rows) | {
        "keys": rows["anchor"].to_numpy(),
        "lows": lows,
        "highs": highs,
    }


def _pack_partitions_by_label(
    rows: DataFrame,
    num_rows: int,
    partition_size: int,
    to_arrays: Callable,
    write_scratch: Materializer,
) -> DataFrame:
    """Range-partition by label into about ``partition_size`` rows each, and write each partition as one row of arrays.

    Labels are salted, so a large label or a heavily duplicated row can span as many partitions as needed.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            np.savez(
                buffer := io.BytesIO(),
                **(arrays := to_arrays(pa.concat_batches(batches))),
            )
            fields = (
                TaskContext.get().partitionId(),
                arrays["labels"].min(),
                arrays["labels"].max(),
                buffer.getvalue(),
            )
            yield pa.record_batch(
                [[field] for field in fields],
                names=["part", "first_label", "last_label", "arrays"],
            )

    salted_df = rows.withColumn("spread", F.xxhash64("vec_id", F.spark_partition_id()))
    return write_scratch(
        salted_df.repartitionByRange(
            math.ceil(num_rows / partition_size) or 1, "label", "spread"
        ).mapInArrow(pack_partition, _PARTITION_SCHEMA)
    )


def _search_segments(
    batches_df: DataFrame, segments_df: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Search the segments for every anchor batch, splitting them into enough shards (``tour``) to use the whole cluster."""
    num_batches, num_segments = (
        (df.agg(F.max("part")).first()[0] or 0) + 1 for df in (batches_df, segments_df)
    )
    num_tasks = get_parallelism(batches_df.sparkSession)
    num_shards = min(
        max(
            math.ceil(num_tasks / num_batches),
            math.ceil(num_segments / _MAX_SEGMENTS_PER_TASK),
        ),
        num_segments,
    )

    def explode_range(n: int, alias: str) -> str:
        return f"explode(sequence(0L, {n - 1})) AS {alias}"

    label_ranges_df = batches_df.selectExpr(
        "part AS batch", "first_label AS low", "last_label AS high"
    )
    batch_segments_df = segments_df.selectExpr(
        "*", explode_range(num_batches, "batch")
    ).join(label_ranges_df, "batch")
    labels_overlap = "first_label <= high AND low <= last_label"
    same_single_label = "first_label = high AND low = last_label"
    batch_segments_df = batch_segments_df.filter(
        labels_overlap if same_label else f"NOT ({same_single_label})"
    )
    batch_headers_df = batches_df.selectExpr(
        "part AS batch", explode_range(num_shards, "tour"), "-1L AS stop", "arrays"
    )
    search_input_df = batch_headers_df.union(
        batch_segments_df.selectExpr("batch", f"part % {num_shards}", "part", "arrays")
    )

    def search_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        search = None
        for row in iter_single_row_batches(record_batches):
            arrays = dict(np.load(io.BytesIO(row["arrays"][0].as_py())))
            if row["stop"][0].as_py() >= 0:
                search.visit(arrays)
                continue
            if search:
                yield search.results()
            search = WindowSearch(arrays, k, same_label)
        if search:
            yield search.results()

    partitioned_df = search_input_df.repartition(
        2 * num_batches * num_shards, "batch", "tour"
    ).sortWithinPartitions("batch", "tour", "stop")
    return partitioned_df.mapInArrow(search_partition, _MATCH_SCHEMA)
