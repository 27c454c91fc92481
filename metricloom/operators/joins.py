"""Join a large fact table to a lookup table when the join keys are skewed."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import bucket_index
from metricloom.operators.counting import bitmap_bit_mask, bitmap_word_index
from metricloom.runtime import (
    repartition_by_row_count,
    materialize,
    get_parallelism,
    estimate_partition_count,
)

_PROBE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_MAX_HOT_KEYS = 1000
_SALTS_PER_TASK = 4
_BYTES_PER_WORD = 16
_MAX_PUSHDOWN_RANGES = 128


def spread_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "right"] = "inner",
    bounded: bool = False,
) -> DataFrame:
    """Compute ``facts.join(lookup, keys, how)``, salting hot keys to spread their rows across tasks.

    If either side is estimated to fit the session's broadcast threshold, a plain join is used, since
    nothing large is shuffled by key. Otherwise ``facts`` is sampled to find hot keys, including null.
    Their fact rows are salted by input partition id, which also splits large numbers of identical
    rows and is deterministic across task retries, and only their lookup rows are replicated.
    Sampling affects only load balancing, never the result. It scans ``facts`` a second time, so pass
    a filtered scan rather than the output of a shuffle.

    Use ``bounded`` for logs with many narrow rows. The sample then also determines the partition
    count, so the number of rows sorted per task does not grow with the log.

    A ``right`` join may emit extra unmatched copies of a hot key's lookup row, so aggregate its result by key.
    """
    if fits_broadcast(facts) or (how != "right" and fits_broadcast(lookup)):
        return facts.join(lookup, list(keys), how)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    sample_size, key_counts = _sample_key_counts(facts, key_hash)
    estimated_rows = round(sample_size / _PROBE_FRACTION) if bounded else 0
    hot_key_salts = _allocate_hot_key_salts(
        sample_size,
        key_counts,
        max(
            get_parallelism(facts.sparkSession),
            estimate_partition_count(estimated_rows),
        ),
    )
    if not hot_key_salts:
        return _repartition_and_join(facts, lookup, keys, how, estimated_rows)

    salts_by_key = F.create_map(*map(F.lit, chain.from_iterable(hot_key_salts.items())))
    num_salts = F.when(
        key_hash.isin(list(hot_key_salts)), salts_by_key[key_hash]
    ).otherwise(1)
    salted_df = facts.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _repartition_and_join(
        salted_df, replicated_df, [*keys, "_salt"], how, estimated_rows
    ).drop("_salt")


class IdSet:
    """The set of integer ids in one ``column`` of a batch, used to filter a much larger table.

    The ids are stored as lazily computed bitmap words. If the words fit the session's broadcast threshold, the
    table is scanned without a shuffle. In either case, predicate pushdown lets the scan skip data outside the id
    range and, when there are few words, the gaps between them.
    """

    def __init__(self, batch: DataFrame, column: str):
        self._batch, self._column = batch, column

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set. The id column must have the same name as in the batch."""
        word_count, ranges = self._extent
        if not word_count:
            return rows.limit(0)
        predicates = (
            f"`{self._column}` >= {64 * first} AND `{self._column}` <= {64 * last + 63}"
            for first, last in ranges
        )
        candidates_df = rows.filter(" OR ".join(predicates)).withColumn(
            "_word", bitmap_word_index(self._column)
        )
        if word_count * _BYTES_PER_WORD <= _get_broadcast_threshold(rows):
            joined_df = candidates_df.join(F.broadcast(self._words), "_word")
        else:
            joined_df = spread_join(candidates_df, self._words, ["_word"])
        return joined_df.filter(
            F.col("_bits").bitwiseAND(bitmap_bit_mask(self._column)) != 0
        ).drop("_word", "_bits")

    def meets(self, spans: Sequence[Sequence[int]]) -> list[bool]:
        """Return whether each inclusive id range shares a bitmap word with the set, without collecting ids to the driver."""
        if not spans:
            return []
        boundaries = sorted(
            {
                boundary
                for first, last in spans
                for boundary in (first >> 6, (last >> 6) + 1)
            }
        )
        occupied_buckets = (
            self._words.select(bucket_index("_word", boundaries)).distinct().collect()
        )
        bucket_starts = sorted(
            boundaries[bucket - 1] for (bucket,) in occupied_buckets if bucket
        )
        return [
            bisect_left(bucket_starts, first >> 6)
            < bisect_right(bucket_starts, last >> 6)
            for first, last in spans
        ]

    @cached_property
    def _words(self) -> DataFrame:
        grouped_ids = self._batch.dropna(subset=self._column).groupBy(
            bitmap_word_index(self._column).alias("_word")
        )
        return materialize(
            grouped_ids.agg(F.bit_or(bitmap_bit_mask(self._column)).alias("_bits"))
        )

    @cached_property
    def _extent(self) -> tuple[int, list[tuple[int, int]]]:
        """The number of bitmap words, and a short list of inclusive index ranges that covers them."""
        word_count, min_word, max_word = self._words.agg(
            F.count("*"), F.min("_word"), F.max("_word")
        ).first()
        if (
            0 < word_count <= _MAX_PUSHDOWN_RANGES
            and max_word - min_word > _MAX_PUSHDOWN_RANGES
        ):
            return word_count, sorted((word, word) for word, _ in self._words.collect())
        return word_count, [(min_word, max_word)]


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimiser's size estimate for ``rows`` is within the session's broadcast threshold."""
    return int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _get_broadcast_threshold(rows)


def _repartition_and_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, size: int
) -> DataFrame:
    return repartition_by_row_count(facts, size, *keys).join(
        repartition_by_row_count(lookup, size, *keys), list(keys), how
    )


def _sample_key_counts(
    facts: DataFrame, key_hash: Column
) -> tuple[int, dict[int, int]]:
    """Sample ``facts`` and return the sample size and the row counts of the most frequent key hashes."""
    sample_df = facts.select(key_hash.alias("key")).sample(_PROBE_FRACTION, seed=0)
    top_keys = (
        sample_df.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .take(_MAX_HOT_KEYS + 1)
    )
    key_counts = dict(top_keys)
    return key_counts.pop(None, 0), key_counts


def _allocate_hot_key_salts(
    sample_size: int, key_counts: dict[int, int], tasks: int
) -> dict[int, int]:
    """Map each hot key's hash to a salt count proportional to its share of the sample."""
    total_salts = _SALTS_PER_TASK * tasks
    return {
        key: math.ceil(total_salts * row_count / sample_size)
        for key, row_count in key_counts.items()
        if row_count >= _MIN_SAMPLED_ROWS and total_salts * row_count > sample_size
    }
