"""Mix sources to target weights with Poisson resampling, using only DataFrame operations.

A source must be upsampled if its target exceeds its size, and downsampled if the target is smaller. Poisson
resampling handles both: each document's copy count is drawn from a Poisson distribution whose mean is the
source's sampling rate. Draws are hash-based, so reruns and task retries produce the same corpus.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.frames import (
    materialize,
    text_or_empty,
    hash_uniform,
    unpack_row,
    with_exclusive_running_total,
)
from metricloom.operators.joins import spread_join
from metricloom.runtime import get_parallelism

# The tail probability beyond this many times (standard deviation + 1) is below the resolution of a 53-bit draw.
_POISSON_TAIL_WIDTH = 12


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its size in ``characters``, its ``target_share`` and the required sampling ``rate``.

    ``weights`` are relative shares of the character count. Unlisted sources get zero weight, and the weight
    of a source with no text is redistributed to the others. Without ``weights``, each source is weighted by
    its size to the power ``1 / temperature``. The target size is ``epochs`` times the input size. A null
    ``source`` is treated as a source of its own.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    size = F.col("characters")
    weight = (
        F.pow(size, 1 / temperature) if weights is None else _configured_weight(weights)
    )
    sizes = documents.groupBy("source").agg(
        F.sum(F.length(text_or_empty())).alias("characters")
    )
    sizes = materialize(
        sizes.withColumn("weight", F.when(size > 0, weight).otherwise(0.0)),
        "source-sizes",
    )
    total_characters, total_weight = sizes.agg(F.sum(size), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_characters or 0)) / F.greatest(size, F.lit(1))
    return sizes.select("source", size, share.alias("target_share"), rate.alias("rate"))


def replicate(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle all copies globally.

    ``rates`` has one ``rate`` per ``source``; documents from other sources are dropped. The result has the
    input columns plus ``copy`` (zero-based) and ``shuffle_key``, overwriting existing columns with those names,
    and is sorted by ``shuffle_key`` within and across partitions. The draw depends on ``doc_id`` and ``text``,
    either of which may be null. Rows that match on both are still sampled independently, so even heavy
    duplication preserves the source's weight and does not skew partitions. Empty input gives empty output.
    """
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("origin")
    cdfs = materialize(
        _build_poisson_cdfs(rates.filter(F.col("rate") > 0).select(join_key, "rate")),
        "poisson-laws",
    )
    draws = documents.select(
        join_key,
        hash_uniform(F.lit(seed), "doc_id", "text").alias("draw"),
        F.struct("*").alias("row"),
    )
    n_copies = F.col("lowest") + F.size(
        F.filter("cumulative", lambda cum_prob: cum_prob <= F.col("draw"))
    )
    copy_counts = spread_join(_reseed_duplicates(draws), cdfs, ["origin"]).select(
        "row", "draw", n_copies.alias("copies")
    )
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    replicated = copy_counts.select(
        "row", "draw", F.explode(copy_indices).alias("copy")
    )

    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    num_partitions = get_parallelism(documents.sparkSession)
    shuffled = (
        replicated.select(
            "row", "copy", hash_uniform("draw", "copy").alias("shuffle_key")
        )
        .repartitionById(
            num_partitions, F.floor(F.col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )
    return unpack_row(shuffled, copy=F.col("copy"), shuffle_key=F.col("shuffle_key"))


def _reseed_duplicates(draws: DataFrame) -> DataFrame:
    """Number the rows that share an id and a ``draw``, and derive a new draw for all but the first.

    Duplicate ids are found without reading ``text``. Only their rows are numbered, and they are materialized
    first so that the numbering is stable across task retries.
    """
    keyed = draws.withColumn("id", F.xxhash64("row.doc_id"))
    duplicate_ids = materialize(
        keyed.groupBy("id").count().filter("count > 1"), "shared-ids"
    )
    if duplicate_ids.isEmpty():
        return draws
    flagged = spread_join(keyed, duplicate_ids, ["id"], "left")
    duplicates = materialize(
        flagged.dropna(subset="count").withColumn(
            "place", F.monotonically_increasing_id()
        ),
        "repeats",
    )
    numbered = with_exclusive_running_total(
        duplicates, "earlier", F.lit(1), "place", by=["draw"]
    )
    new_draw = F.when(F.col("earlier") > 0, hash_uniform("earlier", "draw")).otherwise(
        F.col("draw")
    )
    reseeded = numbered.withColumn("draw", new_draw).select(draws.columns)
    return flagged.filter(F.isnull("count")).select(draws.columns).union(reseeded)


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = F.map_from_arrays(
        F.lit([*by_source]).cast("array<string>"),
        F.lit([*by_source.values()]).cast("array<double>"),
    )
    weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        F.try_element_at(lookup, "source")
    )
    return F.coalesce(weight, F.lit(0.0))


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Tabulate the Poisson CDF for each rate: ``cumulative[i]`` is the probability of at most ``lowest + i`` copies.

    Each term is computed from its ratio to the previous one, which avoids underflow at any rate.
    """
    rate = F.col("rate")
    half_width = _POISSON_TAIL_WIDTH * (F.sqrt(rate) + 1)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] * rate / count
        sums = F.array_append(acc["sums"], F.element_at(acc["sums"], -1) + term)
        return F.struct(term.alias("term"), sums.alias("sums"))

    initial = F.struct(F.lit(1.0).alias("term"), F.array(F.lit(1.0)).alias("sums"))
    cumulative = F.aggregate(
        F.sequence(min_count + 1, F.ceil(rate + half_width)),
        initial,
        add_term,
        lambda acc: F.transform(
            acc["sums"], lambda partial_sum: partial_sum / F.element_at(acc["sums"], -1)
        ),
    )
    return rates.select(
        "origin", min_count.alias("lowest"), cumulative.alias("cumulative")
    )
