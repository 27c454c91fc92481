"""Fuzzy matching that corrects rare misspellings of a free-text label without an all-pairs comparison."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.text import folded
from metricloom.operators.joins import spread_join
from metricloom.runtime import materialize

# Spellings up to this length are matched on deletion variants, longer ones on shared segments.
_SHORT_SPELLING_LENGTH = 24
# Above this ratio, pairing the spellings in a signature block costs more than refining their signatures.
_PAIRS_PER_MEMBER = 50


def repair_spellings(
    df: DataFrame, label_col: str, max_edits: int = 2, dominance: int = 10
) -> DataFrame:
    """Replace ``label_col`` with its normalized ``spelling``, the ``clean_spelling`` and a ``repaired`` flag.

    A spelling is corrected to one within ``max_edits`` that is at least ``dominance`` times as frequent.
    Candidates are ranked by edit distance, then descending frequency, then name. Repairs are not transitive.
    """
    normalized = df.withColumn("spelling", folded(label_col)).drop(label_col)
    frequencies = materialize(
        normalized.dropna(subset="spelling")
        .groupBy("spelling")
        .agg(F.count("*").alias("frequency"))
    )
    repairs = find_repairs(frequencies, max_edits, dominance)
    return spread_join(normalized, repairs, ["spelling"], "left").select(
        *normalized.columns,
        F.coalesce("target", "spelling").alias("clean_spelling"),
        F.col("target").isNotNull().alias("repaired"),
    )


def find_repairs(frequencies: DataFrame, max_edits: int, dominance: int) -> DataFrame:
    """Return the best ``target`` for each ``spelling`` that can be corrected."""
    return (
        generate_candidate_pairs(frequencies, max_edits, dominance)
        .filter(
            (F.col("target_frequency") >= dominance * F.col("frequency"))
            & (F.col("target") != F.col("spelling"))
        )
        .withColumn("edits", F.levenshtein("spelling", "target", max_edits))
        .filter(F.col("edits") >= 0)
        .groupBy("spelling")
        .agg(
            F.min_by(
                "target", F.struct("edits", -F.col("target_frequency"), "target")
            ).alias("target")
        )
    )


def generate_candidate_pairs(
    frequencies: DataFrame, max_edits: int, min_target_frequency: int
) -> DataFrame:
    """Return a superset of the (``spelling``, ``target``) pairs within ``max_edits``, with their frequencies.

    Spellings are blocked on signatures that any two within that edit distance must share. Short ones share a
    variant with up to ``max_edits`` characters deleted from each. Long ones would have too many variants, so they
    are split into ``max_edits + 1`` segments, at least one of which appears unchanged at a nearby offset in the
    other spelling (Li et al. 2011, Pass-Join). Removing a shared segment leaves the remaining text, ``rest``, within
    the same edit distance, so oversized blocks are split further on the signatures of ``rest``.
    """
    roles = F.when(
        F.col("frequency") >= min_target_frequency, F.lit([False, True])
    ).otherwise(F.lit([False]))
    initial_cols = {
        "is_target": F.explode(roles),
        "signature": F.lit(0).cast("bigint"),
        "rest": F.col("spelling"),
    }
    pending = frequencies.withColumns(initial_cols)
    pairs = []
    while True:
        signatures = materialize(_refine_signatures(pending, max_edits))
        n_probes = F.count_if(~F.col("is_target"))
        n_targets = F.count_if("is_target")
        oversized = (
            n_probes.cast("double") * n_targets > _PAIRS_PER_MEMBER * F.count("*")
        ) & (F.count("rest") > 0)
        blocks = signatures.groupBy("signature").agg(
            oversized.alias("crowded"), F.least(n_probes, n_targets).alias("met")
        )
        members = materialize(
            spread_join(signatures, blocks.filter("met > 0").drop("met"), ["signature"])
        )
        joinable = members.filter("NOT crowded")
        targets = joinable.filter("is_target").select(
            "signature", "spelling", "frequency"
        )
        targets = targets.toDF("signature", "target", "target_frequency")
        pairs.append(
            spread_join(joinable.filter("NOT is_target"), targets, ["signature"])
        )
        pending = members.filter("crowded").drop("crowded")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, pairs).select(
                "spelling", "frequency", "target", "target_frequency"
            )


def _refine_signatures(members: DataFrame, max_edits: int) -> DataFrame:
    """Refine each ``signature`` using ``rest``, then remove the segment used from ``rest``, or null it if short."""
    length = F.length("rest")
    margin = F.when(F.col("is_target"), 0).otherwise(max_edits)
    short = members.filter(length <= _SHORT_SPELLING_LENGTH + margin)
    long = members.filter(length > _SHORT_SPELLING_LENGTH - margin)
    return _deletion_variants(short, max_edits).unionByName(
        _candidate_segments(long, max_edits, margin)
    )


def _deletion_variants(spellings: DataFrame, max_deletions: int) -> DataFrame:
    def generate_deletions(text: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(text))
        return F.transform(
            positions, lambda pos: F.concat(F.left(text, pos), F.substr(text, pos + 2))
        )

    variants = F.array("rest")
    for _ in range(max_deletions):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    final_cols = {
        "signature": F.xxhash64("signature", "rest"),
        "rest": F.lit(None).cast("string"),
    }
    return spellings.withColumn("rest", F.explode(variants)).withColumns(final_cols)


def _candidate_segments(
    spellings: DataFrame, max_edits: int, max_offset: Column
) -> DataFrame:
    """Generate segment signatures, allowing the target length and segment position to differ by ``max_offset``."""
    offsets = F.explode(F.sequence(-max_offset, max_offset))
    rest = F.col("rest")
    segment_idx = F.col("piece")
    target_length = F.length("rest") + F.col("longer_by")
    bounds = (
        (idx * target_length / (max_edits + 1)).cast("int")
        for idx in (segment_idx, segment_idx + 1)
    )
    begin, end = (bound + F.col("moved_by") for bound in bounds)
    refined_cols = {
        "signature": F.xxhash64(
            "signature",
            target_length,
            segment_idx,
            F.substr(rest, begin + 1, end - begin),
        ),
        "rest": F.concat(F.left(rest, begin), F.substr(rest, end + 1)),
    }
    return (
        spellings.withColumn("longer_by", offsets)
        .withColumn("moved_by", offsets)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .filter((begin >= 0) & (end <= F.length(rest)))
        .withColumns(refined_cols)
        .select(*spellings.columns)
        .distinct()
    )
