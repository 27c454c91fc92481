"""Compute multiple exact distinct counts with one scan and one small shuffle.

Logs contain duplicate events, so even a plain event count is a distinct count of ids. Integer ids are packed
into 64-bit bitmap words before the shuffle. Collectors assign ids sequentially, which makes the shuffled data
much smaller than the log; sparse ids cost one row each, as they would without bitmaps. A hot user or a large
number of duplicates is reduced to one word map-side.

Fine-grained groups, such as users or profile cells, rarely contain adjacent ids, so map-side aggregation would keep an
entry for almost every id. Their ids are repartitioned by group and word first, then packed in fixed-size tasks.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from metricloom.functions import ColumnOrName, as_column
from metricloom.functions.numbers import total
from metricloom.runtime import repartition_by_row_count


def bitmap_word_index(id_col: ColumnOrName) -> Column:
    """Return the index of the bitmap word that contains an integer id."""
    return F.shiftright(as_column(id_col).cast("bigint"), 6)


def bitmap_bit_mask(id_col: ColumnOrName) -> Column:
    """Return a 64-bit mask with only the bit for this integer id set."""
    bit_position = as_column(id_col).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


class RollUp(NamedTuple):
    """Defines how groups roll up to a coarser grain, such as days to weeks and months.

    ``groups`` is an array of structs, derived from the grouping columns, that identifies a group's parent
    groups. ``additive`` lists the counts that can be summed because no id occurs in two children of the
    same parent. For all other counts the bitmaps are merged, so each id is still counted once.
    """

    groups: Column
    additive: Collection[str] = ()


def count_distinct_ids(
    df: DataFrame,
    ids: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
    roll_up: RollUp | None = None,
    scattered_ids: int = 0,
) -> DataFrame:
    """Count the distinct non-null values of each of ``ids`` per group, or per parent group if ``roll_up`` is given.

    For fine-grained groups, set ``scattered_ids`` to the estimated number of non-null ids in the input. This bounds
    memory per task and does not affect the result.
    """
    count_names = list(ids)
    wide_df = df.select(
        *by, *(as_column(ids[name]).alias(name) for name in count_names)
    )
    if all(
        isinstance(wide_df.schema[name].dataType, IntegralType) for name in count_names
    ):
        word_index = bitmap_word_index("_id")
        bit_mask = bitmap_bit_mask("_id")
    else:
        wide_df = wide_df.withColumns(
            {name: F.col(name).cast("string") for name in count_names}
        )
        word_index = F.col("_id")
        bit_mask = F.col("_id").isNotNull().cast("bigint")

    counter, bits = F.col("_counter"), F.col("_bits")
    long_df = wide_df.withColumn("_blank", F.coalesce(*count_names).isNull()).unpivot(
        [*by, "_blank"], count_names, "_counter", "_id"
    )
    # Keep one placeholder for rows whose ids are all null, so their group still appears with zero counts.
    long_df = long_df.filter(
        F.col("_id").isNotNull() | (F.col("_blank") & (counter == count_names[0]))
    ).withColumn("_word", word_index)
    bitmap_keys = [*by, "_counter", "_word"]
    bitmap_df = (
        repartition_by_row_count(long_df, scattered_ids, *bitmap_keys)
        .groupBy(*bitmap_keys)
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    id_count = F.bit_count(bits)
    if roll_up is not None:
        is_additive = counter.isin(list(roll_up.additive))
        bitmap_df = bitmap_df.select(
            counter,
            F.when(~is_additive, F.col("_word")).alias("_word"),
            bits,
            F.inline(roll_up.groups),
        )
        by = bitmap_df.columns[3:]
        # If every count is additive, no bitmaps need merging before the final sum.
        if set(count_names).difference(roll_up.additive):
            merged_count = F.when(is_additive, F.sum(id_count)).otherwise(
                F.bit_count(F.bit_or(bits))
            )
            bitmap_df, id_count = bitmap_df.groupBy(*by, counter, "_word").agg(
                merged_count.alias("_found")
            ), F.col("_found")
    return bitmap_df.groupBy(*by).agg(
        *(total(F.when(counter == name, id_count)).alias(name) for name in count_names)
    )
