"""Build a corpus-wide suffix array with the difference-cover (DC3) algorithm, running each step as a Spark job.

Each byte becomes a row that is sorted and joined several times, so the shuffle volume is hundreds of times the
corpus size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import total
from metricloom.llm.frames import Materializer
from metricloom.operators.joins import spread_join
from metricloom.operators.ranking import with_row_number

# For suffixes with these residues modulo 3, the number of symbols to compare before using a sampled suffix's rank.
_SHIFTS = {(0, 1): 1, (0, 2): 2, (1, 2): 0, (0,): 1, (1,): 0, (2,): 0}


def suffix_ranks(
    text_df: DataFrame, size: int, write_scratch: Materializer
) -> DataFrame:
    """Rank suffixes lexicographically. ``text_df`` must be materialized, with a positive ``value`` per ``position``."""
    # Pad with a full block of zeros so that suffix comparisons in the reduced text never run into its second half.
    num_blocks = (size + 2) // 3 + 1
    blocks_df = write_scratch(_group_into_blocks(text_df, num_blocks, "symbol"))
    triple_exprs = (
        f"(block + {half * num_blocks} AS position, slice(symbol, {half + 2}, 3) AS triple)"
        for half in (0, 1)
    )
    sample_df = blocks_df.selectExpr(f"inline(array({', '.join(triple_exprs)}))")
    triple_ranks_df = write_scratch(
        with_row_number(sample_df.select("triple").distinct(), "value", ["triple"])
    )
    reduced_text_df = write_scratch(
        spread_join(sample_df, triple_ranks_df, ["triple"]).drop("triple")
    )
    # Recurse only if there are duplicate triples. Otherwise there is one rank per sampled position plus one for padding.
    ranks_df = (
        reduced_text_df
        if triple_ranks_df.count() == 1 + 2 * size // 3
        else suffix_ranks(reduced_text_df, 2 * num_blocks, write_scratch)
    )

    ranks_df = ranks_df.withColumn(
        "position",
        F.expr(f"position % {num_blocks} * 3 + position DIV {num_blocks} + 1"),
    )
    entry_exprs = (
        f"({list_id} AS list, 3 * block + {residue} AS position, {2 * len(residues) - 3} AS sign, "
        f"{int(shift > 0)} * symbol[{residue}] AS a, {int(shift > 1)} * symbol[{residue + 1}] AS b, "
        f"rank[{residue + shift}] AS c)"
        for list_id, (residues, shift) in enumerate(_SHIFTS.items())
        for residue in residues
    )
    merge_lists_df = blocks_df.join(
        _group_into_blocks(ranks_df, num_blocks, "rank"), "block"
    ).selectExpr(f"inline(array({', '.join(entry_exprs)}))")
    # Summing a suffix's ranks in its two pairwise merges double-counts its own residue class, so subtract its rank there.
    merge_ranks_df = with_row_number(
        write_scratch(merge_lists_df.filter(F.col("position") < size)),
        "place",
        ["a", "b", "c"],
        ["list"],
    )
    return write_scratch(
        merge_ranks_df.groupBy("position").agg(F.expr("sum(sign * place) AS value"))
    )


def _group_into_blocks(
    values_df: DataFrame, num_blocks: int, output_col: str
) -> DataFrame:
    """Collect the values of each three-position ``block`` and the next two into an array, filling gaps with 0."""
    padding_df = values_df.sparkSession.range(num_blocks).selectExpr(
        "3 * id AS position", "0L AS value"
    )
    block_ids = F.explode(
        F.expr("array_distinct(array(position DIV 3, (position - 2) DIV 3))")
    )
    offset = F.col("position") - 3 * F.col("block")
    block_values = F.array(
        *(total(F.when(offset == i, F.col("value"))) for i in range(5))
    )
    return (
        values_df.unionByName(padding_df)
        .withColumn("block", block_ids)
        .groupBy("block")
        .agg(block_values.alias(output_col))
    )
