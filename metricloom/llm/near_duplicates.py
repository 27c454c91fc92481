"""Group near-duplicate documents using MinHash LSH, odd sketches and exact Jaccard verification.

Documents with identical shingle sets collapse into one node, and nodes that share a band key go into the same
bucket. ``link_search`` finds the edges within each bucket, and the connected components are the duplicate groups.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.batches import list_array, splitmix64, split_batches_by_size
from metricloom.llm.components import connected_components, with_component
from metricloom.llm.frames import (
    top_n_per_group,
    scratch_tables,
    materialize,
    text_or_empty,
)
from metricloom.llm.link_search import LinkSearch
from metricloom.llm.minhash import TEXT_BYTES_PER_BATCH, SimilarityConfig
from metricloom.llm.shipping import distribute_package
from metricloom.operators.joins import spread_join


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every input row.

    ``component_id`` is the smallest id in the row's connected component, and rows with that id are marked as kept.
    Matching is case-insensitive for ASCII letters. Null texts and texts without words match nothing. Null ids sort
    last, rows with the same id are treated as separate documents, and other columns are ignored. ``tile`` is the
    number of sketches per block in the blockwise comparison; it does not affect the result.
    """
    component_id = F.col("keeper.doc_id")
    return _with_representatives(documents, similarity, tile).select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile: int = 256,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each ``group_near_duplicates`` group, preserving all columns."""
    representative_keys = (
        _with_representatives(documents, similarity, tile)
        .filter("key = keeper")
        .select("key")
        .distinct()
    )
    keyed = documents.select(_row_key(documents), F.struct("*").alias("row"))
    keyed = keyed.withColumn("others", F.col("row").dropFields("text").cast("string"))
    return (
        top_n_per_group(keyed, ["key"], ["others"])
        .join(representative_keys, "key", "left_semi")
        .select("row.*")
    )


def _row_key(documents: DataFrame) -> Column:
    """Build a key that identifies a row by id and text hash, and sorts the preferred representative first."""
    # Match the nullable fields of materialized keys. Otherwise a join would add a cast and shuffle the texts again.
    key_type = f"struct<anonymous: boolean, doc_id: {dict(documents.dtypes)['doc_id']}, text_hash: bigint>"
    return (
        F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
        .cast(key_type)
        .alias("key")
    )


def _with_representatives(
    documents: DataFrame, similarity: SimilarityConfig, tile: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, plus the key of its group's representative as ``keeper``."""
    distribute_package(documents.sparkSession)
    texts = documents.select(_row_key(documents), text_or_empty().alias("text"))
    with scratch_tables(documents.sparkSession) as store:
        sketches = store(_compute_sketches(texts, similarity))
        distinct_sets = top_n_per_group(
            sketches.filter("n_shingles > 0"), ["fingerprint"], ["key"]
        )
        nodes = store(distinct_sets.withColumn("node", F.monotonically_increasing_id()))
        node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
        shared_buckets = (
            node_buckets.groupBy("bucket")
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
        )
        members = store(spread_join(node_buckets, shared_buckets, ["bucket"]))

        # The original that others were copied from has the most bucket collisions, which makes it the best leader.
        collision_counts = members.groupBy("node").agg(
            F.sum("members").alias("company")
        )
        candidates = nodes.select("node", "key", "n_shingles", "sketch").join(
            collision_counts, "node"
        )
        candidates = store(
            candidates.join(top_n_per_group(texts, ["key"], ["key"]), "key")
        )
        search = LinkSearch(candidates, members, similarity, store)
        initial_components = connected_components(search.links_to_leaders(), store)
        initial_edges = initial_components.select(
            F.col("node").alias("a"), F.col("component").alias("b")
        )
        components = connected_components(
            initial_edges.unionByName(search.links_between(initial_components, tile)),
            store,
        )

        labelled = store(
            with_component(nodes.select("node", "fingerprint", "key"), components)
        )
        representatives = labelled.groupBy("component").agg(
            F.min("key").alias("keeper")
        )
        by_fingerprint = spread_join(labelled, representatives, ["component"]).select(
            "fingerprint", "keeper"
        )
        rows = spread_join(
            sketches.select("key", "n_shingles", "fingerprint"),
            by_fingerprint,
            ["fingerprint"],
            "left",
        )
        return materialize(
            rows.select(
                "key", "n_shingles", F.coalesce("keeper", "key").alias("keeper")
            ),
            "near-duplicates",
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count, 128-bit shingle set ``fingerprint``, LSH band keys and odd sketch."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", TEXT_BYTES_PER_BATCH):
            shingles, offsets = similarity.shingle_sets(batch["text"])
            sizes = np.diff(offsets)
            starts = offsets[:-1][sizes > 0]
            signatures = similarity.sample(shingles, starts)
            fingerprint_parts = [
                np.add.reduceat(hashes, starts).astype(np.int64)
                for hashes in (shingles, splitmix64(shingles))
            ]
            matrices = (
                np.column_stack(fingerprint_parts),
                similarity.band_keys(signatures),
                similarity.odd_sketches(signatures),
            )
            row_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
            columns = (
                batch["key"],
                sizes,
                *(list_array(matrix).take(row_indices) for matrix in matrices),
            )
            yield pa.record_batch(
                list(columns),
                names=["key", "n_shingles", "fingerprint", "bands", "sketch"],
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches,
        f"key {key_type}, n_shingles long, fingerprint array<long>, bands array<long>, sketch array<long>",
    )
