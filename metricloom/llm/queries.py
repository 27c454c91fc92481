"""Queries that run the corpus operators on the full tables of a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm.collocations import mine_collocations
from metricloom.llm.decontamination import find_contamination
from metricloom.llm.frames import text_or_empty
from metricloom.llm.hard_negatives import mine_hard_negatives
from metricloom.llm.languages import LanguageIdentifier
from metricloom.llm.mixing import compute_sampling_rates, replicate
from metricloom.llm.near_duplicates import group_near_duplicates
from metricloom.llm.ngram_model import NgramModel
from metricloom.llm.packing import pack_documents
from metricloom.llm.personal_data import KINDS, personal_data_spans
from metricloom.llm.positional_index import PositionalIndex
from metricloom.llm.quality import apply_quality_rules, learn_quality_rules
from metricloom.llm.repeated_passages import remove_repeated_passages
from metricloom.llm.search import top_k_search
from metricloom.llm.sharding import shard_documents
from metricloom.llm.tokenizing import resolve_tokenizer_path
from metricloom.llm.vectors import quantize_vector
from metricloom.llm.vocabulary import encode_corpus


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, sampling each source in proportion to the square root of its size."""
    documents = read_corpus_table(spark, data_dir)
    return replicate(documents, compute_sampling_rates(documents))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is kept, and the learned rule that rejects it, if any."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    rules = learn_quality_rules(documents, read_corpus_table(spark, data_dir, "labels"))
    return apply_quality_rules(documents, rules).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into cost-balanced 1024-token sequences and return each piece's position and token id checksum."""
    return with_piece_checksums(
        pack_documents(read_corpus_table(spark, data_dir), resolve_tokenizer_path())
    ).drop("ids")


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so that a data loader can verify the token ids it reads."""
    placement_cols = "doc_tokens", "sequence_id", "offset", "cost", "instance"
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *placement_cols,
        "ids",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating duplicate texts.

    ``grown_shard`` is always null: the assignment depends on the whole corpus, so it does not extend to a 17th shard.
    """
    sharded = shard_documents(read_corpus_table(spark, data_dir), shards=16)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a hash of the remainder."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    removed_bytes = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return cleaned.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the documents."""
    corpus = encode_corpus(
        read_corpus_table(spark, data_dir), learn_from=~_is_held_out(10, 0)
    )
    scores = NgramModel.train(corpus).score(corpus)
    train_tokens = (
        F.lit(corpus.vocabulary.classes.value.tokens).cast("long").alias("train_tokens")
    )
    held_out = (~F.col("learned")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by linking texts that share 75% of their five-word shingles."""
    return group_near_duplicates(read_corpus_table(spark, data_dir))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a hash of unobfuscated matches, plus the spans of all matches."""
    detections = read_corpus_table(spark, data_dir).select(
        "doc_id", personal_data_spans().alias("spans")
    )
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_kind, KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on two thirds of the documents."""
    documents = read_corpus_table(spark, data_dir).withColumn(
        "held_out", _is_held_out(3, 1)
    )
    identifier = LanguageIdentifier.fit(documents.filter(~F.col("held_out")))
    return identifier.label(documents).select(
        "doc_id", "held_out", "lang_pred", "score", "byte_share"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by fixed-point inner product, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize_vector("embedding").alias("weights"))
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding and each of its five positives, mine five negatives that score 80-100% as high.

    Every seventh row is relabelled to the next of the ten labels, so that some nearest neighbours are negatives.
    """
    vec_id = F.col("vec_id")
    label = F.col("label").cast("long")
    label = F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label).alias("label")
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        vec_id, label, quantize_vector("embedding").alias("weights")
    )
    return mine_hard_negatives(vectors.filter(vec_id % 100 == 0), vectors)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return mine_collocations(read_corpus_table(spark, data_dir))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in 10-grams shared with the benchmark, with a hash of the matched items."""
    index = PositionalIndex.build(read_corpus_table(spark, data_dir))
    matches = find_contamination(index, read_corpus_table(spark, data_dir, "benchmark"))
    items_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the held-out fold. A null id is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
