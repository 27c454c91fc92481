"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mask PII, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``
and ``labels`` tables. All stages except the last preserve the columns of ``docs``, including any extra
columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm.frames import scratch_tables, materialize
from metricloom.llm.mixing import compute_sampling_rates, replicate
from metricloom.llm.near_duplicates import drop_near_duplicates
from metricloom.llm.packing import pack_documents
from metricloom.llm.personal_data import mask_personal_data
from metricloom.llm.quality import apply_quality_rules, learn_quality_rules
from metricloom.llm.queries import with_piece_checksums, read_corpus_table
from metricloom.llm.tokenizing import resolve_tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base check or a learned quality rule, including those with null or empty text."""
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        apply_quality_rules(_select_with_row_struct(docs, "text"), rules)
        .filter("kept")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group; texts with no words are never grouped."""
    return drop_near_duplicates(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, which is null for null text."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents toward square-root source weights and shuffle them; copies keep their ``doc_id``."""
    return replicate(
        _select_with_row_struct(docs, "doc_id", "text", "source"),
        compute_sampling_rates(docs),
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into chunks of token IDs packed into 1024-token sequences."""
    return with_piece_checksums(pack_documents(docs, resolve_tokenizer_path()))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_identifiers),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, passing intermediate results as Parquet tables in the shared directory."""
    *preprocessing_stages, (final_stage_name, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with scratch_tables(spark) as write_scratch_table:
        for _, stage in preprocessing_stages:
            docs = write_scratch_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a ``row`` struct to avoid column name collisions."""
    return docs.select(*columns, F.struct("*").alias("row"))
