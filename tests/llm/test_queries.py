"""Tests for the corpus queries against their reference SQL, and end-to-end pipeline tests."""

import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from metricloom.llm import queries
from metricloom.llm.frames import materialize
from metricloom.llm.tokenizing import resolve_tokenizer_path
from metricloom.plans.statements import load_query_sql
from metricloom.runtime import create_literal_df
from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def write_data_dir(spark, data_dir: Path, documents=(), labels=()) -> str:
    tables = {
        "documents": create_corpus_df(spark, documents),
        "labels": create_literal_df(spark, labels, "doc_id long, quality int"),
        "embeddings": create_literal_df(
            spark, [], "vec_id long, embedding array<float>, label int"
        ),
        "benchmark": create_literal_df(spark, [], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    return write_data_dir(spark, tmp_path_factory.mktemp("no-rows"))


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.trigram_scores,
        queries.nearest_vectors,
        queries.hard_negative_triples,
        queries.phrase_collocations,
        queries.contamination_report,
    ],
)
def test_query_matches_reference_sql_on_sample_data(spark, sample_dir, query):
    partial_sql_files = {
        queries.quality_verdicts: "text_statistics.sql",
        queries.trigram_scores: "unigram_scores.sql",
    }
    sql = load_query_sql(query) or Path(queries.__file__).with_name(
        partial_sql_files[query]
    ).read_text(encoding="utf-8")
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "benchmark"):
            conn.read_parquet(os.path.join(sample_dir, f"{table}.parquet")).create_view(
                table
            )
        doc_ids = conn.sql("SELECT doc_id FROM documents").df()
        conn.register(
            "held_out_ids",
            doc_ids[
                [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in doc_ids.doc_id]
            ],
        )
        expected = conn.sql(f"SELECT * FROM ({sql}) ORDER BY ALL").df()
    actual = query(spark, sample_dir).select(*expected.columns).toArrow().to_pandas()
    pd.testing.assert_frame_equal(
        actual.sort_values(list(actual.columns), ignore_index=True), expected, rtol=1e-9
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.balanced_shards,
        queries.repeated_passage_report,
        queries.trigram_scores,
        queries.personal_data_report,
        queries.language_predictions,
        queries.nearest_vectors,
        queries.hard_negative_triples,
        queries.phrase_collocations,
        queries.contamination_report,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


def test_each_pipeline_stage_applies_its_transformation(spark, tmp_path):
    # The low-quality documents and the email address are synthetic.
    clean_docs = [
        (
            doc_id,
            generate_text(doc_id, 80),
            "en",
            "books" if doc_id % 10 == 0 else "web",
        )
        for doc_id in range(200)
    ]
    low_quality_docs = [
        (doc_id, generate_text(doc_id, 80).replace(" ", "$$ "))
        for doc_id in range(200, 240)
    ]
    duplicate_docs = [(240, clean_docs[5][1]), (241, f"{clean_docs[6][1]} appendix")]
    pii_doc = (242, f"{generate_text(242, 80)} ann [at] example [dot] com")
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(0, 240, 2)]
    data_dir = write_data_dir(
        spark,
        tmp_path,
        with_edge_case_rows([*clean_docs, *low_quality_docs, *duplicate_docs, pii_doc]),
        labels,
    )

    docs_df = with_conflicting_columns(queries.read_corpus_table(spark, data_dir))
    docs_df = docs_df.withColumns(
        {name: F.lit(name) for name in ("kept", "n_words", "copy")}
    )
    schema = docs_df.schema.simpleString()
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.schema.simpleString() == schema
        docs_df = materialize(stage(spark, docs_df, data_dir), "stage")
        results.append(docs_df.collect())
    filtered, deduplicated, masked, mixed, pieces = results

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(200), 240, 241, 242, None, 0, 1]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(200), 242, None, 1]
    )
    (changed_row,) = set(masked) - set(deduplicated)
    assert (
        len(masked) == len(deduplicated)
        and changed_row.text.endswith(" [EMAIL]")
        and changed_row.n_chars == len(changed_row.text)
    )
    assert (
        set(mixed) <= set(masked)
        and 0.17 < np.mean([row.source == "books" for row in mixed]) < 0.33
    )

    token_ids = {}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids.setdefault(piece.instance, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    decoded = Tokenizer.from_file(resolve_tokenizer_path()).decode_batch(
        [doc_tokens[:-1] for doc_tokens in token_ids.values()]
    )
    assert Counter(decoded) == Counter(row.text for row in mixed)


def test_pipeline_stages_do_not_truncate_long_texts(spark, tmp_path):
    # The email address is synthetic.
    prefix = generate_text(0, 40_000)
    pii_text = f"{prefix} ann@example.com"
    repetitive_text = f"{prefix} {prefix}"
    near_duplicate_text = f"{prefix} appendix"
    diverging_text = f"{prefix} {generate_text(1, 40_000)}"
    data_dir = write_data_dir(
        spark,
        tmp_path,
        enumerate([pii_text, repetitive_text, near_duplicate_text, diverging_text]),
    )
    stage_dfs = [queries.read_corpus_table(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), "stage"))
    filtered, deduplicated, masked, mixed, pieces = (
        df.collect() for df in stage_dfs[1:]
    )

    assert {row.doc_id for row in filtered} == {0, 2, 3} and {
        row.doc_id for row in deduplicated
    } == {0, 3}
    assert {row.text for row in masked} == {f"{prefix} [EMAIL]", diverging_text}
    assert mixed and set(mixed) <= set(masked)
    encodings = Tokenizer.from_file(resolve_tokenizer_path()).encode_batch(
        [row.text for row in mixed], add_special_tokens=False
    )
    assert sum(piece.length for piece in pieces) == sum(
        len(encoding.ids) + 1 for encoding in encodings
    )


def test_packing_is_deterministic_under_task_retries(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    docs_df = materialize(
        create_corpus_df(
            spark, [(doc_id, generate_text(doc_id, 300)) for doc_id in range(60)]
        ),
        "documents",
    )

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")
            yield batch

    retried_df = corpus_pipeline.pack_sequences(
        spark, docs_df.mapInArrow(fail_first_attempt, docs_df.schema), ""
    )
    assert (
        retried_df.collect()
        == corpus_pipeline.pack_sequences(spark, docs_df, "").collect()
    )
