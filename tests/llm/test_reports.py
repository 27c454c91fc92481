"""Tests for every corpus query column against plain Python, using synthetic documents with edge cases."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from metricloom.llm import queries
from metricloom.llm.personal_data import KINDS, find_spans
from metricloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, words_of
from tests.llm.test_personal_data import reference_plain_pii_spans
from tests.llm.test_queries import write_data_dir
from tests.llm.test_repeated_passages import reference_remove_passages, sliding_windows

# The addresses and numbers are synthetic.
PII_TEXT = "🙂 ann@example.com 192.0.2.1, 4111 1111 1111 1111, +1 202 555 0143 or bo at example dot org"
TEXTS = [
    *(generate_text(seed, 60) for seed in range(30)),
    generate_text(30, 20_000),
    *EDGE_CASE_TEXTS,
    PII_TEXT,
]
TEXTS += [
    TEXTS[1],
    f"{TEXTS[2].upper()} appendix",
    f"{TEXTS[3][:250]} {generate_text(31, 80)} {TEXTS[4][:220]}",
]
ENCODED_TEXTS = [(text or "").encode() for text in TEXTS]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rows = [
        (i, text, "en" if i % 5 else None, "web" if i % 4 else None)
        for i, text in enumerate(TEXTS)
    ]
    return write_data_dir(spark, tmp_path_factory.mktemp("odd-rows"), rows)


def collect_sorted_rows(query, spark, data_dir: str) -> list[tuple]:
    return sorted(query(spark, data_dir).collect(), key=lambda row: row.doc_id)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_source_mix_preserves_text_and_is_deterministic(spark, folder):
    mixed = queries.source_mix(spark, folder).collect()
    assert all(row.text == TEXTS[row.doc_id] for row in mixed)
    copy_counts = Counter(row.doc_id for row in mixed)
    assert (
        {(row.doc_id, row["copy"]) for row in mixed}
        == {(i, n) for i in copy_counts for n in range(copy_counts[i])}
        != set()
    )
    assert mixed == queries.source_mix(spark, folder).collect()


def test_packed_pieces(spark, folder):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    doc_positions = defaultdict(list)
    sequence_positions = defaultdict(list)
    token_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in TEXTS
    ]
    for piece in collect_sorted_rows(queries.packed_pieces, spark, folder):
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens.tobytes()),
            len(token_ids[piece.doc_id]),
        )
        doc_positions[piece.doc_id] += range(piece.start, piece.start + piece.length)
        sequence_positions[piece.sequence_id] += range(
            piece.offset, piece.offset + piece.length
        )
    assert list(map(sorted, doc_positions.values())) == [
        list(range(len(doc_tokens))) for doc_tokens in token_ids
    ]
    assert all(
        sorted(positions) == list(range(min(len(positions), 1024)))
        for positions in sequence_positions.values()
    )


def test_balanced_shards(spark, folder):
    assignments = collect_sorted_rows(queries.balanced_shards, spark, folder)
    expected = [
        (doc_id, len(body) + 1, zlib.crc32(body), "bytes", None)
        for doc_id, body in enumerate(ENCODED_TEXTS)
    ]
    assert [(*row[:4], row.grown_shard) for row in assignments] == expected
    rows_per_shard = Counter(row.shard for row in assignments)
    assert {row[4:6] for row in assignments} == {
        (shard, slot) for shard in range(16) for slot in range(rows_per_shard[shard])
    }


def test_repeated_passage_report(spark, folder):
    window_counts = Counter(
        window for body in ENCODED_TEXTS for window in sliding_windows(body, 200)
    )
    expected = []
    for doc_id, body in enumerate(ENCODED_TEXTS):
        spans, kept_bytes = reference_remove_passages(body, window_counts, 200)
        expected.append(
            (
                doc_id,
                len(body),
                len(body) - len(kept_bytes),
                len(spans),
                sha256(kept_bytes),
            )
        )
    assert (
        collect_sorted_rows(queries.repeated_passage_report, spark, folder) == expected
        and expected[-1][3] == 2
    )


def test_near_duplicate_groups(spark, folder):
    tokenized_texts = [words_of(text, lower=True) for text in TEXTS]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_texts
    ]
    expected = []
    for doc_id, shingles in enumerate(shingle_sets):
        similar_ids = (
            i
            for i, other in enumerate(shingle_sets)
            if 4 * len(shingles & other) >= 3 * len(shingles | other) > 0
        )
        canonical_id = min(similar_ids, default=doc_id)
        expected.append((doc_id, len(shingles), canonical_id, canonical_id == doc_id))
    assert [
        row[:4]
        for row in collect_sorted_rows(queries.near_duplicate_groups, spark, folder)
    ] == expected
    assert sum(not is_canonical for *_, is_canonical in expected) == 2


def test_personal_data_report(spark, folder):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span[:3])) for span in spans)

    expected = []
    for doc_id, text in enumerate(TEXTS):
        plain_spans = reference_plain_pii_spans(text or "")
        counts = (sum(span[0] == kind for span in plain_spans) for kind in KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(format_spans(plain_spans).encode()),
                format_spans(find_spans(text or "")),
            )
        )
    assert collect_sorted_rows(queries.personal_data_report, spark, folder) == expected
    _, *counts, _, spans = expected[TEXTS.index(PII_TEXT)]
    assert counts == [1, 1, 1, 1] and spans.count("email") == 2


def test_language_predictions(spark, folder):
    expected = [
        (
            doc_id,
            zlib.crc32(b"%d" % doc_id) % 3 == 1,
            *(("en", 1) if any(map(str.isalpha, text or "")) else ("und", 0)),
        )
        for doc_id, text in enumerate(TEXTS)
    ]
    assert [
        row[:4]
        for row in collect_sorted_rows(queries.language_predictions, spark, folder)
    ] == expected
