"""Test phrase search, proximity search and the contamination report against a brute-force scan."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from metricloom.llm.decontamination import find_contamination
from metricloom.llm.positional_index import WORD_PATTERN, PositionalIndex
from metricloom.runtime import create_literal_df
from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.measuring import measure_execution

ITEM_SCHEMA = "item_id long, text string"
# A synthetic benchmark and documents that quote it.
QUESTION = generate_text(1, 30)
OTHER = generate_text(2, 14)
BENCHMARK = [
    *[
        (10, QUESTION),
        (9, f"{QUESTION} again"),
        (9, OTHER),
        (10, QUESTION),
        (None, "nameless item"),
    ],
    *[
        (3, "ONE"),
        (4, "Ünï-code"),
        (5, "la " * 12),
        (6, None),
        (7, "?!"),
        (8, "one unheard"),
    ],
]
ROWS = with_edge_case_rows(
    [
        (
            1,
            f"{generate_text(3, 20)} {QUESTION.upper().replace(' ', '_, ')}. {generate_text(4, 5)} {OTHER}",
        ),
        (2, " ".join(QUESTION.split()[5:14])),
        (3, " ".join([*QUESTION.split()[:6], "two", "more", *QUESTION.split()[6:12]])),
        (4, f"a nameless item one {'la ' * 25}"),
        (5, f"{generate_text(5, 60_000)} {OTHER}"),
        (6, "üNï code"),
    ]
)


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def occurrences(
    tokens: list[str], terms: list[str], slop: int
) -> list[tuple[int, int]]:
    spans = []
    for start in (
        position for position, word in enumerate(tokens) if [word] == terms[:1]
    ):
        window = iter(enumerate(tokens[start : start + len(terms) + slop], start + 1))
        ends = [
            next((end for end, word in window if word == term), None) for term in terms
        ]
        spans += [(start, ends[-1])] * (None not in ends)
    return spans


@pytest.fixture(scope="module")
def index(spark) -> PositionalIndex:
    return PositionalIndex.build(
        with_conflicting_columns(create_corpus_df(spark, ROWS))
    )


@pytest.mark.parametrize(("slop", "broadcast_limit"), [(0, "10m"), (2, "-1")])
def test_contamination_report_matches_brute_force(
    spark, index, settings, slop, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    items = [(item_id, words(text)) for item_id, text in BENCHMARK]
    windows = [
        (item_id, terms[i : i + 10])
        for item_id, terms in items
        for i in range(max(len(terms) - 9, 1))
    ]

    def build_expected_row(doc_id: int | None, tokens: list[str]) -> tuple:
        matches = [
            (item_id, span)
            for item_id, terms in windows
            for span in occurrences(tokens, terms, slop)
        ]
        hits = sorted({position for _, span in matches for position in range(*span)})
        runs = (
            [position for _, position in run]
            for _, run in groupby(enumerate(hits), lambda pair: pair[1] - pair[0])
        )
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        return (
            doc_id,
            len(tokens),
            spans,
            len(hits),
            tuple(sorted({item_id for item_id, _ in matches} - {None})),
        )

    benchmark_df = with_conflicting_columns(
        create_literal_df(spark, BENCHMARK, ITEM_SCHEMA)
    )
    rows = find_contamination(index, benchmark_df, slop=slop).collect()
    actual = Counter(
        (*row[:2], tuple(map(tuple, row.hit_spans)), row.n_hit, tuple(row["items"]))
        for row in rows
    )
    assert actual == Counter(
        build_expected_row(doc_id, words(text)) for doc_id, text in ROWS
    )
    assert [row.n_hit for row in rows if row.doc_id == 3] == [14 if slop else 0]


@pytest.mark.parametrize("slop", [0, 3])
def test_saved_index_finds_short_phrases_with_repeated_terms(spark, output, slop):
    rng = random.Random(slop)
    texts = [rng.choices("aaabbc", k=40) for _ in range(12)]
    phrases = [
        (phrase_id, rng.choices("abc", k=phrase_id % 6)) for phrase_id in range(24)
    ]
    PositionalIndex.build(
        create_corpus_df(spark, enumerate(map(" ".join, texts))), output
    )
    index = PositionalIndex.load(spark, output)
    matches = index.find(
        create_literal_df(spark, phrases, "phrase long, terms array<string>"), slop
    )
    matches = (
        matches.join(index.documents, "document")
        .select("phrase", "doc_id", "start", "end")
        .collect()
    )
    expected = (
        (n, i, occurrences(tokens, terms, slop))
        for n, terms in phrases
        for i, tokens in enumerate(texts)
    )
    assert sorted(map(tuple, matches)) == [
        (phrase_id, doc_id, *span)
        for phrase_id, doc_id, spans in expected
        for span in spans
    ]


def test_empty_benchmark_has_no_hits_and_uses_no_python_workers(spark, tmp_path):
    def run_report() -> None:
        index = PositionalIndex.build(create_corpus_df(spark, [(1, "some words")]))
        assert find_contamination(
            index, create_literal_df(spark, [], ITEM_SCHEMA)
        ).collect() == [(1, 2, [], 0, [])]

    measure_execution(spark, run_report, tmp_path)
    assert not re.search(
        "EvalPython|InArrow|InPandas|PythonRDD",
        next(tmp_path.glob("work-*")).read_text(),
    )
