"""Tests for suffix arrays and repeated passage removal against brute-force reference implementations."""

import random
from collections import Counter
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from metricloom.llm.anchors import anchor_runs
from metricloom.llm.batches import flatten_bytes
from metricloom.llm.crowded_windows import find_skewed_repeats
from metricloom.llm.difference_cover import suffix_array
from metricloom.llm.frames import scratch_tables
from metricloom.llm.global_suffixes import suffix_ranks
from metricloom.llm.repeated_passages import remove_repeated_passages
from metricloom.runtime import create_literal_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def sliding_windows(body: bytes, width: int) -> list[bytes]:
    return [body[start : start + width] for start in range(len(body) - width + 1)]


def reference_remove_passages(
    body: bytes, window_counts: Counter, width: int
) -> tuple[list, bytes]:
    removed_mask = np.zeros(len(body), bool)
    for start, window in enumerate(sliding_windows(body, width)):
        if window_counts[window] > 1:
            removed_mask[start : start + width] = True
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(body)), removed_mask.__getitem__)
        if is_removed
    ]
    return [(run[0], run[-1] + 1) for run in runs], bytes(
        np.frombuffer(body, np.uint8)[~removed_mask]
    )


def test_suffix_array_matches_sorted_suffixes():
    short_texts = [
        bytes(symbols)
        for size in range(10)
        for symbols in product([0, 255], repeat=size)
    ]
    for text in [
        *short_texts,
        b"mississippi",
        b"a" * 1000,
        b"abc" * 333 + b"a",
        generate_text(0, 300).encode() * 3,
    ]:
        expected = sorted(range(len(text)), key=lambda start: text[start:])
        assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_each_window_has_exactly_one_content_defined_anchor():
    passage = generate_text(0, 4000).encode()
    bodies = [
        passage,
        b"short",
        b"",
        b"z" * 20_000,
        b"shifted " + passage,
        b"y" * 40,
        passage[:41],
    ]
    anchors, coverage = {}, Counter()
    for text_id, run_start, run_end, anchor, _ in np.hstack(
        list(anchor_runs(*flatten_bytes(pa.array(bodies)), 40, 10))
    ).T.tolist():
        for start in range(run_start, run_end):
            coverage[text_id, start] += 1
            assert (
                anchors.setdefault(bodies[text_id][start : start + 40], anchor)
                == anchor
            )
    assert coverage == Counter(
        (text_id, start)
        for text_id, body in enumerate(bodies)
        for start in range(len(body) - 39)
    )


@pytest.mark.parametrize(("width", "partition_bytes"), [(200, 1 << 20), (24, 600)])
def test_passage_removal_matches_brute_force(spark, width, partition_bytes):
    rng = random.Random(0)
    shared_text = generate_text(1000, 70)
    boundary_text = generate_text(1001, 200)
    texts = [generate_text(seed, 80) for seed in range(40)]
    texts += [
        generate_text(seed, 20)
        + shared_text[rng.randrange(30) :]
        + generate_text(seed + 100, 20)
        for seed in range(40, 90)
    ]
    texts += [
        f"<{boundary_text[:width]}>",
        f"[{boundary_text[:width]}]",
        f"<{boundary_text[-width + 1 :]}>",
        f"[{boundary_text[-width + 1 :]}]",
    ]
    texts += [
        texts[5][: width // 2],
        texts[5][width // 2 : width],
        "q" * width,
        "r" * (width + 1),
        "ab" * 20_000,
    ]
    texts += [
        "é" + texts[6][:width] + "é",
        "ĩ" + texts[6][:width] + "è",
        generate_text(1002, 15_000) + texts[7],
    ]
    texts += ["".join(rng.choices("01", k=400)) for _ in range(30)]
    rows = with_edge_case_rows(enumerate(texts))
    cleaned_rows = remove_repeated_passages(
        with_conflicting_columns(create_corpus_df(spark, rows)), width, partition_bytes
    ).collect()

    window_counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows((text or "").encode(), width)
    )
    assert Counter((row.doc_id, row.text) for row in cleaned_rows) == Counter(rows)
    for row in cleaned_rows:
        expected = reference_remove_passages(
            (row.text or "").encode(), window_counts, width
        )
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == expected
        assert all(row[name] == name for name in CONFLICTING_COLUMNS)


def test_find_skewed_repeats_excludes_unique_windows(spark):
    rng, width = random.Random(1), 9
    chunks = [
        (text_id, offset, bytes(rng.choices(b"01", k=30)))
        for text_id in range(20)
        for offset in (0, 22, 100)
    ]
    chunks += [
        (20, 5, b"all alone"),
        (21, 0, b"z" * 50),
        (22, 0, b"y" + b"z" * 9 + b"y"),
    ]
    window_counts = Counter(
        window for _, _, body in chunks for window in sliding_windows(body, width)
    )
    expected = [
        (text_id, start)
        for text_id, offset, body in chunks
        for start, window in enumerate(sliding_windows(body, width), offset)
        if window_counts[window] > 1
    ]
    chunks_df = create_literal_df(
        spark, chunks, "text long, offset long, body binary"
    ).repartition(5)
    spans = find_skewed_repeats(chunks_df, width).collect()
    assert (
        sorted(
            (text_id, start)
            for text_id, span_start, span_end in spans
            for start in range(span_start, span_end - width + 1)
        )
        == expected
    )
    assert sum(count == 1 for count in window_counts.values()) > 50


def test_distributed_suffix_ranks_match_sorted_suffixes(spark):
    text = b"mississippi, miss ssssss i"
    with scratch_tables(spark) as store:
        symbols_df = create_literal_df(
            spark, enumerate(text), "position long, value long"
        )
        suffix_order = [
            row.position
            for row in suffix_ranks(symbols_df, len(text), store)
            .orderBy("value")
            .collect()
        ]
    assert suffix_order == sorted(range(len(text)), key=lambda start: text[start:])


def test_passage_removal_with_global_suffix_array_matches_brute_force(spark):
    rows = list(
        enumerate(
            [
                generate_text(0, 40),
                generate_text(1, 40),
                "ééé",
                "copied",
                "copied",
                "cop",
                "ied",
                "",
                None,
            ]
        )
    )
    window_counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows((text or "").encode(), 4)
    )
    for row in remove_repeated_passages(
        create_corpus_df(spark, rows), 4, partition_bytes=None
    ).collect():
        expected = reference_remove_passages(
            (row.text or "").encode(), window_counts, 4
        )
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == expected
