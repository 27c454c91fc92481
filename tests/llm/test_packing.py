"""Test that sequence packing round-trips all token ids with little padding and balanced costs."""

import random
import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from metricloom.llm.packing import AttentionCost, assign_pieces, pack_documents
from metricloom.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    rng = random.Random(0)
    parts = ["the", "ing", "'s", "'", "é", "字", "🙂", "42", "!", "<|endoftext|>"]
    parts += [" ", "  ", "\n", "\t", "\xa0", "\N{IDEOGRAPHIC SPACE}", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(3000)]
    characters = [
        chr(code)
        for code in (*range(0x3100), *range(0x3100, sys.maxunicode, 211))
        if code >> 11 != 0x1B
    ]
    texts += [
        f"a{character}a {character}'s 1{character}  {character}"
        for character in characters
    ]
    texts += [generate_text(0, 2000), " " * 5000, "ab" * 5000]
    expected = Tokenizer.from_file(resolve_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    encoded = TextEncoder(resolve_tokenizer_path(name)).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [encoding.ids for encoding in expected]


def reference_bin_packing(
    sizes: list[int], capacity: int, cost: AttentionCost
) -> list[list[int]]:
    """Assign pieces to sequences by scanning all pending pieces and all sequences at each step."""
    pending = [
        (min(capacity, size - start), doc_index, start)
        for doc_index, size in enumerate(sizes)
        for start in range(0, size, capacity)
    ]
    sequences = range(-(-sum(sizes) // capacity))
    token_counts = Counter()
    sequence_costs = Counter()
    assignments = []
    while pending:
        pending.sort(key=lambda piece: (-piece[0], *piece[1:]))
        length, doc_index, start = pending.pop(0)
        if candidates := [
            sequence
            for sequence in sequences
            if token_counts[sequence] + length <= capacity
        ]:
            target = min(candidates, key=sequence_costs.__getitem__)
        else:
            target = min(
                sequences,
                key=lambda sequence: (token_counts[sequence], sequence_costs[sequence]),
            )
            free_capacity = capacity - token_counts[target]
            pending.append((length - free_capacity, doc_index, start + free_capacity))
            length = free_capacity
        assignments.append([target, token_counts[target], doc_index, start, length])
        token_counts[target] += length
        sequence_costs[target] += cost.of(length)
    return sorted(assignments)


@pytest.mark.parametrize(
    "cost",
    [AttentionCost(), AttentionCost(linear=0, quadratic=1), AttentionCost(quadratic=0)],
)
def test_assignments_match_brute_force(cost):
    rng = random.Random(0)
    for _ in range(200):
        capacity = rng.randint(1, 40)
        sizes = [
            rng.randint(1, capacity * rng.choice([1, 1, 4]))
            for _ in range(rng.randrange(25))
        ]
        assert assign_pieces(
            np.array(sizes, int), capacity, cost
        ).tolist() == reference_bin_packing(sizes, capacity, cost)


def test_assignment_prefers_lowest_cost_over_fewest_tokens():
    # After assigning [6] and [4, 3], the second sequence has more tokens but a lower cost (25 vs. 36).
    pieces = assign_pieces(
        np.array([3, 6, 2, 4]), 10, AttentionCost(linear=0, quadratic=1)
    )
    assert pieces.tolist() == [
        [0, 0, 1, 0, 6],
        [1, 0, 3, 0, 4],
        [1, 4, 0, 0, 3],
        [1, 7, 2, 0, 2],
    ]


def test_document_is_split_only_when_no_sequence_has_capacity():
    pieces = assign_pieces(np.array([7, 7, 6]), 10, AttentionCost())
    assert pieces.tolist() == [
        [0, 0, 0, 0, 7],
        [0, 7, 2, 0, 3],
        [1, 0, 1, 0, 7],
        [1, 7, 2, 3, 3],
    ]


def test_costs_are_more_balanced_than_naive_concatenation():
    sizes = np.random.default_rng(0).integers(1, 600, 3000)
    cost = AttentionCost()
    sequence_ids, *_, lengths = assign_pieces(sizes, 1024, cost).T
    boundaries = np.union1d(np.cumsum(sizes), np.arange(0, sizes.sum(), 1024))
    naive_costs = np.bincount(boundaries[:-1] // 1024, cost.of(np.diff(boundaries)))[
        :-1
    ]
    balanced_costs = np.bincount(sequence_ids, cost.of(lengths))
    assert len(balanced_costs) == -(-sizes.sum() // 1024)
    assert (
        balanced_costs.max() < naive_costs.max()
        and balanced_costs.std() < 0.7 * naive_costs.std()
    )


def test_documents_round_trip_through_contiguous_sequences(spark):
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id * 7 % 90)) for doc_id in range(200)
    ]
    rows = with_edge_case_rows([*rows, (500, generate_text(0, 20_000))])
    documents_df = with_conflicting_columns(create_corpus_df(spark, rows))
    pieces = pack_documents(
        documents_df, resolve_tokenizer_path(), capacity=128, pool_tokens=5000
    ).collect()

    reconstructed = defaultdict(list)
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = reconstructed[piece.instance, piece.doc_id, piece.doc_tokens]
        assert piece.start == len(ids) and 4 * piece.length == len(piece.ids) > 0
        ids += np.frombuffer(piece.ids, "<u4").tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, *ids) for (_, doc_id, _), ids in reconstructed.items()
    ) == Counter(expected)
    assert all(
        doc_tokens == len(ids) for (_, _, doc_tokens), ids in reconstructed.items()
    )
    assert max(
        token_counts.values()
    ) == 128 and token_counts.total() > 0.98 * 128 * len(token_counts)
