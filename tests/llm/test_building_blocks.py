"""Tests for the array helpers, integer encodings and shared DataFrame transformations."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    composite_sort_keys,
    split_batches_by_size,
    fast_argsort,
    tokenize_words,
    align_batches_to_groups,
)
from metricloom.llm.components import connected_components
from metricloom.llm.elias_fano import EliasFano
from metricloom.llm.frames import scratch_tables, with_exclusive_running_total
from metricloom.llm.ngram_model import count_ngrams
from metricloom.llm.varints import pack_rows, record_borders, unpack_rows
from metricloom.llm.vocabulary import FrequencyClasses
from metricloom.runtime import create_literal_df, get_shared_dir
from metricloom.sources.folders import list_child_names
from tests.llm.corpora import words_of

examples = settings(deadline=None, database=None, derandomize=True)
non_negative_ints = st.one_of(st.integers(0, 40), st.integers(0, 2**62))


@examples
@given(st.lists(st.text("aB \t\n\x0b\x1c\xa0É"), min_size=2))
def test_tokenize_words_splits_on_ascii_whitespace_only(texts):
    words, codes, counts = tokenize_words(pa.array(texts)[1:])
    expected = [words_of(text, lower=True) for text in texts[1:]]
    assert counts.tolist() == list(map(len, expected))
    assert words.take(codes).to_pylist() == sum(expected, [])


@examples
@given(st.lists(st.tuples(*[st.integers(0, 2**40)] * 3), min_size=1))
def test_composite_sort_keys_preserve_row_order_beyond_64_bits(rows):
    assert [
        rows[i] for i in np.argsort(composite_sort_keys(*np.array(rows).T))
    ] == sorted(rows)


@examples
@given(
    st.lists(
        st.one_of(non_negative_ints, st.integers(-3, 3), st.integers(2**58, 2**61))
    )
)
def test_fast_argsort_sorts_keys_with_or_without_spare_index_bits(keys):
    order = fast_argsort(np.array(keys, np.int64))
    assert sorted(order) == list(range(len(keys))) and [
        keys[i] for i in order
    ] == sorted(keys)


def test_rebatching_does_not_split_rows_or_groups():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4]
    batches = pa.table({"key": keys, "text": ["abc"] * 9}).to_batches(2)
    groups = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert sum(groups, []) == keys and all(
        left[-1] != right[0] for left, right in zip(groups, groups[1:])
    )
    assert [
        batch.num_rows
        for batch in split_batches_by_size([pa.concat_batches(batches)], "text", 12)
    ] == [4, 4, 1]


def test_varints_round_trip():
    rng = np.random.default_rng(0)
    columns = rng.integers(2**63 - 1, size=(3, 100_000)) >> rng.integers(
        64, size=(3, 100_000)
    )
    offsets = np.array([0, 0, 7, 70_000, 100_000])
    packed = pack_rows(columns, offsets)
    assert np.array_equal(unpack_rows(packed, 3), columns)
    assert np.array_equal(unpack_rows(packed[2:3], 3), columns[:, 7:70_000])
    assert np.array_equal(record_borders(packed, 3), offsets)


@pytest.mark.parametrize("longest", range(1, 10))
def test_mixed_width_varints_are_packed_contiguously(longest):
    values = [
        value
        for width in range(1, longest + 1)
        for value in (2 ** (7 * width) - 1, 0, 2 ** (7 * width - 7))
    ]
    packed = pack_rows(np.array([values + [1]]), np.array([0, len(values) + 1]))
    assert len(packed[0].as_py()) == longest * (longest + 2) + 1
    assert unpack_rows(packed, 1).tolist() == [values + [1]]


@examples
@given(st.lists(st.integers(0, 6)))
def test_frequency_classes_return_token_offset_and_count_per_word(word_ids):
    counts = [5, 2, 2, 1, 1, 1, 0]
    offsets = [0, 5, 7, 9, 10, 11, 12]
    classes = FrequencyClasses(
        np.array([5, 2, 1, 0]), np.array([0, 1, 3, 6]), np.array([0, 5, 9, 12])
    )
    assert list(zip(*classes.occurrences(np.array(word_ids, np.int64)))) == [
        (offsets[word_id], counts[word_id]) for word_id in word_ids
    ]


@examples
@given(
    st.lists(non_negative_ints, min_size=1, max_size=300).map(sorted),
    st.lists(non_negative_ints),
)
def test_elias_fano_access_and_search_match_list(values, extra_targets):
    sequence = EliasFano.of(np.array(values))
    targets = [*values, *(value + 1 for value in values), *extra_targets]
    assert sequence.at(np.arange(len(values))).tolist() == values
    expected = [values.index(target) if target in values else -1 for target in targets]
    assert sequence.find(np.array(targets)).tolist() == expected
    target_batches = np.array_split(np.array(targets), 2 * len(targets) // len(values))
    assert np.concatenate(list(map(sequence.find, target_batches))).tolist() == expected


@examples
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**21 - 1, 2**21, 2**35])] * 3)))
def test_count_ngrams_handles_keys_within_and_beyond_64_bits(ngrams):
    ngram_counts = count_ngrams(np.array(ngrams, np.int64).reshape(-1, 3).T)
    assert sorted(ngram_counts.T.tolist()) == sorted(
        [*ngram, count] for ngram, count in Counter(ngrams).items()
    )


def test_elias_fano_bits_per_value_are_close_to_log2_mean_gap():
    values = np.cumsum(np.random.default_rng(0).integers(1, 512, 50_000))
    sequence = EliasFano.of(values)
    assert 8 * sum(part.nbytes for part in sequence) / len(values) < 12.5
    assert np.array_equal(sequence.find(values), np.arange(len(values)))
    assert np.array_equal(sequence.find(values[1:]), np.arange(1, len(values)))


def test_exclusive_running_total_is_exact_per_group_and_respects_priority(spark):
    df = spark.range(500).selectExpr(
        "id", "least(id % 10, 2) AS team", "id % 7 + 1 AS weight", "id % 2 AS late"
    )
    rows = (
        with_exclusive_running_total(
            df, "ahead", F.col("weight"), "id", ["team"], F.col("late")
        )
        .orderBy("ahead")
        .collect()
    )
    for team in range(3):
        team_rows = [row for row in rows if row.team == team]
        assert [row.ahead for row in team_rows] == list(
            accumulate((row.weight for row in team_rows[:-1]), initial=0)
        )
        assert [row.late for row in team_rows] == sorted(row.late for row in team_rows)


def test_connected_components_of_path_star_and_self_loop(spark):
    path = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (700, 700),
    ]
    with scratch_tables(spark) as store:
        components = dict(
            connected_components(
                create_literal_df(spark, edges, "a long, b long"), store
            ).collect()
        )
    assert components == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    initial_entries = list_child_names(spark, get_shared_dir(spark))
    with pytest.raises(ZeroDivisionError), scratch_tables(spark) as store:
        store(spark.range(3)).count() / 0
    assert list_child_names(spark, get_shared_dir(spark)) == initial_entries
