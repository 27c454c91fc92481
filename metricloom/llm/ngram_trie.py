"""A compact, memory-mapped n-gram trie with quantized probabilities (Pibiri and Venturini 2017).

Each path encodes a context in reverse order, followed by the predicted word. Each level consists of two
Elias-Fano sequences: pointers from parent nodes to their children, and the children's word ids, which are
made monotonic by offsetting them past the previous context's last child.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from metricloom.llm.batches import composite_sort_keys, run_starts, fast_argsort
from metricloom.llm.elias_fano import EliasFano

# Each probability is quantized to one byte: its negative log10, with this many steps per factor of ten.
_STEPS_PER_DECADE = 20
_PROBABILITIES = 10.0 ** (-np.arange(256) / _STEPS_PER_DECADE)


class Level(NamedTuple):
    """One trie level, holding the children of all nodes in the previous level."""

    pointers: EliasFano
    words: EliasFano

    @classmethod
    def of(cls, pointers: np.ndarray, words: np.ndarray) -> "Level":
        """Encode a level. ``words`` must ascend between consecutive ``pointers``, and every parent must have a child."""
        bases = np.cumsum(np.append(0, words)[pointers[:-1]] + 1)
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(np.append(0, np.repeat(bases, np.diff(pointers)) + words)),
        )

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1 if absent. Lookups are deduplicated."""
        unique_indices, inverse = _unique_index_and_inverse(
            composite_sort_keys(parents, words)
        )
        parents = parents[unique_indices]
        words = words[unique_indices]
        parent_starts = run_starts(parents)
        lookups_per_parent = np.diff(parent_starts, append=len(parents))
        base = self.words.at(self.pointers.at(parents[parent_starts])) + 1
        end = self.pointers.at(parents[parent_starts] + 1)
        positions = self.words.find(np.repeat(base, lookups_per_parent) + words)
        is_child = (positions > 0) & (positions <= np.repeat(end, lookups_per_parent))
        return (positions * is_child - 1)[inverse]


class NgramTrie(NamedTuple):
    """The n-grams of one order, with their discounted probabilities and per-context backoff weights."""

    levels: Sequence[Level]
    probabilities: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, probabilities: np.ndarray, backoffs: np.ndarray
    ) -> "NgramTrie":
        """Encode the sorted, distinct columns of ``ngrams``, each with its probability and its context's backoff."""
        levels, nodes = [], np.zeros(1, np.int64)
        for depth, words in enumerate(ngrams, 1):
            parents = nodes
            nodes = run_starts(*ngrams[:depth])
            levels.append(
                Level.of(
                    np.append(np.searchsorted(nodes, parents), len(nodes)), words[nodes]
                )
            )
        return cls(
            levels,
            _quantize(probabilities),
            _quantize(backoffs[run_starts(*ngrams[:-1])]),
        )

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each n-gram's last word, interpolated with ``lower_order_probs``."""
        matched_indices = np.arange(len(lower_order_probs))
        nodes = np.zeros(len(lower_order_probs), np.int64)
        for level, words in zip(self.levels[:-1], ngrams[:-1], strict=True):
            nodes = level.children(nodes, words[matched_indices])
            hits = np.flatnonzero(nodes >= 0)
            matched_indices = matched_indices[hits]
            nodes = nodes[hits]
        interpolated = lower_order_probs.copy()
        interpolated[matched_indices] *= _PROBABILITIES.take(self.backoffs[nodes])
        leaves = self.levels[-1].children(nodes, ngrams[-1][matched_indices])
        hits = np.flatnonzero(leaves >= 0)
        interpolated[matched_indices[hits]] += _PROBABILITIES.take(
            self.probabilities[leaves[hits]]
        )
        # Quantization error can push a probability close to 1 above 1.
        return np.minimum(interpolated, 1)

    def save(self, uri: str) -> None:
        """Write the trie to an Arrow file atomically, so task retries are safe."""
        file_system, path = _resolve_file_system(uri)
        level_arrays = (
            array for level in self.levels for sequence in level for array in sequence
        )
        arrays = [self.probabilities, self.backoffs, *level_arrays]
        batch = pa.record_batch(
            {
                str(index): pa.LargeListArray.from_arrays([0, len(array)], array)
                for index, array in enumerate(arrays)
            }
        )
        file_system.create_dir(posixpath.dirname(path))
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        file_system.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> "NgramTrie":
        """Memory-map a saved trie, or read it into memory if it is on a remote file system."""
        file_system, path = _resolve_file_system(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        source = pa.memory_map(path) if is_local else file_system.open_input_file(path)
        with source:
            batch = pa.ipc.open_file(source).get_batch(0)
        probabilities, backoffs, *arrays = (
            column.values.to_numpy() for column in batch.columns
        )
        sequences = [
            EliasFano(*parts) for parts in _batched(arrays, len(EliasFano._fields))
        ]
        return cls(
            [Level(*parts) for parts in _batched(sequences, len(Level._fields))],
            probabilities,
            backoffs,
        )


def _unique_index_and_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in key order, and each key's dense rank. Narrow key ranges skip the sort."""
    if len(keys) and np.ptp(keys) < len(keys):
        keys, positions = keys - keys.min(), np.full(np.ptp(keys) + 1, -1)
        positions[keys] = np.arange(len(keys))
        return positions[positions >= 0], (np.cumsum(positions >= 0) - 1)[keys]
    sort_indices = fast_argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    is_new_key = np.diff(keys[sort_indices], prepend=-1) > 0
    ranks[sort_indices] = np.cumsum(is_new_key) - 1
    return sort_indices.compress(is_new_key), ranks


def _quantize(probabilities: np.ndarray) -> np.ndarray:
    return (
        np.rint(-_STEPS_PER_DECADE * np.log10(probabilities))
        .clip(0, 255)
        .astype(np.uint8)
    )


def _batched(items: Sequence, size: int) -> Iterator[Sequence]:
    return (items[start : start + size] for start in range(0, len(items), size))


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
