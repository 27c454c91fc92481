"""Moving between the Arrow batches that a task receives and flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that hold about ``size`` bytes of ``column``; no row is cut."""
    for batch in batches:
        yield from _split_batch(batch, np.arange(batch.num_rows), column, size)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Move the borders between batches that are sorted by an integer ``key``, so that no group is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        continued = (
            int(np.searchsorted(keys, held[-1][key][-1].as_py(), "right"))
            if held
            else 0
        )
        if continued:
            held.append(batch.slice(0, continued))
        if continued < batch.num_rows:
            if held:
                yield pa.concat_batches(held)
            held = [batch.slice(continued)]
    if held:
        yield pa.concat_batches(held)


def split_groups_by_size(
    batches: Iterable[pa.RecordBatch], key: str, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Like ``slices_by_size`` for rows that are sorted by an integer ``key``, but no group is cut either."""
    for batch in align_batches_to_groups(batches, key):
        yield from _split_batch(batch, run_starts(batch[key].to_numpy()), column, size)


def _split_batch(
    batch: pa.RecordBatch, possible_cuts: np.ndarray, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    starts = lengths_to_offsets(
        pc.binary_length(batch[column]).fill_null(0).to_numpy()
    )[possible_cuts]
    cuts = [*possible_cuts[run_starts(starts // size)], batch.num_rows]
    return (batch.slice(start, end - start) for start, end in pairwise(cuts))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the ``len(values) + 1`` borders between them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    borders = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[borders[0] : borders[-1]],
        borders - borders[0],
    )


def binary_array(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    """One binary value for each stretch of the elements of ``data`` between two ``borders``."""
    buffers = [
        None,
        pa.py_buffer(borders.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray, borders: np.ndarray | None = None) -> pa.Array:
    """One list for each stretch between two ``borders``, or without them for each row of a matrix."""
    if borders is None:
        borders = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(borders, pa.int32()), pa.array(values.ravel())
    )


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lower-case A to Z in non-null texts and split them at ASCII white space.

    Returns the distinct words, the position among them of each word in turn, and each text's word count.
    """
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pieces.flatten()
    real = pc.binary_length(words).to_numpy() > 0
    borders = pieces.offsets.to_numpy()
    counts = np.diff(borders - np.searchsorted(np.flatnonzero(~real), borders))
    coded = (words if real.all() else words.filter(real)).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), counts


def hash_words(words: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each word, which stands for it from then on."""
    spellings = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(words))


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of one."""
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def group_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stable order of small non-negative keys, the distinct keys, and the borders of their groups."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    firsts = run_starts(keys[order])
    return order, keys[order[firsts]], np.append(firsts, len(order))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The borders of consecutive stretches with the given lengths, from 0 to their sum."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after the other."""
    borders = lengths_to_offsets(lengths)
    return np.repeat(starts - borders[:-1], lengths) + np.arange(borders[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of rows that are equal in all ``columns`` begins."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread the bits of integers over unsigned 64-bit words, one to one (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """An order that sorts integer keys. Where they have bits to spare, each carries its position through the sort."""
    bits = len(keys).bit_length()
    if keys.min(initial=0) < 0 or int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(keys)
    located = keys.astype(np.int64, copy=False) << bits
    located |= np.arange(len(keys))
    located.sort()
    return np.bitwise_and(located, (1 << bits) - 1, out=located)


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct keys are smaller than each key, and the order that sorts them."""
    order = fast_argsort(keys)
    ordered = keys[order]
    ranks = np.zeros(len(keys), np.int64)
    ranks[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return ranks, order


def composite_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """One integer per row of non-negative ``columns`` that compares as the row does, and is much faster to sort."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        span = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * span >= 1 << 63:
            keys, _ = dense_ranks(keys)
        keys *= span
        keys += column
    return keys
