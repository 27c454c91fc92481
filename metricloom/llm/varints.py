"""Varint encoding of non-negative integers: seven data bits per byte, with the high bit as a continuation flag."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from metricloom.llm.batches import binary_array, flatten_bytes, lengths_to_offsets

_CHUNK_SIZE = 1 << 13


def pack_rows(columns: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the records between consecutive ``offsets`` into one binary value each. ``columns`` has one row per field."""
    chunks = [np.empty(0, np.uint8)]
    sizes = [np.empty(0, np.int64)]
    for chunk_start in range(0, columns.shape[1], _CHUNK_SIZE):
        data, starts = _encode(
            columns[:, chunk_start : chunk_start + _CHUNK_SIZE].T.ravel()
        )
        chunks.append(data)
        sizes.append(np.diff(starts[:: len(columns)]))
    return binary_array(
        np.concatenate(chunks), lengths_to_offsets(np.concatenate(sizes))[offsets]
    )


def unpack_rows(packed: pa.Array, fields: int) -> np.ndarray:
    """Decode all values produced by ``pack_rows`` into a single array with one row per field."""
    data, _ = flatten_bytes(packed)
    values = np.empty(np.count_nonzero(data < 0x80), np.int64)
    bytes_read = num_decoded = 0
    while bytes_read < len(data):
        chunk = data[bytes_read : bytes_read + 4 * _CHUNK_SIZE]
        last_byte_indices = np.flatnonzero(chunk < 0x80)
        values[num_decoded : num_decoded + len(last_byte_indices)] = _decode(
            chunk, last_byte_indices
        )
        bytes_read = bytes_read + last_byte_indices[-1] + 1
        num_decoded = num_decoded + len(last_byte_indices)
    return values.reshape(-1, fields).T


def record_borders(packed: pa.Array, fields: int) -> np.ndarray:
    """Return each packed value's start offset among the ``unpack_rows`` records, followed by the final end offset."""
    data, offsets = flatten_bytes(packed)
    is_last_byte = data < 0x80
    return (
        lengths_to_offsets(
            [
                np.count_nonzero(is_last_byte[start:end])
                for start, end in pairwise(offsets)
            ]
        )
        // fields
    )


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max()).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = lengths_to_offsets(sizes)
    max_size = int(sizes.max())
    data = np.empty(starts[-1] + max_size, np.uint8)
    # Write max_size bytes for every value, last byte first, so that subsequent values overwrite the excess bytes.
    for byte_index in reversed(range(max_size)):
        data[byte_index:][starts[:-1]] = (values >> 7 * byte_index).astype(np.uint8) | (
            sizes > byte_index + 1
        ) * np.uint8(0x80)
    return data[: starts[-1]], starts


def _decode(data: np.ndarray, last_byte_indices: np.ndarray) -> np.ndarray:
    starts = np.append(0, last_byte_indices[:-1] + 1)
    continuation_counts = (last_byte_indices - starts).astype(np.uint8)
    values = np.zeros(
        len(starts),
        np.min_scalar_type((0x80 << 7 * int(continuation_counts.max())) - 1),
    )
    for byte_index in range(continuation_counts.max(), -1, -1):
        values <<= 7
        values |= (data[byte_index:].take(starts, mode="clip") & 0x7F) * (
            continuation_counts >= byte_index
        )
    return values
