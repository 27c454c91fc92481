"""Vectorized shingling, MinHash signatures, LSH band keys and odd sketches for batches of texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from metricloom.llm.batches import (
    lengths_to_offsets,
    ranges,
    run_starts,
    splitmix64,
    tokenize_words,
    hash_words,
)

# Small enough that a batch's shingles stay in the CPU cache while all MinHash values are computed.
TEXT_BYTES_PER_BATCH = 1 << 19

# Allowed margin, in standard deviations, above the expected sketch distance of a pair at the similarity threshold.
_SKETCH_MARGIN = 5
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` percent. The first ``bands * band_rows`` of the MinHash ``samples`` generate candidate
    pairs, and all samples are hashed into an odd sketch, a parity bitmap of ``sketch_bits`` bits (Mitzenmacher,
    Pagh and Pham 2014). With the defaults, the false negative rate is below 3e-6 for a pair exactly at the
    threshold, and 5e-9 for a pair with similarity 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    samples: int = 512
    bands: int = 48
    band_rows: int = 5
    sketch_bits: int = 1024

    def __post_init__(self):
        if (
            self.bands * self.band_rows > self.samples
            or self.sketch_bits % 64
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "the bands must fit in the samples, the sketch be whole words and percent lie in (0, 100]"
            )

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance between the sketches of a candidate pair.

        Each MinHash sample that differs between two texts flips two bits in the XOR of their sketches.
        Matching samples cancel out.
        """
        mismatch_rate = 1 - self.percent / 100
        bits = self.sketch_bits
        flips = 2 * self.samples * mismatch_rate
        parity_bias = math.exp(-2 * flips / bits)
        sampling_variance = 2 * flips * (1 - mismatch_rate) * parity_bias**2
        collision_variance = bits / 4 * (1 - parity_bias**2) - flips * parity_bias**2
        return math.ceil(
            bits / 2 * (1 - parity_bias)
            + _SKETCH_MARGIN * math.sqrt(sampling_variance + collision_variance)
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, plus the offsets into it.

        Texts must be non-null. A text shorter than ``shingle_words`` yields a single shingle of all its words,
        and a text without words yields none.
        """
        words, codes, word_counts = tokenize_words(texts)
        padding = self.shingle_words - 1
        padded_offsets = lengths_to_offsets(word_counts + padding)
        padded_hashes = np.zeros(padded_offsets[-1] + padding, np.uint64)
        padded_hashes[ranges(padded_offsets[:-1], word_counts)] = hash_words(words)[
            codes
        ]
        window_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for position, multiplier in enumerate(
            _odd_hash_multipliers(self.shingle_words)
        ):
            window_hashes += (
                padded_hashes[position : position + len(window_hashes)] * multiplier
            )

        sizes = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        shingles = splitmix64(window_hashes[ranges(padded_offsets[:-1], sizes)])
        offsets = lengths_to_offsets(sizes)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_duplicate = np.append(shingles == np.roll(shingles, 1), False)
        is_duplicate[offsets] = False
        return shingles[~is_duplicate[:-1]], offsets - np.searchsorted(
            np.flatnonzero(is_duplicate), offsets
        )

    def sample(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one MinHash signature per non-empty set. Each sample is a hash of its minimum and its index."""
        hashes = (shingles >> np.uint64(32)).astype(np.uint32)
        minima = np.empty((self.samples, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for multiplier, row in zip(
            _odd_hash_multipliers(self.samples).astype(np.uint32), minima, strict=True
        ):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        return splitmix64(
            minima.T + (np.arange(self.samples, dtype=np.uint64) << np.uint64(32))
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band. Signatures that match on a whole band share that band's key."""
        banded = signatures[:, : self.bands * self.band_rows].reshape(
            -1, self.bands, self.band_rows
        )
        return banded.sum(axis=2).astype(np.int64)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's odd sketch as 64-bit words. A bit is set if an odd number of samples hash to it."""
        bit_indices = (signatures % np.uint64(self.sketch_bits)).astype(np.int64)
        bit_indices += self.sketch_bits * np.arange(len(signatures))[:, None]
        parities = (
            np.bincount(
                bit_indices.ravel(), minlength=self.sketch_bits * len(signatures)
            ).astype(np.uint8)
            & 1
        )
        return np.packbits(parities).view(np.int64).reshape(-1, self.sketch_bits // 64)

    def links_among(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the adjacency matrix of pairs that meet the Jaccard threshold, given a few full, non-empty shingle sets."""
        order = np.argsort(shingles)
        doc_freqs = np.diff(run_starts(shingles[order]), append=len(order))
        # Only shingles found in multiple sets contribute to an intersection. Each is one column of an incidence matrix.
        rows = np.repeat(np.arange(len(sizes)), sizes)[order][
            np.repeat(doc_freqs > 1, doc_freqs)
        ]
        doc_freqs = doc_freqs[doc_freqs > 1]
        intersections = np.zeros((len(sizes), len(sizes)))
        offset = 0
        for batch_start in range(0, len(doc_freqs), _SHINGLES_PER_BATCH):
            freqs = doc_freqs[batch_start : batch_start + _SHINGLES_PER_BATCH]
            columns = np.repeat(np.arange(len(freqs)), freqs)
            incidence = np.zeros((len(sizes), len(freqs)), np.float32)
            incidence[rows[offset : offset + len(columns)], columns] = 1
            intersections += incidence @ incidence.T
            offset += len(columns)
        np.fill_diagonal(intersections, sizes)
        return 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )


def _odd_hash_multipliers(count: int) -> np.ndarray:
    return splitmix64(np.arange(count)) | np.uint64(1)
