"""Quantize embeddings to integer vectors so that inner products can be computed exactly."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

INT64_INFO = np.iinfo(np.int64)


def quantize_vector(vector: str | Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.when(
        all_finite,
        F.transform(
            vector, lambda component: F.floor(scale * component.cast("double"))
        ),
    )


def to_weight_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack integer lists into a matrix with the smallest dtype that fits, zero-padding shorter rows."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    weights = np.zeros(
        (len(lengths), lengths.max()),
        np.min_scalar_type(max(~max_abs_value(values), INT64_INFO.min)),
    )
    weights[np.arange(lengths.max()) < lengths[:, None]] = values
    return weights


def max_abs_value(weights: np.ndarray) -> int:
    """Return the largest absolute value."""
    return max(int(weights.max(initial=0)), -int(weights.min(initial=0)))


def select_exact_dtype(max_sum: int) -> type:
    """Return the fastest dtype that represents every integer up to ``max_sum`` exactly, falling back to Python ints."""
    float_dtypes = (
        dtype
        for dtype in (np.float32, np.float64)
        if max_sum < 2 << np.finfo(dtype).nmant
    )
    return next(float_dtypes, object)


def clip_to_int64(scores: np.ndarray) -> np.ndarray:
    """Cast scores from a ``select_exact_dtype`` dtype to int64, clipping out-of-range values."""
    return (
        np.clip(scores, INT64_INFO.min, INT64_INFO.max)
        if scores.dtype == object
        else scores
    ).astype(np.int64)
