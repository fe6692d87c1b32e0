"""Hilbert curve sort keys that tend to place similar documents close together."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import splitmix64
from tallyhouse.runtime.tuning import register_pickle_by_value

register_pickle_by_value(__name__)

_KEY_BITS = 62
_FEATURE_BITS = 16
# With this slope, the logistic function approximates the standard normal CDF.
_LOGISTIC_SLOPE = 1.702


def compute_curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, num_dims: int
) -> np.ndarray:
    """Compute a Hilbert key for each document delimited by `offsets`. None may be empty."""
    bits = min(_KEY_BITS // num_dims, 31)
    # Coordinates are roughly normally distributed, so their quantiles fill the hypercube evenly.
    quantiles = 1 / (
        1 + np.exp(-_LOGISTIC_SLOPE * project_documents(token_ids, offsets, num_dims))
    )
    return compute_hilbert_keys(
        np.minimum(quantiles * 2**bits, 2**bits - 1).astype(np.int64), bits
    )


def project_documents(
    token_ids: np.ndarray, offsets: np.ndarray, num_dims: int
) -> np.ndarray:
    """Randomly project L2-normalized, hashed bag-of-tokens vectors to shape (dimension, document).

    Features are weighted by the square root of their count so that stop words do not dominate.
    """
    lengths = np.diff(offsets)
    token_hashes = (token_ids * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)
    key_dtype = np.min_scalar_type(len(lengths) << _FEATURE_BITS)
    doc_prefixes = np.repeat(
        np.arange(len(lengths), dtype=key_dtype) << _FEATURE_BITS, lengths
    )
    keys, counts = np.unique(doc_prefixes | token_hashes, return_counts=True)
    doc_starts = np.searchsorted(keys, doc_prefixes[offsets[:-1]])

    features = keys.astype(np.uint16)
    weights = np.sqrt(counts)
    random_bits = splitmix64(np.arange(1 << _FEATURE_BITS))
    signs = (((random_bits >> axis) & 1) * 2.0 - 1 for axis in range(num_dims))
    projections = [
        np.add.reduceat(sign.take(features) * weights, doc_starts) for sign in signs
    ]
    return np.array(projections) / np.sqrt(lengths)


def compute_hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid point in an array of shape (axis, point).

    Starting from the most significant bit, the lower bits are reflected or swapped to match their
    sub-cube's orientation. The interleaved bits then form the Gray-coded index (Skilling, 2004).
    """
    axes = points.astype(np.int64)
    code = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1
            code = (code << 1) | is_set
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    for shift in (1, 2, 4, 8, 16, 32):
        code ^= code >> shift
    return code
