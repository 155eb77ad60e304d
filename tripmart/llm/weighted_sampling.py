"""Improved consistent weighted sampling (Ioffe, 2010).

Each sample of a weighted set pairs one of its elements with a quantized log weight. Two sets give
the same sample with probability equal to their weighted Jaccard similarity. All randomness comes
from hashing the element and the sample index, so tasks are consistent without a shared table.
"""

import numpy as np

from tripmart.llm.arrays import GOLDEN_GAMMA, mix64

_ELEMENT_BATCH_SIZE = 256


def weighted_samples(
    elements: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw ``num_samples`` hashed samples from distinct 64-bit elements with positive weights."""
    seeds = np.arange(1, 2 * num_samples + 1, dtype=np.uint64) * GOLDEN_GAMMA
    samples = np.zeros(num_samples, np.uint64)
    min_scores = np.full(num_samples, np.inf, np.float32)
    sample_idx = np.arange(num_samples)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = elements[start : start + _ELEMENT_BATCH_SIZE]
        log_weight = np.log(
            weights[start : start + _ELEMENT_BATCH_SIZE, None], dtype=np.float32
        )

        # Five uniform variates per element and sample: two per Gamma(2, 1) and one for the offset.
        bits = mix64(batch[:, None] + seeds[: -(-5 * num_samples // 4)]).view(
            np.uint16
        )[:, : 5 * num_samples]
        uniform = ((bits + np.float32(0.5)) / np.float32(1 << 16)).reshape(
            len(batch), 5, num_samples
        )
        step_size = -np.log(uniform[:, 0] * uniform[:, 1])
        scale = -np.log(uniform[:, 2] * uniform[:, 3])
        offset = uniform[:, 4]

        quantized = np.floor(log_weight / step_size + offset)
        scores = np.log(scale) - step_size * (quantized - offset + 1)
        min_idx = scores.argmin(axis=0)
        is_new_min = scores[min_idx, sample_idx] < min_scores
        candidates = (
            batch[min_idx]
            + quantized[min_idx, sample_idx].astype(np.int64).view(np.uint64)
            * GOLDEN_GAMMA
        )
        samples[is_new_min], min_scores[is_new_min] = (
            candidates[is_new_min],
            scores[min_idx, sample_idx][is_new_min],
        )
    return samples


def band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per band of consecutive samples, salted by position to separate bands."""
    salted_hashes = mix64(mix64(samples) + np.arange(len(samples), dtype=np.uint64))
    return salted_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)
