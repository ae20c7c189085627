"""First-order linear recurrences, which SQL windows cannot express because each result depends on the previous one."""

import numpy as np


def decayed_sums(values: np.ndarray, decay: float | np.ndarray) -> np.ndarray:
    """Compute ``sums[t] = values[t] + decay * sums[t - 1]``. A column vector of decays gives one row per decay.

    Uses a prefix scan that doubles the offset at each step, so it takes log2(n) steps and truncates no terms.
    """
    sums = values * np.ones_like(decay)
    offset = 1
    while offset < len(values):
        sums[..., offset:] += decay**offset * sums[..., :-offset]
        offset *= 2
    return sums


def exponential_mean(values: np.ndarray, span: int) -> np.ndarray:
    """Compute the exponential moving average, seeded with the first value, with ``alpha = 2 / (span + 1)``."""
    alpha = 2 / (span + 1)
    return decayed_sums(np.concatenate([values[:1], values[1:] * alpha]), 1 - alpha)
