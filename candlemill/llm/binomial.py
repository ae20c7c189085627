"""Exact binomial tail probabilities and confidence bounds."""

import math

import numpy as np

# Terms more than this many standard deviations from the mean underflow in double precision.
_REACH = 40


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return the probability of at most ``successes`` in ``trials``. ``rate`` must be strictly between 0 and 1."""
    if successes >= trials:
        return 1.0
    mean = trials * rate
    tail_cutoff = _REACH * (math.sqrt(mean * (1 - rate)) + 1)
    k_max = min(successes, math.ceil(mean + tail_cutoff))
    k_min = max(0, math.floor(min(k_max, mean) - tail_cutoff))
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(k_min + 1)
        - math.lgamma(trials - k_min + 1)
    )
    log_first_term = (
        log_coefficient + k_min * math.log(rate) + (trials - k_min) * math.log1p(-rate)
    )
    k = np.arange(k_min, k_max)
    log_ratios = np.log((trials - k) / (k + 1) * rate / (1 - rate))
    return min(
        1.0, float(np.exp(log_first_term + np.cumsum(np.r_[0.0, log_ratios])).sum())
    )


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the true rate at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (low, mid) if binomial_cdf(successes, trials, mid) <= alpha else (mid, high)
        )
    return high
