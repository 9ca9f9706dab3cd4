"""Tail probabilities and critical values for the test statistics in regression reports."""

from __future__ import annotations

import math
from itertools import count

_TINY = 1e-300
_CONVERGENCE_TOLERANCE = 1e-14
_BISECTION_ITERATIONS = 80


def f_upper_tail(statistic: float, df_model: float, df_resid: float) -> float:
    """Return the probability that an F-distributed variable exceeds ``statistic``."""
    if statistic <= 0:
        return 1.0
    scale = df_resid + df_model * statistic
    x = df_resid / scale
    complement = df_model * statistic / scale
    a = df_resid / 2
    b = df_model / 2
    if x < (a + 1) / (a + b + 2):
        return _incomplete_beta(x, complement, a, b)
    return 1.0 - _incomplete_beta(complement, x, b, a)


def t_two_sided_p_value(statistic: float, df: float) -> float:
    """Return the two-sided p-value of ``statistic`` under Student's t distribution."""
    return f_upper_tail(statistic * statistic, 1, df)


def t_critical(confidence: float, df: float) -> float:
    """Return the two-sided critical value of Student's t distribution at the given confidence level."""
    low, high = 0.0, 1.0
    while t_two_sided_p_value(high, df) > 1 - confidence:
        low, high = high, high * 2
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if t_two_sided_p_value(mid, df) > 1 - confidence else (low, mid)
        )
    return high


def _incomplete_beta(x: float, complement: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function using its continued fraction (DLMF 8.17.22)."""
    if x == 0:
        return 0.0
    fraction, lentz_c, lentz_d = 1.0, 1.0, 0.0
    for step in count(1):
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = numerator * x / ((a + step - 1) * (a + step))
        lentz_c = (1 + term / lentz_c) or _TINY
        lentz_d = 1 / ((1 + term * lentz_d) or _TINY)
        fraction *= lentz_c * lentz_d
        if step % 2 and not abs(lentz_c * lentz_d - 1) > _CONVERGENCE_TOLERANCE:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(complement) - log_beta) / (
        a * fraction
    )
