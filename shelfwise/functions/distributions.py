"""Tail probabilities of distributions, for a handful of test results."""

from __future__ import annotations

import math


def chi_squared_tail(statistic: float, degrees: int) -> float:
    """Probability that a chi-squared variable is at least ``statistic``.

    This is the upper incomplete gamma function. A series gives it up to the bulk
    of the distribution, and a continued fraction, worked out by Lentz's method,
    beyond it.
    """
    if degrees <= 0 or statistic <= 0:
        return 1.0
    a, x = degrees / 2, statistic / 2
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:
        term = total = 1 / a
        k = a
        while term > total * 1e-17:
            k += 1
            term *= x / k
            total += term
        return max(0.0, 1 - scale * total)
    b = x + 1 - a
    c, d = math.inf, 1 / b
    fraction, i = d, 0
    while True:
        i += 1
        factor = -i * (i - a)
        b += 2
        d = 1 / (factor * d + b)
        c = b + factor / c
        fraction *= c * d
        if abs(c * d - 1) < 1e-15 or i > 100_000:
            return scale * fraction
