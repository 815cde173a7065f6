"""Special functions, as column expressions and over numpy arrays."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 7


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for ``x`` above 0, to 12 digits.

    Stirling's series is exact enough from 7 on; smaller values are moved there by
    ``gamma(x + 1) = x * gamma(x)``.
    """
    product = x
    for i in range(1, _SHIFT):
        product = product * (x + i)
    z = x + _SHIFT
    inverse = 1 / (z * z)
    series = (1 / 12 - inverse * (1 / 360 - inverse * (1 / 1260 - inverse * (1 / 1680)))) / z
    return (z - 0.5) * F.ln(z) - z + F.lit(0.5 * math.log(2 * math.pi)) + series - F.ln(product)


def log_gamma_of(x: np.ndarray | float) -> np.ndarray:
    """The same as :func:`log_gamma`, for the values of an array."""
    x = np.asarray(x, dtype="float64")
    product = x
    for i in range(1, _SHIFT):
        product = product * (x + i)
    z = x + _SHIFT
    inverse = 1 / (z * z)
    series = (1 / 12 - inverse * (1 / 360 - inverse * (1 / 1260 - inverse * (1 / 1680)))) / z
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + series - np.log(product)
