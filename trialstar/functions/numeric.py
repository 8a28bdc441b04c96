"""Mathematical functions that are not built into Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    exp,
    floor,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
)

# The coefficients of 1/x, 1/x^3, 1/x^5, ... in Stirling's series.
_STIRLING_COEFFICIENTS = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)
_STIRLING_THRESHOLD = 10


def log_gamma(x: Column) -> Column:
    """Compute the log-gamma function for positive ``x``, accurate to about 13 digits.

    Stirling's series only reaches that accuracy for large arguments, so it is evaluated at a
    shifted argument and corrected with the recurrence ``gamma(x + 1) = x * gamma(x)``.
    """
    x = x.cast("double")
    shifted = x + _STIRLING_THRESHOLD
    series = sum(
        coeff / F.pow(shifted, 2 * i + 1)
        for i, coeff in enumerate(_STIRLING_COEFFICIENTS)
    )
    rising_factorial = math.prod(x + i for i in range(_STIRLING_THRESHOLD))
    return (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(math.tau) / 2
        + series
        - log(rising_factorial)
    )


def logistic(x: Column) -> Column:
    """Convert the log odds ``x`` to a probability."""
    return 1 / (1 + exp(-x))


def hashed_normal(hash_value: Column) -> Column:
    """Derive a standard normal sample from the two halves of a 64-bit hash (Box-Muller).

    Unlike ``randn``, the result is deterministic regardless of partitioning or task retries.
    """
    u1 = (shiftrightunsigned(hash_value, 32) + 0.5) / 2.0**32
    u2 = hash_value.bitwiseAND(2**32 - 1) / 2.0**32
    return sqrt(-2 * log(u1)) * cos(math.tau * u2)


def poisson_from_normal(mean: Column, z: Column) -> Column:
    """Convert the standard normal sample ``z`` to a Poisson sample. Requires ``mean`` >= 1.

    Uses the normal asymptotic expansion of the Poisson quantile (Giles, 2016). The mean and
    variance are accurate to about 1% at a mean of 1, and more accurate for larger means.
    """
    stddev = sqrt(mean)
    quantile = mean + stddev * z + (z * z + 2) / 6 - z * (z * z + 2) / (72 * stddev)
    # Force 0 in the far lower tail, where the polynomial approximation turns upward again.
    return when(z < -2 * stddev, 0).otherwise(greatest(floor(quantile), lit(0)))
