"""The binomial cumulative distribution function (CDF) as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    when,
)


def binomial_lower_tail(successes: Column, trials: Column, p: float) -> Column:
    """Return P(X <= successes) for X ~ Binomial(trials, p), or null at or above the mean.

    The PMF is summed from `successes` downwards. Below the mean it decays faster than a Gaussian,
    so terms more than 10 * sqrt(successes) + 50 steps away are negligible in double precision.
    """
    log_pmf = (
        _log_factorial(trials)
        - _log_factorial(successes)
        - _log_factorial(trials - successes)
        + successes * math.log(p)
        + (trials - successes) * math.log1p(-p)
    )

    def add_term(acc: Column, k: Column) -> Column:
        pmf_ratio = k * (1 - p) / ((trials - k + 1) * p)
        return array(acc[0] + acc[1], acc[1] * pmf_ratio)

    min_k = greatest(successes - ceil(10 * sqrt(successes)) - 50, lit(0))
    cdf = aggregate(
        sequence(successes, min_k), array(lit(0.0), exp(log_pmf)), add_term
    )[0]
    return when(successes < trials * p, cdf)


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    correction = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    stirling = x * log(x) - x + log(2 * math.pi * x) / 2 + correction
    return when(n <= 20, log(factorial(n.cast("int")))).otherwise(stirling)
