"""Tail probabilities for significance tests, implemented as column expressions to keep evaluation lazy."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    exp,
    lit,
    log,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
)

MIN_P_VALUE = 1e-300

# Enough terms for both erfc expansions to reach double precision on their respective sides of the cutoff.
_ERFC_TERMS = 100
_ERFC_SERIES_CUTOFF = 2.0


def _erfc(x: Column) -> Column:
    """Compute the complementary error function for x >= 0 (Abramowitz and Stegun, 7.1.6 and 7.1.14)."""
    descending_indices = sequence(lit(_ERFC_TERMS), lit(1))
    density = exp(-x * x) / math.sqrt(math.pi)
    series = aggregate(
        descending_indices, lit(1.0), lambda acc, k: 1 + acc * x * x / (k + 0.5)
    )
    continued_fraction = aggregate(
        descending_indices, x, lambda acc, k: x + k / (2 * acc)
    )
    return when(x < _ERFC_SERIES_CUTOFF, 1 - 2 * x * density * series).otherwise(
        density / continued_fraction
    )


def _clamp_p_value(probability: Column) -> Column:
    return (
        when(probability < MIN_P_VALUE, 0.0)
        .when(probability > 1, 1.0)
        .otherwise(probability)
    )


def normal_two_sided_p(z: Column) -> Column:
    """Return twice the upper-tail probability of the standard normal distribution, capped at 1."""
    return when(z <= 0, 1.0).otherwise(_clamp_p_value(_erfc(z / math.sqrt(2))))


def chi_square_p(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution.

    For integer degrees of freedom the tail is a finite sum (Abramowitz and Stegun, 26.4.4 and 26.4.5). Its terms are
    computed in log space because the leading terms underflow long before the sum does.
    """
    half_stat = statistic / 2
    parity = dof % 2
    log_term = parity * (log(half_stat) / 2 - math.lgamma(1.5)) - half_stat
    init = struct(
        when(parity == 1, _erfc(sqrt(half_stat))).otherwise(0.0).alias("total"),
        log_term.alias("log"),
    )
    tail = aggregate(
        array_remove(sequence(lit(0), shiftright(dof, 1)), 0),
        init,
        lambda acc, k: struct(
            (acc["total"] + exp(acc["log"])).alias("total"),
            (acc["log"] + log(half_stat / (k + parity / 2))).alias("log"),
        ),
        lambda acc: _clamp_p_value(acc["total"]),
    )
    return when((statistic <= 0) | (dof == 0), 1.0).otherwise(tail)
