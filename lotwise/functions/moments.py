"""Means and standard deviations that are exact for constant sensors and can be merged and subtracted.

A distributed sum of equal values accumulates floating-point error. Uncorrected, this gives a stuck sensor
a tiny nonzero standard deviation, which hugely inflates any score that divides by it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_constant(value: Column | str) -> Column:
    return F.min(value) == F.max(value)


def mean(value: Column | str = "value") -> Column:
    """Aggregate function: return the mean, or null if there are no values."""
    return F.when(_is_constant(value), F.min(value)).otherwise(F.avg(value))


def spread(value: Column | str = "value") -> Column:
    """Aggregate function: return the sample standard deviation, or null for fewer than two values."""
    return F.when(_is_constant(value) & (F.count(value) > 1), 0.0).otherwise(
        F.stddev_samp(value)
    )


class Moments(NamedTuple):
    """Count, mean and sum of squared deviations of a set of values; all zero for the empty set.

    Sets are merged with the pairwise update of Chan, Golub and LeVeque (1979). Unlike a sum of
    squares, it remains numerically stable when the values are far from zero.
    """

    n: Column
    mean: Column
    m2: Column

    @classmethod
    def aggregate(cls, value: Column | str) -> Moments:
        n = F.count(value)
        m2 = F.when(~_is_constant(value), F.var_pop(value) * n).otherwise(0.0)
        return cls(n, F.coalesce(mean(value), F.lit(0.0)), m2)

    @classmethod
    def read(cls, prefix: str) -> Moments:
        """Read the columns produced by ``named``, treating nulls from an outer join as the empty set."""
        return cls(
            *(F.coalesce(f"{prefix}_{field}", F.lit(0)) for field in cls._fields)
        )

    def named(self, prefix: str) -> list[Column]:
        return [
            column.alias(f"{prefix}_{field}")
            for field, column in zip(self._fields, self)
        ]

    def plus(self, other: Moments) -> Moments:
        n = self.n + other.n
        weight = other.n / F.greatest(n, F.lit(1))
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * weight,
            self.m2 + other.m2 + self.n * weight * delta * delta,
        )

    def minus(self, subset: Moments) -> Moments:
        """Subtract a subset's moments. Loses precision if the subset accounts for nearly all of ``m2``."""
        n = self.n - subset.n
        ratio = subset.n / F.greatest(n, F.lit(1))
        delta = self.mean - subset.mean
        return Moments(
            n,
            F.when(n > 0, self.mean + delta * ratio).otherwise(0.0),
            F.when(
                n > 1, self.m2 - subset.m2 - self.n * ratio * delta * delta
            ).otherwise(0.0),
        )

    def average(self) -> Column:
        return F.when(self.n > 0, self.mean)

    def deviation(self) -> Column:
        return F.when(self.n > 1, F.sqrt(self.m2 / (self.n - 1)))
