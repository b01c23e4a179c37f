"""Periodic signal features of a time column."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def sine(t: Column, omega: float) -> Column:
    return F.sin(F.lit(omega) * t)


def square(t: Column, omega: float) -> Column:
    """sign(cos(omega t)): 1, -1, or 0 exactly where the cosine is 0."""
    return F.signum(F.cos(F.lit(omega) * t))


def sawtooth(t: Column, omega: float) -> Column:
    """((omega t) mod 2 pi) / pi - 1, rising from -1 towards 1 each period."""
    two_pi = F.lit(2.0 * math.pi)
    return F.pmod(F.lit(omega) * t, two_pi) / F.lit(math.pi) - F.lit(1.0)


def evenly_spaced(position: Column, count: Column, start: float, stop: float) -> Column:
    """start + i (stop - start) / (n - 1), both ends included; a single sample gets start."""
    return F.when(count <= 1, F.lit(float(start))).otherwise(
        F.lit(float(start)) + position.cast("double") * F.lit(float(stop - start)) / (count - 1).cast("double")
    )
