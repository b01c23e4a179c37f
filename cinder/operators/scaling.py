"""Fitted scalers: statistics from one aggregate, applied as a projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _safe_scale(value: float | None) -> float:
    return 1.0 if value is None or value == 0.0 else float(value)


@dataclass(frozen=True)
class StandardScaler:
    """(x - mean) / population std per column; a zero std counts as 1."""

    columns: tuple
    means: tuple
    stds: tuple

    @classmethod
    def fit(cls, df: DataFrame, columns) -> "StandardScaler":
        aggs = []
        for c in columns:
            aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
        row = df.agg(*aggs).collect()[0]
        means = tuple(row[2 * i] for i in range(len(columns)))
        stds = tuple(_safe_scale(row[2 * i + 1]) for i in range(len(columns)))
        return cls(tuple(columns), means, stds)

    def column(self, name: str, src: Column | None = None) -> Column:
        i = self.columns.index(name)
        x = (F.col(name) if src is None else src).cast("double")
        return (x - F.lit(self.means[i] or 0.0)) / F.lit(self.stds[i])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.column(c) for c in self.columns})


@dataclass(frozen=True)
class ArrayStandardScaler:
    """Position-wise standardisation of a fixed-length array<double> column."""

    width: int
    means: tuple
    stds: tuple

    @classmethod
    def fit(cls, df: DataFrame, column: str, width: int) -> "ArrayStandardScaler":
        aggs = []
        for i in range(width):
            x = F.get(F.col(column), i)
            aggs += [F.avg(x), F.stddev_pop(x)]
        row = df.agg(*aggs).collect()[0]
        means = tuple(float(row[2 * i] or 0.0) for i in range(width))
        stds = tuple(_safe_scale(row[2 * i + 1]) for i in range(width))
        return cls(width, means, stds)

    def apply(self, col: Column) -> Column:
        return F.array(
            *[(F.get(col, i) - F.lit(self.means[i])) / F.lit(self.stds[i]) for i in range(self.width)]
        )


def minmax_scaled(value: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo), a zero range counting as 1; values outside are not clipped."""
    rng = hi - lo
    return (value - lo) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)


def minmax_restored(scaled: Column, lo: Column, hi: Column) -> Column:
    rng = hi - lo
    return scaled * F.when(rng == 0, F.lit(1.0)).otherwise(rng) + lo
