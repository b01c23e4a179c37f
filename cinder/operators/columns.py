"""Column selection and packing by position, and pairing of actual with predicted values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_positions(df: DataFrame, start: int | None, stop: int | None, keep=()) -> DataFrame:
    """``keep`` columns plus the half-open positional slice [start, stop) of the others (negative bounds allowed)."""
    return df.select(*keep, *df.columns[start:stop])


def assemble(df: DataFrame, cols, out: str = "features") -> DataFrame:
    """Pack numeric columns into one array<double> column, in the given order."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


def unpack(df: DataFrame, col: str, names) -> DataFrame:
    """Spread array elements into named columns (null where the array is shorter)."""
    return df.withColumns({n: F.get(F.col(col), i) for i, n in enumerate(names)})


def align_predictions(actual: DataFrame, predicted: DataFrame, key) -> DataFrame:
    """Actual and predicted values side by side, matched on the key, never by row position."""
    return actual.join(predicted, key, "inner")
