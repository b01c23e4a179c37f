"""Category encoders whose fitted state is the sorted list of levels.

Codes number the distinct values of a column in ascending order (code-point
order for text), so they depend only on the set of values, never on their
frequency or row order.  The levels live on the driver, like any fitted
model's state; applying them is a projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.operators.ordering import sorted_index

# Most levels a code book keeps on the driver; beyond this a category column
# is an identifier, not a category, and with_label_codes numbers it in Spark.
MAX_LEVELS = 100_000


@dataclass(frozen=True)
class LabelCodes:
    column: str
    levels: tuple

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "LabelCodes":
        rows = df.select(column).where(F.col(column).isNotNull()).distinct().limit(MAX_LEVELS + 1).collect()
        if len(rows) > MAX_LEVELS:
            raise ValueError(f"{column} has more than {MAX_LEVELS} distinct values; with_label_codes numbers any number")
        return cls(column, tuple(sorted(r[0] for r in rows)))

    @property
    def size(self) -> int:
        return len(self.levels)

    def code(self, col: Column | None = None, strict: bool = True) -> Column:
        """0-based code of each value; unseen values raise unless ``strict`` is off (then null)."""
        src = F.col(self.column) if col is None else col
        if not self.levels:
            return F.lit(None).cast("int")
        pos = F.array_position(F.array(*[F.lit(v) for v in self.levels]), src).cast("int") - 1
        if strict:
            return (
                F.when(src.isNull(), F.lit(None).cast("int"))
                .when(pos >= 0, pos)
                .otherwise(F.raise_error(F.concat(F.lit(f"unseen {self.column} level: "), src.cast("string"))).cast("int"))
            )
        return F.when(pos >= 0, pos)

    def to_rows(self) -> list[tuple]:
        return [(self.column, i, str(v)) for i, v in enumerate(self.levels)]


def with_label_codes(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add the codes of a column of any sortable type with any number of levels, null for null.

    The distinct values are sorted and numbered in Spark, over ranges of about equal size, and joined to the rows.
    """
    levels = df.select(column).where(F.col(column).isNotNull()).distinct()
    codes = sorted_index(levels, [column], out).withColumn(out, F.col(out).cast("int"))
    return df.join(codes, column, "left")


def one_hot_drop_first(code: Column, levels: int) -> Column:
    """Indicators for codes 1..levels-1: element j is 1.0 exactly when code = j + 1.

    Code 0 becomes the all-zero baseline, as when the first indicator of a full
    one-hot vector is removed.
    """
    if levels <= 1:
        return F.array().cast("array<double>")
    return F.transform(
        F.sequence(F.lit(1), F.lit(levels - 1)), lambda j: F.when(code == j, F.lit(1.0)).otherwise(F.lit(0.0))
    )
