"""Comma-separated files: any layout with a header, and daily price files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stands for an empty field while reading, so that it differs from empty text in quotes.
_NO_VALUE = "\\N-no-value"

# Columns of a daily price file, all read as text first so nothing is guessed.
PRICE_CSV_SCHEMA = "Date string, Open string, High string, Low string, Close string, Volume string"


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows (trade_date date, open, high, low, close double, volume bigint) from CSV files.

    Unparseable fields become null rather than failing the read; CRLF line ends
    and quoted fields with commas are handled by Spark's CSV reader.
    """
    raw = spark.read.csv(path, header=True, schema=PRICE_CSV_SCHEMA, multiLine=False)

    def number(c):
        return F.regexp_replace(F.trim(F.col(c)), ",", "").try_cast("double")

    return raw.select(
        F.try_to_date(F.trim(F.col("Date")), "M/d/yyyy").alias("trade_date"),
        number("Open").alias("open"),
        number("High").alias("high"),
        number("Low").alias("low"),
        number("Close").alias("close"),
        F.regexp_replace(F.trim(F.col("Volume")), ",", "").try_cast("bigint").alias("volume"),
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Files with a header line each; names come from the header and types from the values.

    An empty field is null and ``""`` is empty text.  Quoted text may hold commas, doubled quotes and line
    breaks, so a file is read by one task: write large exports as many files.
    """
    return spark.read.csv(path, header=True, inferSchema=True, multiLine=True, quote='"', escape='"',
                          nullValue=_NO_VALUE, emptyValue="")


def labelled_rows(table: DataFrame, key: int, features: slice, label: int) -> DataFrame:
    """Key, features and label of a table by column position, counted from 0 or, if negative, from the end."""
    names = table.columns
    chosen = [names[key], *names[features], names[label]]
    return table.select(*["`" + name.replace("`", "``") + "`" for name in chosen])
