"""Parquet table access, as a batch or as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; naming the columns keeps the scan's ReadSchema narrow."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream: every Parquet file that lands counts as new input.

    A table that is a folder streams its own files.  Otherwise the files named like
    ``name*.parquet`` belong to the stream, whatever else is beside them.  The schema is taken
    from the batch table.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)
