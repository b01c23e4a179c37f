"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cinder.session import work_dir


def new_folder(df: DataFrame, name: str) -> str:
    """A path nobody has used yet, below the folder that all executors share."""
    return f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    The copy cuts the lineage and survives lost executors.  It stays in the work
    folder, which the cluster's owner empties like any other scratch space.
    """
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
