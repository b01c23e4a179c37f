"""Small fitted state and network weights saved as Parquet in the shared work folder.

Everything is written through Spark's writers, so the same code works on a
local disk, HDFS or an object store.  Every save writes a new version folder
in one job; readers take the newest complete version (one with a _SUCCESS
marker), so a save interrupted half-way is never read.  Versions this process
wrote earlier are removed once a newer one is complete.
"""

from __future__ import annotations

import hashlib
import json
import re
import time

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d+)$")
_written_here: dict[str, str] = {}
_META = "__meta__"
# Folders over which a table's keys are spread, however many keys there are.
PARTS = 64


def part_of(*key) -> Column:
    """The part of a table, 0 to ``PARTS`` - 1, that holds a key's rows."""
    return F.pmod(F.xxhash64(*key), F.lit(PARTS)).cast("int")


def digest(*parts) -> str:
    """Short name for derived state; the library version is part of it, so state written by
    an older release is never reused."""
    from cinder import __version__

    return hashlib.sha1("|".join([__version__, *(str(p) for p in parts)]).encode()).hexdigest()[:16]


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def file_signature(spark: SparkSession, path: str) -> str:
    """Identity of a file, or of all files below a folder, to tell whether an input changed."""
    fs, p = _jvm_fs(spark, path)
    if not fs.exists(p):
        return "absent"
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        found.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(found)).encode()).hexdigest()


def _latest(spark: SparkSession, path: str) -> str | None:
    fs, p = _jvm_fs(spark, path)
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = _VERSION.match(name)
        if m and st.isDirectory() and fs.exists(st.getPath().suffix("/_SUCCESS")):
            if best is None or int(m.group(1)) > best[0]:
                best = (int(m.group(1)), name)
    return None if best is None else f"{path}/{best[1]}"


class _arrow_transfer:
    """Use Arrow for pandas <-> Spark transfers while the block runs (large weight vectors)."""

    KEY = "spark.sql.execution.arrow.pyspark.enabled"

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self):
        self.before = self.spark.conf.get(self.KEY, None)
        self.spark.conf.set(self.KEY, "true")

    def __exit__(self, *exc):
        if self.before is None:
            self.spark.conf.unset(self.KEY)
        else:
            self.spark.conf.set(self.KEY, self.before)


def _write_version(spark: SparkSession, path: str, pdf: pd.DataFrame) -> None:
    version = f"{path}/v{time.time_ns()}"
    with _arrow_transfer(spark):
        frame = spark.createDataFrame(pdf, "name string, shape string, values array<double>")
    frame.coalesce(1).write.mode("errorifexists").parquet(version)
    previous = _written_here.get(path)
    _written_here[path] = version
    if previous:
        fs, p = _jvm_fs(spark, previous)
        fs.delete(p, True)


def save_arrays(spark: SparkSession, path: str, arrays: dict[str, np.ndarray], meta: dict | None = None) -> None:
    """Save named numpy arrays (flattened, with shapes) plus JSON metadata as one new version."""
    names = sorted(arrays)
    pdf = pd.DataFrame(
        {
            "name": names + [_META],
            "shape": [json.dumps(list(np.shape(arrays[n]))) for n in names] + [json.dumps(meta or {})],
            "values": [np.asarray(arrays[n], dtype=np.float64).ravel() for n in names] + [np.zeros(0)],
        }
    )
    _write_version(spark, path, pdf)


def load_arrays(spark: SparkSession, path: str) -> tuple[dict[str, np.ndarray], dict] | None:
    version = _latest(spark, path)
    if version is None:
        return None
    with _arrow_transfer(spark):
        pdf = spark.read.parquet(version).toPandas()
    arrays, meta = {}, {}
    for _, r in pdf.iterrows():
        if r["name"] == _META:
            meta = json.loads(r["shape"])
        else:
            arrays[r["name"]] = np.asarray(r["values"], dtype=np.float64).reshape(json.loads(r["shape"]))
    return arrays, meta


def save_state(spark: SparkSession, path: str, state: dict) -> None:
    """Save JSON-able state as one new version."""
    save_arrays(spark, path, {}, state)


def load_state(spark: SparkSession, path: str) -> dict | None:
    loaded = load_arrays(spark, path)
    return None if loaded is None else loaded[1]


def derived_path(spark: SparkSession, name: str, inputs: list[str]) -> str:
    """Folder of a derived table: its name, the input files' identities (path, length,
    modification time) and the library version, so a changed input or a new release
    never reads an old table."""
    from cinder.session import work_dir

    key = digest(name, *[f"{p}@{file_signature(spark, p)}" for p in inputs])
    return f"{work_dir(spark)}/tables/{name}/{key}"


def cached_table(spark: SparkSession, name: str, inputs: list[str], build, partition_by: str | None = None,
                 options: dict | None = None) -> DataFrame:
    """A derived table written once to the shared work folder and read back by later jobs.

    ``build()`` returns the DataFrame to write, optionally partitioned by a column
    so that readers of a few keys skip the other keys' files.  ``options`` are the writer's.  Writing goes to a
    new version folder, so concurrent builders never clobber a table someone is reading.
    """
    path = derived_path(spark, name, inputs)
    version = _latest(spark, path)
    if version is None:
        version = f"{path}/v{time.time_ns()}"
        writer = build().write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(version)
    return spark.read.parquet(version)


def _pending(spark: SparkSession, path: str) -> list[str]:
    """Complete replacements that have not been put in place, oldest first."""
    fs, folder = _jvm_fs(spark, f"{path}/_pending")
    if not fs.exists(folder):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(folder))
    return [f"{path}/_pending/{n}" for n in names if exists(spark, f"{path}/_pending/{n}/_SUCCESS")
            and not exists(spark, f"{path}/_pending/{n}/_applied")]


def finish_replacing(spark: SparkSession, path: str, partition_by: str) -> None:
    """Put in place what a stopped ``replace_partitions`` has left; call it before reading the table."""
    for version in _pending(spark, path):
        spark.read.parquet(version).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            partition_by
        ).parquet(path)
        fs, mark = _jvm_fs(spark, f"{version}/_applied")
        fs.create(mark).close()


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace the partitions present in ``df``; ``df`` may read the same table.

    The new rows are first written in full beside the table, those of a partition together, so that it
    gets few files.  A stop while partitions are being swapped is repaired from there by ``finish_replacing``.
    """
    spark = df.sparkSession
    finish_replacing(spark, path, partition_by)
    version = f"{path}/_pending/v{time.time_ns()}"
    df.hint("rebalance", partition_by).write.mode("errorifexists").parquet(version)
    finish_replacing(spark, path, partition_by)
    fs, own = _jvm_fs(spark, version)
    fs.delete(own, True)
