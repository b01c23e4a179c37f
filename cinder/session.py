"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every session of this library benefits from; a cluster session
# keeps whatever its administrator already set.
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cinder") -> SparkSession:
    """A local session for tests and single-machine runs (UI off, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.python.worker.reuse", "true")
    )
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the library's runtime SQL settings on an existing session."""
    for key, value in _DEFAULTS.items():
        if key == "spark.sql.sources.partitionOverwriteMode":
            continue
        try:
            spark.conf.set(key, value)
        except Exception:
            pass


_local_bases: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for models, staging tables and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local session with neither gets a fresh temporary folder of
    its own, the same one for the whole application.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = _local_bases.get(sc.applicationId) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cinder jobs")
        base = tempfile.mkdtemp(prefix="cinder-work-")
    _local_bases.setdefault(sc.applicationId, base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/") + "/cinder"
