"""Streaming sensor jobs: readings may arrive in any order, late and repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.functions.arrays import all_finite
from cinder.operators.decomposition import with_group_values
from cinder.operators.store import exists, finish_replacing, part_of, replace_partitions
from cinder.plans import sensors
from cinder.sources.tables import stream_table
from cinder.streaming.microbatch import restrict, run_available, stage, staged, stream_dir, touched, with_emptied


def ingest_stream(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None) -> str:
    """Run the stream into ``root``: clean/ and quarantine/ tables, recordings spread over their parts."""
    received, part = f"{root}/received", part_of("recording_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*sensors.COLUMNS, part.alias("part"))
        stage(new, received, batch_id, key="part")
        keys = touched(new, "part").checkpoint(eager=True)
        everything = staged(spark, received, keys, "part").select(*sensors.COLUMNS)
        # Validity depends on each recording's channel count over all readings so far,
        # so the touched recordings are re-judged as a whole.
        judged = sensors.judged(everything).withColumn("part", part).checkpoint(eager=True)
        clean = sensors.accepted(judged).withColumn("part", part)
        replace_partitions(with_emptied(clean, keys, "part", judged.where("reason is null")), f"{root}/clean", "part")
        bad = judged.where(F.col("reason").isNotNull()).select(*sensors.COLUMNS, "reason", "part")
        bad = bad.dropDuplicates(["reading_id", "recording_id", "seq"])
        replace_partitions(with_emptied(bad, keys, "part"), f"{root}/quarantine", "part")

    run_available(stream_table(spark, data_dir, sensors.TABLE, max_files_per_trigger), handle, f"{root}/_checkpoint")
    return root


def ingested(spark: SparkSession, root: str) -> DataFrame:
    """The clean readings that the stream has written."""
    finish_replacing(spark, f"{root}/clean", "part")
    return spark.read.parquet(f"{root}/clean").where("reading_id is not null").select(*sensors.COLUMNS)


def sensor_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings after streaming every reading that has arrived."""
    root = ingest_stream(spark, data_dir, stream_dir(spark, "sensor_ingest", data_dir))
    return ingested(spark, root)


# Samples of a recording that are stored in the same part, and replaced together.
BLOCK_SAMPLES = 1_000_000
SOURCES = "recording_id bigint, seq bigint, reading_id bigint, sources array<double>, part int"


def separation_stream(spark: SparkSession, data_dir: str, saved: DataFrame, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Separate arriving readings with saved matrices (d, mean and W per recording).

    ``root`` gets sources/, one row per recording and sample, the valid reading with the smallest
    reading_id, and quarantine/ with a reason for each reading left out.  Blocks of samples are spread over
    the table's parts; a micro-batch rewrites only those that it touches, and replaying it changes nothing.
    """
    path = f"{root}/sources"

    def stored(keys: DataFrame | None = None) -> DataFrame:
        finish_replacing(spark, path, "part")
        if not exists(spark, path):
            return spark.createDataFrame([], SOURCES)
        rows = spark.read.schema(SOURCES).parquet(path)
        return rows if keys is None else restrict(rows, keys, "part")

    def handle(batch: DataFrame, batch_id: int) -> None:
        widths = saved.select("recording_id", "d")
        reason = (
            F.when(F.col("d").isNull(), "recording has no saved matrix")
            .when(F.col("channels").isNull(), "channels missing")
            .when(F.size("channels") != F.col("d"), "channel count differs from the saved matrix")
            .when(~all_finite("channels"), "null or non-finite channel value")
        )
        judged = with_group_values(batch.select(*sensors.COLUMNS), widths, "recording_id", how="left").drop("_piece")
        judged = judged.withColumn("reason", reason)
        judged.where("reason is not null").drop("d").write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        valid = judged.where("reason is null").select("recording_id", "seq", "reading_id", "channels")
        part = part_of("recording_id", F.floor(F.col("seq") / BLOCK_SAMPLES))
        new = sensors.unmixed(valid, saved).select("recording_id", "seq", "reading_id", "sources", part.alias("part"))
        new = new.checkpoint(eager=True)
        merged = new.unionByName(stored(touched(new, "part"))).groupBy("part", "recording_id", "seq").agg(
            F.min(F.struct("reading_id", "sources")).alias("first"))
        replace_partitions(merged.select("recording_id", "seq", "first.*", "part"), path, "part")

    run_available(stream_table(spark, data_dir, sensors.TABLE, max_files_per_trigger), handle, f"{root}/_checkpoint")
    return stored().drop("part")


def sensor_stream_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources of every valid reading that has arrived, from each recording's saved unmixing matrix."""
    saved = sensors.saved_unmixing(spark, data_dir)
    return separation_stream(spark, data_dir, saved, stream_dir(spark, "sensor_separation", data_dir))
