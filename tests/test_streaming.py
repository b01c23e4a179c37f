"""Streams must end with the batch jobs' results whatever the arrival order, batching and repeats.

Each test builds a folder where every row of the streamed table arrives twice:
once in the whole file and once in one of three shuffled part files, read one
file per micro-batch.
"""

import glob
import os
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinder.operators import store
from cinder.plans import churn_models, sensors
from cinder.streaming import churn as churn_stream
from cinder.streaming import sensors as sensor_stream
from tests.oracle import normalised_rows


def _stream_folder(src_dir, table, static=()):
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    order = np.random.default_rng(7).permutation(data.num_rows)
    shuffled = data.take(order)
    for k, chunk in enumerate(np.array_split(np.arange(data.num_rows), 3)):
        pq.write_table(shuffled.take(chunk), os.path.join(folder, f"{table}-part{k}.parquet"))
    shutil.copy(os.path.join(src_dir, f"{table}.parquet"), folder)
    for name in static:
        shutil.copy(os.path.join(src_dir, f"{name}.parquet"), folder)
    return folder


def test_sensor_stream_equals_batch(spark, sf001):
    folder = _stream_folder(sf001, "sensor_readings")
    root = sensor_stream.ingest_stream(spark, folder, tempfile.mkdtemp(prefix="run-", dir="/tmp"), 1)
    got, want = sensor_stream.ingested(spark, root), sensors.sensor_ingest(spark, sf001)
    assert got.dtypes == want.dtypes
    assert normalised_rows(got.collect()) == normalised_rows(want.collect())


def test_sensor_stream_drops_readings_that_no_longer_hold(spark, sf001):
    """A made-up recording whose later readings have another channel count, so its first one becomes invalid."""
    rows = spark.read.parquet(f"{sf001}/sensor_readings.parquet").where("channels is not null").limit(3)
    first = rows.withColumns({"recording_id": F.lit(5).cast("long"), "channels": F.array(F.lit(1.0))}).limit(1)
    later = rows.withColumns({"recording_id": F.lit(5).cast("long"), "channels": F.array(F.lit(None).cast("double"), F.lit(1.0))})
    folder, root = tempfile.mkdtemp(prefix="stream-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{folder}/sensor_readings.parquet"
    first.coalesce(1).write.parquet(table)
    assert sensor_stream.ingested(spark, sensor_stream.ingest_stream(spark, folder, root)).count() == 1
    later.coalesce(1).write.mode("append").parquet(table)
    assert sensor_stream.ingested(spark, sensor_stream.ingest_stream(spark, folder, root)).count() == 0
    assert sensors.sensor_ingest(spark, folder).count() == 0


def _folders(table):
    """The folders that hold the files of a table."""
    return {os.path.dirname(f) for f in glob.glob(f"{table}/**/*.parquet", recursive=True) if "_pending" not in f}


def test_many_recordings_share_the_folders_of_a_stream(spark):
    """Made-up readings of 300 recordings with two channels."""
    folder, root = tempfile.mkdtemp(prefix="stream-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    readings = spark.range(600).selectExpr(
        "id as reading_id", "id % 300 as recording_id", "id div 300 as seq", "0.5D as t", "timestamp_ntz'2024-01-01' as recorded_at",
        "timestamp_ntz'2024-01-01' as ingested_at", "array(double(id), 1D) as channels")
    readings.coalesce(1).write.parquet(f"{folder}/sensor_readings.parquet")
    sensor_stream.ingest_stream(spark, folder, root)
    assert sensor_stream.ingested(spark, root).count() == 600
    assert len(_folders(f"{root}/clean")) <= store.PARTS and len(_folders(f"{root}/received")) <= store.PARTS
    saved = spark.range(300).selectExpr("id as recording_id", "2 as d", "array(0D, 0D) as mean", "array(1D, 0D, 0D, 1D) as W")
    sources = sensor_stream.separation_stream(spark, folder, saved, f"{root}/separation")
    assert sources.where("sources[0] = reading_id").count() == 600
    assert len(_folders(f"{root}/separation/sources")) <= store.PARTS


def test_churn_stream_scores_latest_row(spark, sf001):
    folder = _stream_folder(sf001, "bank_customers")
    root = churn_stream.scoring_stream(spark, folder, tempfile.mkdtemp(prefix="run-", dir="/tmp"), 1)
    got = spark.read.parquet(f"{root}/scores").select("customer_id", "row_no", "probability", "predicted")
    model = churn_models.load_churn_model(spark, folder)
    from cinder.plans import churn

    want = churn_models.score_customers(model, churn.churn_ingest(spark, folder))
    assert normalised_rows(got.collect()) == normalised_rows(want.collect())


@pytest.fixture(autouse=True)
def _small_shuffles(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "8")
