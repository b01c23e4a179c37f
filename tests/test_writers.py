"""Jobs that persist tables: outputs exist, reruns replace rather than append, merges are idempotent."""

import tempfile

from pyspark.sql import functions as F

from cinder.operators.store import load_state
from cinder.plans import churn, prices, sensors


def _out():
    return tempfile.mkdtemp(prefix="out-", dir="/tmp")


def test_churn_writers_rerun_without_duplicates(spark, sf001):
    out = _out()
    churn.write_churn_ingest(spark, sf001, out)
    churn.write_churn_ingest(spark, sf001, out)
    clean = spark.read.parquet(f"{out}/customers_clean")
    assert clean.count() == clean.select("customer_id").distinct().count() == churn.churn_ingest(spark, sf001).count()
    quarantine = spark.read.parquet(f"{out}/customers_quarantine")
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert quarantine.count() == churn.churn_quarantine(spark, sf001).count()
    churn.write_churn_feature_matrix(spark, sf001, out)
    state = load_state(spark, f"{out}/churn_feature_state")
    assert state["width"] == len(state["means"]) == 11
    churn.write_churn_split(spark, sf001, out)
    assert spark.read.parquet(f"{out}/customer_split").count() == clean.count()


def test_price_upsert_in_place_is_idempotent(spark, sf001):
    out = _out()
    prices.write_price_ingest(spark, sf001, out)
    table = f"{out}/prices"
    prices.upsert_into(spark, sf001, table)
    first = spark.read.parquet(table).select(*prices.PRICE_COLUMNS).collect()
    prices.upsert_into(spark, sf001, table)
    second = spark.read.parquet(table).select(*prices.PRICE_COLUMNS).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    expected = prices.price_upsert(spark, sf001).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, expected))


def test_sensor_writers(spark, sf001):
    out = _out()
    sensors.write_sensor_ingest(spark, sf001, out)
    clean = spark.read.parquet(f"{out}/readings_clean")
    assert clean.count() == sensors.sensor_ingest(spark, sf001).count()
    sensors.write_whitening(spark, sf001, out)
    assert spark.read.parquet(f"{out}/whitening").where("matrix = 'K'").count() > 0
    sensors.write_source_separation(spark, sf001, out)
    assert spark.read.parquet(f"{out}/unmixing").count() > 0
    assert spark.read.parquet(f"{out}/sources").count() == sensors.sensor_whiten(spark, sf001).count()


def test_price_scaling_writer(spark, sf001):
    out = _out()
    prices.write_price_scaling(spark, sf001, out)
    ranges = spark.read.parquet(f"{out}/price_ranges").collect()
    assert ranges and all(r["lo"] <= r["hi"] for r in ranges)
