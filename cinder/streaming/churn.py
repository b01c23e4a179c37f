"""Streaming churn scoring: the latest valid row of each customer, scored by the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.plans import churn, churn_models
from cinder.sources.tables import stream_table
from cinder.operators.store import exists, finish_replacing, replace_partitions
from cinder.streaming.microbatch import restrict, run_available, stage, stream_dir

# Score-table partitions: customers are spread over this many hash buckets.
BUCKETS = 64


def scoring_stream(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None) -> str:
    model = churn_models.load_churn_model(spark, data_dir)
    scored_dir = f"{root}/scored"
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = churn.checked_customers(batch.select(*churn.COLUMNS)).checkpoint(eager=True)
        bad = checked.where(F.col("reason").isNotNull())
        stage(bad, f"{root}/quarantine", batch_id)
        valid = checked.where(F.col("reason").isNull()).drop("reason")
        scores = churn_models.score_customers(model, valid).withColumn("bucket", bucket)
        scores = scores.checkpoint(eager=True)
        stage(scores, scored_dir, batch_id, key="bucket")
        buckets = scores.select("bucket").distinct().checkpoint(eager=True)
        # Merge the batch into the current scores of its buckets only: the work per batch
        # grows with the customers it touches, not with the history of batches.
        candidates = scores
        if exists(spark, f"{root}/scores"):
            finish_replacing(spark, f"{root}/scores", "bucket")
            current = restrict(spark.read.parquet(f"{root}/scores"), buckets, "bucket")
            candidates = current.select(*scores.columns).unionByName(scores)
        latest = Window.partitionBy("customer_id").orderBy(F.desc("row_no"))
        best = candidates.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank")
        replace_partitions(best, f"{root}/scores", "bucket")

    run_available(stream_table(spark, data_dir, churn.TABLE, max_files_per_trigger), handle, f"{root}/_checkpoint")
    return root


def churn_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest score per customer after streaming every export row that has arrived."""
    root = scoring_stream(spark, data_dir, stream_dir(spark, "churn_scoring", data_dir))
    return spark.read.parquet(f"{root}/scores").select("customer_id", "row_no", "probability", "predicted")
