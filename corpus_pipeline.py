"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; ``run`` writes every
stage's result to the shared work folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.decontamination import without_contaminated
from cinder.llm.language_id import in_known_language
from cinder.llm.line_dedup import with_something_left
from cinder.llm.minhash_dedup import near_duplicates
from cinder.llm.mixing import mixed_documents
from cinder.llm.scratch import stored
from cinder.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without text in a known language go."""
    return in_known_language(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Later copies of line runs go, and documents that consist of them."""
    return with_something_left(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest doc_id stays; of repeated rows, one."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # Only texts of ids that occur more than once are shuffled.
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain passages of the ``benchmark`` table go."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """What is left, mixed from all sources by weight and dealt to shuffled shards."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("language", known_language),
    ("lines", repeated_lines),
    ("near duplicates", near_copies),
    ("benchmark", benchmark_passages),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after another, over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
