"""The documents that match each question best, by the words they share.

A document's score for a question adds up, over the question's terms, the term's weight (rare terms
weigh more) times its impact in the document (repeats count less and less, long documents a little
less).  Weights and impacts are whole numbers.  Documents are taken in tiles: their impacts form one
dense matrix, the weights of a tile of questions another, and a floating-point matrix product gives
all scores of both tiles exactly, because no partial sum reaches 2^53.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm import words
from cinder.llm.scratch import stored
from cinder.sources.tables import read_table

BEST = 10
# Words of questions searched in one pass: about 100 MB on each executor.
QUESTION_WORDS = 2_000_000
# Questions and documents in a tile, and cells of a document tile.
QUESTIONS, DOCUMENTS, CELLS = 256, 1024, 1 << 22
# Every impact is below this: (10^9 tf) div (1000 tf + 8 m), where m is at least 10.
_IMPACT = 1_000_000
_EXACT = 1 << 53


@dataclass
class Questions:
    """``terms[starts[i]:starts[i + 1]]`` are the places in ``vocabulary`` of the terms of ``ids[i]``."""

    ids: list[int | None]
    starts: np.ndarray
    terms: np.ndarray
    vocabulary: pa.Array


def _questions(ids: list[int | None], texts: list[str]) -> Questions:
    cut = words.split(pa.array(texts, pa.large_string()), words.ALPHANUMERIC_LOWER)
    size = max(1, len(cut.values))
    row, term = np.divmod(np.unique(cut.row_of() * size + cut.codes), size)
    return Questions(ids, np.searchsorted(row, np.arange(len(ids) + 1)), term, cut.values)


def question_sets(items: DataFrame, limit: int = QUESTION_WORDS) -> Iterator[Questions]:
    """The questions in sets of about ``limit`` words; the driver never holds more than one."""
    texts = F.array_join(F.collect_list("text"), " ")
    merged = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").groupBy("item_id").agg(texts.alias("text"))
    ids, held, size = [], [], 0
    for item_id, text in merged.toLocalIterator():
        ids.append(item_id)
        held.append(text)
        size += len(text) // 4 + 1
        if size >= limit:
            yield _questions(ids, held)
            ids, held, size = [], [], 0
    if ids:
        yield _questions(ids, held)


def _counted(vocabulary: pa.Array):
    """Per document: its number of words, and which terms of the vocabulary it holds how often."""
    def run(batches):
        size = max(1, len(vocabulary))
        for batch in batches:
            done = 0
            for texts in words.slices(batch.column("text")):
                cut = words.split(texts, words.ALPHANUMERIC_LOWER)
                known = pc.index_in(cut.values, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
                term, row = known[cut.codes].astype(np.int64), cut.row_of()
                cells, times = np.unique(row[term >= 0] * size + term[term >= 0], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(len(texts) + 1) * size), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)), pa.array(np.diff(cut.starts)),
                     pa.ListArray.from_arrays(ends, pa.array(cells % size, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], ["doc_id", "n", "terms", "times"])
                done += len(texts)
    return run


def weights(documents_with: np.ndarray, documents: int) -> np.ndarray:
    """floor(1000 ln((2 N + 2) / (2 df + 1))) per term."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in documents_with.tolist()], np.float64)


def impacts(times: np.ndarray, n: np.ndarray, documents: int, total_words: int) -> np.ndarray:
    """What a term that occurs ``times`` in a document of ``n`` words adds, before its weight."""
    lengths, of = np.unique(n, return_inverse=True)
    m = np.array([10 + 90 * x * documents // total_words for x in lengths.tolist()], np.int64)[of]
    return 1_000_000_000 * times // (1000 * times + 8 * m)


def _ranked(questions: Questions, weight: np.ndarray, documents: int, total_words: int, best: int):
    """Per task, the ``best`` documents of every question."""
    columns = max(1, int(_EXACT // (_IMPACT * max(1.0, weight.max(initial=0)))) - 1)
    tile = int(np.clip(CELLS // max(1, len(weight)), 16, DOCUMENTS))

    def scores(batch: pa.RecordBatch):
        """For every tile of questions, its first question and a matrix: questions by documents."""
        sizes = pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(batch.num_rows), sizes)
        term = batch.column("terms").flatten().to_numpy()
        times = batch.column("times").flatten().to_numpy()
        used, column = np.unique(term, return_inverse=True)
        dense = np.zeros((len(used), batch.num_rows))
        dense[column, row] = impacts(times, batch.column("n").to_numpy()[row], documents, total_words)
        place = np.full(len(weight), -1)
        place[used] = np.arange(len(used))
        for first in range(0, len(questions.ids), QUESTIONS):
            starts = questions.starts[first: first + QUESTIONS + 1]
            asked = questions.terms[starts[0]: starts[-1]]
            who, where = np.repeat(np.arange(len(starts) - 1), np.diff(starts)), place[asked]
            weighed = np.zeros((len(starts) - 1, len(used)))
            weighed[who[where >= 0], where[where >= 0]] = weight[asked[where >= 0]]
            total = np.zeros((len(starts) - 1, batch.num_rows), np.int64)
            for a in range(0, len(used), columns):
                total += (weighed[:, a: a + columns] @ dense[a: a + columns]).astype(np.int64)
            yield first, total

    def run(batches):
        question, doc, score = (np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(questions.ids), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, tile):
                some = batch.slice(start, tile)
                ids, found = some.column("doc_id").to_numpy(), [(question, doc, score)]
                for first, total in scores(some):
                    limit = least[first: first + len(total), None]
                    if total.shape[1] > best:
                        # Documents equal to the last one that counts stay: their ids decide later.
                        limit = np.maximum(limit, np.partition(total, -best, axis=1)[:, -best, None])
                    who, where = np.nonzero(total >= limit)
                    found.append((who + first, ids[where], total[who, where]))
                question, doc, score = map(np.concatenate, zip(*found))
                order = np.lexsort((doc, -score, question))
                question, doc, score = question[order], doc[order], score[order]
                rank = np.arange(len(question)) - np.searchsorted(question, question)
                least[question[rank == best - 1]] = score[rank == best - 1]
                question, doc, score = question[rank < best], doc[rank < best], score[rank < best]
        ids = pa.array([questions.ids[q] for q in question], pa.int64())
        yield pa.RecordBatch.from_arrays([ids, pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])
    return run


def search(documents: DataFrame, items: DataFrame, best: int = BEST, limit: int = QUESTION_WORDS) -> DataFrame:
    """The ``best`` documents for every item, as item_id, rank (from 1), doc_id and score.

    Needs ``doc_id`` and ``text``, and ``item_id`` and ``text``.  Null texts have no terms; items that
    share no term with any document have no rows.  Rows with the same item_id (also null) are one
    question with the terms of all.  Documents with equal scores rank by doc_id; a repeated document
    ranks once per row, and one without a doc_id counts in the statistics but is not ranked.
    Questions beyond ``limit`` words are searched in several passes.
    """
    spark, found = documents.sparkSession, []
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    for questions in question_sets(items, limit):
        counted = stored(rows.mapInArrow(_counted(questions.vocabulary), "doc_id bigint, n bigint, terms array<int>, times array<bigint>"), "terms")
        n, total = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        documents_with = np.zeros(len(questions.vocabulary), np.int64)
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            documents_with[term] = df
        ranked = _ranked(questions, weights(documents_with, n), n, total or 1, best)
        kept = counted.where("doc_id is not null and size(terms) > 0")
        found.append(stored(kept.mapInArrow(ranked, "item_id bigint, doc_id bigint, score bigint"), "ranked"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    everything = found[0] if found else spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for more in found[1:]:
        everything = everything.unionByName(more)
    return everything.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of the ``documents`` table that match each ``benchmark`` item best."""
    return search(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark"))
