"""Language of whole texts by their nearest centroid.

A text becomes a vector of hashed letter n-grams (one to three letters), weighted by term frequency
and inverse document frequency and scaled to length one.  Each language has several centroids,
found by spherical k-means on a bounded sample.  The nearest centroid by cosine gives the language;
a text much further from it than training texts of like length is rejected.  Short texts are far from
any centroid, so each length has its own limit.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm import words
from cinder.llm.scratch import stored
from cinder.sources.tables import read_table

FEATURES = 4096
CENTROIDS = 4
# Distinct texts per language that the model is fitted on, about.
SAMPLE = 500
UNDETERMINED = "und"
# Limits are learned from whole texts and from their beginnings of so many characters.
_PIECES = [2**k for k in range(2, 11)]
# A text is rejected below this share of the cosine that all but one in a hundred training texts reach.
# The rest is room for known texts with foreign parts, such as licences or code.
_SHARE, _LOWEST = 0.5, 0.01
_ROWS = 256


@dataclass
class Model:
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray
    idf: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    return np.frombuffer(bytes(chr(c).isalpha() for c in range(0x110000)), bool)


def _term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some rows at a time: n-gram counts, and whether each text has a letter."""
    for some in words.slices(texts):
        for first in range(0, len(some), _ROWS):
            lowered = [t.lower() for t in some.slice(first, _ROWS).to_pylist()]
            points = np.frombuffer("".join(f" {t} " for t in lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
            row = np.repeat(np.arange(len(lowered)), [len(t) + 2 for t in lowered])
            letter = _letters()[points]
            has_letter = np.bincount(row[letter], minlength=len(lowered)) > 0
            kept = letter | np.append(letter[1:], False) | np.append(False, letter[:-1])
            code, row, letter = np.where(letter, points, 32)[kept].astype(np.uint64), row[kept], letter[kept]
            counts = np.zeros(len(lowered) * FEATURES)
            gram = np.zeros(len(code), np.uint64)
            for n in (1, 2, 3):
                gram = gram[: len(code) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + code[n - 1:]
                inside = row[: len(gram)] == row[n - 1:]
                place = (words.mix(gram) % np.uint64(FEATURES)).astype(np.int64) + row[: len(gram)] * FEATURES
                counts += np.bincount(place[inside], minlength=len(counts))
            yield counts.reshape(-1, FEATURES), has_letter


def _scaled(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray) -> np.ndarray:
    """Centroids by spherical k-means."""
    k = min(CENTROIDS, len(vectors))
    centroids = vectors[[0]]
    while len(centroids) < k:
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(1).argmin()]])
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[nearest == c].sum(0) if (nearest == c).any() else centroids[c] for c in range(k)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def _length_class(counts: np.ndarray) -> np.ndarray:
    """How often each text's number of distinct n-grams can be halved."""
    return np.log2(np.maximum((counts > 0).sum(1), 1)).astype(int)


def _floors(texts: list[str], centroids: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Per length class, the cosine below which a text is rejected; a class without texts takes the one before."""
    pieces = [t[:n] for t in texts for n in _PIECES if n < len(t)] + texts
    lengths, cosines = [], []
    for counts, has_letter in _term_counts(pa.array(pieces, pa.string())):
        lengths.append(_length_class(counts)[has_letter])
        cosines.append((_scaled(counts, idf) @ centroids.T).max(1)[has_letter])
    length, cosine = np.concatenate(lengths), np.concatenate(cosines)
    floors = np.zeros(FEATURES.bit_length())
    for k in range(len(floors)):
        own = cosine[length == k]
        floors[k] = _SHARE * np.quantile(own, _LOWEST) if len(own) else floors[max(k - 1, 0)]
    return floors


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on ``text`` and ``lang``; rows without either are ignored.

    About ``sample`` distinct texts of each language, picked by a hash of the text, are used whole.
    """
    texts = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("h"))
    # One row per language, like the centroids; the texts themselves are only filtered, not shuffled.
    sizes = texts.groupBy("lang").agg(F.approx_count_distinct("h", 0.02).alias("n")).collect()
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, sample / r.n)])[F.col("lang")] if sizes else F.lit(0.0)
    chosen = (texts.where((F.shiftrightunsigned("h", 11) / F.lit(2.0**53)) < share)
              .groupBy("lang", "h").agg(F.first("text").alias("text")))
    chosen = stored(chosen.select("lang", "text"), "language-sample")

    def frequencies(batches):
        seen, n = np.zeros(FEATURES), 0
        for batch in batches:
            for counts, _ in _term_counts(batch.column("text")):
                seen, n = seen + (counts > 0).sum(0), n + len(counts)
        yield pa.RecordBatch.from_pydict({"n": [n], "seen": [seen]})

    parts = chosen.mapInArrow(frequencies, "n bigint, seen array<double>").collect()
    n, seen = sum(p.n for p in parts), np.sum([p.seen for p in parts] or [np.zeros(FEATURES)], axis=0)
    idf = np.log((1 + n) / (1 + seen)) + 1

    def clusters(rows: pd.DataFrame) -> pd.DataFrame:
        # The first centroid is the first text, so the order must not depend on which task was faster.
        rows = rows.sort_values("text")
        vectors = np.vstack([_scaled(c, idf) for c, _ in _term_counts(pa.array(rows.text, pa.string()))])
        centroids = _cluster(vectors)
        floors = _floors(rows.text.tolist(), centroids, idf)
        return pd.DataFrame({"lang": rows.lang.iloc[0], "centroid": list(centroids), "floors": [floors] * len(centroids)})

    found = chosen.groupBy("lang").applyInPandas(clusters, "lang string, centroid array<double>, floors array<double>")
    rows = sorted(found.collect(), key=lambda r: (r.lang, r.centroid))
    return Model([r.lang for r in rows], np.array([r.centroid for r in rows]).reshape(-1, FEATURES),
                 np.array([r.floors for r in rows]).reshape(-1, FEATURES.bit_length()), idf)


def identify(spark: SparkSession, text: Column, model: Model) -> Column:
    """Struct of ``lang``, ``score`` (cosine with the nearest centroid) and ``rejected``.

    A null or a text without a letter is ``und`` with score 0 and rejected.  Any other text gets a
    language, but is rejected if its cosine is below half of what nearly all training texts of its length reach.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        m, found = shared.value, []
        for counts, has_letter in _term_counts(texts):
            if not m.languages:
                has_letter = np.zeros(len(counts), bool)
            cosines = np.hstack([_scaled(counts, m.idf) @ m.centroids.T, np.zeros((len(counts), 1))])
            cosines[~has_letter, :-1] = -1
            best = cosines.argmax(1)
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
            known = best < len(m.languages)
            low = ~known
            low[known] = score[known] < m.floors[best[known], _length_class(counts)[known]]
            found += zip(np.array([*m.languages, UNDETERMINED], object)[best], score, low)
        return pa.array([{"lang": a, "score": float(b), "rejected": bool(c)} for a, b, c in found],
                        pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]))

    return nearest(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by their id, that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def in_known_language(documents: DataFrame) -> DataFrame:
    """The documents whose text is close enough to a language learned from the table itself."""
    model = fit(documents.where(~held_out(F.col("doc_id"))))
    return documents.where(~identify(documents.sparkSession, F.col("text"), model)["rejected"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the table is held out from training."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = fit(documents.where(~held_out(F.col("doc_id"))))
    named = documents.select("doc_id", identify(spark, F.col("text"), model).alias("found"))
    return named.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        "found.score", "found.rejected")
