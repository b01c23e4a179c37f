"""Passages of 50 words or more that an earlier document already has.

Suffix automata of reference passages decide what is removed.  They never see the whole corpus:

1. Every 50-word window is represented by the smallest hash of the shorter word runs in it.  Only
   windows whose representative occurs in two documents can repeat.
2. Window hashes of those few documents name, for each repeated window, the first document that has
   it.  That document's passage becomes a reference, the others' passages go where it is.
3. Each shard of references is indexed in a suffix automaton.  The passages sent to it are streamed
   through; wherever the running match is 50 words or longer, those words are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm import words
from cinder.llm.scratch import stored
from cinder.llm.suffix_automaton import SuffixAutomaton
from cinder.sources.tables import read_table

WINDOW = 50
# Words per run whose smallest hash represents a window.
RUN = 16
# Windows sent to one automaton at most, about.
SHARD_WINDOWS = 100_000

_NOTHING = hashlib.sha256(b"").hexdigest()


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def _windows(texts: pa.Array):
    """For each text, the representatives and the hashes of its windows (both as signed numbers)."""
    for some in words.slices(texts):
        cut = words.split(some, words.SPACED)
        hashes = cut.hashes()
        if len(hashes) < WINDOW:
            yield from ((np.zeros(0, np.int64),) * 2 for _ in range(len(some)))
            continue
        smallest = _smallest(words.run_hashes(hashes, RUN), WINDOW - RUN + 1).view(np.int64)
        whole = words.run_hashes(hashes, WINDOW).view(np.int64)
        for a, b in zip(cut.starts[:-1], cut.starts[1:]):
            own = slice(a, max(a, b - WINDOW + 1))
            yield smallest[own], whole[own]


def _split(text: str | None) -> list[bytes]:
    """Cuts at ASCII white space only."""
    return (text or "").encode().split()


def _prints(batches):
    for batch in batches:
        n, digests = [], []
        for text in batch.column(1):
            own = _split(text.as_py())
            n.append(len(own))
            digests.append(hashlib.sha256(b" ".join(own)).hexdigest())
        marks = [np.unique(smallest) for smallest, _ in _windows(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(digests), pa.array(marks, pa.list_(pa.int64()))],
            ["doc_id", "n_words", "digest", "marks"])


def _candidates(batches):
    for batch in batches:
        places, keys = [], []
        for shared, (smallest, whole) in zip(batch.column("shared"), _windows(batch.column("text"))):
            at = np.flatnonzero(np.isin(smallest, shared.values.to_numpy()))
            places.append(at.astype(np.int32))
            keys.append(whole[at])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(places, pa.list_(pa.int32())), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "places", "keys"])


def _passages(batches):
    """Cut the passages out of the texts: per first document, each run of consecutive windows."""
    for batch in batches:
        rows = []
        for doc_id, text, windows in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "windows"))):
            own = _split(text)
            found = sorted((w["origin"], w["place"]) for w in windows)
            first = 0
            for k in range(1, len(found) + 1):
                if k == len(found) or found[k] != (found[k - 1][0], found[k - 1][1] + 1):
                    start, end = found[first][1], found[k - 1][1] + WINDOW
                    rows.append((found[first][0], doc_id, start, b" ".join(own[start:end])))
                    first = k
        yield pa.RecordBatch.from_pydict(dict(zip(("origin", "doc_id", "start", "passage"), zip(*rows)))) if rows else \
            pa.RecordBatch.from_pydict({"origin": pa.array([], pa.int64()), "doc_id": pa.array([], pa.int64()),
                                        "start": pa.array([], pa.int64()), "passage": pa.array([], pa.binary())})


def _matched(batches):
    """Stream passages, sorted by shard with references first, through the shard's automaton."""
    shard, references, automaton = None, [], None
    for batch in batches:
        doc_id, first, last = [], [], []
        for own, origin, doc, start, passage in zip(*(
                batch.column(c).to_pylist() for c in ("shard", "origin", "doc_id", "start", "passage"))):
            if own != shard:
                shard, references, automaton = own, [], None
            if doc == origin:
                references.append(passage.split())
                continue
            if automaton is None:
                automaton = SuffixAutomaton(references)
            ends = [k for k, n in enumerate(automaton.matches(passage.split()), start + 1) if n >= WINDOW]
            for k, end in enumerate(ends):
                if k and end == ends[k - 1] + 1:
                    last[-1] = end
                else:
                    doc_id.append(doc)
                    first.append(end - WINDOW)
                    last.append(end)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (doc_id, first, last)], ["doc_id", "first", "end"])


def _cleaned(batches):
    for batch in batches:
        n, digests, texts = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            own = _split(text)
            kept = np.ones(len(own), bool)
            for span in spans:
                kept[span["first"]: span["end"]] = False
            left = b" ".join([own[i] for i in np.flatnonzero(kept)])
            n.append(len(own) - int(kept.sum()))
            digests.append(hashlib.sha256(left).hexdigest())
            texts.append(left.decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(digests), pa.array(texts, pa.string())],
            ["doc_id", "n_removed", "kept_sha256", "kept"])


def repeated_passages(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What every document loses, and the new texts of those that lose a part.

    Needs ``doc_id`` (unique) and ``text``; a null text has no words.  A window is removed if a document
    with a smaller doc_id has the same 50 words; repeats within one document stay.  The first result has
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``; documents that an earlier one equals word
    for word lose everything.  The second has ``doc_id`` and ``kept``.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    prints = stored(texts.mapInArrow(
        _prints, "doc_id bigint, n_words bigint, digest string, marks array<bigint>"), "prints")
    first = prints.where(F.col("n_words") >= WINDOW).groupBy("digest").agg(F.min("doc_id").alias("same_as"))
    judged = prints.drop("marks").join(first, "digest", "left")

    marks = prints.select("doc_id", "digest", "marks").join(
        first, (prints.digest == first.digest) & (prints.doc_id == first.same_as), "left_semi").select(
        "doc_id", F.explode("marks").alias("mark"))
    # Grouped sides are written first, so that the joins with them can split a common mark or window.
    shared = stored(marks.groupBy("mark").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("mark"), "marks")
    wanted = marks.join(shared, "mark").groupBy("doc_id").agg(F.collect_list("mark").alias("shared"))
    suspects = stored(texts.join(wanted, "doc_id"), "suspects")

    windows = suspects.mapInArrow(_candidates, "doc_id bigint, places array<int>, keys array<bigint>").select(
        "doc_id", F.explode(F.arrays_zip("places", "keys")).alias("w")).select(
        "doc_id", F.col("w.places").alias("place"), F.col("w.keys").alias("key"))
    origins = windows.groupBy("key").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("b")).where("origin < b")
    repeated = windows.join(stored(origins.drop("b"), "origins"), "key").groupBy("doc_id").agg(
        F.collect_list(F.struct("origin", "place")).alias("windows"))
    passages = stored(suspects.select("doc_id", "text").join(repeated, "doc_id").mapInArrow(
        _passages, "origin bigint, doc_id bigint, start bigint, passage binary"), "passages")

    # An origin whose passage very many documents repeat is indexed in several shards.
    shards = passages.groupBy("origin").agg(F.ceil(F.sum(F.length("passage")) / (8 * SHARD_WINDOWS)).cast("int").alias("shards"))
    own = F.array(F.pmod(F.xxhash64("doc_id"), "shards").cast("int"))
    routed = passages.join(shards, "origin").withColumn("shard", F.explode(
        F.when(F.col("doc_id") == F.col("origin"), F.sequence(F.lit(0), F.col("shards") - 1)).otherwise(own)))
    routed = routed.withColumn("shard", F.xxhash64("origin", "shard")).drop("shards")
    removed = (routed.repartition("shard").sortWithinPartitions("shard", F.col("doc_id") != F.col("origin"))
               .mapInArrow(_matched, "doc_id bigint, first bigint, end bigint"))
    spans = removed.groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    cleaned = stored(suspects.select("doc_id", "text").join(spans, "doc_id").mapInArrow(
        _cleaned, "doc_id bigint, n_removed bigint, kept_sha256 string, kept string"), "cleaned")

    copy = F.col("same_as") < F.col("doc_id")
    result = judged.join(cleaned.drop("kept"), "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("bigint").alias("n_removed"),
        F.when(copy, F.lit(_NOTHING)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"))
    return result, cleaned.select("doc_id", "kept")


def document_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses because an earlier one has the same 50-word passage."""
    return repeated_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]))[0]
