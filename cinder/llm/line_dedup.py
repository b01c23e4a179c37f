"""Runs of lines that occur more than once, found by prefix doubling over line ids.

A repeated run counts if it has enough lines, or enough words: long single lines and short passages
go, short common lines stay.  Lines without a letter or digit, such as blank ones and closing braces,
are passed over: they never make a run, and go only where they lie inside of one.

Every other line of every document starts a suffix: the lines from there to the document's end.
Suffixes are sorted by their first line, then by more and more of their first lines; each round ranks
pairs of the ranks before it.  Suffixes that are equal so far form an interval, and all but the first
of an interval start a repeated run.  Sorting deeper than ``min_lines`` would change no decision, since
a longer run is a chain of overlapping shorter ones; joined, they give the maximal runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm.scratch import free_name, stored
from cinder.sources.tables import read_table

# A run counts from so many lines on, or from so many words.
MIN_LINES, MIN_WORDS = 3, 8
# Scripts without spaces between words; two of their characters count as a word.  Thai and Lao, Burmese, Khmer, then
# Chinese characters and Japanese syllables: ranges, since looking up the script of every character is slow.
_UNSPACED = (r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF"
             r"\u2E80-\u2FDF\u3005-\u3007\u3040-\u312F\u3190-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}")
_WORD = rf"(?:[{_UNSPACED}]{{1,2}}+|[\p{{L}}\p{{N}}][^\s{_UNSPACED}]*+)"


def _n_words(line: Column, most: int) -> Column:
    """The line's words, counted up to ``most``: long lines need not be read to their end."""
    return F.regexp_count(F.regexp_extract(line, rf"^(?:[^\p{{L}}\p{{N}}]*+{_WORD}){{0,{most}}}+", 0), F.lit(_WORD))


def _ranked(suffixes: DataFrame, *keys: str) -> DataFrame:
    """Suffixes whose ``keys`` occur more than once, with a rank in the order of the keys.

    ``copy`` tells all but the first of equal ones, ``first`` is the first line of the copied run that
    the first one does not hold itself.  Ranks are given to distinct keys after a range-partitioned
    sort, so they need no single task.
    """
    place = F.struct("doc_id", "line", "last")
    repeated = suffixes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("origin")).where("n > 1").orderBy(*keys)
    ranks = stored(repeated.select(*keys, "origin", F.monotonically_increasing_id().alias("next_rank")), "line-ranks")
    own = F.when(F.col("doc_id") == F.col("origin.doc_id"), F.greatest("line", F.col("origin.last") + 1)).otherwise(F.col("line"))
    return stored(suffixes.join(ranks, list(keys)).select(
        "doc_id", "place", "line", "last", "own_words", "words", F.col("next_rank").alias("rank"), (place > F.col("origin")).alias("copy"),
        own.alias("first")), "line-suffixes")


def repeated_runs(documents: DataFrame, min_lines: int | None = None, min_words: int | None = None) -> DataFrame:
    """Maximal runs of lines that are covered by earlier copies: ``doc_id``, ``first`` and ``last`` line.

    Lines count from 0.  Copies are ordered by doc_id, then by line; the first stays, also where a later
    one overlaps it.  A copied run counts if it has ``min_lines`` lines with words, or fewer with
    ``min_words`` words in all.  These are three and eight by default; if only ``min_lines`` is given,
    the number of words does not matter.
    """
    if min_lines is None:
        min_lines, min_words = MIN_LINES, MIN_WORDS if min_words is None else min_words
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(x).alias("id"), _n_words(x, min_words or 1).alias("n")))
    worded = documents.select("doc_id", F.posexplode(F.filter(lines, lambda x: x["n"] > 0)).alias("place", "of"))
    suffixes = stored(worded.select("doc_id", "place", "of.line", F.col("of.line").alias("last"), "of.id", F.col("of.n").alias("own_words"),
                                    F.col("of.n").alias("words")), "lines")
    suffixes, depth, copies = _ranked(suffixes, "id"), 1, []
    while depth < min_lines:
        step = min(depth, min_lines - depth)
        if min_words is not None:
            # Shorter runs may count too, so none of their lengths is skipped.
            step = 1
            copies.append(suffixes.where(F.col("copy") & (F.col("words") >= min_words)))
        ahead = Window.partitionBy("doc_id").orderBy("place").rangeBetween(step, step)
        pairs = suffixes.withColumn("next", F.first(F.struct("rank", "words", "last")).over(ahead)).where("next is not null")
        pairs = pairs.select("doc_id", "place", "line", F.col("next.last").alias("last"), "own_words",
                             (F.col("own_words") + F.col("next.words")).alias("words"), "rank", F.col("next.rank").alias("after"))
        suffixes, depth = _ranked(stored(pairs, "line-pairs"), "rank", "after"), depth + step
    copies.append(suffixes.where("copy"))
    starts = reduce(DataFrame.unionByName, [c.select("doc_id", F.col("first").alias("line"), "last") for c in copies])
    ordered = Window.partitionBy("doc_id").orderBy("line")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.withColumn("opens", F.coalesce(F.col("line") > reached + 1, F.lit(True)).cast("int"))
    return starts.withColumn("run", F.sum("opens").over(ordered)).groupBy("doc_id", "run").agg(
        F.min("line").alias("first"), F.max("last").alias("last")).drop("run")


def without_repeated_lines(documents: DataFrame, changes: str, min_lines: int | None = None,
                           min_words: int | None = None) -> DataFrame:
    """The documents without later copies of line runs that count (see ``repeated_runs``).

    Needs ``doc_id`` (unique) and ``text``.  A null text stays null and has no lines.  A text all of
    whose lines are copies becomes empty.  Other columns stay as they are; a new column ``changes`` holds
    ``n_lines`` and ``n_removed``.
    """
    runs = repeated_runs(documents.select("doc_id", "text"), min_lines, min_words)
    cuts = runs.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"),
        F.sum(F.col("last") - F.col("first") + 1).alias("n_removed"))
    rows = documents.select(F.col("doc_id"), F.struct("*").alias("row"))
    joined = rows.join(cuts, "doc_id", "left").withColumn("lines", F.split("row.text", "\n"))
    # Before, between and after the runs: from one run's end to the next one's start.
    begin = lambda k: F.when(k == 0, 0).otherwise(F.get("runs", k - 1)["last"] + 1).cast("int")
    end = lambda k: F.coalesce(F.get("runs", k)["first"], F.size("lines"))
    kept = F.transform(F.sequence(F.lit(0), F.size("runs")), lambda k: F.slice("lines", begin(k) + 1, end(k) - begin(k)))
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(F.array_join(F.flatten(kept), "\n"))
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns],
        F.struct(F.coalesce(F.size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
                 F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed")).alias(changes))


def with_something_left(documents: DataFrame, min_lines: int | None = None, min_words: int | None = None) -> DataFrame:
    """Cleaned documents without those of which no line is left."""
    name = free_name(documents, "changes")
    cleaned = without_repeated_lines(documents, name, min_lines, min_words)
    n_lines, n_removed = F.col(name)["n_lines"], F.col(name)["n_removed"]
    return cleaned.where((n_removed == 0) | (n_removed < n_lines)).drop(name)


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that it repeats: line counts and the text that is left."""
    cleaned = without_repeated_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]), "changes")
    return cleaned.select("doc_id", "changes.n_lines", "changes.n_removed", "text")
