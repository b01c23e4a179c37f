"""Deduplication of documents, lines and passages against brute force."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from cinder.llm import line_dedup, minhash_dedup, substring_dedup
from cinder.llm.blocks import Labels, connected, on_blocks, to_compare
from cinder.llm.components import components
from cinder.llm.suffix_automaton import SuffixAutomaton

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _groups(ids, linked):
    """Smallest id reachable from each."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def _near_groups(texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    alike = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return sets, _groups(sets, alike)


def test_near_duplicates_match_all_pairs(spark, documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    sets, group = _near_groups(texts)
    found = {r.doc_id: r for r in minhash_dedup.near_duplicates(documents).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert group[1] == group[2] == 0 and group[12] == 11


def test_hubs_link_copies_that_differ_among_themselves(spark, prose, monkeypatch):
    """A made-up family of edited copies, compared in many small blocks."""
    monkeypatch.setattr(minhash_dedup, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", 900)
    base, rows = prose(9, 200), []
    for k in range(40):
        own = base.copy()
        for place in range(k, 200, 45 - k // 4):
            own[place] = f"edit{k}"
        rows.append((k + 5, " ".join(own)))
    rows.append((99, " ".join(base)))
    _, group = _near_groups(dict(rows))
    found = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == group


def test_large_groups_are_copied_a_few_times_only(spark):
    """Made-up rows: one family of similar numbers, and a group of two families that few links connect."""
    copies = []

    def compare(placed):
        copies.append(placed.selectExpr("sum(size(blocks)) n").first().n or 0)
        near = lambda block: [{"a": ids[rest], "b": ids[labels.of[rest]]} for ids, labels in [linked(block)]
                              for rest in [np.flatnonzero(labels.of != np.arange(len(ids)))]]
        return on_blocks(placed.select("id", "part", F.explode("blocks").alias("block")), near, "a bigint, b bigint")

    def linked(block):
        ids, part = block.column("id").to_numpy(), block.column("part").to_numpy()
        labels = Labels(len(ids))
        for i in range(len(ids)):
            rows = to_compare(part, i)
            labels.join(i, rows[ids[rows] % 2 == ids[i] % 2])
        return ids, labels

    family = spark.range(0, 4000, 2).withColumn("key", F.lit(1))
    found = {r.node: r.component for r in connected(family, "key", "id", F.lit(1), 20, compare).collect()}
    assert found == {k: 0 for k in range(2, 4000, 2)} and sum(copies) <= 4 * 2000
    mixed = spark.range(300).withColumn("key", F.lit(1))
    found = {r.node: r.component for r in connected(mixed, "key", "id", F.lit(1), 20, compare).collect()}
    assert found == {k: k % 2 for k in range(2, 300)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(5, 5), (200, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 7 for k in [7, *range(200, 260)]} or found == {
        k: 100 for k in range(101, 161)} | {k: 7 for k in range(200, 260)}


def _line_dedup(texts, n, words=float("inf")):
    """Every run of up to ``n`` lines with words, one after another; lines of the first copy stay."""
    seen, kept = {}, {}
    for i, text in sorted(texts.items()):
        if text is None:
            kept[i] = (0, 0, None)
            continue
        lines, hit = text.split("\n"), set()
        count = [sum(any(c.isalnum() for c in w) for w in WORD.findall(x)) for x in lines]
        full = [k for k, c in enumerate(count) if c]
        for size in range(1, n + 1):
            for places in zip(*(full[k:] for k in range(size))):
                run = tuple(lines[k] for k in places)
                doc, last = seen.setdefault(run, (i, places[-1]))
                if (doc, last) != (i, places[-1]) and (size == n or sum(count[k] for k in places) >= words):
                    hit.update(range(places[0] if doc < i else max(places[0], last + 1), places[-1] + 1))
        kept[i] = (len(lines), len(hit), "\n".join(x for k, x in enumerate(lines) if k not in hit))
    return kept


def test_blank_lines_braces_and_first_copies_stay(spark):
    """Made-up texts: layout is no repeated text, and overlapping copies leave the first one whole."""
    texts = ["gamma\n\n\n\ndelta", "if a {\n}\n}\n}\n", "while b {\n}\n}\n}\n", "x\nx\nx\nx\nend", "one\n\ntwo\nthree\n\nfour",
             "zero\none\ntwo\n\n\nthree\n\nfive", "\n".join(f"row {k % 7}" for k in range(5000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.c.n_lines, r.c.n_removed, r.text) for r in line_dedup.without_repeated_lines(rows, "c").collect()}
    assert found == _line_dedup(dict(enumerate(texts)), 3, 8)
    assert [found[k][2] for k in range(6)] == [*texts[:3], "x\nx\nx\nend", texts[4], "zero\n\nfive"]
    # All rows after the first seven are copies; the last two of those begin runs first seen there.
    assert found[6][2].split("\n")[:7] == texts[6].split("\n")[:7] and found[6][1] > 4980


def test_line_runs_match_brute_force(spark, documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    for n in (1, 2, 3, 5):
        found = {r.doc_id: (r.c.n_lines, r.c.n_removed, r.text) for r in line_dedup.without_repeated_lines(documents, "c", n).collect()}
        assert found == _line_dedup(texts, n), n


def test_long_lines_and_short_passages_count_by_their_words(spark, documents):
    """Made-up pages: a long line, a passage of two lines and a line of an unspaced script recur; menu lines stay."""
    long, passage = "all of this page may be copied by anyone", "written by the editors\nof the evening paper"
    pages = [f"{long}\nHome\nfirst", f"second\n{long}\nthird\nHome", long, f"{passage}\nfourth", f"fifth\n{passage}\nsixth",
             "written by the editors\nseventh", "本网站的所有内容均可由任何人自由复制", "Home\n本网站的所有内容均可由任何人自由复制"]
    rows = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(rows, "c").collect()}
    assert left == dict(enumerate([pages[0], "second\nthird\nHome", "", pages[3], "fifth\nsixth", pages[5], pages[6], "Home"]))
    assert {r.doc_id for r in line_dedup.with_something_left(rows).collect()} == {0, 1, 3, 4, 5, 6, 7}

    texts = {r.doc_id: r.text for r in documents.union(documents.selectExpr("doc_id + 100", "* except (doc_id)")).collect()} | {
        k + 200: t for k, t in enumerate(pages[:6])}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for n, words in ((3, 8), (4, 13)):
        found = {r.doc_id: (r.c.n_lines, r.c.n_removed, r.text) for r in line_dedup.without_repeated_lines(rows, "c", n, words).collect()}
        assert found == _line_dedup(texts, n, words), n


def test_documents_of_repeated_lines_go_and_empty_ones_stay(spark, documents):
    left = line_dedup.with_something_left(documents)
    assert left.columns == documents.columns
    assert {8, 9} <= {r.doc_id for r in left.collect()}


def test_passages_match_brute_force(spark, documents):
    first, want = {}, {}
    for r in sorted(documents.collect(), key=lambda r: r.doc_id):
        words, hit = WORD.findall(r.text or ""), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), r.doc_id) < r.doc_id:
                hit.update(range(k, k + 50))
        left = " ".join(w for k, w in enumerate(words) if k not in hit)
        want[r.doc_id] = (len(words), len(hit), hashlib.sha256(left.encode()).hexdigest())
    found, texts = substring_dedup.repeated_passages(documents)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found.collect()} == want
    assert want[2][1] == 300 and want[4][1] == 120
    assert {r.doc_id for r in texts.collect()} >= {4}


def test_automaton_finds_the_longest_match(prose):
    texts = [[w.encode() for w in "a b a b b a c".split()], [b"b", b"b", b"b", b"a"]]
    runs = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    asked = [w.encode() for w in "b b b a b b a c b x a b".split()]
    longest = [max((n for n in range(1, k + 2) if tuple(asked[k + 1 - n:k + 1]) in runs), default=0) for k in range(len(asked))]
    assert list(SuffixAutomaton(texts).matches(asked)) == longest


def test_empty_tables(spark, nothing):
    assert minhash_dedup.near_duplicates(nothing).count() == 0
    assert line_dedup.without_repeated_lines(nothing, "c").count() == 0
    assert substring_dedup.repeated_passages(nothing)[0].count() == 0
