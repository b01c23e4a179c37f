"""Vector codes and lexical search against plain versions of the same rules."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cinder.llm import lexical_search, vector_codes


def _plain_codes(vectors):
    """Per usable vector its code and error, and the codebooks, one comparison at a time."""
    kept = {i: [math.floor(4096 * x) for x in v] for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    size = max(map(len, kept.values())) // 8
    parts = {i: [v[p * size: (p + 1) * size] for p in range(8)] for i, v in kept.items()}
    books = [[parts[i][p] for i in sorted(kept)[:16]] for p in range(8)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(6):
        for p in range(8):
            members = {}
            for v in parts.values():
                members.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            for k, rows in members.items():
                books[p][k] = [math.floor(sum(x) / len(rows)) for x in zip(*rows)]
    found = {i: [nearest(v[p], books[p]) for p in range(8)] for i, v in parts.items()}
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("width,count", [(24, 300), (8, 60), (40, 5)])
def test_codes_match_plain_version(spark, width, count):
    draw = np.random.default_rng(width)
    vectors = [(k * 3 % 1009, draw.normal(size=width).round(3).tolist()) for k in range(count)]
    vectors += [(2000 + k, vectors[k % 3][1]) for k in range(4)]
    odd = [None, [None] + [1.0] * (width - 1), [float("nan")] * width, [math.inf] * width]
    vectors += [(3000 + k, v) for k, v in enumerate(odd)] + [(4000, [0.0] * width)]
    rows = [(i, k % 2 or None, v, "clash") for k, (i, v) in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id int, label int, embedding array<double>, code string").repartition(4)
    codes, books = vector_codes.compress(table)
    plain, plain_books = _plain_codes(vectors)
    assert books.tolist() == plain_books
    assert {r.vec_id: (list(r.code), r.error) for r in codes.collect()} == plain


def test_nearest_entry_with_ties():
    draw = np.random.default_rng(1)
    rows, entries = draw.integers(-3, 4, (500, 5)), draw.integers(-3, 4, (16, 5))
    apart = ((rows[:, None] - entries) ** 2).sum(2)
    found, distance = vector_codes.nearest(rows, entries)
    assert (found == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_codes_of_the_table(spark, tmp_path):
    """Label sums, with a null label, and short vectors that count as padded."""
    rows = [(1, 7, [1.0] * 8), (2, None, [2.0] * 9), (3, 7, [5.0]), (4, None, []), (5, None, None)]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    assert {(r.vec_id, r.error, r.label_error) for r in found} == {(k, 0, 0) for k in (1, 2, 3, 4)}
    assert len({r.code for r in found}) == 4 and {len(r.code) for r in found} == {16}
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert vector_codes.compress(empty)[0].count() == 0


def _plain_search(documents, items, best):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    cut = [(i, Counter(terms(t))) for i, t in documents]
    count, total = sum(bool(c) for _, c in cut), sum(c.total() for _, c in cut)
    df = Counter(t for _, c in cut for t in c)
    found = set()
    for item in {i for i, _ in items}:
        asked, scored = {t for i, text in items if i == item for t in terms(text)}, []
        for doc, c in cut:
            if c:
                m = 10 + 90 * c.total() * count // total
                score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if t in c)
                if score > 0:
                    scored.append((-score, doc))
        found |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:best])}
    return found


@pytest.mark.parametrize("limit", [lexical_search.QUESTION_WORDS, 40])
def test_search_matches_plain_version(spark, monkeypatch, limit):
    """Small tiles, tied documents, repeated and empty items; the low limit searches in several passes."""
    monkeypatch.setattr(lexical_search, "QUESTIONS", 3)
    monkeypatch.setattr(lexical_search, "CELLS", 1)
    monkeypatch.setattr(lexical_search, "_EXACT", 1 << 36)
    draw = random.Random(5)
    vocabulary = ["Alpha", "alpha", "b2", "straße", "ÄRGER", "ärger", "x", *("w%d" % k for k in range(40))]
    text = lambda n: draw.choice([" ", "-", "_"]).join(draw.choices(vocabulary, k=n))
    documents = [(k, text(draw.randint(1, 60))) for k in range(150)]
    documents += [(150 + k, documents[3][1]) for k in range(30)] + [(200, None), (201, ""), (202, "... !"), (203, "x " * 50_000)]
    items = [(k, text(6)) for k in range(8)] + [(3, text(4)), (20, None), (21, ""), (22, "unseen"), (23, "x X x")]
    table = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, n int").repartition(3)
    asked = spark.createDataFrame(items, "item_id int, text string")
    assert {tuple(r) for r in lexical_search.search(table, asked, 10, limit).collect()} == _plain_search(documents, items, 10)
    assert lexical_search.search(table, asked.limit(0)).count() == lexical_search.search(table.limit(0), asked).count() == 0
