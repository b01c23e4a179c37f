"""Vectors against all pairs, and web archives against what went in."""

import hashlib
import random

import numpy as np

from cinder.llm import embedding_dedup, warc


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 16)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 24))
    vectors = [(centres[k % 12] + 0.35 * draw.standard_normal(24)).tolist() for k in range(150)]
    vectors += [vectors[3]] * 20 + [[2 * x for x in vectors[4]], None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id int, embedding array<double>").repartition(5)
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors[:171])}
    close = {i: [j for j in units if j != i and units[i] @ units[j] >= 0.9] for i in units}
    group = {i: i for i in range(len(vectors))}
    for _ in vectors:
        for i, others in close.items():
            group[i] = min([group[i], *(group[j] for j in others)])
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.similar_vectors(rows).collect()}
    assert found == {i: (len(close.get(i, [])), group[i], group[i] == i) for i in group}
    assert embedding_dedup.similar_vectors(rows.limit(0)).count() == 0


def test_archives_give_back_every_payload(spark, tmp_path, monkeypatch):
    """Made-up pages, in archives small enough that there are several."""
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 50_000)
    draw = random.Random(1)
    body = lambda: "<html>" + " ".join(draw.choices(["alpha", "beta", "gamma", "é", "\r\n\r\n"], k=200))
    pages = [(k, f"http://a.example/{k}?q=ü x\n", body()) for k in range(300)]
    pages += [(300, None, pages[7][2]), (301, "u", pages[7][2]), (302, "u", None), (303, "u", ""), (304, "u", "short"), (305, "u", "short")]
    path = f"{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path, "2026-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages) and len(list((tmp_path / "archives").glob("part-*"))) > 2
    for page_id, _, html in pages:
        row, payload = found[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 7) if page_id in (300, 301) else ("response", None))
        assert row.payload == (None if row.refers_to else payload)


def test_archives_of_few_large_pages_get_a_dictionary():
    """Made-up pages of 2 MB."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(3000)]
    records = [" ".join(draw.choices(words, k=310_000)).encode() for _ in range(16)]
    assert warc._archive(records).startswith(warc._DICTIONARY_FRAME)
