"""The jobs over tables on disk: every returned column against brute force, and the pipeline stage by stage."""

import hashlib
import re

import corpus_pipeline
from cinder.llm import decontamination, mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _written(folder, **tables):
    for name, table in tables.items():
        table.coalesce(2).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_contamination_columns(spark, documents, prose, tmp_path):
    passage = prose(2, 60)
    items = [(1, " ".join(passage[:20]).upper()), (2, "two, three"), (10, " ".join(passage[5:30])), (3, None), (4, "..."),
             (2, "two, three"), (7, " ".join(prose(7, 30_000)[100:113]))]
    folder = _written(tmp_path, documents=documents, benchmark=spark.createDataFrame(items, "item_id int, text string"))
    windows = {}
    for item, text in items:
        words = LETTERS.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(str(item))
    want = {}
    for r in documents.collect():
        words, hit, found = LETTERS.findall((r.text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if (run := tuple(words[k:k + size])) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[run]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[r.doc_id] = (len(words), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(words))
    rows = decontamination.document_contamination(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == want
    assert want[17][1:3] == (13, 1) and not want[17][4] and want[3][4]


def test_mix_takes_what_its_targets_say(spark, documents, tmp_path):
    folder = _written(tmp_path, documents=documents)
    size, total = {}, {}
    for r in documents.collect():
        size[r.doc_id] = len(WORD.findall(r.text or "")), r.source
        total[r.source] = total.get(r.source, 0) + size[r.doc_id][0]
    sources = sorted(total, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sources)}
    full, target = set(), {}
    while True:
        left = 1.5 * sum(total.values()) - sum(2 * total[s] for s in full)
        open_weight = sum(weight[s] for s in sources if s not in full)
        target = {s: 2.0 * total[s] if s in full else left * weight[s] / open_weight for s in sources}
        above = {s for s in sources if s not in full and target[s] > 2 * total[s]}
        if not above:
            break
        full |= above
    rows = mixing.document_mix(spark, folder).collect()
    assert len(rows) == len(size)
    taken = dict.fromkeys(sources, 0)
    for r in rows:
        n, source = size[r.doc_id]
        assert (r["size"], r.source_size) == (n, total[source]) and abs(r.target - target[source]) < 1e-6 * max(1, target[source])
        assert 0 <= r.taken <= 2 * n
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sources)
    assert sorted(rows) == sorted(mixing.document_mix(spark, folder).collect())


def test_every_stage_takes_out_what_it_should(spark, data_root, prose, tmp_path):
    """Added to a table of clean documents: a copy, an edited copy, a repeated row, a benchmark text, a foreign one."""
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    text = given.where("lang = 'en' and n_chars > 1500").orderBy("doc_id").select("text").first()[0]
    # On one line, so that the line stage does not take most of it.
    edited = " ".join([*text.split()[:-1], "changed"])
    passage = " ".join(prose(31, 40))
    start = given.agg({"doc_id": "max"}).first()[0] + 1
    added = {start: text, start + 1: edited, start + 2: f"{text[:300]} {passage}", start + 3: " ".join(prose(32, 400))}
    # Without a label, so that no language is learned from the foreign text.
    rows = [given.first().asDict() | {"doc_id": k, "text": t, "lang": None, "n_chars": len(t)} for k, t in added.items()]
    repeated = given.where(given.text.isNotNull()).orderBy("doc_id").limit(1)
    docs = given.unionByName(spark.createDataFrame(rows, given.schema)).unionByName(repeated)
    folder = _written(tmp_path, documents=docs, benchmark=spark.createDataFrame([(1, passage)], "item_id int, text string"))

    left, table = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, folder).checkpoint()
        assert table.columns == given.columns, name
        left[name] = [r.doc_id for r in table.select("doc_id").collect()]
    assert start + 3 not in left["language"] and {start, start + 1, start + 2} <= set(left["language"])
    assert not {start, start + 1} & set(left["near duplicates"]) and start + 2 in left["near duplicates"]
    assert len(left["near duplicates"]) == len(set(left["near duplicates"]))
    assert set(left["near duplicates"]) - set(left["benchmark"]) == {start + 2}

    mixed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= set(left["benchmark"]) and mixed.count()
