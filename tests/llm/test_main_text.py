"""Main text of made-up pages."""

import itertools
import random

import pytest

from cinder.llm import main_text


@pytest.mark.parametrize("page,text", [
    ("<head><title>T</title><style>p{}</style></head><nav>Menu</nav><article><h1>A &amp; B</h1><p>one\n  two<br>three<p>f<b>o</b>ur"
     "<script>var t='</p>'</script></article><footer>F</footer>", ["A & B", "one two three", "four"]),
    ("<header>H</header><main><header><h1>Title</h1></header><div class='share-buttons social'>Share</div><p>x &lt; y</p>"
     "<section id=comments><p>nice!</section></div><p>after</main><aside>S</aside>", ["Title", "x < y", "after"]),
    ("<article><p>cut off &am", ["cut off &am"]), ("<article><p>cut <a href='x>y", ["cut"]),
    ("<article></article><p>else</p>", []), ("<article>" + "<p>same</p>" * 3, ["same"] * 3),
    ("<!-- <article> --><p hidden>no</p><p class=notice>no<p>yes</p><input type=text><td>a<td>b", ["yes", "a", "b"]),
    ("plain text only", ["plain text only"]), ("", []), ("<article>" + "word " * 200_000, [("word " * 200_000).strip()]),
])
def test_blocks_by_markup(page, text):
    assert main_text.page_blocks(page)[0] == text


def test_any_input_ends(monkeypatch):
    draw = random.Random(1)
    pieces = ["<", ">", "<!", "<![CDATA[", "<!--", "-->", "<p>", "</p>", "<article", "</", "&", "&#xD800;", '"', "'", "=", "/", "x", "\0", "<script>"]
    for _ in range(2000):
        main_text.page_blocks("".join(draw.choices(pieces, k=12)))


@pytest.mark.parametrize("cells", [main_text.CELLS, 12])
def test_longest_common_subsequence(monkeypatch, cells):
    monkeypatch.setattr(main_text, "CELLS", cells)
    draw = random.Random(2)
    for _ in range(500):
        one, other = ([draw.randrange(3) for _ in range(draw.randrange(8))] for _ in range(2))
        a, b = main_text.shared(one, other)
        both = {tuple(x) for n in range(len(other) + 1) for x in itertools.combinations(other, n)}
        best = max(n for n in range(len(one) + 1) for x in itertools.combinations(one, n) if x in both)
        assert [one[i] for i in a] == [other[j] for j in b] and len(a) == best and a == sorted(set(a)) and b == sorted(set(b))


def test_unmarked_pages_lose_what_their_neighbours_share(spark, monkeypatch):
    """Two sites with a template each, in pieces of few pages; copies, a single page and pages without address."""
    monkeypatch.setattr(main_text, "PAGES", 4)
    page = lambda site, k: f"<div>Welcome to {site}</div><div><p>Story {k} of {site}<p>Ending {k}</div><div>Imprint</div><div>Terms</div>"
    rows = [(k, f"http://{site}.example/{k:03}?x#y", page(site, k)) for site, start in (("a", 0), ("b", 100)) for k in range(start, start + 30)]
    rows += [(200, "https://A.example/003", page("a", 3)), (201, "http://c.example/", page("c", 1)), (202, None, page("d", 1)), (203, None, None),
             (204, "http://a.example/999", "<article>Imprint</article>"), (5, "http://a.example/005?x#y", page("a", 5))]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    found = sorted((r.page_id, r.blocks) for r in main_text.main_blocks(table).collect())
    own = lambda site, k: [f"Story {k} of {site}", f"Ending {k}"]
    expected = [(k, own("a", k)) for k in range(30)] + [(k, own("b", k)) for k in range(100, 130)]
    expected += [(5, own("a", 5)), (200, own("a", 3)), (201, ["Welcome to c", *own("c", 1), "Imprint", "Terms"]),
                 (202, ["Welcome to d", *own("d", 1), "Imprint", "Terms"]), (203, []), (204, ["Imprint"])]
    assert found == sorted(expected)
    assert main_text.main_blocks(table.limit(0)).count() == 0


def test_pages_with_and_without_markup_are_compared(spark):
    """A made-up site where one page has lost its text element: its neighbours still show what is not its own."""
    frame = "<div>Welcome</div>{}<div>Imprint</div>"
    rows = [(1, "http://a.example/1", frame.format("<article><p>One</article>")), (2, "http://a.example/2", frame.format("<div>Two</div>")),
            (3, "http://a.example/3", frame.format("<article><p>Three<p>Imprint</article>"))]
    found = {r.page_id: r.blocks for r in main_text.main_blocks(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: ["One"], 2: ["Two"], 3: ["Three", "Imprint"]}


def test_text_of_the_table(spark, tmp_path):
    rows = [(1, "u", "<article>é<p>b", 5), (2, "u", None, 6)]
    spark.createDataFrame(rows, "page_id long, url string, html string, text int").write.parquet(f"{tmp_path}/pages.parquet")
    assert {tuple(r) for r in main_text.page_main_text(spark, str(tmp_path)).collect()} == {(1, "u", "é\nb", 3), (2, "u", "", 0)}
