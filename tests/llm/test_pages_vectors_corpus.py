"""Web pages, vectors and the corpus pipeline, on small made-up rows and the sample tables."""

import time

import numpy as np

import corpus_pipeline
from cardwatch.llm import nearest_neighbours, page_text

PAGE = """<!DOCTYPE html><title>T</title><script>var a = "</p><p>no";</script><body><nav><ul><li>Home</ul></nav>
<div class="ad top">Buy</div><article><h1>Head &amp; tail</h1><p>One  <b>two<br>three<p>Four&nbsp;5 &lt; 6</p>
<div class="comments"><p>First!</p></div></article><footer>&copy; me"""


def test_article_without_surroundings():
    assert page_text.main_text(PAGE) == "Head & tail\nOne two three\nFour 5 < 6"
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<nav>a</nav>") == ""
    assert page_text.main_text("a < b <p>c</p></div> d") == "a < b\nc\nd"


def test_labels_name_only_what_they_hold():
    text = "<p>The article has two sentences. This is one.</p>"
    for page in (f"<body class=has-sidebar>{text}", f'<body class="sidebar">{text}', f'<div class="no-sidebar">{text}</div>',
                 f'<article class="post comments-open">{text}</article>', f'<div class="sidebar left">{text}</div>'):
        page += '<div class="cookie-notice box">Cookies!</div><div class="related"><p>More</p></div>'
        assert page_text.main_text(page) == "The article has two sentences. This is one."


def test_broken_and_unusual_pages():
    text = "The article has two sentences. This is one."
    for page, want in ((f"<form action=x><p>{text}</p><input><form><p>Search</p></form></form>", text),
                       (f"<p title=it's>{text}", text), (f'<p title="a > b">{text}<b', text),
                       (f"<p>One <svg><path/></svg>two<script>x</script> <button>Go</button>three<p>{text}", f"One two three\n{text}"),
                       ("<article>" + "<div>" * 10_000 + text, text), ("x" + "<a " * 100_000, "x"), ("x" + "<!" * 100_000, "x"),
                       ("<div class=menu>" * 10_000 + f"</p>" * 10_000 + f"<p>{text}", text),
                       ('<a href="x' * 50_000 + f">{text}", text)):
        began = time.monotonic()
        assert page_text.main_text(page, [1]) == want
        assert time.monotonic() - began < 5


def test_text_outside_articles_is_kept():
    page = "<header>Site</header><div><p>The main text stands here.</p></div><article><header>A</header>b</article><article>c"
    assert page_text.main_text(page) == "The main text stands here.\nA\nb\nc"


def test_site_template_is_removed(spark):
    rows = [(k, f"http://Site.org/{k}", f"<body><div><p>Follow us</p></div><div><p>Text {k} is here.</p></div></body>")
            for k in range(8)]
    rows += [(9, "http://other.org/", rows[0][2]), (10, None, None), (11, "http://site.org/x", "")]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, host string, hash int")
    got = {r["page_id"]: r["main_text"] for r in page_text.with_main_text(pages).collect()}
    assert got[3] == "Text 3 is here." and got[9] == "Follow us\nText 0 is here." and got[10] == got[11] == ""
    assert page_text.with_main_text(pages.limit(0)).count() == 0


def test_template_is_removed_from_short_pages_and_in_every_place(spark):
    notice, links = "<div><p>This notice is longer than the text of the page.</p></div>", "<div>One | Two</div>"
    rows = [(f"http://a.org/{k}", f"{links}{notice}<div><p>Text {k}</p></div>{links}") for k in range(6)]
    copied = "<div><p>An article with copies.</p><div>Its table</div></div>"
    rows += [(f"http://b.org/{k}", f"<script>{k}</script>{copied}<div>{k} views</div>") for k in range(6)]
    got = page_text.with_main_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r["url"]: r["main_text"] for r in got} == {f"http://a.org/{k}": f"Text {k}" for k in range(6)} | {
        f"http://b.org/{k}": f"An article with copies.\nIts table\n{k} views" for k in range(6)}


def test_neighbours_reach_most_of_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 8))[rng.integers(0, 40, 1500)] + 0.3 * rng.normal(size=(1500, 8))
    x[100:400] = x[100]  # many copies of one vector
    rows = [(k, v) for k, v in enumerate(x.tolist())]
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (None, x[0].tolist())]
    vectors = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, part int, rank int")
    got = nearest_neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), group_rows=100).collect()
    hits = 0
    for q in range(0, 1500, 50):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [k for k in np.lexsort((np.arange(1500), far)) if k != q][:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [m[0] for m in mine] == list(range(1, 11)) and all(abs(far[v] - s) < 1e-12 for _, v, s in mine)
        hits += len(set(best) & {v for _, v, _ in mine})
    assert hits >= 0.9 * 300 and {r["query_id"] for r in got} == set(range(0, 1500, 50))
    assert nearest_neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_groups_hold_few_queries_and_vectors(spark, monkeypatch):
    real = nearest_neighbours.nearest_in

    def bounded(ids, x, asked, q, k):
        assert len(ids) < 300 and len(asked) < 200
        return real(ids, x, asked, q, k)

    x = np.random.default_rng(2).normal(size=(1000, 4))
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    monkeypatch.setattr(nearest_neighbours, "nearest_in", bounded)
    got = nearest_neighbours.nearest_neighbours(vectors, vectors, k=1, parts=1, group_rows=200, query_rows=100).collect()
    far = ((x[:, None] - x[None]) ** 2).sum(2) + np.diag([np.inf] * 1000)
    assert {r["query_id"]: r["vec_id"] for r in got} == dict(enumerate(far.argmin(1).tolist())) and len(got) == 1000


def test_pipeline_over_odd_documents(spark, odd):
    docs = corpus_pipeline.run(spark, odd)
    rows = docs.select("doc_id", "size", "taken", "text").collect()
    assert 300 < len(rows) < 1000 and len({r["doc_id"] for r in rows}) == len(rows)
    assert all(0 < r["taken"] <= 3 * r["size"] and "@mail" not in r["text"] for r in rows)


def test_stages_accept_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_different_documents_stay_whatever_their_ids(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 900, 200)) for _ in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (9, texts[0])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(((r["doc_id"] or 0), texts.index(r["text"])) for r in kept.collect()) == [(0, 1), (7, 2), (7, 3), (9, 0)]
