"""Ranked search against scores of every document, on small made-up texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from cardwatch.llm import ranked_search

SPLIT = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, items, k):
    split = lambda t: SPLIT.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    texts = [(i, Counter(split(t))) for i, t in docs if i is not None]
    total, words = sum(1 for _, c in texts if c), sum(sum(c.values()) for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(split(text))
    out = []
    for item, terms in asked.items():
        scored = []
        for i, c in texts:
            m = 100 - 50 + 50 * sum(c.values()) * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            scored += [(-score, i)] if score > 0 else []
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return Counter(out)


@pytest.mark.parametrize("item_terms", [1_000_000, 40])
def test_ranking_equals_all_scores(spark, monkeypatch, item_terms):
    build = ranked_search.index_texts
    monkeypatch.setattr(ranked_search, "index_texts", lambda docs, wanted: build(docs, wanted, 16, 100, 5000))
    rng = np.random.default_rng(1)
    text = lambda n: " ".join(f"W{k}" for k in rng.zipf(1.3, n) % 300)
    docs = [(i, text(rng.integers(1, 80))) for i in range(700)]
    docs += [(i + 1000, docs[3][1]) for i in range(60)] + [docs[4]] * 3
    docs += [(2000, None), (2001, ""), (2002, " .,! "), (None, "w1 w2"), (2003, "É é w5_w6"), (2004, text(20_000))]
    items = [(k, text(12)) for k in range(12)] + [(50, None), (51, "..."), (52, "É? é nowhere"), (3, "w7 w250"), (None, "w3 w9")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, term string").repartition(3)
    asked = spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, score int")
    got = ranked_search.ranked_documents(table, asked, 10, item_terms).collect()
    assert Counter(map(tuple, got)) == plain_ranking(docs, items, 10)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "one")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "two")], "item_id string, text string")
    assert [tuple(r)[:3] for r in ranked_search.ranked_documents(docs, items).collect()] == [("a", 1, 1)]
    assert ranked_search.ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.limit(0)).count() == 0


def test_common_terms_are_not_unpacked():
    segment = ranked_search.Segment(64)
    for k in range(10_000):
        segment.add(k, [b"the"] * (1 + k % 3) + [b"rare"] * (k % 500 == 7) * 9 + [b"of"] * (k % 7), None)
    search = ranked_search.Search(segment.rows(0).to_pandas(), 10_000, 50_000)
    ids, scores = search.best({"the": 10, "of": 20, "rare": 5000}, 5)
    assert set(ids % 500) == {7} and len(search.ready) < 0.3 * len(search.blocks)
