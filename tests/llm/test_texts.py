"""Text operators against plain Python versions, on small made-up rows with odd cases among them."""

import re
import time
from collections import Counter, defaultdict
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F

from cardwatch.llm import decontamination, language, mixing, near_duplicates, personal_data, quality, repeated_passages
from cardwatch.llm import toxicity
from cardwatch.llm.training import thinned

SCHEMA = "doc_id long, text string, fingerprint string, hits int, target string, taken string, spans string"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "x", "x", "x") for i, t in rows], SCHEMA)


def words(rng, n):
    return " ".join("w%d" % k for k in rng.integers(0, 500, n))


def plain_fingerprint(text):
    parts = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    runs = [b" ".join(parts[k:k + 3]) for k in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", " \t\n", "One", "one two", "É A b", "x " * 3000]
    for _ in range(12):
        base = words(rng, 400)
        texts += [base, base, base.upper(), base.replace(base.split()[200], "changed", 1), base + " end"]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[10])]
    got = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if bin(prints[a] ^ prints[b]).count("1") <= 3:
                    group[a] = min(group[a], group[b])
    assert len(got) == len(rows)
    for r in got:
        assert int(r["fingerprint"], 16) == prints[r["doc_id"]]
        if r["doc_id"] is not None:
            assert r["component_id"] == group[r["doc_id"]]
    assert near_duplicates.near_duplicate_groups(table(spark, [])).count() == 0


@pytest.mark.parametrize("n", [100, 10 ** 5, 10 ** 7, 10 ** 9])
def test_every_close_pair_meets_a_threshold(n):
    rng = np.random.default_rng(n)
    both = np.full((64, 64), n / 4) + np.eye(64) * n / 4
    plan = near_duplicates.plan_probes(n, both, 3)
    for _ in range(2000):
        flipped = set(rng.choice(64, 3, replace=False).tolist())
        assert any(len(flipped & set(bits)) <= threshold for bits, threshold in plan)


def test_repeats_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    line, text = words(rng, 60), words(rng, 700)
    docs = [None, "", "short", "a" * 1000, "é" * 300, text, text[300:900] + "é" + words(rng, 50),
            f"{words(rng, 90)} {line} {words(rng, 90)}", f"{words(rng, 40)} {line}", line[:199], line[:200], text]
    rows = list(enumerate(docs)) + [(5, text), (None, line)]
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(b[k:k + 200] for b in data for k in range(len(b) - 199))
    want = []
    for (i, _), b in zip(rows, data):
        gone = {p for k in range(len(b) - 199) if seen[b[k:k + 200]] > 1 for p in range(k, k + 200)}
        want.append((i, len(b), len(gone), bytes(c for p, c in enumerate(b) if p not in gone)))
    got = repeated_passages.without_repeats(table(spark, rows), shelf_chars=2000).collect()
    assert Counter(want) == Counter((r["doc_id"], r["n_bytes"], sum(s["stop"] - s["start"] for s in r["removed"]),
                                     bytes(r["kept"])) for r in got)
    assert repeated_passages.without_repeats(table(spark, [])).count() == 0


def test_long_text_is_parsed_in_pieces():
    text = words(np.random.default_rng(3), 300_000)
    parts = [(k, at, len(d)) for d, _, held in repeated_passages.blocks_of([text, None, text], 200) for k, at in held]
    assert len({k for k, _, _ in parts}) == 3 and len(parts) > 4


def test_benchmark_hits_equal_all_windows(spark):
    rng = np.random.default_rng(4)
    items = [("1", words(rng, 30)), ("2", "Only five words in here"), ("10", words(rng, 10)), ("4", "..."), ("5", None),
             ("6", "single"), (None, words(rng, 12))]
    parts = [t for _, t in items if t]
    docs = [None, "", "ONLY, five words in here!", "a single word", parts[0].upper() + " x " + parts[3 - 1],
            " ".join(parts[0].split()[3:12]), " ".join(parts[0].split()[3:14]), words(rng, 3000) + " " + parts[-1]]
    rows = list(enumerate(docs)) + [(2, docs[2])]
    bench = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for block_chars in (20_000_000, 100):  # one block of items, and several
        got = decontamination.with_benchmark_hits(table(spark, rows), bench, block_chars=block_chars).collect()
        assert len(got) == len(rows)
        for r in got:
            text, hit, names = split(r["text"]), set(), set()
            for item, t in items:
                w = split(t)
                n = min(10, len(w))
                for s in range(len(w) - n + 1 if w else 0):
                    for k in range(len(text) - n + 1):
                        if text[k:k + n] == w[s:s + n]:
                            hit |= set(range(k, k + n))
                            names |= {item} - {None}
            assert r["hits"]["n_words"] == len(text)
            assert {k for run in r["hits"]["words"] for k in range(run["start"], run["stop"])} == hit
            assert r["hits"]["items"] == sorted(names)


# All personal data below is made up for the test.
PERSONAL = [
    None, "", "a@b", "write to a.b@c.de.", "a@b.c_d@e.f x@@y.z", "1.2.3.4.5.6.7.8 256.1.1.1 010.0.0.255",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "+49 (30) 123-4567. +1 2", "é +1 (988) 555-2485 ü a@b.cd",
    "9" * 20000, "a" * 20000, "1.1.1.1", "+++1234567890123456",
]


def test_fixed_formats_equal_plain_patterns(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "card":
            twice = [int(c) * (1 + k % 2) for k, c in enumerate(digits[::-1])] if 16 <= len(digits) <= 19 else [1]
            return sum(d - 9 * (d > 9) for d in twice) % 10 == 0
        return {"email": True, "phone": 8 <= len(digits) <= 15,
                "ip": kind == "ip" and all(int(p) < 256 for p in value.split("."))}[kind]

    found = personal_data.with_personal_data(table(spark, enumerate(PERSONAL)), into="spans").select(
        "text", personal_data.span_text(F.col("spans")).alias("spans"),
        personal_data.redacted(F.col("text"), F.col("spans")).alias("clean")).collect()
    for r in found:
        text = r["text"] if r["text"] and len(r["text"]) < 10000 else ""
        want = [f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert r["spans"] == ",".join(want)
        assert r["clean"] == r["text"] if not want else "<" in r["clean"]
    assert "write to <EMAIL>." in {r["clean"] for r in found}


def test_cues_find_identifiers_in_other_formats(spark):
    rows = [(k, f"They said phone: +1 (212) 555-{1000 + k} about it") for k in range(40)]
    rows += [(50, "Their phone: 030 5551234 is new"), (51, "Invoice 030 5551234 is new")]
    docs = table(spark, rows)
    cues = personal_data.learn_cues(docs)
    assert [tuple(r) for r in cues.collect()] == [("phone:", "phone")]
    more = personal_data.with_personal_data(docs.filter("doc_id >= 50"), cues, into="spans").collect()
    assert {r["doc_id"]: len(r["spans"]) for r in more} == {50: 1, 51: 0}
    assert personal_data.learn_cues(table(spark, [])).isEmpty()


def test_long_lists_of_numbers_equal_plain_search(spark):
    # Made-up addresses and numbers; some identifiers overlap known formats, some lie between them.
    rng = np.random.default_rng(8)
    parts = ["10.0.0.7", "+1 (212) 555-1000", "a@b.cd", "(10.1.1.1)", "n5", "030 5551234", "é", "4111 1111 1111 1111", "x 7 +1 2345678"]
    texts = [" ".join(rng.choice(parts, n)) for n in (1, 255, 256, 257, 5000)]
    found = personal_data._searched(table(spark, enumerate(texts)).drop("spans"), "text")
    found = personal_data.with_personal_data(found.select("text", F.expr("transform(_other, s -> s.start)").alias("free")), into="spans")
    for r in found.select("text", "free", "spans", personal_data.redacted(F.col("text"), F.col("spans")).alias("clean")).collect():
        known = np.zeros(len(r["text"]) + 1, bool)
        clean, at = [], 0
        for s in sorted(r["spans"], key=lambda s: (s["start"], s["stop"])):
            known[s["start"]:s["stop"]] = True
            if s["start"] >= at:
                clean.append(r["text"][at:s["start"]] + f"<{s['kind'].upper()}>")
            at = max(at, s["stop"])
        assert r["clean"] == "".join(clean) + r["text"][at:]
        matches = re.finditer(personal_data.IDENTIFIER, r["text"])
        assert r["free"] == [m.start() for m in matches if not known[m.start():m.end()].any()]


def test_cue_may_be_a_long_word(spark):
    long = "number" * 20 + ":"  # phone numbers are made up
    rows = [(k, f"{long} +1 (212) 555-{1000 + k} x") for k in range(40)]
    assert [tuple(r) for r in personal_data.learn_cues(table(spark, rows)).collect()] == [(long, "phone")]


def test_rare_kind_of_data_has_cues(spark):
    # Made-up addresses and numbers.
    rows = [(k, " ".join(f"mail: u{k}x{j}@example.org and" for j in range(1000))) for k in range(20)]
    rows += [(100 + k, f"Call phone: +1 (212) 555-{1000 + k} now") for k in range(19)]
    rows += [(200, "Their phone: 030 5551234 is new"), (201, None), (200, "Invoice 030 5551234 is new")]
    docs = table(spark, rows)
    found = personal_data.with_personal_data(docs, personal_data.learn_cues(docs), into="spans").filter("doc_id >= 200")
    assert sorted((r["doc_id"], len(r["spans"])) for r in found.collect()) == [(200, 0), (200, 1), (201, 0)]


def test_mix_meets_targets_and_repeats(spark):
    rng = np.random.default_rng(5)
    rows = [(int(k), [str(rng.choice(["a", "b", "c"]))] if k % 9 else [None], int(rng.integers(0, 50))) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    weights = lambda names: [(5, 2, 1)[k % 3] for k in range(len(names))]
    first, again = (sorted(mixing.mix_sources(docs.repartition(n), weights).collect()) for n in (3, 7))
    assert first == again
    total, taken, target = sum(r[2] for r in rows), defaultdict(int), {}
    for r in first:
        taken[r["sources"][0]] += r["taken"]
        target[r["sources"][0]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    assert abs(sum(target.values()) - total) < 1e-3 and all(abs(taken[s] - target[s]) <= 25 for s in target)
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_flow_uses_shared_documents_before_repeating():
    flow = mixing.cheapest_flow({("a",): 10, ("a", "b"): 20}, {"a": 15, "b": 15}, 3)
    assert flow[("a",), "a"] == pytest.approx(10) and flow[("a", "b"), "b"] == pytest.approx(15)
    assert flow[("a", "b"), "a"] == pytest.approx(5)
    assert mixing.share_targets({"a": 10, "b": 90}, {"a": 5, "b": 1}, 3) == pytest.approx({"a": 30, "b": 70})


def test_flow_repeats_as_little_as_possible():
    """By the cut between groups and sources: what any flow can take with at most k uses of each group."""
    rng = np.random.default_rng(9)
    for _ in range(40):
        names = list("abcde")[:rng.integers(1, 6)]
        groups = {tuple(sorted(set(rng.choice(names, rng.integers(1, 4))))): int(rng.integers(0, 50)) for _ in range(8)}
        quotas = {s: int(rng.integers(0, 120)) for s in names}
        flow = mixing.cheapest_flow(groups, quotas, 3)
        taken = {g: sum(flow[g, s] for s in g) for g in groups}
        assert all(sum(f for (_, t), f in flow.items() if t == s) <= quotas[s] + 1e-3 for s in names)
        for k in (1, 2, 3):
            cuts = [sum(quotas[s] for s in cut) + k * sum(n for g, n in groups.items() if not set(g) <= set(cut))
                    for size in range(len(names) + 1) for cut in combinations(names, size)]
            assert sum(min(taken[g], k * n) for g, n in groups.items()) == pytest.approx(min(cuts), abs=1e-3)


def test_flow_of_many_overlapping_groups_is_fast():
    rng = np.random.default_rng(10)
    groups = {tuple(sorted(set(rng.integers(0, 2000, 4).tolist()))): int(rng.integers(1, 10 ** 6)) for _ in range(10_000)}
    total = sum(groups.values())
    share = rng.random(2000) ** 3
    quotas = {s: total * x / share.sum() for s, x in enumerate(share)}
    start = time.monotonic()
    flow = mixing.cheapest_flow(groups, quotas, 3)
    assert time.monotonic() - start < 60 and sum(flow.values()) > 0.9 * total


def test_mix_of_more_combinations_than_the_flow_takes(spark):
    rng = np.random.default_rng(11)
    rows = [(k, [str(s) for s in rng.integers(0, 9, 3)], 5) for k in range(2000)] + [(3000, None, 5), (3001, [], 5), (3001, [], None)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    mixed = mixing.mix_sources(docs, lambda names: [1] * len(names), most_groups=20).collect()
    assert len(mixed) == len(rows) and all(r["taken"] is None or r["taken"] <= 15 for r in mixed)
    assert abs(sum(r["taken"] or 0 for r in mixed) - 10010) < 300


def test_word_count(spark):
    texts = [None, "", "  ", "a", " a  b\n\tc d ", "x " * 5000]
    got = table(spark, enumerate(texts)).select("text", mixing.word_count("text").alias("n")).collect()
    assert all(r["n"] == len((r["text"] or "").encode().split()) for r in got)


def test_clause_grammar_tells_patterns_apart():
    model, grammar = toxicity.ToxicityModel({"idiot": 1.0}, {"moro": 1.0}, tuple(toxicity.PRIOR)), toxicity.clause_grammar()
    found = lambda text: [p for p, x in zip(toxicity.PATTERNS, toxicity.clause_features(text, model, grammar)) if x]
    assert found("what an idiot") == ["I"] and found("you idiot") == ["A"] and found("all morons here") == ["I"]
    assert found("he is not an idiot") == ["N"] and found("I will kill you") == ["T"]
    assert found("the paper called him an idiot") == ["R"] and found("a fine day") == found(None) == []


def test_toxicity_learns_new_insults(spark):
    rng = np.random.default_rng(6)  # the insult is made up
    rows = [(k, words(rng, 80).replace(" w7", " x") + (" zorblat" if k % 4 == 0 else "") + " end", int(k % 4 == 0))
            for k in range(200)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(sample.select("text", "label"))
    docs = table(spark, [(1, "such a zorblat really"), (2, "such a fine day"), (3, None), (4, "")])
    got = {r["doc_id"]: r["toxicity"] for r in toxicity.with_toxicity(docs, model).collect()}
    assert got[1] > 0.3 > got[2] and got[3] == got[4] < 0.3
    assert toxicity.fit_toxicity(sample.select("text", "label").limit(0)).words


def test_quality_from_positive_and_unlabelled_texts():
    rng = np.random.default_rng(7)
    good = lambda: words(rng, 100).replace("w1", "wa")
    bad = lambda: " ".join([words(rng, 1)] * 100)
    x = lambda texts: np.array([quality.text_features(t) for t in texts])
    mixed = x([good() if k % 4 else bad() for k in range(2000)])
    model = quality.fit_quality(x([good() for _ in range(1000)]), mixed)
    assert 0.65 < model.prior < 0.85
    assert (model.margin(x([good() for _ in range(50)])) > 0).mean() > 0.95
    assert (model.margin(x([bad() for _ in range(50)])) < 0).mean() > 0.95


def test_language_of_unseen_texts(spark):
    rng = np.random.default_rng(8)
    make = {"xx": "the and ing of".split(), "yy": "der ung und ß".split()}
    text = lambda lang, n: " ".join(rng.choice(make[lang], n))
    rows = [(k, text(lang, 60), lang) for k, lang in enumerate(["xx", "yy"] * 100)]
    model = language.learn_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = [(1, text("xx", 5000)), (2, text("yy", 9)), (3, None), (4, "123 !?"), (5, "")]
    got = {r["doc_id"]: r["language"]["name"] for r in language.with_language(table(spark, docs), model).collect()}
    assert got == {1: "xx", 2: "yy", 3: "und", 4: "und", 5: "und"}
    nothing = language.learn_language(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language.text_language("word", nothing, nothing.tables())[0] == "und"


def test_text_without_letters_has_no_language():
    model = SimpleNamespace(names=["en"])
    assert {language.text_language(text, model, []) for text in (None, "", "5² ½ _ 12")} == {("und", 0.0)}


def test_rare_language_is_learnt(spark, monkeypatch):
    monkeypatch.setattr(language, "fit_language", lambda texts, names: Counter(names))
    docs = spark.range(40_000).selectExpr("id doc_id", "concat('text ', id) text", "if(id % 8000 = 0, 'rare', 'common') lang")
    assert language.learn_language(docs) == {"rare": 5, "common": 1000}


def test_thinning_keeps_the_first_rows_by_hash(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    near = thinned(rows, 500, "doc_id")
    first = [df.orderBy(F.xxhash64("doc_id")).limit(500).collect() for df in (rows, near)]
    assert first[0] == first[1] and 700 < near.count() < 1400
    assert thinned(rows.limit(900), 500, "doc_id").count() == 900 and thinned(rows.limit(0), 500, "doc_id").count() == 0
