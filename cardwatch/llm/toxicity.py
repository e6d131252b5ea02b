"""Toxicity scores from a weighted grammar of clauses.

Insults are learnt from labelled texts as words and word stems. A chain of
small transducers then reads each clause as a sequence of word classes and
tells apart plain insults, insults and threats aimed at someone, and insults
that are negated or only reported. A document's score weighs the matched
clauses, not isolated words.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from math import log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from cardwatch.session import checkpoint_root

# Word classes of the grammar in English, German, French and Spanish.
INSULTS = "idiot moron stupid scum loser pathetic worthless disgusting idiota imbécile dummkopf".split()
THREATS = "kill hurt destroy beat töten schlagen tuer frapper matar golpear".split()
TARGETS = "you your he she they him her them du ihr dich euch tu toi vous te usted ustedes".split()
NEGATIONS = "not never isn't aren't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[.!?;:\n]+")
STEMS = range(4, 9)
SCOPE = 3
PATTERNS = "IATNR"  # plain insult, aimed insult, threat, negated, reported
# Evidence of each pattern, a document's density of matches, and the base rate, before any label is seen.
PRIOR = np.array([3.0, 4.0, 4.0, 1.0, 1.0, 0.5, -4.0])


@dataclass(frozen=True)
class Transducer:
    """Rewrites word classes: (state, class) leads to (state, class written)."""

    arcs: dict
    start: int = 0

    def step(self, state, symbol):
        return self.arcs.get((state, symbol)) or self.arcs.get((state, "*"), (self.start, None))

    def then(self, other: Transducer, symbols: str) -> Transducer:
        """One transducer that does the work of this one, followed by ``other``."""
        arcs, seen, todo = {}, {(self.start, other.start): 0}, [(self.start, other.start)]
        while todo:
            pair = todo.pop()
            for symbol in symbols:
                state, written = self.step(pair[0], symbol)
                after, out = other.step(pair[1], written or symbol)
                to = (state, after)
                if to not in seen:
                    seen[to] = len(seen)
                    todo.append(to)
                arcs[seen[pair], symbol] = (seen[to], out or written or symbol)
        return Transducer(arcs)


def scoped(trigger: str, rewrite: dict, length: int) -> Transducer:
    """After ``trigger``, rewrite classes for the next ``length`` words."""
    arcs = {}
    for state in range(length + 1):
        arcs[state, "*"] = (max(0, state - 1), None)
        arcs[state, trigger] = (length, None)
        for symbol, out in rewrite.items() if state else ():
            arcs[state, symbol] = (max(0, state - 1), out)
    return Transducer(arcs)


def clause_grammar() -> Transducer:
    """Classes in: insult i, threat verb t, target g, negation n, report r, other o. Patterns out, see PATTERNS."""
    plain = Transducer({(0, "i"): (0, "I"), (0, "*"): (0, None)})
    aimed = scoped("g", {"I": "A"}, SCOPE)
    threat = scoped("t", {"g": "T"}, SCOPE)
    negated = scoped("n", dict.fromkeys("IAT", "N"), SCOPE)
    reported = scoped("r", dict.fromkeys("IATN", "R"), 4 * SCOPE)
    grammar, symbols = plain, "itgnro"
    for layer in (aimed, threat, negated, reported):
        grammar = grammar.then(layer, symbols)
    return grammar


@dataclass(frozen=True)
class ToxicityModel:
    words: dict  # insult -> weight
    stems: dict  # beginning of a word -> weight
    weights: tuple

    def insult(self, word: str) -> float:
        return max([self.words.get(word, 0.0), *(self.stems.get(word[:n], 0.0) for n in STEMS if len(word) >= n)])


CLASSES = {w: c for c, ws in zip("tgnr", (THREATS, TARGETS, NEGATIONS, REPORTS)) for w in ws}


def clause_features(text: str | None, model: ToxicityModel, grammar: Transducer) -> list[float]:
    """Evidence for each pattern, and the matches per hundred words."""
    lower = (text or "").lower()
    words = set(WORD.findall(lower))
    lengths = {len(s) for s in model.stems}
    found = {w for w in words if w in model.words or any(w[:n] in model.stems for n in lengths)}
    if not found and words.isdisjoint(THREATS):
        return [0.0] * (len(PATTERNS) + 1)
    total, n_words = Counter(), 0
    for clause in CLAUSE.split(lower):
        state = grammar.start
        for word in WORD.findall(clause):
            n_words += 1
            state, out = grammar.step(state, "i" if word in found else CLASSES.get(word, "o"))
            if out in PATTERNS:
                total[out] += model.insult(word) if word in found else 1.0
    return [*(log1p(total[p]) for p in PATTERNS), log1p(100 * sum(total.values()) / max(n_words, 1))]


def _terms(text: str) -> Counter:
    """Words (=) and word beginnings (^) of a text, with the number of different words each stands for."""
    words = set(WORD.findall(text.lower()))
    return Counter(f"={w}" for w in words) + Counter(f"^{w[:n]}" for w in words for n in STEMS if len(w) >= n)


def learn_insults(sample: DataFrame, candidates: int = 4000) -> tuple[dict, dict]:
    """Words and stems that mark toxic texts, with weights from 0 to 1.

    Terms are counted per text in Spark. Of the ``candidates`` that tell the
    labels apart best, a greedy cover keeps only those that explain toxic texts
    which no better term explains, so that chance words of a copied text stay out.
    """
    def count(batches):
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                seen[int(label > 0)].update(_terms(text).keys())
            terms = [t for t in seen[1] if seen[1][t]] + [t for t in seen[0] if t not in seen[1]]
            yield pd.DataFrame({"term": terms, "toxic": [seen[1][t] for t in terms],
                                "clean": [seen[0][t] for t in terms]})

    size = {r["toxic"]: r["n"] for r in sample.groupBy((F.col("label") > 0).alias("toxic"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = size.get(True, 0), size.get(False, 0)
    if not n_toxic or not n_clean:
        return {}, {}
    odds = F.log((F.col("toxic") + 0.5) * (n_clean + 1) / ((F.col("clean") + 0.5) * (n_toxic + 1)))
    best = (sample.mapInPandas(count, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .filter((F.col("toxic") >= 2) & (odds > 3)).withColumn("rank", odds * F.sqrt("toxic"))
            .orderBy(F.desc("rank"), F.length("term"), "term").limit(candidates).collect())
    known = {r["term"]: k for k, r in enumerate(best)}

    @F.pandas_udf("array<int>")
    def matched(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [known[x] for x, n in _terms(t).items() if x in known for _ in range(min(n, 3))])

    rows = sample.filter("label > 0").select(matched("text").alias("terms")).collect()
    covers = np.zeros((len(best), len(rows)))
    for j, row in enumerate(rows):
        np.add.at(covers[:, j], row["terms"], 1)
    precision = np.array([r["toxic"] / (r["toxic"] + r["clean"] * n_toxic / n_clean + 0.5) for r in best])
    words, stems, explained = {}, {}, np.zeros(len(rows))
    least = max(2.0, 0.004 * len(rows))
    while len(best):
        # A text counts as explained after three matches, so that a single match elsewhere is known too.
        gain = covers[:, explained < 3].sum(1) * precision
        k = int(gain.argmax())
        if gain[k] < least:
            break
        (words if best[k]["term"][0] == "=" else stems)[best[k]["term"][1:]] = float(precision[k])
        explained += covers[k]
        covers[k] = 0
    return words, stems


def fit_weights(features: np.ndarray, labels: np.ndarray, pull: float = 0.5, rounds: int = 60) -> np.ndarray:
    """Logistic regression whose weights are drawn towards PRIOR (Newton's method)."""
    x, w = np.c_[features, np.ones(len(features))], PRIOR.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + pull * (w - PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w)), slope)
        w = w - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn insults and pattern weights from a bounded sample with ``text`` and ``label`` (1: toxic).

    Without labels of both kinds, the built-in insults and weights apply.
    """
    checkpoint_root(sample.sparkSession)
    sample = sample.checkpoint()
    words, stems = learn_insults(sample)
    model = ToxicityModel(dict.fromkeys(INSULTS, 1.0) | words, stems, tuple(PRIOR))
    grammar = clause_grammar()

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: clause_features(t, model, grammar))

    rows = sample.select(features("text").alias("x"), (F.col("label") > 0).cast("double").alias("y")).collect()
    labels = np.array([r["y"] for r in rows])
    if not len(rows) or labels.min() == labels.max():
        return model
    return ToxicityModel(model.words, stems, tuple(fit_weights(np.array([r["x"] for r in rows]), labels)))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``into``; a null or empty text gets the score of a text without matches."""
    grammar = clause_grammar()
    weights = np.array(model.weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([[*clause_features(t, model, grammar), 1.0] for t in texts]).reshape(-1, len(weights))
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))

    return docs.withColumn(into, score(F.col(text)))
