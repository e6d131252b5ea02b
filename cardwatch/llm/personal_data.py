"""Find personal data in texts with DataFrame functions only.

Fixed formats (e-mail and IP addresses, payment cards, phone numbers) are found
by pattern and checked. They also serve as seeds: a word that nearly always
comes before one kind of data becomes a cue for that kind, identifiers after a
cue become instances, and instances confirm further cues. Identifiers in other
formats that follow a trusted cue are reported as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cardwatch.session import checkpoint_root

# A match starts where a run of its characters starts or where the last match ended; possessive
# repetitions (++) never step back, so the time stays in proportion to the text.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for the format to be searched at all.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"(?:[0-9][\x20-]?){15}[0-9]", "phone": r"\+[0-9]"}
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20\(?[0-9][0-9().-]*+)*+"
SPAN = "struct<start:int,stop:int,value:string,cue:string>"
LAST_WORD = r"(?<!\S)(\S++)\s*+$"
BLOCK = 256


def _no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, state: Column, none: Column, step, view=None) -> Column:
    """Go through ``items`` in order and return the list of all that the steps give out.

    ``step(state, item, view)`` returns the next state and a list, as ``state`` and ``out``;
    ``none`` is an empty list of its kind. Adding to a list copies it, so items are taken in
    blocks whose lists are joined at the end. ``view(state, block)`` is worked out once a block.
    """
    def pack(next_state, out):
        return F.struct(next_state.alias("state"), out.alias("out"))

    def add(seen):
        return lambda acc, item: _bound(step(acc["state"], item, seen), lambda new: pack(
            new["state"], F.concat(acc["out"], new["out"])))

    def block(items):
        def take(acc, k):
            part = F.slice(items, k * BLOCK + 1, F.lit(BLOCK))
            return _bound(part, lambda part: _bound(view(acc["state"], part) if view else F.lit(0), lambda seen: _bound(
                F.aggregate(part, pack(acc["state"], none), add(seen)),
                lambda done: pack(done["state"], F.concat(acc["out"], F.array(done["out"]))))))

        last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
        start = pack(state, F.slice(F.array(none), 1, 0))
        parts = F.aggregate(F.sequence(F.lit(0), last), start, take, lambda acc: acc["out"])
        return F.when(F.size(items) > 0, F.flatten(parts)).otherwise(none)

    return _bound(items, block)


def _found(text: Column, pattern: str, needed: str) -> Column:
    """Every match with its place in characters and the word before it."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(at, pair, _):
        begin = at + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["value"]), F.lit(0))
        cue = F.lower(F.regexp_extract(pair["gap"], LAST_WORD, 1))
        span = F.struct(begin.alias("start"), end.alias("stop"), pair["value"].alias("value"), cue.alias("cue"))
        return F.struct(end.alias("state"), F.array(span).alias("out"))

    spans = F.filter(_running(pairs, F.lit(0), _no_spans(), step), lambda s: s["value"].isNotNull())
    return F.when(text.rlike(needed), spans).otherwise(_no_spans())


def _outside(spans: Column, known: Column) -> Column:
    """The spans, which do not overlap each other, that overlap none of the known ones."""
    def marked(other):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(other).alias("other"), s.alias("span"))

    def step(state, item, _):
        # A span waits until the next one starts, as known ones may still start inside it.
        span, waiting, reach = item["span"], state["waiting"], state["reach"]
        hit = F.when(span["start"] < waiting["stop"], F.lit(None)).otherwise(waiting)
        known = F.struct(F.greatest(reach, span["stop"]).alias("reach"), hit.alias("waiting"))
        new = F.struct(reach.alias("reach"), F.when(span["start"] >= reach, span).alias("waiting"))
        return F.when(item["other"], F.struct(new.alias("state"), F.array(waiting).alias("out"))).otherwise(
            F.struct(known.alias("state"), _no_spans().alias("out")))

    end = F.lit(2 ** 31 - 1)
    last = F.array(F.struct(end.alias("start"), end.alias("stop"), F.lit("").alias("value"), F.lit("").alias("cue")))
    items = F.array_sort(F.concat(F.transform(known, marked(False)), F.transform(F.concat(spans, last), marked(True))))
    start = F.struct(F.lit(0).alias("reach"), F.lit(None).cast(SPAN).alias("waiting"))
    return F.array_compact(_running(items, start, _no_spans(), step))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total, place):
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    return {"email": F.lit(True), "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), "phone": n.between(8, 15),
            "card": F.when(n.between(16, 19), _luhn(_digits(value))).otherwise(False)}[kind]


def _alike(value: Column) -> dict[str, Column]:
    """Whether an identifier in a free format could be of each kind."""
    n = F.length(_digits(value))
    return {"email": value.contains("@"), "ip": value.rlike(r"[0-9]+[.:][0-9]+[.:][0-9]+"),
            "card": n.between(12, 19), "phone": n.between(7, 15)}


def _passes(kind: str):
    return lambda span: _valid(kind, span["value"])


def _instances(kind: str | None):
    return lambda span: F.struct(F.lit(kind).cast("string").alias("kind"), span["cue"].alias("cue"),
                                 span["value"].alias("value"))


def _named(kind: str, known: bool):
    return lambda span: F.struct(span["start"].alias("start"), span["stop"].alias("stop"), F.lit(kind).alias("kind"),
                                 F.lit(known).alias("known_format"))


def _announced(kind: str):
    return lambda span: F.array_contains("_cues", F.struct(span["cue"].alias("cue"), F.lit(kind).alias("kind"))) & _alike(
        span["value"])[kind]


def _searched(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the spans of each fixed format and the identifiers outside them."""
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumns({f"_{k}": F.filter(_found(body, p, NEEDED[k]), _passes(k))
                            for k, p in FORMATS.items()} | {"_other": _found(body, IDENTIFIER, "[0-9@]")})
    known = F.concat(*(F.col(f"_{k}") for k in FORMATS))
    return out.withColumn("_other", F.when(F.size("_other") > 0, _outside(F.col("_other"), known)).otherwise(_no_spans()))


def learn_cues(docs: DataFrame, text: str = "text", rounds: int = 3, trust: float = 0.75) -> DataFrame:
    """Words that announce personal data, as ``cue`` and ``kind``.

    Cues and identifiers form a graph that is scored in rounds: a cue's score is
    the lower confidence bound of the share of this kind among the identifiers
    after it, and an identifier belongs to a kind as far as its best cue does.
    Cues need a score of ``trust``, however rare they or their kind are.
    """
    checkpoint_root(docs.sparkSession)
    found = _searched(docs.select(F.col(text).alias("text")), "text")
    kinds = [F.transform(f"_{k}", _instances(k)) for k in FORMATS]
    other = F.transform("_other", _instances(None))
    edges = (found.select(F.explode(F.concat(*kinds, other)).alias("e")).select("e.*").filter("cue != ''")
             .distinct().checkpoint())
    alike = F.array(*(F.when(ok, F.lit(k)) for k, ok in _alike(F.col("value")).items()))
    # One row per cue, identifier and kind it may be of; seeds are certain.
    options = edges.withColumn("option", F.explode(F.when(F.col("kind").isNotNull(), F.array("kind")).otherwise(
        F.array_compact(alike)))).withColumn("belief", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
    slots = edges.groupBy("cue").agg(F.count_distinct("value").alias("n"))
    z = 1.96
    scores = None
    for _ in range(rounds):
        share = F.least(F.lit(1.0), F.col("sure") / F.col("n"))
        bound = (share + z * z / (2 * F.col("n")) - z * F.sqrt(
            share * (1 - share) / F.col("n") + z * z / (4 * F.col("n") ** 2))) / (1 + z * z / F.col("n"))
        scores = (options.groupBy("cue", "option").agg(F.sum("belief").alias("sure")).join(slots, "cue")
                  .select("cue", "option", "sure", bound.alias("score")).checkpoint())
        best = (options.join(scores, ["cue", "option"]).groupBy("value", "option").agg(F.max("score").alias("best")))
        options = options.drop("best").join(best, ["value", "option"]).withColumn("belief", F.when(
            F.col("kind").isNotNull(), 1.0).when(F.col("best") >= trust, F.col("best")).otherwise(0.0)).drop("best")
    return scores.filter(F.col("score") >= trust).select("cue", F.col("option").alias("kind"))


def _with_cues(docs: DataFrame, cues: DataFrame, text: str) -> DataFrame:
    """``docs`` with the known cues before the identifiers of each text in ``_cues``.

    Texts are matched by hash. Should two share one, each gets the cues of both, which changes nothing.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_distinct(F.transform(_found(body, IDENTIFIER, "[0-9@]"), lambda s: s["cue"]))
    asked = docs.select(F.xxhash64(body).alias("_text"), F.explode(words).alias("cue")).distinct()
    known = asked.join(cues.select("cue", "kind"), "cue").groupBy("_text").agg(
        F.collect_set(F.struct("cue", "kind")).alias("_cues"))
    return docs.withColumn("_text", F.xxhash64(body)).join(known, "_text", "left").drop("_text")


def with_personal_data(docs: DataFrame, cues: DataFrame | None = None, text: str = "text",
                       into: str = "personal_data") -> DataFrame:
    """``docs`` with an array per text of (``kind``, ``start``, ``stop``, ``known_format``) in ``into``.

    Places count characters, the end is exclusive. The order is by kind, as in
    FORMATS, then by start. A null text counts as empty and has no spans.
    Without ``cues`` from ``learn_cues`` only the fixed formats are found.
    """
    more = cues is not None and not cues.isEmpty()
    out = _searched(_with_cues(docs, cues, text) if more else docs, text)
    spans = []
    for kind in FORMATS:
        part = F.transform(f"_{kind}", _named(kind, True))
        if more:
            after = F.transform(F.filter("_other", _announced(kind)), _named(kind, False))
            part = F.array_sort(F.concat(part, after))
        spans.append(part)
    return out.withColumn(into, F.concat(*spans)).drop("_other", "_cues", *(f"_{k}" for k in FORMATS))


def span_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"),
                                                                 s["kind"].alias("kind"))))

    def view(at, block):
        # Places are counted from the start of a text, so each block looks at its own piece of it.
        return F.struct(at.alias("from"), F.substring(text, at + 1, F.element_at(block, -1)["start"] - at).alias("text"))

    def step(at, s, seen):
        gap = F.substring(seen["text"], at - seen["from"] + 1, s["start"] - at)
        mark = F.concat(gap, F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.struct(F.greatest(at, s["stop"]).alias("state"), F.when(s["start"] < at, F.array().cast(
            "array<string>")).otherwise(F.array(mark)).alias("out"))

    pieces = _running(ordered, F.lit(0), F.array().cast("array<string>"), step, view)
    end = F.array_max(F.transform(spans, lambda s: s["stop"]))
    done = F.concat(F.array_join(pieces, ""), F.substring(text, end + 1, F.length(text)))
    return F.when(F.size(spans) > 0, done).otherwise(text)
