"""The four fraud rules, evaluated over enriched transactions.

* invalid or blacklisted passport: the transaction day is after the passport
  expired or was listed;
* invalid account: the transaction day is after the account contract ended;
* different city: a passport's transaction in another city than its previous
  one, less than an hour earlier;
* amount guessing: a success right after three rejections at strictly falling
  amounts, all four inside twenty minutes.

The two sequence rules read each passport's transactions in time order. To
keep a hot passport (or the shared null passport) from landing in one task,
the sequence is cut into time buckets: each bucket also receives, as read-only
context, the rows of the previous bucket that lie within the look-back, so
every row still sees exactly the predecessors the rules can use. Windows are
then partitioned by (passport, bucket).

The different-city rule pairs each transaction with every history row of its
terminal. Instead of materialising those pairs it reads a per-terminal summary
(first row's date, first city, last city, changes inside the list), which gives the same hits.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardwatch.functions.parsing import run_time as run_time_literal

INVALID_PASSPORT = "invalid_or_blacklist_passport"
INVALID_ACCOUNT = "invalid_account"
DIFFERENT_CITY = "diff_town"
AMOUNT_GUESSING = "amount_selection"
ALL_RULES = (INVALID_PASSPORT, INVALID_ACCOUNT, DIFFERENT_CITY, AMOUNT_GUESSING)

# Result labels the amount-guessing rule compares against, case-sensitive.
SUCCESS = "SUCCESS"
REJECT = "REJECT"

CITY_WINDOW = timedelta(hours=1)
GUESS_WINDOW = timedelta(minutes=20)
GUESS_REJECTIONS = 3
DEFAULT_SPLIT = timedelta(hours=6)

REPORT_COLUMNS = ["event_dt", "passport", "fio", "phone", "event_type", "report_dt"]
HIT_COLUMNS = ["transaction_id", "event_dt", "passport", "card_num", "terminal", "amount", "oper_result",
               "event_type", "fio", "phone", "report_dt"]


def micros(column: str) -> Column:
    """Microseconds since 1970 of a ``timestamp_ntz``, computed from its calendar fields (no time zone)."""
    ts = F.col(column)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (days * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def split_by_time(rows: DataFrame, lookback: timedelta, split: timedelta = DEFAULT_SPLIT) -> DataFrame:
    """Add ``bucket`` and ``is_context``: each row once in its own time bucket, plus a
    context copy in the next bucket when it lies within ``lookback`` of that bucket's start."""
    width = int(split.total_seconds() * 1_000_000)
    reach = int(lookback.total_seconds() * 1_000_000)
    if reach > width:
        raise ValueError("the time split must be at least as long as the look-back")
    at = micros("event_dt")
    own = F.floor(at / F.lit(width))
    near_end = (own + 1) * F.lit(width) - at <= F.lit(reach)
    copies = F.when(near_end, F.array(F.struct(own.alias("b"), F.lit(False).alias("c")),
                                      F.struct((own + 1).alias("b"), F.lit(True).alias("c"))))\
              .otherwise(F.array(F.struct(own.alias("b"), F.lit(False).alias("c"))))
    return (rows.withColumn("_split", F.explode(copies))
            .withColumn("bucket", F.col("_split.b")).withColumn("is_context", F.col("_split.c")).drop("_split"))


def attach_city_profile(enriched: DataFrame, profile: DataFrame, by: tuple = ()) -> DataFrame:
    """Left-join the per-terminal city summary; unknown terminals get null cities."""
    slim = profile.select(*by, F.col("terminal_id").alias("terminal"), "first_from", "first_city", "last_city",
                          "inner_changes")
    return enriched.join(slim, [*by, "terminal"], "left")


def attach_point_in_time_city(enriched: DataFrame, scd2: DataFrame) -> DataFrame:
    """Each row takes the city of its terminal's history interval covering the transaction day.

    The intervals of one terminal never overlap, so the range join matches at
    most one interval and the row count is unchanged.
    """
    intervals = scd2.select(F.col("terminal_id").alias("_tid"), F.col("effective_from").alias("_from"),
                            F.col("effective_to").alias("_to"), F.col("terminal_city").alias("_city"))
    day = F.to_date("event_dt")
    cond = (F.col("terminal") == F.col("_tid")) & (F.col("_from") <= day) & (day <= F.col("_to"))
    joined = enriched.join(intervals, cond, "left")
    return (joined.withColumn("first_city", F.col("_city")).withColumn("last_city", F.col("_city"))
            .withColumn("inner_changes", F.lit(0)).withColumn("first_from", F.lit(None).cast("date")).drop("_tid", "_from", "_to", "_city"))


def _passport_flag(day: Column) -> Column:
    return F.coalesce(day > F.col("entry_dt"), F.lit(False)) | F.coalesce(day > F.col("passport_valid_to"),
                                                                           F.lit(False))


def _account_flag(day: Column) -> Column:
    return F.coalesce(day > F.col("account_valid_to"), F.lit(False))


def rule_hits(enriched: DataFrame, run_time: str, rules=ALL_RULES, blacklist: DataFrame | None = None,
              city_profile: DataFrame | None = None, split: timedelta = DEFAULT_SPLIT,
              city_window: timedelta = CITY_WINDOW, guess_window: timedelta = GUESS_WINDOW,
              by: tuple = (), people: DataFrame | None = None, person: str = "card_num") -> DataFrame:
    """One row per rule hit, with the transaction behind it (``HIT_COLUMNS``).

    ``enriched`` comes from :func:`cardwatch.operators.enrich.enrich_transactions`.
    The passport rule needs ``entry_dt`` on it or a ``blacklist``; the
    different-city rule needs the columns of :func:`attach_city_profile` on it
    or a ``city_profile``. Rules evaluate in a single pass: row rules as
    plain predicates, sequence rules over one shared window. ``by`` names
    extra columns that split the rows into independent evaluations (kept in
    the output). With ``people`` (``person``, ``fio``, ``phone``) names are
    joined to the hits, so the windows do not move them for every transaction.
    """
    rules = tuple(rules)
    rows = enriched
    if INVALID_PASSPORT in rules and "entry_dt" not in rows.columns:
        if blacklist is None:
            raise ValueError("the passport rule needs a blacklist")
        rows = rows.join(blacklist.select(F.col("passport_num").alias("passport"), "entry_dt"), "passport", "left")
    if DIFFERENT_CITY in rules and "first_city" not in rows.columns:
        if city_profile is None:
            raise ValueError("the different-city rule needs terminal history")
        rows = attach_city_profile(rows, city_profile)

    day = F.to_date("event_dt")
    carry = [*by, "transaction_id", "event_dt", "passport", "card_num", "terminal", "amount", "oper_result"]
    if people is None:
        carry += ["fio", "phone"]
    elif person not in carry:
        carry.append(person)
    flags = {}
    if INVALID_PASSPORT in rules:
        flags["hit_passport"] = _passport_flag(day)
    if INVALID_ACCOUNT in rules:
        flags["hit_account"] = _account_flag(day)
    sequence = DIFFERENT_CITY in rules or AMOUNT_GUESSING in rules
    if DIFFERENT_CITY in rules:
        carry += ["first_from", "first_city", "last_city", "inner_changes"]
    rows = rows.select(*carry, *[v.alias(k) for k, v in flags.items()])

    if sequence:
        lookback = max(city_window if DIFFERENT_CITY in rules else timedelta(0),
                       guess_window if AMOUNT_GUESSING in rules else timedelta(0))
        rows = split_by_time(rows, lookback, split)
        w = Window.partitionBy(*by, "passport", "bucket")
        if DIFFERENT_CITY in rules:
            rows = rows.withColumn("city_hits", _city_hits(w.orderBy(*_in_order(CITY_TIES)), city_window))
        if AMOUNT_GUESSING in rules:
            rows = rows.withColumn("hit_guess", _guess_flag(w.orderBy(*_in_order(GUESS_TIES)), guess_window))
        rows = rows.filter(~F.col("is_context"))

    empty = F.array().cast("array<string>")
    parts = []
    if INVALID_PASSPORT in rules:
        parts.append(F.when(F.col("hit_passport"), F.array(F.lit(INVALID_PASSPORT))).otherwise(empty))
    if INVALID_ACCOUNT in rules:
        parts.append(F.when(F.col("hit_account"), F.array(F.lit(INVALID_ACCOUNT))).otherwise(empty))
    if DIFFERENT_CITY in rules:
        parts.append(F.array_repeat(F.lit(DIFFERENT_CITY), F.col("city_hits")))
    if AMOUNT_GUESSING in rules:
        parts.append(F.when(F.col("hit_guess"), F.array(F.lit(AMOUNT_GUESSING))).otherwise(empty))
    types = reduce(lambda a, b: F.concat(a, b), parts) if len(parts) > 1 else parts[0]
    hits = rows.select(*[c for c in carry if c in (*HIT_COLUMNS, *by, person)], F.explode(types).alias("event_type"))
    if people is not None:
        hits = hits.join(people.select(person, "fio", "phone"), person, "left")
    return hits.select(*by, *[c if c != "report_dt" else run_time_literal(run_time).alias("report_dt")
                              for c in HIT_COLUMNS])


# Rows of one passport are read in time order, then by transaction ID as text.
# Deliveries of one ID whose content differs (say, one lost its amount) tie on
# both; these further keys order them, nulls last. Cities follow the terminals'
# history first.
CITY_TIES = ("first_from", "terminal", "card_num", "amount", "oper_result")
GUESS_TIES = ("terminal", "card_num", "amount", "oper_result")


def _in_order(ties: tuple) -> list[Column]:
    return [F.col("event_dt"), F.col("transaction_id")] + [F.col(c).asc_nulls_last() for c in ties]


def _city_hits(w: Window, within: timedelta) -> Column:
    """Different-city hits of a row: changes inside its terminal's city list, plus one when
    the previous row's last city differs from this row's first city within the hour.

    Deliveries of a transaction at one terminal sort next to each other; their
    pairs interleave with equal cities, so only the first can produce hits,
    even where card, amount or result differ.
    """
    prev_dt = F.lag("event_dt").over(w)
    repeat = F.coalesce(prev_dt == F.col("event_dt"), F.lit(False))
    for c in ("transaction_id", "terminal"):
        repeat = repeat & F.lag(c).over(w).eqNullSafe(F.col(c))
    prev_city = F.lag("last_city").over(w)
    boundary = F.coalesce(
        (prev_city != F.col("first_city")) & (prev_dt > F.col("event_dt") - F.lit(within)),
        F.lit(False))
    inner = F.coalesce(F.col("inner_changes"), F.lit(0))
    return F.when(repeat, F.lit(0)).otherwise(inner + boundary.cast("int"))


def _guess_flag(w: Window, within: timedelta) -> Column:
    """A success after exactly three rejections with strictly falling amounts, first to last
    strictly under twenty minutes."""
    cond = F.col("oper_result") == F.lit(SUCCESS)
    amounts = [F.col("amount")] + [F.lag("amount", k).over(w) for k in range(1, GUESS_REJECTIONS + 1)]
    for k in range(1, GUESS_REJECTIONS + 1):
        cond = cond & (F.lag("oper_result", k).over(w) == F.lit(REJECT))
        cond = cond & (amounts[k] > amounts[k - 1])
    oldest = F.lag("event_dt", GUESS_REJECTIONS).over(w)
    cond = cond & (oldest > F.col("event_dt") - F.lit(within))
    return F.coalesce(cond, F.lit(False))


def report_rows(hits: DataFrame) -> DataFrame:
    """The six report columns of rule hits."""
    return hits.select(*REPORT_COLUMNS)


def hits_by_limit(enriched: DataFrame, city_minutes: list[int], guess_minutes: list[int]) -> DataFrame:
    """Hits and passports of the two sequence rules under each of several time limits.

    ``enriched`` carries the columns of :func:`attach_city_profile`. Each hit is
    found once, with the time it spans; it counts under every longer limit.
    """
    widest = {DIFFERENT_CITY: timedelta(minutes=max(city_minutes)), AMOUNT_GUESSING: timedelta(minutes=max(guess_minutes))}
    rows = split_by_time(enriched.select("transaction_id", "event_dt", "passport", "card_num", "terminal", "amount",
                                         "oper_result", "first_from", "first_city", "last_city", "inner_changes"),
                         max(widest.values())).withColumn("at", micros("event_dt"))
    w = Window.partitionBy("passport", "bucket")
    by_city, by_guess = w.orderBy(*_in_order(CITY_TIES)), w.orderBy(*_in_order(GUESS_TIES))
    found = rows.select(
        "passport", "is_context", F.coalesce("inner_changes", F.lit(0)).alias("inner"),
        _city_hits(by_city, widest[DIFFERENT_CITY]).alias("city_hits"), (F.col("at") - F.lag("at").over(by_city)).alias("city_span"),
        _guess_flag(by_guess, widest[AMOUNT_GUESSING]).cast("int").alias("guess_hits"),
        (F.col("at") - F.lag("at", GUESS_REJECTIONS).over(by_guess)).alias("guess_span"),
    ).filter("not is_context and city_hits + guess_hits > 0")

    def hit(rule: str, span, count):
        return F.struct(F.lit(rule).alias("event_type"), span.cast("long").alias("span"), count.cast("long").alias("n"))

    # Changes inside a terminal's city list span no time; only the step from the previous row does.
    inner = F.least("inner", "city_hits")
    hits = found.select("passport", F.inline(F.array(
        hit(DIFFERENT_CITY, F.lit(0), inner), hit(DIFFERENT_CITY, F.col("city_span"), F.col("city_hits") - inner),
        hit(AMOUNT_GUESSING, F.col("guess_span"), F.col("guess_hits"))))).filter("n > 0")
    limits = [(rule, m) for rule, minutes in ((DIFFERENT_CITY, city_minutes), (AMOUNT_GUESSING, guess_minutes)) for m in minutes]
    within = [F.sum(F.when((F.col("event_type") == rule) & (F.col("span") < m * 60_000_000), F.col("n")).otherwise(0)).alias(f"n{k}")
              for k, (rule, m) in enumerate(limits)]
    totals = hits.groupBy("passport").agg(*within).agg(*[
        F.struct(F.lit(rule).alias("event_type"), F.lit(m).alias("limit_minutes"),
                 F.coalesce(F.sum(f"n{k}"), F.lit(0)).cast("bigint").alias("hits"),
                 F.count_if((F.col(f"n{k}") > 0) & F.col("passport").isNotNull()).alias("passports")).alias(f"t{k}")
        for k, (rule, m) in enumerate(limits)])
    return totals.select(F.inline(F.array(*[f"t{k}" for k in range(len(limits))])))
