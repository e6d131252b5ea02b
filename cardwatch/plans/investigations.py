"""Jobs for fraud analysts: merged transactions, cards used together, other time limits, report changes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.functions.parsing import date_from_file_name
from cardwatch.operators import accounts, blacklist as bl, enrich as en, facts as fa, history, meetings, reports as rp
from cardwatch.operators import rules as ru, terminals as te, travel
from cardwatch.plans import sql_common as sc
from cardwatch.plans.fraud import DEFAULT_RUN_TIME, enrich_transactions, rule_hits, rule_inputs
from cardwatch.plans.terminals import SCD2
from cardwatch.session import scratch_dir, stored
from cardwatch.sources.tables import load_inputs

CITY_LIMITS = [15, 30, 60, 120, 240]
GUESS_LIMITS = [5, 10, 20, 40, 60]


def consolidate_transactions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write one clean row per transaction, merged from all its deliveries, to ``out``; returns the table."""
    out = out or scratch_dir(spark, "consolidated")
    fa.consolidate_transactions(load_inputs(spark, data_dir).txn_feed).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def cards_used_together(spark: SparkSession, data_dir: str, minutes: int = 10, places: int = 2) -> DataFrame:
    """Cards of different clients that keep being used minutes apart at the same terminals."""
    snapshots = load_inputs(spark, data_dir).terminal_snapshots
    return meetings.cards_used_together(enrich_transactions(spark, data_dir), snapshots, minutes, places)


def rule_time_limit_backtest(spark: SparkSession, data_dir: str, city_minutes: list[int] = CITY_LIMITS,
                             guess_minutes: list[int] = GUESS_LIMITS) -> DataFrame:
    """Hits that the two sequence rules would give under other time limits."""
    return ru.hits_by_limit(rule_inputs(spark, data_dir), city_minutes, guess_minutes)


def fraud_report_changes(spark: SparkSession, data_dir: str, day: date | None = None,
                         run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """What the files of ``day`` (by default the latest one) add to or withdraw from the fraud report.

    Only transactions that the day's files can affect are evaluated, before and
    after: those around new transactions and around those at a terminal whose
    cities changed, as far as the rules look back, and all of a passport with
    another listing date.
    """
    inp = load_inputs(spark, data_dir)
    dated = {n: getattr(inp, n).withColumn("file_day", date_from_file_name("file_name"))
             for n in ("txn_feed", "blacklist_feed", "terminal_snapshots")}
    day = day or dated["txn_feed"].agg(F.max("file_day")).first()[0]
    now = replace(inp, **{n: df.filter(F.col("file_day") <= day) for n, df in dated.items()})
    old = replace(inp, **{n: df.filter(F.col("file_day") < day) for n, df in dated.items()})
    listed, listed_old = (stored(bl.earliest_blacklist(i.blacklist_feed), "listed") for i in (now, old))
    city, city_old = (stored(te.terminal_city_profile(te.terminal_history(i.terminal_snapshots)), "cities") for i in (now, old))

    def changed(new: DataFrame, before: DataFrame, key: str) -> DataFrame:
        values = [c for c in new.columns if c != key]
        both = new.select(key, F.struct(*values).alias("new")).join(
            before.select(key, F.struct(*values).alias("before")), key, "left")
        return both.filter(~F.col("new").eqNullSafe(F.col("before"))).select(key)

    # A transaction can change hits of its own slot of time and the next one; those need the slot before as context.
    slot = F.floor(ru.micros("transaction_date") / int(ru.CITY_WINDOW.total_seconds() * 1_000_000))
    moved = stored(changed(city, city_old, "terminal_id").withColumnRenamed("terminal_id", "terminal"), "moved")
    touched = now.txn_feed.filter(F.col("file_day") == day).unionByName(now.txn_feed.join(moved, "terminal", "left_semi"))
    profile = en.card_profile(inp.cards, inp.accounts, inp.clients)
    owners = stored(profile.select("card_num", "passport"), "owners")
    around = fa.clean_transactions(touched).select("card_num", F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot"))
    relisted = changed(listed, listed_old, "passport_num").select(F.col("passport_num").alias("passport"), F.lit(None).alias("slot"))
    near = around.join(owners, "card_num").select("passport", "slot").unionByName(relisted).groupBy("passport").agg(
        F.collect_set("slot").alias("slots"), F.bool_or(F.col("slot").isNull() | F.col("passport").isNull()).alias("whole"))
    near = stored(owners.alias("o").join(near.alias("n"), F.col("o.passport").eqNullSafe(F.col("n.passport"))).select(
        F.col("card_num").alias("card"), F.when(~F.col("whole"), F.col("slots")).alias("slots")), "near")

    facts = fa.clean_transactions(now.txn_feed).join(near, (F.col("card_num") == F.col("card")) & (
        F.col("slots").isNull() | F.array_contains("slots", slot)), "left_semi")
    facts = facts.withColumn("is_new", date_from_file_name("file_name") == F.lit(day))
    rows = stored(en.enrich_transactions(facts, profile, keep=("is_new",)), "affected")
    return rp.report_changes(ru.rule_hits(rows.filter("not is_new"), run_time, blacklist=listed_old, city_profile=city_old),
                             ru.rule_hits(rows, run_time, blacklist=listed, city_profile=city))


def transaction_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each card's history showed just before every transaction."""
    return history.transaction_history_features(consolidate_transactions(spark, data_dir))


def spend_after_first_alert(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Money spent on each card after its first fraud hit: what blocking it at once would have saved."""
    hits = rule_hits(spark, data_dir, run_time)
    return rp.spend_after_first_alert(hits, fa.clean_transactions(load_inputs(spark, data_dir).txn_feed))


def pass_through_accounts(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """How much of the money paid into each account is withdrawn again within ``hours``."""
    inp = load_inputs(spark, data_dir)
    return accounts.pass_through_accounts(fa.consolidate_transactions(inp.txn_feed), inp.cards, hours)


def city_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast clients get from one city to another, to set the city rule's limit for each pair."""
    history_rows = te.terminal_history_scd2(load_inputs(spark, data_dir).terminal_snapshots)
    return travel.city_travel_times(enrich_transactions(spark, data_dir), history_rows)


# Plain SQL statements of the results above (DuckDB dialect).
_FILE_DAY = "CAST(try_strptime(regexp_extract(string_split(file_name, '_')[-1], '^([0-9]{8})', 1), '%d%m%Y') AS DATE)"


def _latest(column: str, value: str) -> str:
    return f"(max({{'d': coalesce({_FILE_DAY}, DATE '0001-01-01'), 'v': {value}}}) FILTER (WHERE {value} IS NOT NULL)).v AS {column}"


MERGED = ",".join([sc.FACTS, f"""
merged AS (
  SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, {_latest('transaction_date', 'ts_parsed')},
         {_latest('amount', "CASE WHEN amt_parsed < 100000000 THEN CAST(amt_parsed AS DECIMAL(10,2)) END")},
         {_latest('card_num', "nullif(trim(card_num, ' '), '')")}, {_latest('oper_type', "upper(nullif(trim(oper_type, ' '), ''))")},
         {_latest('oper_result', "upper(nullif(trim(oper_result, ' '), ''))")}, {_latest('terminal', "nullif(trim(terminal, ' '), '')")},
         count(DISTINCT file_name) AS file_count
  FROM feed_typed GROUP BY transaction_id
)"""])

CONSOLIDATE_TRANSACTIONS_SQL = sc.statement(MERGED, select="SELECT * FROM merged")

CARDS_USED_TOGETHER_SQL = sc.statement(sc.FACTS, sc.ENRICHED, select="""
SELECT card_a, card_b, count(DISTINCT terminal) AS terminal_count, min(event_dt) AS first_event_dt FROM (
  SELECT least(a.card_num, b.card_num) AS card_a, greatest(a.card_num, b.card_num) AS card_b, a.terminal, a.event_dt
  FROM enriched a JOIN enriched b ON a.terminal = b.terminal AND a.client_id <> b.client_id
    AND b.event_dt BETWEEN a.event_dt AND a.event_dt + INTERVAL 10 MINUTE
  WHERE a.oper_result = 'SUCCESS' AND b.oper_result = 'SUCCESS'
    AND a.terminal IN (SELECT terminal_id FROM terminal_snapshots WHERE terminal_type <> 'ETERM'))
GROUP BY 1, 2 HAVING count(DISTINCT terminal) >= 2""")


def _limit_sql() -> str:
    """The two rules evaluated once for each limit."""
    parts = []
    for rule, minutes, old in (("diff_town", CITY_LIMITS, "INTERVAL 1 HOUR"), ("amount_selection", GUESS_LIMITS, "INTERVAL 20 MINUTE")):
        for m in minutes:
            hits = sc.statement(sc.FACTS, sc.BLACKLIST, sc.ENRICHED, sc.HISTORY, sc.RULE_HITS.replace(old, f"INTERVAL {m} MINUTE"),
                                select=f"SELECT passport FROM hits WHERE event_type = '{rule}'")
            parts.append(f"SELECT '{rule}' AS event_type, {m} AS limit_minutes, count(*) AS hits, "
                         f"count(DISTINCT passport) AS passports FROM ({hits})")
    return " UNION ALL ".join(parts)


RULE_TIME_LIMIT_BACKTEST_SQL = _limit_sql()


def _changes_sql() -> str:
    """Two whole reports, one without the latest day's files, compared."""
    counted = []
    for name, sign in (("now", "<="), ("before", "<")):
        report = sc.statement(sc.FACTS, sc.BLACKLIST, sc.ENRICHED, sc.HISTORY, sc.RULE_HITS, select=sc.REPORT_SELECT)
        for table in ("txn_feed", "blacklist_feed", "terminal_snapshots"):
            report = report.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE {_FILE_DAY} {sign} "
                                                     f"(SELECT max({_FILE_DAY}) FROM txn_feed))")
        counted.append(f"{name} AS (SELECT event_dt, passport, fio, phone, event_type, count(*) AS n FROM ({report}) GROUP BY ALL)")
    same = " AND ".join(f"n.{c} IS NOT DISTINCT FROM b.{c}" for c in ("event_dt", "passport", "fio", "phone", "event_type"))
    return f"""WITH {", ".join(counted)}
SELECT n.event_dt, n.passport, n.fio, n.phone, n.event_type, coalesce(b.n, 0) AS rows_before, n.n AS rows_now
FROM now n LEFT JOIN before b ON {same} WHERE n.n <> coalesce(b.n, 0)
UNION ALL SELECT b.event_dt, b.passport, b.fio, b.phone, b.event_type, b.n, 0
FROM before b WHERE NOT EXISTS (SELECT 1 FROM now n WHERE {same})"""


FRAUD_REPORT_CHANGES_SQL = _changes_sql()

TRANSACTION_HISTORY_FEATURES_SQL = sc.statement(MERGED, select="""
SELECT transaction_id, card_num, transaction_date AS event_dt,
       CAST(s - max(s) OVER earlier AS BIGINT) AS seconds_since_last, count(*) OVER day AS count_24h,
       count(*) FILTER (WHERE oper_result = 'REJECT') OVER day AS rejects_24h,
       CAST(coalesce(sum(spent) OVER day, 0) AS DECIMAL(22,2)) AS spent_24h,
       CAST(sum(spent) OVER earlier AS DOUBLE) / count(spent) OVER earlier AS average_spent,
       CASE WHEN terminal IS NOT NULL THEN s = min(s) OVER (PARTITION BY card_num, terminal) END AS new_terminal
FROM (SELECT *, CAST(epoch(transaction_date) AS BIGINT) AS s,
             CASE WHEN oper_result = 'SUCCESS' AND oper_type IS DISTINCT FROM 'DEPOSIT' THEN amount END AS spent
      FROM merged WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL)
WINDOW earlier AS (PARTITION BY card_num ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       day AS (PARTITION BY card_num ORDER BY s RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)""")

SPEND_AFTER_FIRST_ALERT_SQL = sc.statement(sc.FACTS, sc.BLACKLIST, sc.ENRICHED, sc.HISTORY, sc.RULE_HITS, select="""
SELECT a.card_num, a.first_alert_dt, count(l.transaction_id) AS later_count,
       CAST(coalesce(sum(l.amount), 0) AS DECIMAL(22,2)) AS later_amount
FROM (SELECT card_num, min(event_dt) AS first_alert_dt FROM hits GROUP BY card_num) a
LEFT JOIN (SELECT f.card_num, f.transaction_id, max(f.amount) AS amount
           FROM facts f JOIN (SELECT card_num, min(event_dt) AS t FROM hits GROUP BY card_num) h
             ON f.card_num = h.card_num AND f.transaction_date > h.t
           WHERE oper_result = 'SUCCESS' AND oper_type IS DISTINCT FROM 'DEPOSIT' GROUP BY 1, 2) l ON a.card_num = l.card_num
GROUP BY 1, 2""")

# Deposits and withdrawals as stretches of one queue of money; overlaps show which withdrawal took which deposit.
PASS_THROUGH_ACCOUNTS_SQL = sc.statement(MERGED, """
moves AS (
  SELECT account, transaction_id, transaction_date AS t, oper_type = 'WITHDRAW' AS leaves, amount
  FROM merged JOIN (SELECT DISTINCT card_num, account FROM bank_cards WHERE account IS NOT NULL) USING (card_num)
  WHERE oper_result = 'SUCCESS' AND oper_type IN ('DEPOSIT', 'WITHDRAW') AND transaction_date IS NOT NULL AND amount IS NOT NULL
),
sums AS (
  SELECT *, coalesce(sum(amount) FILTER (WHERE NOT leaves) OVER w, 0) AS paid_in,
         coalesce(sum(amount) FILTER (WHERE leaves) OVER w, 0) AS taken
  FROM moves WINDOW w AS (PARTITION BY account ORDER BY t, leaves, transaction_id ROWS UNBOUNDED PRECEDING)
),
queue AS (
  SELECT *, taken - greatest(0, max(taken - paid_in) OVER w) AS used
  FROM sums WINDOW w AS (PARTITION BY account ORDER BY t, leaves, transaction_id ROWS UNBOUNDED PRECEDING)
),
paid AS (
  SELECT *, coalesce(lag(used) OVER (PARTITION BY account ORDER BY t, leaves, transaction_id), 0) AS used_before FROM queue
)""", select="""
SELECT d.account, count(DISTINCT d.transaction_id) AS deposit_count,
       CAST((SELECT sum(amount) FROM moves m WHERE m.account = d.account AND NOT leaves) AS DECIMAL(22,2)) AS deposited_amount,
       CAST(coalesce(sum(least(w.used, d.paid_in) - greatest(w.used_before, d.paid_in - d.amount))
            FILTER (WHERE w.leaves), 0) AS DECIMAL(22,2)) AS passed_amount
FROM paid d LEFT JOIN paid w ON w.account = d.account AND w.leaves AND w.t <= d.t + INTERVAL 24 HOUR
  AND w.used > d.paid_in - d.amount AND w.used_before < d.paid_in
WHERE NOT d.leaves GROUP BY d.account""")

CITY_TRAVEL_TIMES_SQL = sc.statement(sc.FACTS, sc.ENRICHED, SCD2, """
stops AS (
  SELECT DISTINCT passport, event_dt AS t, terminal_city AS city
  FROM enriched JOIN scd2 ON terminal = terminal_id AND CAST(event_dt AS DATE) BETWEEN effective_from AND effective_to
  WHERE passport IS NOT NULL AND terminal_city IS NOT NULL AND terminal_type <> 'ETERM'
),
linked AS (
  SELECT *, (SELECT min(t) FROM stops n WHERE n.passport = s.passport AND n.t > s.t) AS next_t FROM stops s
),
trips AS (
  SELECT DISTINCT a.passport, least(a.city, b.city) AS city_a, greatest(a.city, b.city) AS city_b, a.t AS t1, b.t AS t2,
         CAST(epoch(b.t) - epoch(a.t) AS BIGINT) AS seconds
  FROM linked a JOIN stops b ON a.passport = b.passport AND b.t IN (a.t, a.next_t) AND a.city <> b.city
)""", select="""
SELECT city_a, city_b, count(*) AS trip_count, count(*) FILTER (WHERE seconds < 3600) AS under_hour_count,
       quantile_disc(seconds, 0.05) AS p05_seconds, quantile_disc(seconds, 0.5) AS p50_seconds
FROM trips GROUP BY 1, 2""")
