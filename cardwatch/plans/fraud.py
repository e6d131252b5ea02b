"""Fraud jobs: typed facts, enrichment, the four rules, the report and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import blacklist as bl, enrich as en, facts as fa, reports as rp, rules as ru
from cardwatch.operators import terminals as te
from cardwatch.plans import sql_common as sc
from cardwatch.plans.terminals import SCD2
from cardwatch.sources.tables import load_inputs

# Run time stamped on report rows when a job is not given one; fixed so that
# reruns give identical output.
DEFAULT_RUN_TIME = "2025-03-31 00:00:00"


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fact rows of the transaction feed (untypable rows left out)."""
    return fa.clean_transactions(load_inputs(spark, data_dir).txn_feed)


def quarantine_bad_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction rows whose timestamp or amount cannot be typed, with the reason."""
    return fa.quarantine_transactions(load_inputs(spark, data_dir).txn_feed)


def load_passport_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per blacklisted passport with its earliest listing date."""
    return bl.earliest_blacklist(load_inputs(spark, data_dir).blacklist_feed)


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions with card, account and client attached."""
    inp = load_inputs(spark, data_dir)
    profile = en.card_profile(inp.cards, inp.accounts, inp.clients)
    return en.enrich_transactions(fa.clean_transactions(inp.txn_feed), profile).select(
        *en.ENRICHED_COLUMNS)


def rule_inputs(spark: SparkSession, data_dir: str, point_in_time: bool = False) -> DataFrame:
    """Enriched transactions carrying everything the four rules read."""
    inp = load_inputs(spark, data_dir)
    listed = bl.earliest_blacklist(inp.blacklist_feed)
    profile = en.card_profile(inp.cards, inp.accounts, inp.clients, blacklist=listed)
    enriched = en.enrich_transactions(fa.clean_transactions(inp.txn_feed), profile)
    if point_in_time:
        return ru.attach_point_in_time_city(enriched, te.terminal_history_scd2(inp.terminal_snapshots))
    city = te.terminal_city_profile(te.terminal_history(inp.terminal_snapshots))
    return ru.attach_city_profile(enriched, city)


def rule_hits(spark: SparkSession, data_dir: str, run_time: str, rules=ru.ALL_RULES,
              point_in_time: bool = False) -> DataFrame:
    """Hits of the given rules over the stored tables, with the transaction and client behind each."""
    inp = load_inputs(spark, data_dir)
    return ru.rule_hits(rule_inputs(spark, data_dir, point_in_time), run_time, rules=rules,
                        people=en.card_profile(inp.cards, inp.accounts, inp.clients))


def _rule(spark, data_dir, rule, run_time):
    return ru.report_rows(rule_hits(spark, data_dir, run_time, rules=(rule,)))


def rule_invalid_passport(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Transactions after the client's passport expired or was blacklisted."""
    return _rule(spark, data_dir, ru.INVALID_PASSPORT, run_time)


def rule_invalid_account(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Transactions after the card's account contract ended."""
    return _rule(spark, data_dir, ru.INVALID_ACCOUNT, run_time)


def rule_different_city(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """A passport's transaction in a different city from its previous one under an hour earlier."""
    return _rule(spark, data_dir, ru.DIFFERENT_CITY, run_time)


def rule_amount_guessing(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """A success ending three rejections at strictly falling amounts within twenty minutes."""
    return _rule(spark, data_dir, ru.AMOUNT_GUESSING, run_time)


def rule_different_city_point_in_time(spark: SparkSession, data_dir: str,
                                      run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Different-city rule using the terminal's city valid on the transaction's day."""
    hits = rule_hits(spark, data_dir, run_time, rules=(ru.DIFFERENT_CITY,), point_in_time=True)
    return ru.report_rows(hits)


def flagged_transactions(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Every rule hit with the transaction behind it."""
    hits = rule_hits(spark, data_dir, run_time)
    return hits.select("transaction_id", "event_dt", "passport", "card_num", "terminal", "amount", "oper_result",
                       "event_type")


def fraud_report(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """All four rules' hits in one report stamped with the run time."""
    return ru.report_rows(rule_hits(spark, data_dir, run_time))


def fraud_daily_summary(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Report rows counted per event day and rule."""
    return rp.daily_summary(fraud_report(spark, data_dir, run_time))


def fraud_hits_by_client(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Each passport's hits per rule with first and last hit times."""
    return rp.hits_by_passport(fraud_report(spark, data_dir, run_time))


def multi_rule_passports(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Passports hit by at least two different rules."""
    return rp.multi_rule_passports(fraud_report(spark, data_dir, run_time))


def fraud_amount_exposure_daily(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Money in flagged transactions per event day and rule."""
    return rp.amount_exposure_daily(rule_hits(spark, data_dir, run_time))


def fraud_summary_by_city_day(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Rule hits per event day, terminal city and rule."""
    inp = load_inputs(spark, data_dir)
    hits = rule_hits(spark, data_dir, run_time)
    return rp.summary_by_city_day(hits, te.latest_terminal_city(inp.terminal_snapshots))


def fraud_audit_sample(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME, k: int = 20,
                       seed: int = 7) -> DataFrame:
    """A repeatable uniform sample of up to k report rows per rule for manual review."""
    return rp.audit_sample(fraud_report(spark, data_dir, run_time), k=k, seed=seed)


def common_point_of_compromise(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME,
                               window_days: int = 7) -> DataFrame:
    """Terminals where several later-flagged cards were used shortly before their first hit."""
    inp = load_inputs(spark, data_dir)
    hits = rule_hits(spark, data_dir, run_time)
    return rp.common_point_of_compromise(hits, fa.clean_transactions(inp.txn_feed), window_days=window_days)


def fraud_rule_overlap(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Per day, transactions flagged by more than one rule, counted per combination of rules."""
    return rp.rule_overlap(rule_hits(spark, data_dir, run_time))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions whose card, account or client is unknown."""
    inp = load_inputs(spark, data_dir)
    return en.orphan_transactions(fa.clean_transactions(inp.txn_feed), inp.cards, inp.accounts, inp.clients)


# Plain SQL statements of the results above (DuckDB dialect), used as test oracles.
def _sql(*ctes: str, select: str, run_time: str = DEFAULT_RUN_TIME) -> str:
    return sc.statement(*ctes, select=select, run_time=run_time)


_FRAUD = (sc.FACTS, sc.BLACKLIST, sc.ENRICHED, sc.HISTORY, sc.RULE_HITS)

CLEAN_TRANSACTIONS_SQL = _sql(sc.FACTS, select="SELECT * FROM facts")

QUARANTINE_BAD_TRANSACTIONS_SQL = _sql(sc.FACTS, select="""
SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, file_name,
       CASE WHEN NOT ts_ok THEN 'bad_timestamp' ELSE 'bad_amount' END AS reason
FROM feed_typed WHERE NOT (ts_ok AND amt_ok)""")

LOAD_PASSPORT_BLACKLIST_SQL = _sql(sc.BLACKLIST, select="SELECT * FROM blacklist")

ENRICH_TRANSACTIONS_SQL = _sql(sc.FACTS, sc.ENRICHED, select="SELECT * FROM enriched")

RULE_INVALID_PASSPORT_SQL = _sql(*_FRAUD, select=sc.REPORT_SELECT + " WHERE event_type = 'invalid_or_blacklist_passport'")
RULE_INVALID_ACCOUNT_SQL = _sql(*_FRAUD, select=sc.REPORT_SELECT + " WHERE event_type = 'invalid_account'")
RULE_DIFFERENT_CITY_SQL = _sql(*_FRAUD, select=sc.REPORT_SELECT + " WHERE event_type = 'diff_town'")
RULE_AMOUNT_GUESSING_SQL = _sql(*_FRAUD, select=sc.REPORT_SELECT + " WHERE event_type = 'amount_selection'")
FRAUD_REPORT_SQL = _sql(*_FRAUD, select=sc.REPORT_SELECT)

FLAGGED_TRANSACTIONS_SQL = _sql(*_FRAUD, select="""
SELECT transaction_id, event_dt, passport, card_num, terminal, amount, oper_result, event_type FROM hits""")

FRAUD_DAILY_SUMMARY_SQL = _sql(*_FRAUD, select="""
SELECT CAST(event_dt AS DATE) AS event_date, event_type AS type_fraud, CAST(count(*) AS INTEGER) AS count_fraud_operation,
       TIMESTAMP '{run_time}' AS report_dt
FROM hits GROUP BY 1, 2""")

FRAUD_HITS_BY_CLIENT_SQL = _sql(*_FRAUD, select="""
SELECT passport, event_type, count(*) AS hits, min(event_dt) AS first_event_dt, max(event_dt) AS last_event_dt
FROM hits GROUP BY passport, event_type""")

MULTI_RULE_PASSPORTS_SQL = _sql(*_FRAUD, select="""
SELECT passport, CAST(count(DISTINCT event_type) AS INTEGER) AS rule_count,
       list_sort(list_distinct(list(event_type))) AS rules, count(*) AS hits
FROM hits WHERE passport IS NOT NULL GROUP BY passport HAVING count(DISTINCT event_type) >= 2""")

FRAUD_AMOUNT_EXPOSURE_DAILY_SQL = _sql(*_FRAUD, select="""
SELECT CAST(event_dt AS DATE) AS event_date, event_type, count(*) AS hits,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS total_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(22,2)) AS success_amount
FROM hits GROUP BY 1, 2""")

FRAUD_SUMMARY_BY_CITY_DAY_SQL = _sql(*_FRAUD, select="""
SELECT CAST(h.event_dt AS DATE) AS event_date, c.terminal_city, h.event_type, count(*) AS hits
FROM hits h LEFT JOIN (SELECT terminal_id, arg_max_null(terminal_city, effective_from) AS terminal_city
                       FROM snap GROUP BY terminal_id) c ON h.terminal = c.terminal_id
GROUP BY 1, 2, 3""")

ORPHAN_TRANSACTIONS_SQL = _sql(sc.FACTS, select="""
SELECT f.transaction_id, f.card_num,
       CASE WHEN c.card_num IS NULL THEN 'unknown_card' WHEN a.account IS NULL THEN 'unknown_account'
            ELSE 'unknown_client' END AS reason
FROM facts f LEFT JOIN bank_cards c ON f.card_num = c.card_num
LEFT JOIN card_accounts a ON c.account = a.account
LEFT JOIN card_holders h ON a.client = h.client_id
WHERE h.client_id IS NULL""")

COMMON_POINT_OF_COMPROMISE_SQL = _sql(*_FRAUD, select="""
SELECT x.terminal, x.exposed_cards, a.all_cards, x.exposed_cards / a.all_cards AS exposed_share
FROM (SELECT f.terminal, count(DISTINCT f.card_num) AS exposed_cards
      FROM facts f JOIN (SELECT card_num, min(event_dt) AS first_hit FROM hits WHERE card_num IS NOT NULL
                         GROUP BY card_num) fh ON f.card_num = fh.card_num
      WHERE f.oper_result = 'SUCCESS' AND f.terminal IS NOT NULL
        AND f.transaction_date >= fh.first_hit - INTERVAL 7 DAY AND f.transaction_date < fh.first_hit
      GROUP BY f.terminal HAVING count(DISTINCT f.card_num) >= 2) x
JOIN (SELECT terminal, count(DISTINCT card_num) AS all_cards FROM facts WHERE terminal IS NOT NULL
      GROUP BY terminal) a ON x.terminal = a.terminal""")

RULE_DIFFERENT_CITY_POINT_IN_TIME_SQL = _sql(sc.FACTS, sc.ENRICHED, SCD2, """
pit AS (
  SELECT e.*, s.terminal_city AS city
  FROM enriched e LEFT JOIN scd2 s ON e.terminal = s.terminal_id
   AND s.effective_from <= CAST(e.event_dt AS DATE) AND CAST(e.event_dt AS DATE) <= s.effective_to
),
seq AS (
  SELECT *, lag(city) OVER w AS prev_city, lag(event_dt) OVER w AS prev_dt
  FROM pit WINDOW w AS (PARTITION BY passport ORDER BY event_dt, transaction_id, terminal NULLS LAST,
    card_num NULLS LAST, amount NULLS LAST, oper_result NULLS LAST)
)""", select="""
SELECT event_dt, passport, fio, phone, 'diff_town' AS event_type, TIMESTAMP '{run_time}' AS report_dt FROM seq
WHERE prev_city IS NOT NULL AND city IS NOT NULL AND prev_city <> city AND prev_dt > event_dt - INTERVAL 1 HOUR""")

FRAUD_RULE_OVERLAP_SQL = _sql(*_FRAUD, select="""
SELECT CAST(event_dt AS DATE) AS event_date, rules, count(*) AS transactions
FROM (SELECT transaction_id, event_dt, card_num, list_sort(list_distinct(list(event_type))) AS rules
      FROM hits GROUP BY transaction_id, event_dt, card_num)
WHERE len(rules) >= 2 GROUP BY 1, 2""")
