"""Activity jobs over the typed facts: per card, terminal, city, client; top-k lists; percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.operators import activity as ac, enrich as en, facts as fa, stats as st, terminals as te
from cardwatch.plans import sql_common as sc
from cardwatch.sources.tables import load_inputs


def _facts(spark, data_dir):
    return fa.clean_transactions(load_inputs(spark, data_dir).txn_feed)


def _enriched(spark, data_dir):
    inp = load_inputs(spark, data_dir)
    profile = en.card_profile(inp.cards, inp.accounts, inp.clients)
    return en.enrich_transactions(fa.clean_transactions(inp.txn_feed), profile)


def card_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and day: attempts, successes, rejections and money spent."""
    return ac.card_daily_activity(_facts(spark, data_dir))


def terminal_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal and day: transactions, distinct cards, money and rejections."""
    return ac.terminal_daily_activity(_facts(spark, data_dir))


def city_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and money per terminal city and clock hour."""
    inp = load_inputs(spark, data_dir)
    return ac.city_hourly_volume(fa.clean_transactions(inp.txn_feed), te.latest_terminal_city(inp.terminal_snapshots))


def terminal_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals with their rejected share of transactions."""
    return ac.terminal_rejection_rate(_facts(spark, data_dir))


def client_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's volume, money, activity span and breadth."""
    return ac.client_spend_profile(_enriched(spark, data_dir))


def top_terminals_by_amount(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k terminals that took the most successful money."""
    return ac.top_terminals_by_amount(_facts(spark, data_dir), k)


def top_clients_by_spend(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k clients with the most successful spending."""
    return ac.top_clients_by_spend(_enriched(spark, data_dir), k)


def first_use_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's first and last transaction and first terminal."""
    return ac.first_use_per_card(_facts(spark, data_dir))


def dormant_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards never used in the feed."""
    inp = load_inputs(spark, data_dir)
    return ac.dormant_cards(inp.cards, fa.clean_transactions(inp.txn_feed))


def unknown_terminal_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions at terminals no snapshot ever listed."""
    inp = load_inputs(spark, data_dir)
    return ac.unknown_terminal_transactions(fa.clean_transactions(inp.txn_feed), inp.terminal_snapshots)


PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def amount_percentiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank amount percentiles per operation type."""
    return st.exact_percentiles(_facts(spark, data_dir), "oper_type", "amount", PERCENTILES)


def approx_amount_percentiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated amount percentiles per terminal city (rank error under 0.01% of n)."""
    inp = load_inputs(spark, data_dir)
    rows = ac.with_terminal_city(fa.clean_transactions(inp.txn_feed), te.latest_terminal_city(inp.terminal_snapshots))
    return st.approx_percentiles(rows, "terminal_city", "amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_distinct_cards_per_terminal_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cards per terminal and day."""
    rows = _facts(spark, data_dir).filter(F.col("terminal").isNotNull() & F.col("card_num").isNotNull())
    est = st.approx_distinct(rows, ["terminal", F.to_date("transaction_date").alias("activity_date")], "card_num")
    return est.withColumnRenamed("approx", "approx_cards")


def approx_heavy_terminals(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Terminals carrying at least ``share`` of all transactions."""
    return st.heavy_hitters(_facts(spark, data_dir), "terminal", share)


_FACTS = (sc.FACTS,)

CARD_DAILY_ACTIVITY_SQL = sc.statement(*_FACTS, select="""
SELECT card_num, CAST(transaction_date AS DATE) AS activity_date, count(*) AS txn_count,
       count(*) FILTER (WHERE oper_result = 'SUCCESS') AS success_count,
       count(*) FILTER (WHERE oper_result = 'REJECT') AS reject_count,
       CAST(coalesce(sum(amount) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(22,2)) AS success_amount
FROM facts WHERE card_num IS NOT NULL GROUP BY 1, 2""")

TERMINAL_DAILY_ACTIVITY_SQL = sc.statement(*_FACTS, select="""
SELECT terminal, CAST(transaction_date AS DATE) AS activity_date, count(*) AS txn_count,
       count(DISTINCT card_num) AS distinct_cards, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS total_amount,
       count(*) FILTER (WHERE oper_result = 'REJECT') AS reject_count
FROM facts WHERE terminal IS NOT NULL GROUP BY 1, 2""")

_LATEST_CITY = sc.SNAPSHOT_DATES + """,
latest_city AS (SELECT terminal_id, arg_max_null(terminal_city, effective_from) AS terminal_city
                FROM snap GROUP BY terminal_id)"""

CITY_HOURLY_VOLUME_SQL = sc.statement(sc.FACTS, _LATEST_CITY, select="""
SELECT c.terminal_city, date_trunc('hour', f.transaction_date) AS hour, count(*) AS txn_count,
       CAST(coalesce(sum(f.amount), 0) AS DECIMAL(22,2)) AS total_amount
FROM facts f LEFT JOIN latest_city c ON f.terminal = c.terminal_id GROUP BY 1, 2""")

TERMINAL_REJECTION_RATE_SQL = sc.statement(*_FACTS, select="""
SELECT terminal, count(*) AS txn_count, count(*) FILTER (WHERE oper_result = 'REJECT') AS reject_count,
       count(*) FILTER (WHERE oper_result = 'REJECT') / count(*) AS reject_share
FROM facts WHERE terminal IS NOT NULL GROUP BY terminal""")

CLIENT_SPEND_PROFILE_SQL = sc.statement(sc.FACTS, sc.ENRICHED, select="""
SELECT client_id, count(*) AS txn_count,
       CAST(coalesce(sum(amount) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(22,2)) AS success_amount,
       min(event_dt) AS first_event_dt, max(event_dt) AS last_event_dt,
       count(DISTINCT card_num) AS distinct_cards, count(DISTINCT terminal) AS distinct_terminals
FROM enriched GROUP BY client_id""")

TOP_TERMINALS_BY_AMOUNT_SQL = sc.statement(*_FACTS, select="""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, terminal) AS INTEGER) AS rank, terminal, total_amount
FROM (SELECT terminal,
             CAST(coalesce(sum(amount) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(22,2)) AS total_amount
      FROM facts WHERE terminal IS NOT NULL GROUP BY terminal)
QUALIFY rank <= 10""")

TOP_CLIENTS_BY_SPEND_SQL = sc.statement(sc.FACTS, sc.ENRICHED, select="""
SELECT CAST(row_number() OVER (ORDER BY success_amount DESC, client_id) AS INTEGER) AS rank, client_id, fio,
       success_amount
FROM (SELECT client_id, max(fio) AS fio,
             CAST(coalesce(sum(amount) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(22,2)) AS success_amount
      FROM enriched GROUP BY client_id)
QUALIFY rank <= 100""")

FIRST_USE_PER_CARD_SQL = sc.statement(*_FACTS, select="""
SELECT card_num, first_event_dt, last_event_dt, terminal AS first_terminal, txn_count FROM (
  SELECT card_num, terminal, min(transaction_date) OVER c AS first_event_dt, max(transaction_date) OVER c AS last_event_dt,
         count(*) OVER c AS txn_count,
         row_number() OVER (PARTITION BY card_num ORDER BY transaction_date, transaction_id, terminal NULLS LAST) AS rn
  FROM facts WHERE card_num IS NOT NULL WINDOW c AS (PARTITION BY card_num))
WHERE rn = 1""")

DORMANT_CARDS_SQL = sc.statement(*_FACTS, select="""
SELECT card_num, account, create_dt FROM bank_cards c
WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.card_num = c.card_num)""")

UNKNOWN_TERMINAL_TRANSACTIONS_SQL = sc.statement(*_FACTS, select="""
SELECT transaction_id, transaction_date, terminal FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM terminal_snapshots s WHERE s.terminal_id = f.terminal)""")

AMOUNT_PERCENTILES_BY_TYPE_SQL = sc.statement(sc.FACTS, """
ranked AS (
  SELECT oper_type, amount, row_number() OVER (PARTITION BY oper_type ORDER BY amount) AS rn,
         count(*) OVER (PARTITION BY oper_type) AS n
  FROM facts WHERE amount IS NOT NULL
)""", select="""
SELECT oper_type, any_value(n) AS n,
       min(amount) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50,
       min(amount) FILTER (WHERE rn >= (n * 90 + 99) // 100) AS p90,
       min(amount) FILTER (WHERE rn >= (n * 99 + 99) // 100) AS p99
FROM ranked GROUP BY oper_type""")
