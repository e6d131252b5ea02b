"""Master-data jobs: shared passports, expiry watchlists, counts and quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import blacklist as bl, masters as ms
from cardwatch.plans import sql_common as sc
from cardwatch.sources.tables import load_inputs

# Default reference day of the watchlists: the first day of the feed period.
DEFAULT_AS_OF = date(2025, 3, 1)


def shared_passports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passport numbers recorded for more than one client."""
    return ms.shared_passports(load_inputs(spark, data_dir).clients)


def passport_expiry_watchlist(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                              horizon_days: int = 30) -> DataFrame:
    """Clients whose passport expires within the horizon."""
    return ms.passport_expiry_watchlist(load_inputs(spark, data_dir).clients, as_of, horizon_days)


def account_expiry_watchlist(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                             horizon_days: int = 30) -> DataFrame:
    """Accounts whose contract ends within the horizon."""
    return ms.account_expiry_watchlist(load_inputs(spark, data_dir).accounts, as_of, horizon_days)


def cards_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's number of accounts and cards."""
    inp = load_inputs(spark, data_dir)
    return ms.cards_per_client(inp.clients, inp.accounts, inp.cards)


def client_master_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of data-quality defects in the master tables."""
    inp = load_inputs(spark, data_dir)
    return ms.client_master_quality(inp.clients, inp.accounts, inp.cards)


def blacklisted_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose passport is on the blacklist."""
    inp = load_inputs(spark, data_dir)
    return ms.blacklisted_clients(inp.clients, bl.earliest_blacklist(inp.blacklist_feed))


SHARED_PASSPORTS_SQL = sc.statement(select="""
SELECT passport_num, count(*) AS client_count, list_sort(list(client_id)) AS client_ids
FROM card_holders WHERE passport_num IS NOT NULL GROUP BY passport_num HAVING count(*) >= 2""")

PASSPORT_EXPIRY_WATCHLIST_SQL = sc.statement(select="""
SELECT client_id, passport_num, passport_valid_to, CAST(passport_valid_to - DATE '2025-03-01' AS INTEGER) AS days_left
FROM card_holders WHERE passport_valid_to BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'""")

ACCOUNT_EXPIRY_WATCHLIST_SQL = sc.statement(select="""
SELECT account, client, valid_to, CAST(valid_to - DATE '2025-03-01' AS INTEGER) AS days_left
FROM card_accounts WHERE valid_to BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'""")

CARDS_PER_CLIENT_SQL = sc.statement(select="""
SELECT h.client_id,
       (SELECT count(*) FROM card_accounts a WHERE a.client = h.client_id) AS account_count,
       (SELECT count(*) FROM bank_cards c JOIN card_accounts a ON c.account = a.account
        WHERE a.client = h.client_id) AS card_count
FROM card_holders h""")

CLIENT_MASTER_QUALITY_SQL = sc.statement(select="""
SELECT 'client_null_passport' AS check_name, count(*) AS row_count FROM card_holders WHERE passport_num IS NULL
UNION ALL SELECT 'client_shared_passport', count(*) FROM card_holders h
  WHERE passport_num IS NOT NULL AND (SELECT count(*) FROM card_holders o WHERE o.passport_num = h.passport_num) > 1
UNION ALL SELECT 'client_no_passport_expiry', count(*) FROM card_holders WHERE passport_valid_to IS NULL
UNION ALL SELECT 'account_unknown_client', count(*) FROM card_accounts a
  WHERE NOT EXISTS (SELECT 1 FROM card_holders h WHERE h.client_id = a.client)
UNION ALL SELECT 'card_unknown_account', count(*) FROM bank_cards c
  WHERE NOT EXISTS (SELECT 1 FROM card_accounts a WHERE a.account = c.account)
UNION ALL SELECT 'client_without_account', count(*) FROM card_holders h
  WHERE NOT EXISTS (SELECT 1 FROM card_accounts a WHERE a.client = h.client_id)""")

BLACKLISTED_CLIENTS_SQL = sc.statement(sc.BLACKLIST, select="""
SELECT h.client_id, h.passport_num, b.entry_dt, h.passport_valid_to
FROM card_holders h JOIN blacklist b ON h.passport_num = b.passport_num""")
