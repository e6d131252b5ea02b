"""Terminal, master-data, activity and feed jobs agree with their plain SQL statements."""

import pytest

from cardwatch.plans import activity, feeds, masters, terminals
from tests.compare import assert_matches_sql

CASES = [
    (terminals.terminal_change_marks, terminals.TERMINAL_CHANGE_MARKS_SQL),
    (terminals.load_terminal_history, terminals.LOAD_TERMINAL_HISTORY_SQL),
    (terminals.terminal_history_scd2, terminals.TERMINAL_HISTORY_SCD2_SQL),
    (terminals.terminal_city_changes, terminals.TERMINAL_CITY_CHANGES_SQL),
    (terminals.terminals_gone_missing, terminals.TERMINALS_GONE_MISSING_SQL),
    (terminals.terminal_snapshot_quality, terminals.TERMINAL_SNAPSHOT_QUALITY_SQL),
    (terminals.blacklist_feed_changes, terminals.BLACKLIST_FEED_CHANGES_SQL),
    (masters.shared_passports, masters.SHARED_PASSPORTS_SQL),
    (masters.passport_expiry_watchlist, masters.PASSPORT_EXPIRY_WATCHLIST_SQL),
    (masters.account_expiry_watchlist, masters.ACCOUNT_EXPIRY_WATCHLIST_SQL),
    (masters.cards_per_client, masters.CARDS_PER_CLIENT_SQL),
    (masters.client_master_quality, masters.CLIENT_MASTER_QUALITY_SQL),
    (masters.blacklisted_clients, masters.BLACKLISTED_CLIENTS_SQL),
    (activity.card_daily_activity, activity.CARD_DAILY_ACTIVITY_SQL),
    (activity.terminal_daily_activity, activity.TERMINAL_DAILY_ACTIVITY_SQL),
    (activity.city_hourly_volume, activity.CITY_HOURLY_VOLUME_SQL),
    (activity.terminal_rejection_rate, activity.TERMINAL_REJECTION_RATE_SQL),
    (activity.client_spend_profile, activity.CLIENT_SPEND_PROFILE_SQL),
    (activity.top_terminals_by_amount, activity.TOP_TERMINALS_BY_AMOUNT_SQL),
    (activity.top_clients_by_spend, activity.TOP_CLIENTS_BY_SPEND_SQL),
    (activity.first_use_per_card, activity.FIRST_USE_PER_CARD_SQL),
    (activity.dormant_cards, activity.DORMANT_CARDS_SQL),
    (activity.unknown_terminal_transactions, activity.UNKNOWN_TERMINAL_TRANSACTIONS_SQL),
    (activity.amount_percentiles_by_type, activity.AMOUNT_PERCENTILES_BY_TYPE_SQL),
    (feeds.feed_file_catalog, feeds.FEED_FILE_CATALOG_SQL),
    (feeds.validate_transaction_feed, feeds.VALIDATE_TRANSACTION_FEED_SQL),
    (feeds.duplicate_transaction_ids, feeds.DUPLICATE_TRANSACTION_IDS_SQL),
    (feeds.late_arriving_transactions, feeds.LATE_ARRIVING_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, allow_empty=True)
