"""The analysts' jobs agree with their plain SQL statements on the sample tables."""

import pytest

from cardwatch.plans import investigations as inv
from tests.compare import assert_matches_sql

CASES = [
    (inv.consolidate_transactions, inv.CONSOLIDATE_TRANSACTIONS_SQL),
    (inv.cards_used_together, inv.CARDS_USED_TOGETHER_SQL),
    (inv.rule_time_limit_backtest, inv.RULE_TIME_LIMIT_BACKTEST_SQL),
    (inv.fraud_report_changes, inv.FRAUD_REPORT_CHANGES_SQL),
    (inv.transaction_history_features, inv.TRANSACTION_HISTORY_FEATURES_SQL),
    (inv.spend_after_first_alert, inv.SPEND_AFTER_FIRST_ALERT_SQL),
    (inv.pass_through_accounts, inv.PASS_THROUGH_ACCOUNTS_SQL),
    (inv.city_travel_times, inv.CITY_TRAVEL_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, allow_empty=True)
