"""Jobs that write a table return what the plain SQL states, and a rerun replaces their own rows."""

import pytest

from cardwatch.plans import fraud, tables, terminals, warehouse
from tests.compare import assert_matches_sql

CASES = [
    (tables.transactions, fraud.CLEAN_TRANSACTIONS_SQL),
    (tables.passport_blacklist, fraud.LOAD_PASSPORT_BLACKLIST_SQL),
    (tables.terminal_history, terminals.LOAD_TERMINAL_HISTORY_SQL),
    (tables.fraud_daily_summary, fraud.FRAUD_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rerun_replaces_the_table(spark, sf0001, scratch, job, sql):
    job(spark, sf0001, root=scratch)
    assert_matches_sql(job(spark, sf0001, root=scratch), sql, sf0001)
    if job is tables.fraud_daily_summary:
        assert_matches_sql(warehouse.read_report(spark, warehouse.Warehouse(scratch), fraud.DEFAULT_RUN_TIME), fraud.FRAUD_REPORT_SQL, sf0001)
