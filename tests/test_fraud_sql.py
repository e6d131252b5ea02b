"""The fraud jobs agree with their plain SQL statements on the sample tables."""

import pytest

from cardwatch.plans import fraud
from tests.compare import assert_matches_sql

CASES = [
    (fraud.clean_transactions, fraud.CLEAN_TRANSACTIONS_SQL),
    (fraud.quarantine_bad_transactions, fraud.QUARANTINE_BAD_TRANSACTIONS_SQL),
    (fraud.load_passport_blacklist, fraud.LOAD_PASSPORT_BLACKLIST_SQL),
    (fraud.enrich_transactions, fraud.ENRICH_TRANSACTIONS_SQL),
    (fraud.rule_invalid_passport, fraud.RULE_INVALID_PASSPORT_SQL),
    (fraud.rule_invalid_account, fraud.RULE_INVALID_ACCOUNT_SQL),
    (fraud.rule_different_city, fraud.RULE_DIFFERENT_CITY_SQL),
    (fraud.rule_amount_guessing, fraud.RULE_AMOUNT_GUESSING_SQL),
    (fraud.fraud_report, fraud.FRAUD_REPORT_SQL),
    (fraud.flagged_transactions, fraud.FLAGGED_TRANSACTIONS_SQL),
    (fraud.fraud_daily_summary, fraud.FRAUD_DAILY_SUMMARY_SQL),
    (fraud.fraud_hits_by_client, fraud.FRAUD_HITS_BY_CLIENT_SQL),
    (fraud.multi_rule_passports, fraud.MULTI_RULE_PASSPORTS_SQL),
    (fraud.fraud_amount_exposure_daily, fraud.FRAUD_AMOUNT_EXPOSURE_DAILY_SQL),
    (fraud.fraud_summary_by_city_day, fraud.FRAUD_SUMMARY_BY_CITY_DAY_SQL),
    (fraud.orphan_transactions, fraud.ORPHAN_TRANSACTIONS_SQL),
    (fraud.common_point_of_compromise, fraud.COMMON_POINT_OF_COMPROMISE_SQL),
    (fraud.fraud_rule_overlap, fraud.FRAUD_RULE_OVERLAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, allow_empty=which == "odd")
