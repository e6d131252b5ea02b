"""Warehouse jobs over the stored tables: master loading and the single-day report."""

from datetime import date

from cardwatch.plans import warehouse
from tests.compare import assert_matches_sql


def test_load_master_tables(spark, sf001):
    assert_matches_sql(warehouse.load_master_tables_job(spark, sf001), warehouse.LOAD_MASTER_TABLES_SQL, sf001)


def test_master_tables_keep_text_ids(spark, sf001, scratch):
    warehouse.load_master_tables_job(spark, sf001, root=scratch).collect()
    wh = warehouse.Warehouse(scratch)
    clients, accounts, _ = warehouse.master_inputs(spark, wh)
    assert dict(clients.dtypes)["client_id"] == "string"
    assert dict(accounts.dtypes)["account"] == "string"
    assert clients.filter(clients.client_id.startswith("VIP-")).count() > 0


def test_report_for_day_matches_full_report(spark, sf001):
    assert_matches_sql(warehouse.fraud_report_for_day(spark, sf001), warehouse.FRAUD_REPORT_FOR_DAY_SQL, sf001)


def test_report_for_day_replaces_only_its_day(spark, sf001, scratch):
    run_time = "2025-03-31 00:00:00"
    day = date(2025, 3, 10)
    first = warehouse.fraud_report_for_day(spark, sf001, day=day, run_time=run_time, root=scratch).count()
    wh = warehouse.Warehouse(scratch)
    warehouse.write_report_for_day(spark, wh, day, run_time)
    warehouse.write_report_for_day(spark, wh, date(2025, 3, 11), run_time)
    again = warehouse.read_report(spark, wh, run_time)
    assert again.filter(again.event_dt.cast("date") == day).count() == first
