"""Jobs move no more of a transaction than they need."""

from cardwatch.operators import rules as ru
from cardwatch.plans import warehouse as whm
from cardwatch.streaming import jobs as sj


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _facts(spark, path: str):
    # Made-up transaction.
    row = ("1", "2025-03-01 10:00:00", "1,00", "c1", "PAYMENT", "SUCCESS", "T1", "transactions_01032025.txt")
    wh = whm.Warehouse(path)
    whm.store_transaction_batch(spark.createDataFrame([row], whm.schemas.TXN_STAGING), 0, wh)
    return whm.read_facts(spark, wh)


def test_reading_facts_does_not_shuffle_them_by_file(spark, scratch):
    assert "SortMergeJoin" not in _plan(_facts(spark, scratch))


def test_amount_rule_joins_no_terminals(spark, scratch):
    facts = _facts(spark, scratch)
    profile = "card_num string, account string, account_valid_to date, client_id string, passport string, passport_valid_to date, " \
              "fio string, phone string, entry_dt date, holder long"
    static = {"profile": f"{scratch}/profile", "city": f"{scratch}/never_written"}
    spark.createDataFrame([], profile).write.parquet(static["profile"])
    rows = sj._static_rule_input(spark, static, facts, (ru.AMOUNT_GUESSING,))
    hits = ru.rule_hits(rows, "2025-03-31 00:00:00", rules=(ru.AMOUNT_GUESSING,), people=spark.read.parquet(static["profile"]), person="holder")
    window = _plan(hits).split("Window", 1)[1].split("BroadcastExchange", 1)[0]
    assert "fio" not in window and hits.count() == 0
