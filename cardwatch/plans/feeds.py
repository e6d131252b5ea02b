"""Feed jobs: file catalog, per-file validation, duplicate IDs and late deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.functions.parsing import date_from_file_name
from cardwatch.operators import facts as fa
from cardwatch.plans import sql_common as sc
from cardwatch.sources.tables import load_inputs


def feed_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered feed file with its date and row count."""
    inp = load_inputs(spark, data_dir)
    feeds = [("transactions", inp.txn_feed), ("passport_blacklist", inp.blacklist_feed),
             ("terminals", inp.terminal_snapshots)]
    counted = [df.groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("feed"), "file_name", date_from_file_name("file_name").alias("file_date"), "row_count")
        for name, df in feeds]
    return reduce(DataFrame.unionByName, counted)


def validate_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction file: defect counts and an accept or reject verdict."""
    return fa.validate_transaction_feed(load_inputs(spark, data_dir).txn_feed)


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction IDs delivered more than once."""
    return fa.duplicate_transaction_ids(load_inputs(spark, data_dir).txn_feed)


def late_arriving_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions delivered in a file dated after their own day."""
    return fa.late_arriving_transactions(fa.clean_transactions(load_inputs(spark, data_dir).txn_feed))


_FILE_DATE = "CAST(try_strptime(regexp_extract(string_split(file_name, '_')[-1], '^([0-9]{8})', 1), '%d%m%Y') AS DATE)"

FEED_FILE_CATALOG_SQL = sc.statement(select=f"""
SELECT 'transactions' AS feed, file_name, {_FILE_DATE} AS file_date, count(*) AS row_count FROM txn_feed GROUP BY file_name
UNION ALL
SELECT 'passport_blacklist', file_name, {_FILE_DATE}, count(*) FROM blacklist_feed GROUP BY file_name
UNION ALL
SELECT 'terminals', file_name, {_FILE_DATE}, count(*) FROM terminal_snapshots GROUP BY file_name""")

VALIDATE_TRANSACTION_FEED_SQL = sc.statement(sc.FACTS, select="""
SELECT t.file_name, count(*) AS row_count, count(*) FILTER (WHERE NOT ts_ok) AS bad_timestamp_rows,
       count(*) FILTER (WHERE amount IS NOT NULL AND NOT amt_ok) AS bad_amount_rows,
       count(*) FILTER (WHERE amount IS NULL) AS null_amount_rows,
       count(*) - any_value(d.distinct_rows) AS repeated_rows,
       CASE WHEN count(*) FILTER (WHERE NOT ts_ok OR (amount IS NOT NULL AND NOT amt_ok)) > 0 THEN 'reject'
            ELSE 'accept' END AS verdict
FROM feed_typed t JOIN (SELECT file_name, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM txn_feed)
                        GROUP BY file_name) d ON t.file_name = d.file_name
GROUP BY t.file_name""")

DUPLICATE_TRANSACTION_IDS_SQL = sc.statement(select="""
SELECT transaction_id, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
       count(DISTINCT (transaction_date, amount, card_num, oper_type, oper_result, terminal)) > 1 AS differing
FROM txn_feed GROUP BY transaction_id HAVING count(*) > 1""")

LATE_ARRIVING_TRANSACTIONS_SQL = sc.statement(sc.FACTS, select=f"""
SELECT transaction_id, transaction_date, file_name, {_FILE_DATE} AS file_date,
       CAST({_FILE_DATE} - CAST(transaction_date AS DATE) AS INTEGER) AS days_late
FROM facts WHERE CAST(transaction_date AS DATE) < {_FILE_DATE}""")
