"""Jobs that write one warehouse table from the stored inputs and return it as stored.

Without a ``root`` each run writes to a new warehouse under the checkpoint
folder. A rerun with the same ``root`` replaces its own rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch import schemas
from cardwatch.operators import blacklist as bl, terminals as te
from cardwatch.plans import fraud, warehouse as whm
from cardwatch.session import scratch_dir
from cardwatch.sources.tables import load_inputs


def _warehouse(spark: SparkSession, root: str | None) -> whm.Warehouse:
    return whm.Warehouse(root or scratch_dir(spark, "warehouse"))


def transactions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The typed fact table, partitioned by transaction day; rows that cannot be typed go to the quarantine."""
    wh = _warehouse(spark, root)
    feed = load_inputs(spark, data_dir).txn_feed.withColumn("transaction_id", F.col("transaction_id").cast("string"))
    whm.store_transaction_batch(feed, whm.TABLE_LOAD, wh)
    return whm.read_facts(spark, wh).select(*schemas.FACT_TRANSACTION.fieldNames())


def passport_blacklist(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The blacklist, rebuilt from all listings."""
    wh = _warehouse(spark, root)
    bl.earliest_blacklist(load_inputs(spark, data_dir).blacklist_feed).write.mode("overwrite").parquet(wh.blacklist)
    return whm.read_blacklist(spark, wh)


def terminal_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The terminal history, rebuilt from all snapshots."""
    wh = _warehouse(spark, root)
    te.terminal_history(load_inputs(spark, data_dir).terminal_snapshots).write.mode("overwrite").parquet(wh.terminal_history)
    return whm.read_terminal_history(spark, wh)


def fraud_report(spark: SparkSession, data_dir: str, run_time: str = fraud.DEFAULT_RUN_TIME, root: str | None = None) -> DataFrame:
    """The report of ``run_time``, in a partition of its own."""
    wh = _warehouse(spark, root)
    whm.store_report(fraud.fraud_report(spark, data_dir, run_time), wh, run_time)
    return whm.read_report(spark, wh, run_time)


def fraud_daily_summary(spark: SparkSession, data_dir: str, run_time: str = fraud.DEFAULT_RUN_TIME,
                        root: str | None = None) -> DataFrame:
    """The report and its daily summary of ``run_time``; returns the summary."""
    wh = _warehouse(spark, root)
    fraud_report(spark, data_dir, run_time, wh.root)
    whm.write_summary(spark, wh, run_time)
    return whm.read_summary(spark, wh, run_time)
