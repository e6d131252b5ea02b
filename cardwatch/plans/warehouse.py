"""The warehouse run: feed files to staging, typed facts and dimensions, then the fraud report.

Layout under one root folder (all Parquet):

* ``staging/{transactions,blacklist,terminals}/load_id=N`` raw rows of ingest batch N
* ``facts/transactions/load_id=N/txn_day=D`` typed transactions of batch N
* ``quarantine/transactions/load_id=N`` untypable transaction rows with the reason
* ``dim/passport_blacklist``, ``dim/terminal_history`` rebuilt from all staged loads
* ``master/{clients,accounts,cards}`` master tables with fixed schemas
* ``report/fraud_report/run=<T>/event_date=D`` and ``report/fraud_summary/run=<T>``
* ``_checkpoints/<feed>`` file-stream checkpoints: which files were consumed
* ``loads/<feed>/load_id=N`` files and versions of load N, where files are loaded by
  :mod:`cardwatch.plans.deliveries`; only the latest version of a file is read

Every write replaces only its own partition (a batch, a run, a day), so a
retry after a failure at any point rewrites the same rows instead of adding
to them. Feed files are consumed through checkpointed file streams with an
``availableNow`` trigger: each file belongs to exactly one batch, and a batch
interrupted before its commit is replayed with the same files and batch ID.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from cardwatch import schemas
from cardwatch.operators import blacklist as bl, enrich as en, facts as fa, reports as rp, rules as ru
from cardwatch.operators import terminals as te
from cardwatch.sources import text_files, workbooks
from cardwatch.sources.tables import Inputs


@dataclass(frozen=True)
class Warehouse:
    """Paths of the warehouse tables under ``root``."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def staging_transactions(self) -> str:
        return self.path("staging", "transactions")

    @property
    def staging_blacklist(self) -> str:
        return self.path("staging", "blacklist")

    @property
    def staging_terminals(self) -> str:
        return self.path("staging", "terminals")

    @property
    def facts(self) -> str:
        return self.path("facts", "transactions")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine", "transactions")

    @property
    def blacklist(self) -> str:
        return self.path("dim", "passport_blacklist")

    @property
    def terminal_history(self) -> str:
        return self.path("dim", "terminal_history")

    def master(self, name: str) -> str:
        return self.path("master", name)

    @property
    def report(self) -> str:
        return self.path("report", "fraud_report")

    @property
    def summary(self) -> str:
        return self.path("report", "fraud_summary")

    def loads(self, feed: str) -> str:
        return self.path("loads", feed)

    def checkpoint(self, feed: str) -> str:
        return self.path("_checkpoints", feed)


def run_label(run_time: str) -> str:
    """Partition value of a run time: digits only, so it is safe in a path."""
    return "".join(ch for ch in run_time if ch.isdigit())


def _with(schema: StructType, *fields: StructField) -> StructType:
    return StructType(list(schema.fields) + list(fields))


LOAD_ID = StructField("load_id", LongType(), True)
# Loads from stored tables; file batches count from 0, so neither replaces the other.
TABLE_LOAD = -1
# Loads of replaceable files count from here, so they meet neither of the two.
FIRST_DELIVERY = 2 ** 40
LOADS_SCHEMA = StructType([StructField("file_name", StringType(), True), StructField("version", StringType(), True),
                           StructField("row_count", LongType(), True), LOAD_ID])
FACTS_SCHEMA = _with(schemas.FACT_TRANSACTION, LOAD_ID, StructField("txn_day", DateType(), True))
QUARANTINE_SCHEMA = _with(schemas.TXN_STAGING, StructField("reason", StringType(), True), LOAD_ID)
STAGED_TXN_SCHEMA = _with(schemas.TXN_STAGING, LOAD_ID)
STAGED_BLACKLIST_SCHEMA = _with(schemas.BLACKLIST_FEED, LOAD_ID)
STAGED_TERMINALS_SCHEMA = _with(schemas.TERMINAL_STAGING, StructField("file_name", StringType(), True), LOAD_ID)
REPORT_SCHEMA = _with(schemas.FRAUD_REPORT, StructField("run", StringType(), True),
                      StructField("event_date", DateType(), True))
SUMMARY_SCHEMA = _with(schemas.FRAUD_SUMMARY, StructField("run", StringType(), True))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A warehouse table with its explicit schema; empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_loads(spark: SparkSession, wh: Warehouse, feed: str) -> DataFrame:
    """The latest load of each replaceable file of a feed: ``file_name``, ``version``, ``row_count``, ``load_id``."""
    last = F.max_by(F.struct("version", "row_count", "load_id"), "load_id").alias("last")
    return _read(spark, wh.loads(feed), LOADS_SCHEMA).groupBy("file_name").agg(last).select("file_name", "last.*")


def _latest_versions(rows: DataFrame, wh: Warehouse, feed: str) -> DataFrame:
    """Leave out rows of file versions that were replaced, and of loads that were never finished."""
    loads = read_loads(rows.sparkSession, wh, feed).select("file_name", F.col("load_id").alias("last_load"))
    # One row per file: sent to every task, so that the rows themselves stay where they are.
    known = rows.join(F.broadcast(loads), "file_name", "left")
    kept = F.coalesce(F.col("load_id") == F.col("last_load"), F.col("load_id") < FIRST_DELIVERY)
    return known.filter(kept).select(rows.columns)


# --- ingestion -----------------------------------------------------------------------------------

def _stream_once(stream: DataFrame, checkpoint: str, handle) -> None:
    """Run ``handle(batch_df, batch_id)`` over every file not yet consumed, then stop."""
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def store_transaction_batch(staged: DataFrame, batch_id: int, wh: Warehouse) -> None:
    """Write one ingest batch: raw rows, typed facts by day and quarantined rows.

    Each output replaces the folder of this batch only, so replaying the batch
    after a failure leaves exactly one copy of its rows.
    """
    staged.write.mode("overwrite").parquet(f"{wh.staging_transactions}/load_id={batch_id}")
    raw = staged.sparkSession.read.schema(schemas.TXN_STAGING).parquet(
        f"{wh.staging_transactions}/load_id={batch_id}")
    facts = fa.clean_transactions(raw).withColumn("txn_day", F.to_date("transaction_date"))
    facts.write.mode("overwrite").partitionBy("txn_day").parquet(f"{wh.facts}/load_id={batch_id}")
    fa.quarantine_transactions(raw).write.mode("overwrite").parquet(f"{wh.quarantine}/load_id={batch_id}")


def ingest_transactions(spark: SparkSession, inbox: str, wh: Warehouse, files_per_batch: int | None = None,
                        on_batch=None, archive_dir: str | None = None) -> None:
    """Load every transaction file of ``inbox`` not loaded before (each file exactly once);
    optionally move loaded files to ``archive_dir``."""
    stream = text_files.stream_transaction_files(spark, inbox, files_per_batch=files_per_batch,
                                                 archive_dir=archive_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_transaction_batch(text_files.parse_lines(batch), batch_id, wh)
        if on_batch is not None:
            on_batch("transactions", batch_id)

    _stream_once(stream, wh.checkpoint("transactions"), handle)


def ingest_blacklist(spark: SparkSession, inbox: str, wh: Warehouse, on_batch=None,
                     archive_dir: str | None = None) -> None:
    """Load every blacklist workbook of ``inbox`` not loaded before; optionally archive loaded files."""
    stream = workbooks.stream_workbooks(spark, inbox, workbooks.BLACKLIST_PREFIX, archive_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        workbooks.decode_blacklist(batch).write.mode("overwrite").parquet(
            f"{wh.staging_blacklist}/load_id={batch_id}")
        if on_batch is not None:
            on_batch("blacklist", batch_id)

    _stream_once(stream, wh.checkpoint("blacklist"), handle)


def ingest_terminals(spark: SparkSession, inbox: str, wh: Warehouse, on_batch=None,
                     archive_dir: str | None = None) -> None:
    """Load every terminal snapshot workbook of ``inbox`` not loaded before; optionally archive loaded files."""
    stream = workbooks.stream_workbooks(spark, inbox, workbooks.TERMINALS_PREFIX, archive_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        workbooks.decode_terminals(batch).write.mode("overwrite").parquet(
            f"{wh.staging_terminals}/load_id={batch_id}")
        if on_batch is not None:
            on_batch("terminals", batch_id)

    _stream_once(stream, wh.checkpoint("terminals"), handle)


# --- warehouse tables ----------------------------------------------------------------------------

def load_master_tables(inputs: Inputs, wh: Warehouse) -> None:
    """Write clients, accounts and cards with their fixed schemas (text IDs stay text)."""
    for name, df, schema in (("clients", inputs.clients, schemas.CLIENTS),
                             ("accounts", inputs.accounts, schemas.ACCOUNTS),
                             ("cards", inputs.cards, schemas.CARDS)):
        schemas.conform(df, schema).write.mode("overwrite").parquet(wh.master(name))


def master_inputs(spark: SparkSession, wh: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (spark.read.schema(schemas.CLIENTS).parquet(wh.master("clients")),
            spark.read.schema(schemas.ACCOUNTS).parquet(wh.master("accounts")),
            spark.read.schema(schemas.CARDS).parquet(wh.master("cards")))


def rebuild_dimensions(spark: SparkSession, wh: Warehouse) -> None:
    """Blacklist and terminal history rebuilt from every staged load, never appended:
    many loads give the same tables as one load of all files."""
    bl.earliest_blacklist(read_staged(spark, wh, "blacklist")).write.mode("overwrite").parquet(wh.blacklist)
    te.terminal_history(read_staged(spark, wh, "terminals").drop("file_name", "load_id")).write.mode("overwrite").parquet(wh.terminal_history)


def read_staged(spark: SparkSession, wh: Warehouse, feed: str) -> DataFrame:
    """Raw staged rows of one feed (``transactions``, ``blacklist`` or ``terminals``) over all loads."""
    path, schema = {"transactions": (wh.staging_transactions, STAGED_TXN_SCHEMA),
                    "blacklist": (wh.staging_blacklist, STAGED_BLACKLIST_SCHEMA),
                    "terminals": (wh.staging_terminals, STAGED_TERMINALS_SCHEMA)}[feed]
    return _latest_versions(_read(spark, path, schema), wh, feed)


def read_facts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return _latest_versions(_read(spark, wh.facts, FACTS_SCHEMA), wh, "transactions")


def read_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return _latest_versions(_read(spark, wh.quarantine, QUARANTINE_SCHEMA), wh, "transactions")


def read_blacklist(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.schema(schemas.PASSPORT_BLACKLIST).parquet(wh.blacklist)


def read_terminal_history(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.schema(schemas.TERMINAL_HISTORY).parquet(wh.terminal_history)


def read_report(spark: SparkSession, wh: Warehouse, run_time: str) -> DataFrame:
    rows = _read(spark, wh.report, REPORT_SCHEMA).filter(F.col("run") == run_label(run_time))
    return rows.select(*schemas.FRAUD_REPORT.fieldNames())


def read_summary(spark: SparkSession, wh: Warehouse, run_time: str) -> DataFrame:
    rows = _read(spark, wh.summary, SUMMARY_SCHEMA).filter(F.col("run") == run_label(run_time))
    return rows.select(*schemas.FRAUD_SUMMARY.fieldNames())


# --- rules and report ----------------------------------------------------------------------------

def _rule_input(spark: SparkSession, wh: Warehouse, facts: DataFrame) -> DataFrame:
    clients, accounts, cards = master_inputs(spark, wh)
    profile = en.card_profile(cards, accounts, clients, blacklist=read_blacklist(spark, wh))
    enriched = en.enrich_transactions(facts.drop("load_id", "txn_day"), profile)
    city = te.terminal_city_profile(read_terminal_history(spark, wh))
    return ru.attach_city_profile(enriched, city)


def store_report(report: DataFrame, wh: Warehouse, run_time: str) -> None:
    """Replace the stored report of ``run_time``."""
    report.withColumn("event_date", F.to_date("event_dt")).write.mode("overwrite").partitionBy("event_date").parquet(
        f"{wh.report}/run={run_label(run_time)}")


def write_report(spark: SparkSession, wh: Warehouse, run_time: str) -> None:
    """Evaluate the four rules over all facts and replace the report of ``run_time``."""
    hits = ru.rule_hits(_rule_input(spark, wh, read_facts(spark, wh)), run_time)
    store_report(ru.report_rows(hits), wh, run_time)


def write_summary(spark: SparkSession, wh: Warehouse, run_time: str) -> None:
    """Count the stored report of ``run_time`` per day and rule; replaces that run's summary."""
    summary = rp.daily_summary(read_report(spark, wh, run_time))
    summary.write.mode("overwrite").parquet(f"{wh.summary}/run={run_label(run_time)}")


def write_report_for_day(spark: SparkSession, wh: Warehouse, day: date, run_time: str,
                         lookback: timedelta = ru.CITY_WINDOW) -> None:
    """Recompute the report rows of one event day and replace only that day's partition.

    Only the fact partitions of ``day`` and the day before are read (partition
    pruning on ``txn_day``), and of the day before only the last ``lookback``,
    which is all the sequence rules can look back to.
    """
    start = F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    facts = (read_facts(spark, wh)
             .filter(F.col("txn_day").isin(day - timedelta(days=1), day))
             .filter(F.col("transaction_date") >= start - F.lit(lookback)))
    hits = ru.rule_hits(_rule_input(spark, wh, facts), run_time)
    rows = ru.report_rows(hits).filter(F.to_date("event_dt") == F.lit(day))
    rows.write.mode("overwrite").parquet(f"{wh.report}/run={run_label(run_time)}/event_date={day.isoformat()}")


def run(spark: SparkSession, inbox: str, wh: Warehouse, masters: Inputs, run_time: str,
        files_per_batch: int | None = None, on_step=None, archive_dir: str | None = None) -> DataFrame:
    """The whole flow: ingest the three feeds, load tables, apply the rules, write report and summary.

    ``on_step`` (if given) is called with each step's name as it finishes;
    loaded files move to ``archive_dir`` (if given).
    Returns the stored daily summary of ``run_time``.
    """
    def done(step):
        if on_step is not None:
            on_step(step)

    load_master_tables(masters, wh)
    done("masters")
    ingest_blacklist(spark, inbox, wh, archive_dir=archive_dir)
    done("ingest_blacklist")
    ingest_terminals(spark, inbox, wh, archive_dir=archive_dir)
    done("ingest_terminals")
    ingest_transactions(spark, inbox, wh, files_per_batch=files_per_batch, archive_dir=archive_dir)
    done("ingest_transactions")
    rebuild_dimensions(spark, wh)
    done("dimensions")
    write_report(spark, wh, run_time)
    done("report")
    write_summary(spark, wh, run_time)
    done("summary")
    return read_summary(spark, wh, run_time)


# --- jobs over the stored input tables -----------------------------------------------------------

def _new_root(spark: SparkSession, name: str) -> str:
    from cardwatch.session import scratch_dir
    return scratch_dir(spark, name)


def load_master_tables_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the three master tables to a warehouse and report the rows written per table."""
    from cardwatch.sources.tables import load_inputs
    wh = Warehouse(root or _new_root(spark, "warehouse"))
    load_master_tables(load_inputs(spark, data_dir), wh)
    clients, accounts, cards = master_inputs(spark, wh)
    counted = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
               for name, df in (("clients", clients), ("accounts", accounts), ("cards", cards))]
    return counted[0].unionByName(counted[1]).unionByName(counted[2])


def load_reference_tables(spark: SparkSession, inputs: Inputs, wh: Warehouse, load_id: int = TABLE_LOAD) -> None:
    """Load masters and the staged blacklist and snapshot tables, then rebuild both dimensions."""
    inputs.blacklist_feed.write.mode("overwrite").parquet(f"{wh.staging_blacklist}/load_id={load_id}")
    snaps = te.dated_snapshots(inputs.terminal_snapshots)
    snaps.select(*schemas.TERMINAL_STAGING.fieldNames(), "file_name").write.mode("overwrite").parquet(
        f"{wh.staging_terminals}/load_id={load_id}")
    load_master_tables(inputs, wh)
    rebuild_dimensions(spark, wh)


def load_tables(spark: SparkSession, inputs: Inputs, wh: Warehouse, load_id: int = TABLE_LOAD) -> None:
    """Load already-staged feed tables (not files) as one batch: facts by day, dimensions, masters."""
    store_transaction_batch(inputs.txn_feed.withColumn("transaction_id", F.col("transaction_id").cast("string")),
                            load_id, wh)
    load_reference_tables(spark, inputs, wh, load_id)


DEFAULT_REPORT_DAY = date(2025, 3, 15)


def fraud_report_for_day(spark: SparkSession, data_dir: str, day: date = DEFAULT_REPORT_DAY,
                         run_time: str = "2025-03-31 00:00:00", root: str | None = None) -> DataFrame:
    """Load ``day``'s transactions and those of the hour before it into a warehouse, and replace
    the report rows of ``day``; returns them as stored.

    Valid raw timestamps sort as text in time order, so the scan itself skips other days.
    """
    from cardwatch.sources.tables import load_inputs
    wh, inputs = Warehouse(root or _new_root(spark, "warehouse")), load_inputs(spark, data_dir)
    start = datetime.combine(day, time()) - ru.CITY_WINDOW
    near = F.col("transaction_date").between(str(start), f"{day.isoformat()} 23:59:59")
    load_tables(spark, replace(inputs, txn_feed=inputs.txn_feed.filter(near)), wh)
    write_report_for_day(spark, wh, day, run_time)
    return read_report(spark, wh, run_time).filter(F.to_date("event_dt") == F.lit(day))


def _report_sql(where: str = "") -> str:
    from cardwatch.plans import sql_common as sc
    return sc.statement(sc.FACTS, sc.BLACKLIST, sc.ENRICHED, sc.HISTORY, sc.RULE_HITS,
                        select=sc.REPORT_SELECT + where)


FRAUD_REPORT_FOR_DAY_SQL = _report_sql(" WHERE CAST(event_dt AS DATE) = DATE '2025-03-15'")

LOAD_MASTER_TABLES_SQL = """
SELECT 'clients' AS table_name, count(*) AS row_count FROM card_holders
UNION ALL SELECT 'accounts', count(*) FROM card_accounts
UNION ALL SELECT 'cards', count(*) FROM bank_cards"""
