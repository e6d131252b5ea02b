"""Streaming jobs over a transaction inbox."""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from cardwatch import schemas
from cardwatch.operators import activity as ac, enrich as en, facts as fa, reports as rp, rules as ru
from cardwatch.operators import terminals as te
from cardwatch.plans import warehouse as whm
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sources import text_files


def _each_batch(spark: SparkSession, inbox: str, wh: Warehouse, name: str, files_per_batch: int | None, result) -> str:
    """Store ``result`` of the typed rows of each batch of new files; returns the folder of all batches.

    A batch that is replayed after a failure replaces its own folder. Nothing
    depends on the order of the files, so rows may be late by any time.
    """
    out = wh.path("stream", name)

    def handle(lines: DataFrame, batch_id: int) -> None:
        facts = fa.clean_transactions(text_files.parse_lines(lines))
        result(facts).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    stream = text_files.stream_transaction_files(spark, inbox, files_per_batch=files_per_batch)
    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", wh.checkpoint(f"stream_{name}"))
     .trigger(availableNow=True).start().awaitTermination())
    return out


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches stored in ``path``; empty before the first one."""
    try:
        return spark.read.schema(schema).parquet(path).drop("batch")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# --- row rules ---------------------------------------------------------------------------------

def stream_row_rule(spark: SparkSession, inbox: str, wh: Warehouse, rule: str, run_time: str,
                    files_per_batch: int | None = 1) -> DataFrame:
    """Flag expired-account or bad-passport transactions as files arrive.

    Each batch joins its new rows to the card profile (masters plus blacklist).
    """
    clients, accounts, cards = whm.master_inputs(spark, wh)
    blacklist = whm.read_blacklist(spark, wh) if rule == ru.INVALID_PASSPORT else None
    profile = en.card_profile(cards, accounts, clients, blacklist=blacklist)

    def hits(facts: DataFrame) -> DataFrame:
        return ru.report_rows(ru.rule_hits(en.enrich_transactions(facts, profile), run_time, rules=(rule,)))

    return _stored(spark, _each_batch(spark, inbox, wh, rule, files_per_batch, hits), schemas.FRAUD_REPORT)


# --- hourly city counts and card sessions: partial results per batch, merged on reading ---------

HOURLY_SCHEMA = "terminal_city string, hour timestamp_ntz, txn_count bigint, total_amount decimal(22,2)"


def stream_city_hourly_counts(spark: SparkSession, inbox: str, wh: Warehouse, terminal_city: DataFrame,
                              files_per_batch: int | None = 1) -> DataFrame:
    """Hourly transaction counts and money per terminal city, maintained as files arrive.

    Each batch stores the counts of its own rows; an hour's value is their sum.
    """
    def counts(facts: DataFrame) -> DataFrame:
        part = ac.city_hourly_volume(facts, terminal_city)
        return part.select("terminal_city", "hour", "txn_count", F.col("total_amount").cast("decimal(22,2)").alias(
            "total_amount"))

    parts = _stored(spark, _each_batch(spark, inbox, wh, "city_hourly", files_per_batch, counts), HOURLY_SCHEMA)
    return parts.groupBy("terminal_city", "hour").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"))


SESSION_SCHEMA = "card_num string, slot bigint, session_start timestamp_ntz, session_end timestamp_ntz, " \
                 "txn_count bigint, total_amount decimal(22,2)"


def _merged(parts: DataFrame, *keys: str) -> DataFrame:
    """Parts of sessions with equal ``keys`` as one."""
    return parts.groupBy(*keys).agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("txn_count").alias("txn_count"), F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"))


def stream_card_sessions(spark: SparkSession, inbox: str, wh: Warehouse, gap: timedelta = timedelta(minutes=30),
                         files_per_batch: int | None = 1) -> DataFrame:
    """Activity sessions per card (a new session after more than ``gap`` of quiet), as files arrive.

    A card's rows within one slot of time as long as ``gap`` always share a
    session, so each batch stores one row per card and slot. Reading merges
    the batches' slots and then joins neighbouring slots to sessions: a busy
    card costs as many rows as it has slots, not transactions.
    """
    slot = F.floor(ru.micros("transaction_date") / int(gap.total_seconds() * 1_000_000))

    def slots(facts: DataFrame) -> DataFrame:
        rows = facts.filter(F.col("card_num").isNotNull()).select(
            "card_num", slot.alias("slot"), F.col("transaction_date").alias("session_start"),
            F.col("transaction_date").alias("session_end"), F.lit(1).alias("txn_count"),
            F.coalesce("amount", F.lit(0)).alias("total_amount"))
        return _merged(rows, "card_num", "slot")

    stored = _stored(spark, _each_batch(spark, inbox, wh, "card_sessions", files_per_batch, slots), SESSION_SCHEMA)
    in_time = Window.partitionBy("card_num").orderBy("slot")
    quiet = F.col("session_start") - F.lag("session_end").over(in_time) > F.lit(gap)
    parts = (_merged(stored, "card_num", "slot").withColumn("starts", F.coalesce(quiet, F.lit(True)).cast("int"))
             .withColumn("session", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0))))
    return _merged(parts, "card_num", "session").drop("session")


# --- sequence rules and daily counts: per-day recomputation -------------------------------------

def stream_sequence_rules(spark: SparkSession, inbox: str, wh: Warehouse, rules, run_time: str, name: str,
                          files_per_batch: int | None = 1) -> DataFrame:
    """Rule hits kept exact while files (with late rows) stream in.

    Each micro-batch appends its typed rows to the day-partitioned fact store,
    which holds every passport's history. A new row can change the hits of its
    own day and, within the look-back, of the next day; exactly those event
    days are recomputed in one job from the fact partitions of those days and
    the hour before each, and written as the batch's version of those days.
    A small manifest records which batch holds the current version of each
    day, so a day whose hits vanished is replaced too. The static inputs (card
    profile with blacklist dates, terminal city summary) are written once per
    run instead of being rebuilt in every micro-batch. Replays after a restart
    rewrite the same batch folders.
    """
    rules = tuple(rules)
    stream = text_files.stream_transaction_files(spark, inbox, files_per_batch=files_per_batch)
    out = wh.path("stream", name)
    static = _write_static_rule_inputs(spark, wh, name)
    # Every stream numbers its batches from 0, so each keeps its rows in a store of its own.
    store = whm.Warehouse(wh.path("stream", f"{name}_store"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        whm.store_transaction_batch(text_files.parse_lines(batch), batch_id, store)
        new = whm.read_facts(spark, store).filter(F.col("load_id") == batch_id)
        touched = new.select(F.explode(F.array(
            F.to_date("transaction_date"),
            F.to_date(F.col("transaction_date") + F.lit(ru.CITY_WINDOW)))).alias("event_date")).distinct()
        days = [r.event_date for r in touched.collect()]
        if not days:
            return
        lookback_days = sorted({d - timedelta(days=1) for d in days} | set(days))
        last_hour = F.to_timestamp_ntz(F.date_add("txn_day", 1)) - F.lit(ru.CITY_WINDOW)
        facts = whm.read_facts(spark, store).filter(F.col("txn_day").isin(lookback_days)).filter(
            F.col("txn_day").isin(days) | (F.col("transaction_date") >= last_hour))
        hits = ru.rule_hits(_static_rule_input(spark, static, facts, rules), run_time, rules=rules,
                            people=spark.read.parquet(static["profile"]), person="holder")
        rows = ru.report_rows(hits).withColumn("event_date", F.to_date("event_dt"))
        rows.filter(F.col("event_date").isin(days)).write.mode("overwrite").partitionBy("event_date").parquet(
            f"{out}/batch={batch_id}")
        manifest = spark.createDataFrame([(d, batch_id) for d in days], "event_date date, batch long")
        manifest.write.mode("overwrite").parquet(f"{out}_manifest/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", wh.checkpoint(f"stream_{name}"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_day_versions(spark, out)


def current_day_versions(spark: SparkSession, out: str) -> DataFrame:
    """Hits of each event day from the latest batch that recomputed it."""
    schema = StructType(list(schemas.FRAUD_REPORT.fields)).add("batch", "long").add("event_date", "date")
    try:
        versions = spark.read.schema(schema).parquet(out)
        manifest = spark.read.schema("event_date date, batch long").parquet(f"{out}_manifest")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schemas.FRAUD_REPORT)
        raise
    current = manifest.groupBy("event_date").agg(F.max("batch").alias("batch"))
    return versions.join(current, ["event_date", "batch"]).select(*schemas.FRAUD_REPORT.fieldNames())


def _write_static_rule_inputs(spark: SparkSession, wh: Warehouse, name: str) -> dict:
    """Card profile (with blacklist dates) and terminal city summary, written once for the stream."""
    clients, accounts, cards = whm.master_inputs(spark, wh)
    profile = en.card_profile(cards, accounts, clients, blacklist=whm.read_blacklist(spark, wh))
    city = te.terminal_city_profile(whm.read_terminal_history(spark, wh))
    paths = {"profile": wh.path("stream", f"{name}_static", "card_profile"),
             "city": wh.path("stream", f"{name}_static", "terminal_city")}
    # The number of a profile row stands for its names, which are joined to the hits only.
    profile.withColumn("holder", F.monotonically_increasing_id()).write.mode("overwrite").parquet(paths["profile"])
    city.write.mode("overwrite").parquet(paths["city"])
    return paths


def _static_rule_input(spark: SparkSession, static: dict, facts: DataFrame, rules: tuple) -> DataFrame:
    profile = spark.read.parquet(static["profile"])
    enriched = en.enrich_transactions(facts.drop("load_id", "txn_day"), profile, keep=("holder",))
    if ru.DIFFERENT_CITY not in rules:
        return enriched
    return ru.attach_city_profile(enriched, spark.read.parquet(static["city"]))


def stream_fraud_daily_counts(spark: SparkSession, inbox: str, wh: Warehouse, run_time: str,
                              files_per_batch: int | None = 1) -> DataFrame:
    """Daily hit counts of the four rules, kept exact as files stream in."""
    hits = stream_sequence_rules(spark, inbox, wh, ru.ALL_RULES, run_time, "all_rules", files_per_batch)
    return rp.daily_summary(hits)
