"""Activity summaries over typed facts and enriched transactions.

All are grouped aggregations with map-side partial aggregation, so a hot card
or terminal is reduced inside each map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

MONEY = "decimal(22,2)"


def _money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _is(result: str) -> Column:
    return F.coalesce(F.col("oper_result") == F.lit(result), F.lit(False))


def hour_of(ts: str) -> Column:
    """Timestamp truncated to the hour, staying ``timestamp_ntz`` (no zone involved)."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def card_daily_activity(facts: DataFrame) -> DataFrame:
    """Per card and day: attempts, successes, rejections and money spent."""
    return facts.filter(F.col("card_num").isNotNull()).groupBy(
        "card_num", F.to_date("transaction_date").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(_is("SUCCESS").cast("long")).alias("success_count"),
        F.sum(_is("REJECT").cast("long")).alias("reject_count"),
        _money_sum(F.when(_is("SUCCESS"), F.col("amount"))).alias("success_amount"))


def terminal_daily_activity(facts: DataFrame) -> DataFrame:
    """Per terminal and day: transactions, distinct cards, money and rejections."""
    return facts.filter(F.col("terminal").isNotNull()).groupBy(
        "terminal", F.to_date("transaction_date").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_distinct("card_num").alias("distinct_cards"),
        _money_sum(F.col("amount")).alias("total_amount"),
        F.sum(_is("REJECT").cast("long")).alias("reject_count"))


def with_terminal_city(facts: DataFrame, terminal_city: DataFrame) -> DataFrame:
    """Facts with the terminal's latest city (null for unknown or null terminals)."""
    cities = terminal_city.select(F.col("terminal_id").alias("terminal"), "terminal_city")
    return facts.join(cities, "terminal", "left")


def city_hourly_volume(facts: DataFrame, terminal_city: DataFrame) -> DataFrame:
    """Transactions and money per terminal city and clock hour."""
    return with_terminal_city(facts, terminal_city).groupBy(
        "terminal_city", hour_of("transaction_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("txn_count"), _money_sum(F.col("amount")).alias("total_amount"))


def terminal_rejection_rate(facts: DataFrame) -> DataFrame:
    """Per terminal: transactions, rejections and the rejected share."""
    per = facts.filter(F.col("terminal").isNotNull()).groupBy("terminal").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum(_is("REJECT").cast("long")).alias("reject_count"))
    return per.withColumn("reject_share", (F.col("reject_count") / F.col("txn_count")).cast("double"))


def client_spend_profile(enriched: DataFrame) -> DataFrame:
    """Per client: volume, successful money, first and last activity, cards and terminals used."""
    # One row per card and terminal first, so that the distinct counts need not copy every transaction.
    uses = enriched.groupBy("client_id", "card_num", "terminal").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(_is("SUCCESS"), F.col("amount"))).alias("amount"),
        F.min("event_dt").alias("first"), F.max("event_dt").alias("last"))
    return uses.groupBy("client_id").agg(
        F.sum("n").alias("txn_count"), _money_sum(F.col("amount")).alias("success_amount"),
        F.min("first").alias("first_event_dt"), F.max("last").alias("last_event_dt"),
        F.count_distinct("card_num").alias("distinct_cards"),
        F.count_distinct("terminal").alias("distinct_terminals"))


def _ranked_top(per_key: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """First k rows by ``value`` descending, ties by ``key``, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of k rows per partition; the numbering then runs over those k rows only.
    """
    top = per_key.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc())).cast("int")
    return top.withColumn("rank", rank)


def top_terminals_by_amount(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k terminals that took the most successful money."""
    per = facts.filter(F.col("terminal").isNotNull()).groupBy("terminal").agg(
        _money_sum(F.when(_is("SUCCESS"), F.col("amount"))).alias("total_amount"))
    return _ranked_top(per, "total_amount", "terminal", k).select("rank", "terminal", "total_amount")


def top_clients_by_spend(enriched: DataFrame, k: int = 100) -> DataFrame:
    """The k clients with the most successful spending, with their full name."""
    per = enriched.groupBy("client_id").agg(
        F.max("fio").alias("fio"),
        _money_sum(F.when(_is("SUCCESS"), F.col("amount"))).alias("success_amount"))
    return _ranked_top(per, "success_amount", "client_id", k).select("rank", "client_id", "fio", "success_amount")


def first_use_per_card(facts: DataFrame) -> DataFrame:
    """Per card: first and last transaction time, the first terminal used and the row count.

    The first terminal comes from a ``min`` over (time, ID, terminal-is-null,
    terminal), which aggregates partially like any other ``min``.
    """
    first = F.min(F.struct("transaction_date", "transaction_id", F.col("terminal").isNull().alias("tn"),
                           "terminal"))
    per = facts.filter(F.col("card_num").isNotNull()).groupBy("card_num").agg(
        F.min("transaction_date").alias("first_event_dt"), F.max("transaction_date").alias("last_event_dt"),
        first.alias("f"), F.count(F.lit(1)).alias("txn_count"))
    return per.select("card_num", "first_event_dt", "last_event_dt", F.col("f.terminal").alias("first_terminal"),
                      "txn_count")


def dormant_cards(cards: DataFrame, facts: DataFrame) -> DataFrame:
    """Cards never used in the feed (exact card number text).

    The feed's card numbers are reduced to distinct values first (partially,
    per map task), so a hot card costs one row per task in the anti join.
    """
    used = facts.select("card_num").filter(F.col("card_num").isNotNull()).distinct()
    return cards.join(used, "card_num", "left_anti").select("card_num", "account", "create_dt")


def unknown_terminal_transactions(facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Fact rows at a null terminal or one no snapshot ever listed."""
    known = snapshots.select(F.col("terminal_id").alias("terminal")).distinct()
    return facts.join(known, "terminal", "left_anti").select("transaction_id", "transaction_date", "terminal")
