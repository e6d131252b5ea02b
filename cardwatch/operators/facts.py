"""Typing raw transaction rows into the fact table, and checks on the raw feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cardwatch.functions.parsing import (
    amount_ok, date_from_file_name, money, parse_timestamp, rounded_amount,
)

FEED_COLUMNS = ["transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result",
                "terminal", "file_name"]


def typed_feed(feed: DataFrame) -> DataFrame:
    """Feed rows plus their typed timestamp ``_ts`` and rounded amount ``_amt``, each parsed once.

    The parsed values come out of a one-row ``inline`` generator. Filters on
    them therefore stay above it: without that barrier the optimizer would copy
    the whole parsing expression into every pushed-down predicate and evaluate
    it several times per row.
    """
    parsed = F.struct(parse_timestamp("transaction_date").alias("_ts"), rounded_amount("amount").alias("_amt"))
    return feed.select("*", F.inline(F.array(parsed)))


def _is_typable() -> Column:
    return F.col("_ts").isNotNull() & amount_ok(F.col("amount"), F.col("_amt"))


def with_reject_reason(feed: DataFrame) -> DataFrame:
    """Feed rows plus ``reason``: null for a typable row, else why it cannot be typed.

    A bad timestamp wins over a bad amount; a null amount is not a defect.
    """
    typed = typed_feed(feed)
    reason = (F.when(F.col("_ts").isNull(), F.lit("bad_timestamp"))
               .when(~amount_ok(F.col("amount"), F.col("_amt")), F.lit("bad_amount")))
    return typed.withColumn("reason", reason).drop("_ts", "_amt")


def clean_transactions(feed: DataFrame) -> DataFrame:
    """Typed fact rows: text ID, timestamp without zone, amount in cents; repeated rows stay.

    Rows whose timestamp or amount cannot be typed are left out here and
    returned by :func:`quarantine_transactions` instead.
    """
    return typed_feed(feed).filter(_is_typable()).select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        F.col("_ts").alias("transaction_date"),
        money(F.col("_amt")).alias("amount"),
        "card_num", "oper_type", "oper_result", "terminal", "file_name",
    )


def quarantine_transactions(feed: DataFrame) -> DataFrame:
    """Raw rows that :func:`clean_transactions` rejects, unchanged, with the reason."""
    return with_reject_reason(feed).filter(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def consolidate_transactions(feed: DataFrame) -> DataFrame:
    """One clean row per transaction ID, merged from all its deliveries.

    Each column takes its latest valid value by file date, so a delivery that
    lost a value does not hide it. Of different values of one date the greatest
    counts. The latest value is a maximum of (date, value), which Spark combines
    before the shuffle; the order of rows and repeated rows have no effect.
    """
    text = {c: F.nullif(F.trim(c), F.lit("")) for c in ("card_num", "oper_type", "oper_result", "terminal")}
    values = {"transaction_date": F.col("_ts"), "amount": money(F.col("_amt")), **text,
              "oper_type": F.upper(text["oper_type"]), "oper_result": F.upper(text["oper_result"])}
    rows = typed_feed(feed).select(F.col("transaction_id").cast("string"), "file_name",
                                   date_from_file_name("file_name").alias("day"), *[v.alias(c) for c, v in values.items()])
    columns = ["transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal"]
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("day", c))).getField(c).alias(c) for c in columns]
    files = F.size(F.collect_set("file_name")).cast("bigint").alias("file_count")
    return rows.groupBy("transaction_id").agg(*latest, files)


def validate_transaction_feed(feed: DataFrame) -> DataFrame:
    """Per file: defect counts and an accept/reject verdict.

    Repeated rows are counted as rows minus distinct rows within the file; the
    distinct step groups on whole rows first, so no file is gathered in one task.
    Two 64-bit hashes stand for a row there, so a task holds a few numbers per
    row and not its text.
    """
    # Hashing skips nulls, so which values are null is hashed as well.
    whole = [*[F.col(c).isNull() for c in FEED_COLUMNS], *FEED_COLUMNS]
    checked = typed_feed(feed).select(
        "file_name", *[F.xxhash64(F.lit(k), *whole).alias(f"row_{k}") for k in (0, 1)],
        F.col("_ts").isNull().cast("int").alias("bad_ts"),
        (~amount_ok(F.col("amount"), F.col("_amt"))).cast("int").alias("bad_amt"),
        F.col("amount").isNull().cast("int").alias("null_amt"),
    )
    per_row = checked.groupBy("file_name", "row_0", "row_1").agg(
        F.count(F.lit(1)).alias("n"), F.max("bad_ts").alias("bad_ts"),
        F.max("bad_amt").alias("bad_amt"), F.max("null_amt").alias("null_amt"))
    per_file = per_row.groupBy("file_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.col("n") * F.col("bad_ts")).alias("bad_timestamp_rows"),
        F.sum(F.col("n") * F.col("bad_amt")).alias("bad_amount_rows"),
        F.sum(F.col("n") * F.col("null_amt")).alias("null_amount_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
    )
    return per_file.select(
        "file_name",
        *[F.col(c).cast("bigint").alias(c) for c in
          ("row_count", "bad_timestamp_rows", "bad_amount_rows", "null_amount_rows", "repeated_rows")],
        F.when((F.col("bad_timestamp_rows") > 0) | (F.col("bad_amount_rows") > 0), F.lit("reject"))
         .otherwise(F.lit("accept")).alias("verdict"),
    )


def duplicate_transaction_ids(feed: DataFrame) -> DataFrame:
    """Transaction IDs held by more than one feed row, within or across files."""
    others = [c for c in FEED_COLUMNS if c not in ("transaction_id", "file_name")]
    repeated = feed.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    variants = feed.join(repeated, "transaction_id", "left_semi").groupBy("transaction_id", "file_name", *others).agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy("transaction_id").agg(
        F.sum("n").alias("row_count"),
        F.count_distinct("file_name").alias("file_count"),
        F.count_distinct(F.struct(*others)).alias("contents"),
    )
    return per_id.select(
        F.col("transaction_id").cast("bigint"),
        F.col("row_count").cast("bigint"),
        F.col("file_count").cast("bigint"),
        (F.col("contents") > 1).alias("differing"),
    )


def late_arriving_transactions(facts: DataFrame) -> DataFrame:
    """Fact rows delivered in a file dated after the transaction's own day."""
    dated = facts.select("transaction_id", "transaction_date", "file_name",
                         date_from_file_name("file_name").alias("file_date"))
    late = dated.filter(F.to_date("transaction_date") < F.col("file_date"))
    return late.withColumn("days_late", F.datediff("file_date", F.to_date("transaction_date")).cast("int"))
