"""Passport blacklist: cumulative daily files reduced to one row per passport."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cardwatch.functions.parsing import date_from_file_name


def earliest_blacklist(feed: DataFrame) -> DataFrame:
    """One row per exact passport text with its earliest non-null listing date.

    ``min`` skips nulls, so a dated listing beats an undated one, and repeated
    rows or files change nothing: the table is the same however the files are
    batched. Partial aggregation keeps the shuffle to one row per passport and
    map task.
    """
    return feed.groupBy(F.col("passport").alias("passport_num")).agg(
        F.to_date(F.min("date")).alias("entry_dt"))


def listing_periods(feed: DataFrame) -> DataFrame:
    """Per passport, the listing date that was known in each period: ``known_from`` and ``known_to`` (null: still).

    ``feed`` carries each file's day as ``file_day``. A row arises only when a
    file brings an earlier date, so the cumulative files do not multiply it.
    """
    days = feed.filter("file_day is not null").groupBy(F.col("passport").alias("passport_num"), "file_day").agg(F.min("date").alias("date"))
    by_day = Window.partitionBy("passport_num").orderBy("file_day")
    known = days.select("passport_num", F.col("file_day").alias("known_from"), F.to_date(F.min("date").over(by_day)).alias("entry_dt"))
    order = Window.partitionBy("passport_num").orderBy("known_from")
    changes = known.withColumn("before", F.lag("entry_dt").over(order)).filter(~F.col("entry_dt").eqNullSafe(F.col("before")))
    return changes.withColumn("known_to", F.date_sub(F.lead("known_from").over(order), 1)).drop("before")


def feed_changes(rows: DataFrame, key: str) -> DataFrame:
    """Per file, ordered by the date in its name: rows, distinct keys, keys added and dropped.

    ``rows`` needs ``file_name`` and the ``key`` column. A key is added when
    the previous file lacks it (every key of the first file is added) and
    dropped when the previous file had it and this one does not.
    """
    files = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))
    files = files.withColumn("file_date", date_from_file_name("file_name"))
    # The file sequence is one row per delivered file: a handful per day.
    order = Window.orderBy(F.col("file_date").asc_nulls_last(), "file_name")
    files = files.withColumn("file_idx", F.row_number().over(order))

    present = rows.select("file_name", key).distinct().join(
        files.select("file_name", "file_idx"), "file_name")
    by_key = Window.partitionBy(key).orderBy("file_idx")
    present = present.select(
        "file_idx",
        F.coalesce(F.lag("file_idx").over(by_key) != F.col("file_idx") - 1, F.lit(True)).alias("is_new"),
        F.coalesce(F.lead("file_idx").over(by_key) != F.col("file_idx") + 1, F.lit(True)).alias("leaves"),
    )
    added = present.groupBy("file_idx").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum(F.col("is_new").cast("long")).alias("added"))
    dropped = (present.filter("leaves")
               .groupBy((F.col("file_idx") + 1).alias("file_idx"))
               .agg(F.count(F.lit(1)).alias("dropped")))
    return (files.join(added, "file_idx", "left").join(dropped, "file_idx", "left")
            .select("file_name", "file_date", "file_idx",
                    F.col("row_count").cast("bigint").alias("row_count"),
                    F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
                    F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
                    F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped")))


def blacklist_feed_changes(feed: DataFrame) -> DataFrame:
    """Compare each cumulative blacklist file with the one before it."""
    changes = feed_changes(feed, "passport")
    return changes.select("file_name", "file_date", "row_count", F.col("distinct_keys").alias("passports"),
                          "added", "dropped")
