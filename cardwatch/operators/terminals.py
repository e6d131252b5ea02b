"""Terminal snapshots: change marks, history dimension and snapshot checks.

Every window here is partitioned by ``terminal_id``: a terminal is listed at
most once per daily file, so a partition holds one row per day and stays
small however many terminals there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cardwatch.functions.parsing import OPEN_END, date_from_file_name
from cardwatch.operators.blacklist import feed_changes

SNAPSHOT_COLUMNS = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]


def dated_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows stamped with ``effective_from``, the date in their file name."""
    if "effective_from" in snapshots.columns:
        return snapshots
    return snapshots.withColumn("effective_from", date_from_file_name("file_name"))


def terminal_change_marks(snapshots: DataFrame, by: tuple = ()) -> DataFrame:
    """Mark each snapshot row open or closed by comparing its address with the next row's.

    Open rows get ``effective_to`` 5999-12-31 and flag 0; a row whose next
    address differs (including a null address followed by a non-null one) is
    closed on its own ``effective_from`` with flag 1. City and type are not
    compared.
    """
    dated = dated_snapshots(snapshots)
    by_terminal = Window.partitionBy(*by, "terminal_id").orderBy("effective_from")
    next_address = F.lead("terminal_address").over(by_terminal)
    is_open = next_address.isNull() | F.coalesce(next_address == F.col("terminal_address"), F.lit(False))
    return dated.select(
        *by, *SNAPSHOT_COLUMNS, "effective_from",
        F.when(is_open, F.lit(OPEN_END).cast("date")).otherwise(F.col("effective_from")).alias("effective_to"),
        F.when(is_open, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("deleted_flg"),
    )


def terminal_history(snapshots: DataFrame, by: tuple = ()) -> DataFrame:
    """History dimension by the source's change rule.

    All closed rows stay; of the open rows only the earliest per terminal and
    address (a null address counting as one value) is kept, so copies of a
    kept open row count once. The ranking window's keys include the terminal,
    so it reuses the change marks' partitioning: one shuffle for the whole
    history.
    """
    marks = terminal_change_marks(snapshots, by)
    w = Window.partitionBy(*by, "terminal_id", "terminal_address", "deleted_flg").orderBy("effective_from")
    ranked = marks.withColumn("_rank", F.row_number().over(w))
    return ranked.filter((F.col("deleted_flg") == 1) | (F.col("_rank") == 1)).drop("_rank")


def _distinct_days(snapshots: DataFrame) -> DataFrame:
    """One row per terminal and snapshot day (rows of one file and terminal are copies)."""
    return dated_snapshots(snapshots).dropDuplicates(["terminal_id", "effective_from"])


def latest_snapshot_date(snapshots: DataFrame):
    """Scalar column: the date of the latest snapshot file."""
    return dated_snapshots(snapshots).select(F.max("effective_from")).scalar()


def terminal_history_scd2(snapshots: DataFrame) -> DataFrame:
    """Standard non-overlapping validity history of type, city and address.

    A run starts when any of the three values differs from the previous listed
    day (nulls equal); gaps in listing alone do not split a run. A run ends the
    day before the next starts; the last run stays open (5999-12-31, current)
    only if the terminal is in the latest snapshot file.
    """
    days = _distinct_days(snapshots)
    by_day = Window.partitionBy("terminal_id").orderBy("effective_from")
    prev = [F.lag(c).over(by_day) for c in ("terminal_type", "terminal_city", "terminal_address")]
    changed = ~(prev[0].eqNullSafe(F.col("terminal_type")) & prev[1].eqNullSafe(F.col("terminal_city"))
                & prev[2].eqNullSafe(F.col("terminal_address")))
    first = F.lag("effective_from").over(by_day).isNull()
    marked = days.withColumn("starts", (first | changed).cast("int"))
    marked = marked.withColumn("run", F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.groupBy("terminal_id", "run").agg(
        F.min("effective_from").alias("effective_from"),
        F.max("effective_from").alias("last_day"),
        F.first("terminal_type").alias("terminal_type"),
        F.first("terminal_city").alias("terminal_city"),
        F.first("terminal_address").alias("terminal_address"),
    )
    by_run = Window.partitionBy("terminal_id").orderBy("run")
    next_start = F.lead("effective_from").over(by_run)
    latest = latest_snapshot_date(snapshots)
    is_last = next_start.isNull()
    current = is_last & (F.col("last_day") == latest)
    return runs.select(
        "terminal_id", "terminal_type", "terminal_city", "terminal_address", "effective_from",
        F.when(~is_last, F.date_sub(next_start, 1))
         .when(current, F.lit(OPEN_END).cast("date"))
         .otherwise(F.col("last_day")).alias("effective_to"),
        F.coalesce(current, F.lit(False)).alias("is_current"),
    )


def latest_terminal_city(snapshots: DataFrame) -> DataFrame:
    """Each terminal's city in the latest snapshot file that lists it."""
    dated = dated_snapshots(snapshots)
    return dated.groupBy("terminal_id").agg(
        F.max_by("terminal_city", "effective_from").alias("terminal_city"))


def terminal_city_changes(snapshots: DataFrame) -> DataFrame:
    """Days on which a terminal's city differs from its previous listed day, nulls included."""
    days = _distinct_days(snapshots)
    by_day = Window.partitionBy("terminal_id").orderBy("effective_from")
    old_city = F.lag("terminal_city").over(by_day)
    has_prev = F.lag("effective_from").over(by_day).isNotNull()
    flagged = days.select("terminal_id", F.col("effective_from").alias("change_date"),
                          old_city.alias("old_city"), F.col("terminal_city").alias("new_city"),
                          has_prev.alias("has_prev"))
    return flagged.filter(F.col("has_prev") & ~F.col("old_city").eqNullSafe(F.col("new_city"))).drop("has_prev")


def terminals_gone_missing(snapshots: DataFrame) -> DataFrame:
    """Terminals absent from the latest snapshot file, with their last listing."""
    dated = dated_snapshots(snapshots)
    last = dated.groupBy("terminal_id").agg(
        F.max_by(F.struct("effective_from", "terminal_city", "terminal_address"), "effective_from").alias("m"))
    latest = latest_snapshot_date(snapshots)
    return last.filter(F.col("m.effective_from") < latest).select(
        "terminal_id", F.col("m.effective_from").alias("last_seen"),
        F.col("m.terminal_city").alias("last_city"), F.col("m.terminal_address").alias("last_address"))


def terminal_snapshot_quality(snapshots: DataFrame) -> DataFrame:
    """Per snapshot file: size, copies, missing addresses, terminals appearing and vanishing."""
    rows = snapshots.select(*SNAPSHOT_COLUMNS, "file_name")
    whole = rows.groupBy(*SNAPSHOT_COLUMNS, "file_name").agg(F.count(F.lit(1)).alias("n"))
    per_file = whole.groupBy("file_name").agg(
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(F.col("terminal_address").isNull(), F.col("n")).otherwise(0)).alias("null_address_rows"))
    changes = feed_changes(rows, "terminal_id")
    return changes.join(per_file, "file_name").select(
        "file_name", "file_date", "row_count", F.col("distinct_keys").alias("terminals"),
        F.col("repeated_rows").cast("bigint"), F.col("null_address_rows").cast("bigint"),
        F.col("added").alias("new_terminals"), F.col("dropped").alias("missing_terminals"))


def terminal_city_profile(history: DataFrame, by: tuple = ()) -> DataFrame:
    """Per terminal, its history rows' cities in ``effective_from`` order, summarised.

    The different-city rule pairs a transaction with every history row of its
    terminal, ordered by ``effective_from``. Those pairs only matter through
    the first date and city, the last city and the number of adjacent city
    changes inside the list, so the rule reads this one row per terminal instead of
    multiplying transactions by history rows.
    """
    by_from = Window.partitionBy(*by, "terminal_id").orderBy("effective_from")
    prev_city = F.lag("terminal_city").over(by_from)
    steps = history.select(
        *by, "terminal_id", "effective_from", "terminal_city",
        F.coalesce(prev_city != F.col("terminal_city"), F.lit(False)).cast("int").alias("change"))
    return steps.groupBy(*by, "terminal_id").agg(
        F.min("effective_from").alias("first_from"),
        F.min_by("terminal_city", "effective_from").alias("first_city"),
        F.max_by("terminal_city", "effective_from").alias("last_city"),
        F.sum("change").cast("int").alias("inner_changes"),
    )
