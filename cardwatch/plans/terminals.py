"""Terminal jobs: change marks, the history dimension, and snapshot checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import blacklist as bl, terminals as te
from cardwatch.plans import sql_common as sc
from cardwatch.sources.tables import load_inputs


def terminal_change_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot row marked open or closed by the next snapshot's address."""
    return te.terminal_change_marks(load_inputs(spark, data_dir).terminal_snapshots)


def load_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terminal history dimension under the source's change rule."""
    return te.terminal_history(load_inputs(spark, data_dir).terminal_snapshots)


def terminal_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-overlapping validity intervals of type, city and address per terminal."""
    return te.terminal_history_scd2(load_inputs(spark, data_dir).terminal_snapshots)


def terminal_city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a terminal's city changed, which the history dimension ignores."""
    return te.terminal_city_changes(load_inputs(spark, data_dir).terminal_snapshots)


def terminals_gone_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals no longer listed by the latest snapshot."""
    return te.terminals_gone_missing(load_inputs(spark, data_dir).terminal_snapshots)


def terminal_snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot file: size, copies, missing addresses, terminals appearing and vanishing."""
    return te.terminal_snapshot_quality(load_inputs(spark, data_dir).terminal_snapshots)


def blacklist_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blacklist file: passports added and dropped against the previous file."""
    return bl.blacklist_feed_changes(load_inputs(spark, data_dir).blacklist_feed)


TERMINAL_CHANGE_MARKS_SQL = sc.statement(sc.HISTORY, select="""
SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from,
       CASE WHEN is_open THEN DATE '5999-12-31' ELSE effective_from END AS effective_to,
       CAST(CASE WHEN is_open THEN 0 ELSE 1 END AS INTEGER) AS deleted_flg
FROM marks""")

LOAD_TERMINAL_HISTORY_SQL = sc.statement(sc.HISTORY, select="""
SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from, effective_to,
       CAST(deleted_flg AS INTEGER) AS deleted_flg FROM history""")

_DAYS = sc.SNAPSHOT_DATES + """,
days AS (SELECT DISTINCT terminal_id, effective_from, terminal_type, terminal_city, terminal_address FROM snap)"""

_SCD2_RUNS = """
marked AS (
  SELECT *, CASE WHEN lag(effective_from) OVER w IS NULL
                   OR lag(terminal_type) OVER w IS DISTINCT FROM terminal_type
                   OR lag(terminal_city) OVER w IS DISTINCT FROM terminal_city
                   OR lag(terminal_address) OVER w IS DISTINCT FROM terminal_address THEN 1 ELSE 0 END AS starts
  FROM days WINDOW w AS (PARTITION BY terminal_id ORDER BY effective_from)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY terminal_id ORDER BY effective_from ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
),
runs AS (
  SELECT terminal_id, run, min(effective_from) AS effective_from, max(effective_from) AS last_day,
         any_value(terminal_type) AS terminal_type, any_value(terminal_city) AS terminal_city,
         any_value(terminal_address) AS terminal_address
  FROM numbered GROUP BY terminal_id, run
),
chained AS (
  SELECT *, lead(effective_from) OVER (PARTITION BY terminal_id ORDER BY run) AS next_start,
         (SELECT max(effective_from) FROM snap) AS latest
  FROM runs
),
scd2 AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from,
         CASE WHEN next_start IS NOT NULL THEN CAST(next_start - 1 AS DATE)
              WHEN last_day = latest THEN DATE '5999-12-31' ELSE last_day END AS effective_to,
         (next_start IS NULL AND last_day = latest) AS is_current
  FROM chained
)"""

# The standard validity history as common table expressions ending in ``scd2``.
SCD2 = _DAYS + "," + _SCD2_RUNS

TERMINAL_HISTORY_SCD2_SQL = sc.statement(SCD2, select="SELECT * FROM scd2")

TERMINAL_CITY_CHANGES_SQL = sc.statement(_DAYS, select="""
SELECT terminal_id, change_date, old_city, new_city FROM (
  SELECT terminal_id, effective_from AS change_date, lag(terminal_city) OVER w AS old_city, terminal_city AS new_city,
         lag(effective_from) OVER w AS prev_day
  FROM days WINDOW w AS (PARTITION BY terminal_id ORDER BY effective_from))
WHERE prev_day IS NOT NULL AND old_city IS DISTINCT FROM new_city""")

TERMINALS_GONE_MISSING_SQL = sc.statement(sc.SNAPSHOT_DATES, select="""
SELECT terminal_id, max(effective_from) AS last_seen, arg_max_null(terminal_city, effective_from) AS last_city,
       arg_max_null(terminal_address, effective_from) AS last_address
FROM snap GROUP BY terminal_id HAVING max(effective_from) < (SELECT max(effective_from) FROM snap)""")


def _file_changes(table: str, key: str, extra_select: str = "", extra_ctes: str = "") -> str:
    return f"""
files AS (
  SELECT file_name, CAST(try_strptime(regexp_extract(string_split(file_name, '_')[-1], '^([0-9]{{8}})', 1),
                                      '%d%m%Y') AS DATE) AS file_date,
         count(*) AS row_count, count(DISTINCT {key}) AS keys
  FROM {table} GROUP BY file_name
),
ordered AS (SELECT *, row_number() OVER (ORDER BY file_date NULLS LAST, file_name) AS idx FROM files),
pres AS (SELECT DISTINCT t.{key} AS k, o.idx FROM {table} t JOIN ordered o ON t.file_name = o.file_name),
added AS (
  SELECT p.idx, count(*) AS n FROM pres p LEFT JOIN pres q ON p.k = q.k AND q.idx = p.idx - 1
  WHERE q.k IS NULL GROUP BY p.idx
),
dropped AS (
  SELECT p.idx + 1 AS idx, count(*) AS n FROM pres p LEFT JOIN pres q ON p.k = q.k AND q.idx = p.idx + 1
  WHERE q.k IS NULL GROUP BY p.idx
){extra_ctes}"""


TERMINAL_SNAPSHOT_QUALITY_SQL = sc.statement(_file_changes("terminal_snapshots", "terminal_id", extra_ctes=""",
whole AS (
  SELECT file_name, count(*) AS distinct_rows FROM (
    SELECT DISTINCT terminal_id, terminal_type, terminal_city, terminal_address, file_name FROM terminal_snapshots)
  GROUP BY file_name
),
nulls AS (
  SELECT file_name, count(*) FILTER (WHERE terminal_address IS NULL) AS null_address_rows
  FROM terminal_snapshots GROUP BY file_name
)"""), select="""
SELECT o.file_name, o.file_date, o.row_count, o.keys AS terminals, o.row_count - w.distinct_rows AS repeated_rows,
       n.null_address_rows, coalesce(a.n, 0) AS new_terminals, coalesce(d.n, 0) AS missing_terminals
FROM ordered o JOIN whole w ON o.file_name = w.file_name JOIN nulls n ON o.file_name = n.file_name
LEFT JOIN added a ON a.idx = o.idx LEFT JOIN dropped d ON d.idx = o.idx""")

BLACKLIST_FEED_CHANGES_SQL = sc.statement(_file_changes("blacklist_feed", "passport"), select="""
SELECT o.file_name, o.file_date, o.row_count, o.keys AS passports, coalesce(a.n, 0) AS added,
       coalesce(d.n, 0) AS dropped
FROM ordered o LEFT JOIN added a ON a.idx = o.idx LEFT JOIN dropped d ON d.idx = o.idx""")
