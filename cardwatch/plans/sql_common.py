"""SQL fragments (DuckDB dialect) that restate the jobs' results plainly.

The jobs' SQL constants are built from these common table expressions. They
read the input tables by name (``txn_feed``, ``card_holders`` and so on) and
are the straightforward, unoptimised statement of each result: the city rule,
for example, really pairs every transaction with every history row of its
terminal. Tests run them with DuckDB over the same tables and compare.
"""

# Typed fact rows: valid timestamp layout and calendar time; amount null or a
# number below 100,000,000 after rounding to cents, halves away from zero.
FACTS = r"""
feed_checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS ts_parsed,
    CASE WHEN regexp_full_match(trim(amount), '[0-9]+([.,][0-9]+)?')
         THEN round(try_cast(regexp_extract(trim(amount), '^([0-9]+)', 1) || '.' ||
                             substr(rpad(regexp_extract(trim(amount), '[.,]([0-9]+)$', 1), 3, '0'), 1, 3)
                             AS DECIMAL(38,3)), 2) END AS amt_parsed
  FROM {feed_source}
),
feed_typed AS (
  SELECT *,
    ts_parsed IS NOT NULL AS ts_ok,
    (amount IS NULL OR coalesce(amt_parsed < 100000000, false)) AS amt_ok
  FROM feed_checked
),
facts AS (
  SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, ts_parsed AS transaction_date,
         CAST(amt_parsed AS DECIMAL(10,2)) AS amount, card_num, oper_type, oper_result, terminal, file_name
  FROM feed_typed WHERE ts_ok AND amt_ok
)"""

BLACKLIST = r"""
blacklist AS (
  SELECT passport AS passport_num, CAST(min(date) AS DATE) AS entry_dt FROM blacklist_feed GROUP BY passport
)"""

ENRICHED = r"""
profile AS (
  SELECT c.card_num, c.account, a.valid_to AS account_valid_to, a.client AS client_id,
         h.passport_num AS passport, h.passport_valid_to,
         concat_ws(' ', h.last_name, h.first_name, h.patronymic) AS fio, h.phone
  FROM bank_cards c JOIN card_accounts a ON c.account = a.account JOIN card_holders h ON a.client = h.client_id
),
enriched AS (
  SELECT f.transaction_id, f.transaction_date AS event_dt, f.amount, f.oper_type, f.oper_result, f.terminal,
         p.card_num, p.account, p.account_valid_to, p.client_id, p.passport, p.passport_valid_to, p.fio, p.phone
  FROM facts f JOIN profile p ON f.card_num = p.card_num
)"""

SNAPSHOT_DATES = r"""
snap AS (
  SELECT *, CAST(try_strptime(regexp_extract(string_split(file_name, '_')[-1], '^([0-9]{8})', 1), '%d%m%Y')
                 AS DATE) AS effective_from
  FROM terminal_snapshots
)"""

HISTORY = SNAPSHOT_DATES + r""",
marks AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from,
         (lead(terminal_address) OVER w IS NULL OR coalesce(lead(terminal_address) OVER w = terminal_address, false))
           AS is_open
  FROM snap WINDOW w AS (PARTITION BY terminal_id ORDER BY effective_from)
),
history AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from,
         DATE '5999-12-31' AS effective_to, 0 AS deleted_flg
  FROM (SELECT *, row_number() OVER (PARTITION BY terminal_id, terminal_address ORDER BY effective_from) AS rn
        FROM marks WHERE is_open) WHERE rn = 1
  UNION ALL
  SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from, effective_from, 1
  FROM marks WHERE NOT is_open
)"""

# The four rules, each one row per hit with the transaction behind it.
RULE_HITS = r"""
rule_passport AS (
  SELECT e.*, 'invalid_or_blacklist_passport' AS event_type
  FROM enriched e LEFT JOIN blacklist b ON e.passport = b.passport_num
  WHERE CAST(e.event_dt AS DATE) > b.entry_dt OR CAST(e.event_dt AS DATE) > e.passport_valid_to
),
rule_account AS (
  SELECT e.*, 'invalid_account' AS event_type FROM enriched e WHERE CAST(e.event_dt AS DATE) > e.account_valid_to
),
city_pairs AS (
  SELECT e.*, h.terminal_city AS city, h.effective_from AS hist_from
  FROM enriched e LEFT JOIN history h ON e.terminal = h.terminal_id
),
city_seq AS (
  SELECT *, lag(city) OVER w AS prev_city, lag(event_dt) OVER w AS prev_dt
  FROM city_pairs WINDOW w AS (PARTITION BY passport ORDER BY event_dt, transaction_id, hist_from NULLS LAST,
    terminal NULLS LAST, card_num NULLS LAST, amount NULLS LAST, oper_result NULLS LAST)
),
rule_city AS (
  SELECT * EXCLUDE (city, hist_from, prev_city, prev_dt), 'diff_town' AS event_type FROM city_seq
  WHERE prev_city IS NOT NULL AND city IS NOT NULL AND prev_city <> city AND prev_dt > event_dt - INTERVAL 1 HOUR
),
guess_seq AS (
  SELECT *, lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2, lag(oper_result, 3) OVER w AS r3,
         lag(amount, 1) OVER w AS a1, lag(amount, 2) OVER w AS a2, lag(amount, 3) OVER w AS a3,
         lag(event_dt, 3) OVER w AS t3
  FROM enriched WINDOW w AS (PARTITION BY passport ORDER BY event_dt, transaction_id, terminal NULLS LAST,
    card_num NULLS LAST, amount NULLS LAST, oper_result NULLS LAST)
),
rule_guess AS (
  SELECT * EXCLUDE (r1, r2, r3, a1, a2, a3, t3), 'amount_selection' AS event_type FROM guess_seq
  WHERE oper_result = 'SUCCESS' AND r1 = 'REJECT' AND r2 = 'REJECT' AND r3 = 'REJECT'
    AND a3 > a2 AND a2 > a1 AND a1 > amount AND t3 > event_dt - INTERVAL 20 MINUTE
),
hits AS (
  SELECT * FROM rule_passport UNION ALL SELECT * FROM rule_account
  UNION ALL SELECT * FROM rule_city UNION ALL SELECT * FROM rule_guess
)"""


def with_ctes(*parts: str) -> str:
    """``WITH`` clause joining CTE fragments."""
    return "WITH " + ",".join(p.strip().rstrip(",") for p in parts)


# The transaction feed as read back from delivered text files: IDs as text,
# empty fields as null.
FILE_FEED = r"""
file_feed AS (
  SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, nullif(transaction_date, '') AS transaction_date,
         nullif(amount, '') AS amount, nullif(card_num, '') AS card_num, nullif(oper_type, '') AS oper_type,
         nullif(oper_result, '') AS oper_result, nullif(terminal, '') AS terminal, file_name
  FROM txn_feed
)"""
REPORT_SELECT = ("SELECT event_dt, passport, fio, phone, event_type, TIMESTAMP '{run_time}' AS report_dt "
                 "FROM hits")


def statement(*ctes: str, select: str, run_time: str = "2025-03-31 00:00:00", feed_source: str = "txn_feed") -> str:
    """A full statement: the CTE fragments, then ``select``; ``{run_time}`` and ``{feed_source}`` filled in."""
    head = with_ctes(*ctes) + "\n" if ctes else ""
    return (head + select).replace("{run_time}", run_time).replace("{feed_source}", feed_source)
