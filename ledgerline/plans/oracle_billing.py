"""Reference SQL (DuckDB dialect) stating what the time-billing jobs return."""

# Pricing of one time-log row, as plain SQL over a relation named ``src``.
_PRICED = """
SELECT *, CASE WHEN seconds IS NOT NULL THEN
            CAST(CAST(floor((seconds * 1000 + 1800) / 3600.0) AS DECIMAL(18,0)) / 1000 AS DECIMAL(18,3)) END AS hours,
          CAST(floor((seconds * rate) / 3600.0) AS BIGINT) AS fee
FROM (
  SELECT *, CASE WHEN regexp_full_match(padded, '[0-9]+:[0-9]+:[0-9]+') THEN
              TRY_CAST(split_part(padded, ':', 1) AS BIGINT) * 3600
              + TRY_CAST(split_part(padded, ':', 2) AS BIGINT) * 60
              + TRY_CAST(split_part(padded, ':', 3) AS BIGINT) END AS seconds
  FROM (SELECT *, CASE WHEN length(duration) <= 5 THEN '00:' || duration ELSE duration END AS padded FROM src))
"""

_LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY entry_id ORDER BY received_at DESC) AS rn FROM time_logs)
  WHERE rn = 1)"""


def _priced(source: str) -> str:
    return f"src AS (SELECT * FROM {source}), priced AS ({_PRICED})"


_HOURS_TEXT = "replace(regexp_replace(CAST(hours AS VARCHAR), '0{1,2}$', ''), '.', ',') AS hours_text"

BILL_TIME_ENTRIES_SQL = f"""
WITH {_priced('time_logs')}
SELECT entry_id, received_at, duration, rate, seconds, hours, {_HOURS_TEXT}, fee FROM priced
"""

TIME_FEE_REPORT_SQL = f"""
WITH {_LATEST}, {_priced('latest')}
SELECT entry_id, duration, rate, seconds, hours, {_HOURS_TEXT}, fee FROM priced
"""

INVALID_TIME_ENTRIES_SQL = f"""
WITH {_LATEST}, {_priced('latest')}
SELECT entry_id, client_key, duration, rate,
  CASE WHEN duration IS NULL THEN 'no_duration'
       WHEN NOT regexp_full_match(padded, '[0-9]+:[0-9]+:[0-9]+') THEN 'bad_duration'
       ELSE 'no_rate' END AS reason
FROM priced
WHERE duration IS NULL OR NOT regexp_full_match(padded, '[0-9]+:[0-9]+:[0-9]+') OR rate IS NULL
"""

EDITED_TIME_ENTRIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM time_logs)
SELECT entry_id, COUNT(*) AS versions, arg_min_null(duration, received_at) AS first_duration,
       arg_max_null(duration, received_at) AS latest_duration, MAX(received_at) AS latest_received_at
FROM d GROUP BY entry_id HAVING COUNT(*) >= 2
"""

FEES_BY_CLIENT_MONTH_SQL = f"""
WITH {_LATEST}, {_priced('latest')}
SELECT client_key, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch(logged_at) / 86400) AS INTEGER)) AS DATE) AS month,
       COUNT(*) AS entries, COUNT(fee) AS priced_entries,
       CAST(COALESCE(SUM(seconds), 0) AS BIGINT) AS seconds, CAST(COALESCE(SUM(fee), 0) AS BIGINT) AS fee
FROM priced GROUP BY 1, 2
"""

HOURS_BY_CLIENT_YEAR_SQL = f"""
WITH {_LATEST}, {_priced('latest')}
SELECT client_key, CAST(year(DATE '1970-01-01' + CAST(floor(epoch(logged_at) / 86400) AS INTEGER)) AS INTEGER) AS year,
       SUM(seconds) / 3600.0 AS hours, CAST(SUM(fee) AS BIGINT) AS fee,
       CASE WHEN SUM(seconds) <> 0 THEN SUM(fee) / (SUM(seconds) / 3600.0) END AS effective_rate
FROM priced WHERE seconds IS NOT NULL AND fee IS NOT NULL GROUP BY 1, 2
"""

LATE_TIME_ENTRIES_SQL = """
SELECT entry_id, client_key, logged_at, received_at,
       CAST(floor(date_diff('second', logged_at, received_at) / 3600.0) AS BIGINT) AS delay_hours
FROM time_logs WHERE date_diff('second', logged_at, received_at) > 7 * 86400
"""

UNBILLED_TIME_BY_CLIENT_SQL = f"""
WITH {_LATEST}, {_priced('latest')},
last AS (SELECT client_key, MAX(issued_on) AS last_invoiced_on FROM invoices GROUP BY client_key)
SELECT p.client_key, l.last_invoiced_on, COUNT(*) AS entries,
       CAST(COALESCE(SUM(seconds), 0) AS BIGINT) AS seconds, CAST(COALESCE(SUM(fee), 0) AS BIGINT) AS fee
FROM priced p LEFT JOIN last l ON l.client_key = p.client_key
WHERE p.client_key IS NOT NULL
  AND (l.last_invoiced_on IS NULL OR (DATE '1970-01-01' + CAST(floor(epoch(p.logged_at) / 86400) AS INTEGER)) > l.last_invoiced_on)
GROUP BY p.client_key, l.last_invoiced_on
"""
