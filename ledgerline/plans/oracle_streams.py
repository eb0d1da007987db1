"""Reference SQL (DuckDB dialect) for the loading and streaming jobs.

A stream's final table must equal the batch result over all its input, so
most of these restate the batch answer.
"""

from ledgerline.plans.oracle_billing import _LATEST, _PRICED, TIME_FEE_REPORT_SQL
from ledgerline.plans.oracle_receivables import UNPAID_CTE
from ledgerline.plans.oracle_revenue import MONTHLY_REVENUE_SQL

_WS = "[\\x{9}-\\x{d}\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"

INGEST_LEDGER_SQL = "SELECT invoice_no, issued_on, due_on, client_key, description, amount FROM invoices"

INGEST_PAID_MARKS_SQL = f"""
WITH m AS (SELECT position, regexp_replace(invoice_ref, '^{_WS}+|{_WS}+$', '', 'g') AS t FROM paid_marks)
SELECT TRY_CAST(t AS BIGINT) AS invoice_no, MIN(position) AS first_position, COUNT(*) AS times_listed
FROM m WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL GROUP BY 1
"""

INGEST_STATEMENTS_SQL = "SELECT file_name, line_no, line FROM bank_lines"

INGEST_TIME_LOGS_SQL = f"""
WITH {_LATEST}
SELECT entry_id, client_key, logged_at, duration, rate, note, received_at FROM latest
"""

STREAM_STATEMENT_LINES_SQL = "SELECT file_name, line_no, line, received_at AS arrived_at FROM bank_lines"

STREAM_UNPAID_INVOICES_SQL = f"WITH {UNPAID_CTE} SELECT issued_on, client_key, amount, invoice_no FROM unpaid"

STREAM_TIME_FEES_SQL = TIME_FEE_REPORT_SQL

STREAM_DAILY_FEES_SQL = f"""
WITH {_LATEST}, src AS (SELECT * FROM latest), priced AS ({_PRICED})
SELECT client_key, (DATE '1970-01-01' + CAST(floor(epoch(logged_at) / 86400) AS INTEGER)) AS day, COUNT(*) AS entries,
       CAST(COALESCE(SUM(fee), 0) AS BIGINT) AS fee
FROM priced GROUP BY 1, 2
"""

STREAM_MONTHLY_REVENUE_SQL = MONTHLY_REVENUE_SQL

STREAM_DUPLICATE_NUMBERS_SQL = """
SELECT invoice_no, COUNT(*) AS rows, COUNT(DISTINCT client_key) AS distinct_clients
FROM invoices WHERE invoice_no IS NOT NULL GROUP BY invoice_no HAVING COUNT(*) >= 2
"""
