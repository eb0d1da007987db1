"""Reference SQL (DuckDB dialect) stating what the reconciliation jobs return.

Statement matching is written here the naive way, one ``contains`` test per
invoice and line, which is exactly the stated rule. Report date: 31 March 2026.
"""

_WS = "[\\x{9}-\\x{d}\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"

_PAID_CTE = f"""
marks AS (
  SELECT position, invoice_ref,
         regexp_replace(invoice_ref, '^{_WS}+|{_WS}+$', '', 'g') AS t FROM paid_marks),
paid AS (
  SELECT DISTINCT TRY_CAST(t AS BIGINT) AS invoice_no FROM marks
  WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL)"""

_OVERDUE_NOT_PAID_CTE = _PAID_CTE + """,
candidates AS (
  SELECT invoice_no, issued_on, due_on, client_key, amount FROM invoices i
  WHERE due_on < DATE '2026-03-31'
    AND (invoice_no IS NULL OR invoice_no NOT IN (SELECT invoice_no FROM paid)))"""

UNPAID_CTE = _OVERDUE_NOT_PAID_CTE + """,
unpaid AS (
  SELECT * FROM candidates c
  WHERE c.invoice_no IS NULL
     OR NOT EXISTS (SELECT 1 FROM bank_lines b WHERE contains(b.line, CAST(c.invoice_no AS VARCHAR))))"""

_RUNS_CTE = """
runs AS (
  SELECT file_name, line_no, UNNEST(regexp_extract_all(line, '[0-9]+')) AS run FROM bank_lines)"""

OVERDUE_INVOICES_SQL = """
SELECT invoice_no, issued_on, due_on, client_key, amount,
       CAST(date_diff('day', due_on, DATE '2026-03-31') AS INTEGER) AS days_overdue
FROM invoices WHERE due_on < DATE '2026-03-31'
"""

OVERDUE_NOT_MARKED_PAID_SQL = f"WITH {_OVERDUE_NOT_PAID_CTE} SELECT * FROM candidates"

UNPAID_REPORT_SQL = f"""
WITH {UNPAID_CTE}
SELECT issued_on, client_key, amount, invoice_no FROM unpaid
ORDER BY issued_on ASC NULLS LAST, invoice_no ASC NULLS LAST
"""

UNPAID_INVOICES_TOKEN_SQL = f"""
WITH {_OVERDUE_NOT_PAID_CTE}, {_RUNS_CTE}
SELECT issued_on, client_key, amount, invoice_no FROM candidates c
WHERE c.invoice_no IS NULL OR CAST(c.invoice_no AS VARCHAR) NOT IN (SELECT run FROM runs)
ORDER BY issued_on ASC NULLS LAST, invoice_no ASC NULLS LAST
"""

UNPAID_BY_CLIENT_SQL = f"""
WITH {UNPAID_CTE}
SELECT u.client_key,
       (SELECT MIN(client_name) FROM billing_clients c WHERE c.client_key = u.client_key) AS client_name,
       COUNT(*) AS unpaid_rows, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS unpaid_amount,
       MIN(due_on) AS oldest_due_on
FROM unpaid u GROUP BY u.client_key
"""

OVERDUE_AGING_SQL = f"""
WITH {UNPAID_CTE},
bands(band, lo, hi, ord) AS (VALUES ('1-30', 1, 30, 0), ('31-60', 31, 60, 1), ('61-90', 61, 90, 2),
                                    ('91-365', 91, 365, 3), ('over_365', 366, 2147483647, 4))
SELECT b.band, COUNT(u.due_on) AS rows, CAST(COALESCE(SUM(u.amount), 0) AS DECIMAL(28,2)) AS amount
FROM bands b LEFT JOIN unpaid u
  ON date_diff('day', u.due_on, DATE '2026-03-31') BETWEEN b.lo AND b.hi
GROUP BY b.band, b.ord ORDER BY b.ord
"""

INVOICE_PAYMENT_STATUS_SQL = f"""
WITH {_PAID_CTE},
per AS (SELECT invoice_no, COUNT(*) AS ledger_rows, MAX(due_on) AS due_on FROM invoices
        WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
SELECT invoice_no, ledger_rows, due_on,
  CASE WHEN invoice_no IN (SELECT invoice_no FROM paid) THEN 'marked_paid'
       WHEN EXISTS (SELECT 1 FROM bank_lines b WHERE contains(b.line, CAST(per.invoice_no AS VARCHAR)))
         THEN 'found_in_statement'
       WHEN due_on IS NULL OR due_on >= DATE '2026-03-31' THEN 'not_due'
       ELSE 'overdue_unpaid' END AS status
FROM per
"""

STATEMENT_MATCHED_INVOICES_SQL = f"""
WITH nums AS (SELECT DISTINCT invoice_no, CAST(invoice_no AS VARCHAR) AS t FROM invoices WHERE invoice_no IS NOT NULL),
{_RUNS_CTE},
hits AS (SELECT n.invoice_no, b.file_name, b.line_no FROM nums n JOIN bank_lines b ON contains(b.line, n.t)),
whole AS (SELECT DISTINCT n.invoice_no FROM nums n JOIN runs r ON r.run = n.t)
SELECT h.invoice_no, COUNT(DISTINCT (h.file_name, h.line_no)) AS matching_lines,
       COUNT(DISTINCT h.file_name) AS matching_files,
       h.invoice_no IN (SELECT invoice_no FROM whole) AS whole_run
FROM hits h GROUP BY h.invoice_no
"""

DECOY_ONLY_MATCHES_SQL = f"""
WITH nums AS (SELECT DISTINCT invoice_no, CAST(invoice_no AS VARCHAR) AS t FROM invoices WHERE invoice_no IS NOT NULL),
{_RUNS_CTE},
hits AS (SELECT n.invoice_no, b.file_name, b.line_no FROM nums n JOIN bank_lines b ON contains(b.line, n.t))
SELECT invoice_no, arg_min(file_name, (file_name, line_no)) AS example_file,
       arg_min(line_no, (file_name, line_no)) AS example_line_no
FROM hits
WHERE invoice_no NOT IN (SELECT n.invoice_no FROM nums n JOIN runs r ON r.run = n.t)
GROUP BY invoice_no
"""

MARKS_WITHOUT_INVOICE_SQL = f"""
WITH {_PAID_CTE}
SELECT position, invoice_ref,
       CASE WHEN t IS NULL OR NOT regexp_full_match(t, '[0-9]+') THEN 'malformed' ELSE 'unknown_number' END AS reason
FROM marks m
WHERE t IS NULL OR NOT regexp_full_match(t, '[0-9]+')
   OR NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_no IS NOT NULL
                  AND CAST(i.invoice_no AS VARCHAR) = ltrim(m.t, '0') OR (i.invoice_no = 0 AND ltrim(m.t, '0') = ''))
"""

RESENT_STATEMENT_FILES_SQL = """
WITH f AS (
  SELECT file_name, COUNT(*) AS lines, MIN(received_at) AS received_at,
         string_agg(CAST(line_no AS VARCHAR) || chr(1) || line, chr(2) ORDER BY line_no) AS content
  FROM bank_lines GROUP BY file_name),
g AS (
  SELECT content, COUNT(*) AS files, arg_min(file_name, (received_at, file_name)) AS original
  FROM f GROUP BY content HAVING COUNT(*) >= 2)
SELECT f.file_name, g.original, f.file_name = g.original AS is_original, f.lines
FROM f JOIN g ON f.content = g.content
"""
