"""Reference SQL (DuckDB dialect) stating what the ledger jobs return.

Each constant reads the tables as views under their own names and is an
independent, plain statement of a job's result, used to test the Spark plan.
"""

# The ledger as a plain full outer join.
_LEDGER_CTE = """
ledger AS (
  SELECT COALESCE(i.client_key, c.client_key) AS client_key, i.invoice_no, i.issued_on, i.due_on,
         i.description, i.amount, c.client_name, c.company_id, c.tax_id, c.address
  FROM invoices i FULL OUTER JOIN billing_clients c ON i.client_key = c.client_key
)"""

LEDGER_ROWS_SQL = f"WITH {_LEDGER_CTE} SELECT * FROM ledger"

LEDGER_WITH_STARTS_SQL = f"""
WITH {_LEDGER_CTE}
SELECT COALESCE(l.client_key, s.client_key) AS client_key, l.invoice_no, l.issued_on, l.due_on,
       l.description, l.amount, l.client_name, l.company_id, l.tax_id, l.address, s.started_on,
       COALESCE(COALESCE(l.client_key, s.client_key) IN (SELECT client_key FROM coop_starts), false) AS has_start
FROM ledger l FULL OUTER JOIN coop_starts s ON l.client_key = s.client_key
"""

ORPHAN_INVOICES_SQL = """
SELECT invoice_no, issued_on, due_on, client_key, description, amount FROM invoices i
WHERE i.client_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM billing_clients c WHERE c.client_key = i.client_key)
"""

IDLE_CLIENTS_SQL = """
SELECT client_key, COUNT(*) AS register_rows FROM billing_clients c
WHERE client_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.client_key = c.client_key)
GROUP BY client_key
"""

REPEATED_CLIENT_KEYS_SQL = """
WITH reg AS (
  SELECT client_key, COUNT(*) AS register_rows,
         COUNT(DISTINCT (client_name, company_id, tax_id, address)) AS distinct_details
  FROM billing_clients WHERE client_key IS NOT NULL GROUP BY client_key HAVING COUNT(*) >= 2)
SELECT r.client_key, r.register_rows, r.distinct_details,
       (SELECT COUNT(*) FROM invoices i WHERE i.client_key = r.client_key) AS invoice_rows
FROM reg r
"""

DUPLICATE_NUMBER_WARNING_SQL = f"""
WITH {_LEDGER_CTE}
SELECT invoice_no, issued_on, client_name, amount FROM ledger
WHERE invoice_no IN (SELECT invoice_no FROM ledger WHERE invoice_no IS NOT NULL
                     GROUP BY invoice_no HAVING COUNT(*) > 1)
"""

INVOICE_BY_NUMBER_SQL = f"""
WITH {_LEDGER_CTE},
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY invoice_no ORDER BY
    client_key ASC NULLS FIRST, issued_on ASC NULLS FIRST, due_on ASC NULLS FIRST,
    description ASC NULLS FIRST, amount ASC NULLS FIRST, client_name ASC NULLS FIRST,
    company_id ASC NULLS FIRST, tax_id ASC NULLS FIRST, address ASC NULLS FIRST) AS rn
  FROM ledger WHERE invoice_no IS NOT NULL)
SELECT invoice_no, client_key, issued_on, due_on, description, amount, client_name, company_id, tax_id, address
FROM ranked WHERE rn = 1
"""

RECENT_INVOICES_SQL = """
SELECT invoice_no, issued_on, due_on, client_key, description, amount FROM invoices
WHERE issued_on > DATE '2026-03-31' - INTERVAL 7 DAY
"""

FUTURE_DATED_INVOICES_SQL = """
SELECT invoice_no, issued_on, client_key, amount,
       CAST(date_diff('day', DATE '2026-03-31', issued_on) AS INTEGER) AS days_ahead
FROM invoices WHERE issued_on > DATE '2026-03-31'
"""

INVOICE_ROW_CHECKS_SQL = """
WITH c AS (
  SELECT invoice_no, issued_on, due_on, client_key, amount,
    list_filter([
      CASE WHEN invoice_no IS NULL THEN 'no_number' END,
      CASE WHEN issued_on IS NULL THEN 'no_issue_date' END,
      CASE WHEN due_on IS NULL THEN 'no_due_date' END,
      CASE WHEN client_key IS NULL OR regexp_full_match(client_key,
        '[\\x{9}-\\x{d}\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*')
        THEN 'no_client' END,
      CASE WHEN amount IS NULL THEN 'no_amount' END,
      CASE WHEN due_on < issued_on THEN 'due_before_issue' END,
      CASE WHEN amount <= 0 THEN 'not_positive' END], lambda x: x IS NOT NULL) AS problems
  FROM invoices)
SELECT * FROM c WHERE len(problems) > 0
"""

COOPERATION_START_BY_CLIENT_SQL = """
WITH keys AS (
  SELECT client_key FROM invoices WHERE client_key IS NOT NULL
  UNION SELECT client_key FROM coop_starts WHERE client_key IS NOT NULL),
rec AS (SELECT client_key, MIN(started_on) AS s FROM coop_starts GROUP BY client_key),
inv AS (SELECT client_key, MIN(issued_on) AS f FROM invoices GROUP BY client_key)
SELECT k.client_key, COALESCE(rec.s, inv.f) AS started_on,
       CASE WHEN rec.s IS NOT NULL THEN 'recorded' WHEN inv.f IS NOT NULL THEN 'first_invoice' ELSE 'none' END AS source,
       inv.f AS first_issued_on
FROM keys k LEFT JOIN rec ON rec.client_key = k.client_key LEFT JOIN inv ON inv.client_key = k.client_key
"""

LATE_COOPERATION_STARTS_SQL = """
WITH s AS (SELECT client_key, MIN(started_on) AS started_on FROM coop_starts
           WHERE started_on IS NOT NULL AND client_key IS NOT NULL GROUP BY client_key)
SELECT s.client_key, s.started_on, MIN(i.issued_on) AS first_issued_on,
       COUNT(*) FILTER (WHERE i.issued_on < s.started_on) AS rows_before_start,
       COUNT(*) FILTER (WHERE year(i.issued_on) < year(s.started_on)) AS footerless_rows
FROM s JOIN invoices i ON i.client_key = s.client_key
GROUP BY s.client_key, s.started_on
HAVING COUNT(*) FILTER (WHERE i.issued_on < s.started_on) > 0
"""

INVOICE_NUMBER_GAPS_SQL = """
WITH n AS (SELECT DISTINCT invoice_no, invoice_no // 1000000000 AS y FROM invoices WHERE invoice_no >= 1000000000000),
s AS (SELECT y, invoice_no, lead(invoice_no) OVER (PARTITION BY y ORDER BY invoice_no) AS nxt FROM n)
SELECT CAST(y AS INTEGER) AS year, invoice_no + 1 AS first_missing, nxt - 1 AS last_missing,
       nxt - invoice_no - 1 AS missing
FROM s WHERE nxt - invoice_no > 1
"""
