"""Reference SQL (DuckDB dialect) stating what the revenue jobs return.

The report date is the jobs' default, 31 March 2026.
"""

_MONTHS_TEMPLATE = """
sums AS (
  SELECT date_trunc('month', issued_on) AS m, SUM(amount) AS revenue
  FROM invoices WHERE issued_on IS NOT NULL{extra} GROUP BY 1),
spine AS (
  SELECT CAST(g AS DATE) AS m
  FROM (SELECT MIN(m) AS lo, MAX(m) AS hi FROM sums) b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) t(g)
  WHERE b.lo IS NOT NULL),
monthly AS (
  SELECT last_day(spine.m) AS period_end, CAST(COALESCE(sums.revenue, 0) AS DECIMAL(28,2)) AS revenue
  FROM spine LEFT JOIN sums ON sums.m = spine.m)"""
_MONTHS_CTE = _MONTHS_TEMPLATE.format(extra="")
_MONTHS_WITH_AMOUNT_CTE = _MONTHS_TEMPLATE.format(extra=" AND amount IS NOT NULL")

_QUARTERS_CTE = """
qsums AS (
  SELECT date_trunc('quarter', issued_on) AS q, SUM(amount) AS revenue
  FROM invoices WHERE issued_on IS NOT NULL GROUP BY 1),
qspine AS (
  SELECT CAST(g AS DATE) AS q
  FROM (SELECT MIN(q) AS lo, MAX(q) AS hi FROM qsums) b, generate_series(b.lo, b.hi, INTERVAL 3 MONTH) t(g)
  WHERE b.lo IS NOT NULL),
quarterly AS (
  SELECT last_day(qspine.q + INTERVAL 2 MONTH)::DATE AS period_end,
         CAST(trunc(COALESCE(qsums.revenue, 0)) AS BIGINT) AS revenue
  FROM qspine LEFT JOIN qsums ON qsums.q = qspine.q)"""

MONTHLY_REVENUE_SQL = f"WITH {_MONTHS_CTE} SELECT * FROM monthly ORDER BY period_end"

QUARTERLY_REVENUE_SQL = f"WITH {_QUARTERS_CTE} SELECT * FROM quarterly ORDER BY period_end"

YEARLY_REVENUE_SQL = """
WITH ys AS (
  SELECT year(issued_on) AS y, SUM(amount) AS revenue, COUNT(*) AS n
  FROM invoices WHERE issued_on IS NOT NULL GROUP BY 1),
spine AS (SELECT UNNEST(range((SELECT MIN(y) FROM ys), (SELECT MAX(y) FROM ys) + 1)) AS y)
SELECT CAST(spine.y AS INTEGER) AS year, CAST(trunc(COALESCE(ys.revenue, 0)) AS BIGINT) AS revenue,
       COALESCE(ys.n, 0) AS invoice_rows
FROM spine LEFT JOIN ys ON ys.y = spine.y ORDER BY 1
"""

LAST_MONTHS_SQL = f"""
WITH {_MONTHS_CTE}
SELECT * FROM (SELECT * FROM monthly ORDER BY period_end DESC LIMIT 12) ORDER BY period_end
"""

LAST_QUARTERS_SQL = f"""
WITH {_QUARTERS_CTE}
SELECT * FROM (SELECT * FROM quarterly ORDER BY period_end DESC LIMIT 4) ORDER BY period_end
"""

PREVIOUS_YEAR_REVENUE_SQL = """
SELECT 2025 AS year, CAST(trunc(COALESCE(SUM(amount), 0)) AS BIGINT) AS revenue
FROM invoices WHERE year(issued_on) = 2025
"""

CURRENT_YEAR_REVENUE_SQL = """
SELECT 2026 AS year, CAST(trunc(COALESCE(SUM(amount), 0)) AS BIGINT) AS revenue
FROM invoices WHERE issued_on >= DATE '2026-01-01'
"""

TRAILING_MONTH_STATS_SQL = f"""
WITH {_MONTHS_CTE},
tail AS (SELECT * FROM monthly ORDER BY period_end DESC LIMIT 3)
SELECT MAX(period_end) AS last_period_end,
       CAST(trunc(arg_max(revenue, period_end)) AS BIGINT) AS last_month,
       CAST(trunc(SUM(revenue)) AS BIGINT) AS trailing_sum,
       CAST(trunc(SUM(revenue) / COUNT(*)) AS BIGINT) AS trailing_avg
FROM tail
"""

STATISTICS_REPORT_SQL = f"""
WITH {_MONTHS_WITH_AMOUNT_CTE},
tail AS (SELECT * FROM monthly ORDER BY period_end DESC LIMIT 3)
SELECT 2025 AS previous_year,
       (SELECT CAST(trunc(COALESCE(SUM(amount), 0)) AS BIGINT) FROM invoices
        WHERE year(issued_on) = 2025 AND amount IS NOT NULL) AS previous_year_revenue,
       2026 AS current_year,
       (SELECT CAST(trunc(COALESCE(SUM(amount), 0)) AS BIGINT) FROM invoices
        WHERE issued_on >= DATE '2026-01-01' AND amount IS NOT NULL) AS current_year_revenue,
       CAST(trunc(arg_max(revenue, period_end)) AS BIGINT) AS last_month_revenue,
       CAST(trunc(SUM(revenue)) AS BIGINT) AS trailing_sum,
       CAST(trunc(SUM(revenue) / COUNT(*)) AS BIGINT) AS trailing_avg
FROM tail
"""

YEAR_TO_DATE_REVENUE_SQL = """
WITH spans AS (
  SELECT 2026 AS year, DATE '2026-01-01' AS lo, DATE '2026-03-31' AS hi
  UNION ALL SELECT 2025, DATE '2025-01-01', DATE '2025-03-31'),
per AS (
  SELECT s.year, s.hi AS period_end,
         CAST(COALESCE(SUM(i.amount), 0) AS DECIMAL(28,2)) AS revenue, COUNT(i.issued_on) AS invoice_rows
  FROM spans s LEFT JOIN invoices i ON i.issued_on BETWEEN s.lo AND s.hi
  GROUP BY s.year, s.hi)
SELECT CAST(year AS INTEGER) AS year, period_end, revenue, invoice_rows,
       CAST((SELECT revenue FROM per WHERE year = 2026) - (SELECT revenue FROM per WHERE year = 2025)
            AS DECIMAL(29,2)) AS change
FROM per
"""

REVENUE_BY_CLIENT_YEAR_SQL = """
WITH per AS (
  SELECT client_key, CAST(year(issued_on) AS INTEGER) AS year,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS revenue, COUNT(*) AS invoice_rows
  FROM invoices WHERE issued_on IS NOT NULL GROUP BY 1, 2)
SELECT client_key, year, revenue, invoice_rows,
       CASE WHEN SUM(revenue) OVER (PARTITION BY year) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM per
"""

TOP_CLIENTS_SQL = """
WITH t AS (
  SELECT client_key, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS revenue
  FROM invoices WHERE client_key IS NOT NULL GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, client_key ASC) AS rank FROM t)
SELECT CAST(rank AS INTEGER) AS rank, client_key,
       (SELECT MIN(client_name) FROM billing_clients c WHERE c.client_key = r.client_key) AS client_name,
       revenue
FROM r WHERE rank <= 10 ORDER BY rank
"""

MONTHLY_REPORT_SQL = LAST_MONTHS_SQL
QUARTERLY_REPORT_SQL = LAST_QUARTERS_SQL

ROLLING_TURNOVER_SQL = f"""
WITH {_MONTHS_CTE}
SELECT period_end, revenue,
       CAST(SUM(revenue) OVER (ORDER BY period_end ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
         AS rolling_revenue,
       SUM(revenue) OVER (ORDER BY period_end ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) > 2000000 AS over_limit
FROM monthly
"""
