"""Reference SQL (DuckDB) of the bookkeeping jobs, written row by row, without regard to speed."""

# The fields of every statement line that is a payment; files with the same lines count once.
_PAYMENTS = r"""
files AS (
    SELECT file_name, min(received_at) AS received_at, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS content
    FROM bank_lines GROUP BY file_name),
firsts AS (SELECT file_name FROM files QUALIFY row_number() OVER (PARTITION BY content ORDER BY received_at, file_name) = 1),
cells AS (
    SELECT file_name, line_no, CASE
        WHEN file_name LIKE '%.csv%' AND regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2};')
            THEN [split_part(line, ';', 1), split_part(line, ';', 2), split_part(line, ';', 4), split_part(line, ';', 5)]
        WHEN file_name LIKE '%.html%' AND line LIKE '<tr><td>%'
            THEN [substr(split_part(line, '</td>', 1), 9), replace(split_part(line, '</td>', 5), '<td>', ''),
                  replace(split_part(line, '</td>', 3), '<td>VS&nbsp;', ''), replace(split_part(line, '</td>', 2), '<td>', '')]
        WHEN file_name LIKE '%.txt%' AND regexp_matches(line, '^[0-9]{2}/[0-9]{2}/[0-9]{4} ')
            THEN [split_part(line, '  ', 1), split_part(line, '  ', 4), substr(split_part(line, '  ', 3), 4), split_part(line, '  ', 5)] END AS c
    FROM bank_lines SEMI JOIN firsts USING (file_name)),
typed AS (
    SELECT file_name, line_no,
        coalesce(try_strptime(c[1], '%Y-%m-%d'), try_strptime(c[1], '%d.%m.%Y'), try_strptime(c[1], '%d/%m/%Y'))::DATE AS booked_on,
        replace(regexp_replace(c[2], '[^0-9,.-]', '', 'g'), ',', '.')::DECIMAL(18,2) AS amount, nullif(c[3], '') AS reference, nullif(trim(c[4]), '') AS payer
    FROM cells WHERE c IS NOT NULL),
incoming AS (SELECT * FROM typed WHERE amount > 0)
"""

MATCH_PAYMENTS_SQL = f"""
WITH {_PAYMENTS},
free AS (
    SELECT invoice_no, issued_on, amount FROM invoices
    WHERE invoice_no IS NOT NULL AND invoice_no::VARCHAR NOT IN (SELECT reference FROM incoming WHERE reference IS NOT NULL)),
likely AS (
    SELECT p.file_name, p.line_no, count(DISTINCT f.invoice_no) AS n, min(f.invoice_no) AS invoice_no
    FROM incoming p JOIN free f ON f.amount = p.amount AND f.issued_on <= p.booked_on GROUP BY ALL),
named AS (SELECT invoice_no::VARCHAR AS reference, min(invoice_no) AS invoice_no, list(amount) AS amounts FROM invoices GROUP BY 1)
SELECT p.file_name, p.line_no, p.booked_on, p.amount, p.reference,
    CASE WHEN list_contains(n.amounts, p.amount) THEN 'matched' WHEN n.invoice_no IS NOT NULL THEN 'amount_differs'
         WHEN l.n = 1 THEN 'suggested' ELSE 'unmatched' END AS status,
    CASE WHEN n.invoice_no IS NOT NULL THEN n.invoice_no WHEN l.n = 1 THEN l.invoice_no END AS invoice_no
FROM incoming p LEFT JOIN named n ON n.reference = p.reference LEFT JOIN likely l ON l.file_name = p.file_name AND l.line_no = p.line_no
"""

RECEIVABLES_HISTORY_SQL = r"""
WITH dated AS (
    SELECT regexp_extract_all(line, '[0-9]+') AS numbers, regexp_extract(line, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})', 1) AS d
    FROM bank_lines),
booked AS (
    SELECT DISTINCT unnest(numbers) AS number,
        coalesce(try_strptime(d, '%Y-%m-%d'), try_strptime(d, '%d.%m.%Y'), try_strptime(d, '%d/%m/%Y'))::DATE AS booked_on FROM dated),
numbered AS (SELECT row_number() OVER () AS id, * FROM invoices WHERE issued_on IS NOT NULL),
paid AS (
    SELECT i.id, any_value(i.invoice_no) AS invoice_no, any_value(i.issued_on) AS issued_on, any_value(i.due_on) AS due_on,
        coalesce(any_value(i.amount), 0) AS amount, min(b.booked_on) AS paid_on
    FROM numbered i LEFT JOIN booked b ON b.number = i.invoice_no::VARCHAR AND b.booked_on >= i.issued_on GROUP BY i.id),
marked AS (SELECT DISTINCT try_cast(trim(invoice_ref) AS BIGINT) AS invoice_no FROM paid_marks WHERE regexp_matches(trim(invoice_ref), '^[0-9]+$')),
counted AS (SELECT * FROM paid WHERE paid_on IS NOT NULL OR invoice_no IS NULL OR invoice_no NOT IN (SELECT invoice_no FROM marked WHERE invoice_no IS NOT NULL)),
months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(issued_on)), date_trunc('month', greatest(max(issued_on), max(paid_on))), INTERVAL 1 MONTH))::DATE) AS period_end
    FROM counted)
SELECT period_end,
    coalesce(sum(amount) FILTER (last_day(issued_on) = period_end), 0)::DECIMAL(28,2) AS invoiced,
    coalesce(sum(amount) FILTER (last_day(paid_on) = period_end), 0)::DECIMAL(28,2) AS received,
    coalesce(sum(amount) FILTER (issued_on <= period_end AND (paid_on IS NULL OR paid_on > period_end)), 0)::DECIMAL(28,2) AS open_amount,
    coalesce(sum(amount) FILTER (issued_on <= period_end AND (paid_on IS NULL OR paid_on > period_end) AND due_on < period_end), 0)::DECIMAL(28,2) AS overdue_amount
FROM months, counted GROUP BY period_end
"""

DRAFT_INVOICES_SQL = r"""
WITH latest AS (SELECT * FROM time_logs QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY received_at DESC) = 1),
padded AS (
    SELECT client_key, rate, (logged_at AT TIME ZONE 'UTC')::DATE AS logged_on, CASE WHEN length(duration) <= 5 THEN '00:' || duration ELSE duration END AS d
    FROM latest WHERE client_key IN (SELECT client_key FROM billing_clients WHERE client_key IS NOT NULL)),
entries AS (
    SELECT p.*, 3600 * split_part(d, ':', 1)::BIGINT + 60 * split_part(d, ':', 2)::BIGINT + split_part(d, ':', 3)::BIGINT AS seconds
    FROM padded p LEFT JOIN (SELECT client_key, max(issued_on) AS last FROM invoices GROUP BY 1) i USING (client_key)
    WHERE logged_on <= DATE '2026-03-31' AND (last IS NULL OR logged_on > last) AND regexp_full_match(d, '[0-9]+:[0-9]+:[0-9]+') AND rate IS NOT NULL),
items AS (
    SELECT client_key, date_trunc('month', logged_on)::DATE AS work_month, rate, sum(seconds)::BIGINT AS seconds, (sum(seconds)::HUGEINT * rate // 3600)::DECIMAL(18,2) AS amount
    FROM entries GROUP BY 1, 2, 3),
owed AS (SELECT client_key, row_number() OVER (ORDER BY encode(client_key)) AS place FROM items GROUP BY 1 HAVING sum(amount) > 0),
top AS (SELECT coalesce(max(invoice_no), 2026000000000) AS number FROM invoices WHERE invoice_no BETWEEN 2026000000000 AND 2026999999999)
SELECT number + place AS invoice_no, row_number() OVER (PARTITION BY client_key ORDER BY work_month, rate)::INT AS item_no, client_key,
    DATE '2026-03-31' AS issued_on, DATE '2026-04-14' AS due_on, work_month, rate, seconds, amount
FROM items JOIN owed USING (client_key), top
"""

_WHITE = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_PLAIN = f"lower(regexp_replace(client_key, '^{_WHITE}+|{_WHITE}+$', '', 'g'))"

CLEAN_LEDGER_SQL = f"""
WITH codes AS (SELECT DISTINCT client_key FROM billing_clients WHERE client_key IS NOT NULL),
single AS (SELECT {_PLAIN} AS plain, min(client_key) AS code FROM codes GROUP BY 1 HAVING count(*) = 1),
mended AS (
    SELECT DISTINCT invoice_no, issued_on, due_on,
        CASE WHEN client_key IN (SELECT client_key FROM codes) THEN client_key ELSE coalesce(code, client_key) END AS client_key, description, amount
    FROM (SELECT *, {_PLAIN} AS plain FROM invoices) LEFT JOIN single USING (plain)),
checked AS (
    SELECT *, CASE WHEN invoice_no IS NULL OR issued_on IS NULL OR client_key IS NULL OR amount IS NULL THEN 'missing_field'
                   WHEN client_key NOT IN (SELECT client_key FROM codes) THEN 'unknown_client' END AS early FROM mended)
SELECT invoice_no, issued_on, due_on, client_key, description, amount,
    CASE WHEN early IS NOT NULL THEN early WHEN count(*) FILTER (early IS NULL) OVER (PARTITION BY invoice_no) > 1 THEN 'number_conflict' END AS problem
FROM checked
"""

CASH_BOOK_SQL = f"""
WITH {_PAYMENTS}
SELECT year(booked_on)::INT AS year, row_number() OVER so_far AS entry_no, booked_on, file_name, line_no, reference, amount,
    (sum(greatest(amount, 0)) OVER so_far)::DECIMAL(28,2) AS income_to_date, (sum(greatest(-amount, 0)) OVER so_far)::DECIMAL(28,2) AS expenses_to_date
FROM typed WHERE amount <> 0
WINDOW so_far AS (PARTITION BY year(booked_on) ORDER BY booked_on, encode(file_name), line_no)
"""

CLIENT_ACCOUNTS_SQL = f"""
WITH {_PAYMENTS},
owners AS (
    SELECT p.file_name, p.line_no, i.client_key, i.invoice_no
    FROM incoming p JOIN invoices i ON i.invoice_no::VARCHAR = p.reference
    QUALIFY row_number() OVER (PARTITION BY p.file_name, p.line_no
        ORDER BY coalesce(i.amount = p.amount, false) DESC, i.issued_on NULLS LAST, encode(i.client_key) NULLS LAST) = 1),
entries AS (
    SELECT client_key, issued_on AS day, 'invoice' AS kind, invoice_no, amount, amount AS owed
    FROM (SELECT DISTINCT * FROM invoices) WHERE issued_on IS NOT NULL AND amount IS NOT NULL
    UNION ALL
    SELECT client_key, booked_on, 'payment', invoice_no, amount, -amount FROM incoming LEFT JOIN owners USING (file_name, line_no))
SELECT client_key, row_number() OVER so_far AS entry_no, day, kind, invoice_no, amount, (sum(owed) OVER so_far)::DECIMAL(28,2) AS balance
FROM entries
WINDOW so_far AS (PARTITION BY client_key ORDER BY day, kind, invoice_no NULLS FIRST, amount ROWS UNBOUNDED PRECEDING)
"""

# Two numbers of one length differ in one digit, or in two neighbours that are swapped.
_TYPO = """length(f.number) = length(l.reference) AND regexp_full_match(l.reference, '[0-9]+') AND (
        hamming(f.number, l.reference) = 1
        OR len(list_filter(range(1, length(f.number)), lambda i: f.number = substr(l.reference, 1, i - 1) || substr(l.reference, i + 1, 1)
            || substr(l.reference, i, 1) || substr(l.reference, i + 2))) > 0)"""

MISSING_REFERENCES_SQL = f"""
WITH {_PAYMENTS},
rows_ AS (SELECT DISTINCT invoice_no, invoice_no::VARCHAR AS number, client_key, issued_on, amount FROM invoices WHERE invoice_no IS NOT NULL),
lost AS (SELECT * FROM incoming WHERE reference IS NULL OR reference NOT IN (SELECT number FROM rows_)),
free AS (SELECT * FROM rows_ WHERE number NOT IN (SELECT reference FROM incoming WHERE reference IS NOT NULL)),
clients AS (SELECT DISTINCT p.payer, r.client_key FROM incoming p JOIN rows_ r ON r.number = p.reference WHERE p.payer IS NOT NULL AND r.client_key IS NOT NULL),
candidates AS (
    SELECT l.file_name, l.line_no, f.invoice_no, coalesce({_TYPO}, false) AS typo, c.client_key IS NOT NULL AS by_payer
    FROM lost l JOIN free f ON f.amount = l.amount AND f.issued_on <= l.booked_on
    LEFT JOIN clients c ON c.payer = l.payer AND c.client_key = f.client_key),
counted AS (
    SELECT file_name, line_no, count(DISTINCT invoice_no) FILTER (typo) AS typos, min(invoice_no) FILTER (typo) AS typo_no,
        count(DISTINCT invoice_no) FILTER (by_payer) AS payers, min(invoice_no) FILTER (by_payer) AS payer_no
    FROM candidates GROUP BY ALL),
found AS (
    SELECT l.*, CASE WHEN typos = 1 THEN 'typo' WHEN payers = 1 THEN 'payer' ELSE 'none' END AS clue,
        CASE WHEN typos = 1 THEN typo_no WHEN payers = 1 THEN payer_no END AS invoice_no
    FROM lost l LEFT JOIN counted USING (file_name, line_no))
SELECT file_name, line_no, booked_on, amount, reference, clue, invoice_no,
    invoice_no IS NOT NULL AND count(*) OVER (PARTITION BY invoice_no) > 1 AS contested
FROM found
"""
