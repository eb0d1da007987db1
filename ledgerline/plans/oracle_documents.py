"""Reference SQL (DuckDB dialect) stating what the document jobs return."""

from ledgerline.plans.oracle_receivables import UNPAID_CTE

_WS = "[\\x{9}-\\x{d}\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _marker_split(x: str) -> str:
    return f"array_to_string(list_transform(string_split({x}, '///'), lambda p: {_strip('p')}), chr(10))"


def _description_text(d: str) -> str:
    w = f"string_split({d}, ' ')"
    k = f"(len({w}) // 2)"
    return f"""CASE WHEN {d} IS NULL THEN ''
      WHEN contains({d}, '///') THEN {_marker_split(d)}
      WHEN length({d}) > 60 AND contains({d}, ':') THEN
        {_strip(f"substr({d}, 1, instr({d}, ':') - 1)")} || ':' || chr(10) || {_strip(f"substr({d}, instr({d}, ':') + 1)")}
      WHEN length({d}) > 60 THEN
        array_to_string(list_slice({w}, 1, {k}), ' ') || chr(10) || array_to_string(list_slice({w}, {k} + 1, len({w})), ' ')
      ELSE {d} END"""


def _name_text(n: str) -> str:
    return f"CASE WHEN {n} IS NULL THEN '' WHEN contains({n}, '///') THEN {_marker_split(n)} ELSE {n} END"


def _czech_date(d: str) -> str:
    return f"COALESCE(strftime({d}, '%d. %m. %Y'), '')"


def _amount_text(a: str) -> str:
    return (f"CASE WHEN {a} IS NULL THEN '' WHEN {a} = floor({a}) THEN CAST(CAST({a} AS DECIMAL(18,0)) AS VARCHAR) "
            f"ELSE CAST({a} AS VARCHAR) END")


def _file_name(n: str, k: str) -> str:
    return f"CAST({n} AS VARCHAR) || '_' || COALESCE({k}, '') || '.txt'"


DESCRIPTION_TEXT_SQL = f"""
SELECT invoice_no, description, {_description_text('description')} AS description_text
FROM invoices WHERE invoice_no IS NOT NULL
"""

CLIENT_NAME_TEXT_SQL = f"SELECT client_key, client_name, {_name_text('client_name')} AS name_text FROM billing_clients"

INVOICE_FIELDS_SQL = f"""
WITH ledger AS (
  SELECT COALESCE(i.client_key, c.client_key) AS client_key, i.*, c.client_name
  FROM invoices i FULL OUTER JOIN billing_clients c ON i.client_key = c.client_key)
SELECT invoice_no, client_key, {_name_text('client_name')} AS name_text,
       {_description_text('description')} AS description_text,
       {_czech_date('issued_on')} AS issued_text, {_czech_date('due_on')} AS due_text,
       {_amount_text('amount')} AS amount_text, {_file_name('invoice_no', 'client_key')} AS file_name
FROM ledger WHERE invoice_no IS NOT NULL
"""

_PROGRESS = """
  SELECT *, year(issued_on) - year(started_on) AS t,
         greatest(CAST(floor(date_diff('day', issued_on, r) * 1000 / 30416.0) AS INTEGER), 0) AS m
  FROM base"""


def _footer_select(prefix: str = "") -> str:
    return f"""
  {prefix}CAST(t AS INTEGER) AS years_together, CAST(m // 12 AS INTEGER) AS years_left, CAST(m % 12 AS INTEGER) AS months_left,
  CAST(year(started_on) AS VARCHAR) || ' ' || repeat('▓', CAST(t + 1 AS INTEGER))
    || repeat('▒', CAST(greatest(year(r) - year(issued_on), 0) AS INTEGER)) || ' ' || CAST(year(r) AS VARCHAR) AS bar,
  'Děkuji a těším se na další spolupráci.' || chr(10) || 'Začali jsme s ní '
    || CASE t WHEN 0 THEN 'letos' WHEN 1 THEN 'loni' WHEN 2 THEN 'předloni' ELSE 'před ' || CAST(t AS VARCHAR) || ' lety' END
    || ', do důchodu mi zbývá ' || CAST(m // 12 AS VARCHAR) || ' let'
    || CASE WHEN m % 12 = 0 THEN '' WHEN m % 12 = 1 THEN ' a 1 měsíc'
            WHEN m % 12 <= 4 THEN ' a ' || CAST(m % 12 AS VARCHAR) || ' měsíce'
            ELSE ' a ' || CAST(m % 12 AS VARCHAR) || ' měsíců' END
    || ':' || chr(10) || CAST(year(started_on) AS VARCHAR) || ' ' || repeat('▓', CAST(t + 1 AS INTEGER))
    || repeat('▒', CAST(greatest(year(r) - year(issued_on), 0) AS INTEGER)) || ' ' || CAST(year(r) AS VARCHAR) AS footer"""


COOPERATION_PROGRESS_SQL = f"""
WITH s AS (SELECT client_key, MIN(started_on) AS started_on FROM coop_starts
           WHERE started_on IS NOT NULL GROUP BY client_key),
base AS (
  SELECT i.invoice_no, i.client_key, i.issued_on, s.started_on, (SELECT MAX(retirement_on) FROM issuer_profile) AS r
  FROM invoices i JOIN s ON s.client_key = i.client_key
  WHERE i.issued_on IS NOT NULL AND year(s.started_on) <= year(i.issued_on)),
p AS ({_PROGRESS})
SELECT invoice_no, client_key, issued_on, started_on, {_footer_select()} FROM p
"""

PAYMENT_INSTRUCTIONS_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY invoice_no ORDER BY client_key ASC NULLS FIRST,
    issued_on ASC NULLS FIRST, due_on ASC NULLS FIRST, description ASC NULLS FIRST, amount ASC NULLS FIRST) AS rn
  FROM invoices WHERE invoice_no IS NOT NULL)
SELECT invoice_no, (SELECT MAX(account) FROM issuer_profile) AS account, (SELECT MAX(bank) FROM issuer_profile) AS bank,
       amount, (SELECT MAX(currency) FROM issuer_profile) AS currency,
       CAST(invoice_no AS VARCHAR) AS variable_symbol, due_on
FROM ranked WHERE rn = 1
"""

INVOICE_DOCUMENTS_SQL = f"""
WITH matched AS (
  SELECT i.*, c.client_name, c.company_id, c.tax_id, c.address
  FROM invoices i JOIN billing_clients c ON c.client_key = i.client_key
  WHERE i.invoice_no IS NOT NULL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY invoice_no ORDER BY client_key ASC NULLS FIRST,
    issued_on ASC NULLS FIRST, due_on ASC NULLS FIRST, description ASC NULLS FIRST, amount ASC NULLS FIRST,
    client_name ASC NULLS FIRST, company_id ASC NULLS FIRST, tax_id ASC NULLS FIRST, address ASC NULLS FIRST) AS rn
  FROM matched),
s AS (SELECT client_key, MIN(started_on) AS started_on FROM coop_starts WHERE started_on IS NOT NULL GROUP BY client_key),
base AS (
  SELECT f.* , s.started_on, (SELECT MAX(retirement_on) FROM issuer_profile) AS r
  FROM ranked f LEFT JOIN s ON s.client_key = f.client_key WHERE rn = 1),
p AS ({_PROGRESS}),
sup AS (SELECT MAX(name) AS name, MAX(address) AS address, MAX(company_id) AS company_id, MAX(account) AS account,
               MAX(bank) AS bank, MAX(currency) AS currency FROM issuer_profile),
doc AS (
  SELECT p.*, {_footer_select()},
         {_name_text('client_name')} AS n_text, {_description_text('description')} AS d_text,
         {_amount_text('amount')} AS a_text
  FROM p)
SELECT doc.invoice_no, CAST(date_trunc('month', doc.issued_on) AS DATE) AS issue_month,
       {_file_name('doc.invoice_no', 'doc.client_key')} AS file_name,
       'FAKTURA Č. ' || CAST(doc.invoice_no AS VARCHAR) || chr(10)
       || repeat('=', 11 + length(CAST(doc.invoice_no AS VARCHAR))) || chr(10) || chr(10)
       || 'DATUM VYSTAVENÍ' || chr(10) || {_czech_date('doc.issued_on')} || chr(10) || chr(10)
       || 'DODAVATEL' || chr(10) || COALESCE(sup.name, '') || chr(10) || COALESCE(sup.address, '') || chr(10)
       || 'IČ: ' || COALESCE(sup.company_id, '') || chr(10) || '(Není plátce DPH.)' || chr(10) || chr(10)
       || 'ODBĚRATEL' || chr(10) || doc.n_text || chr(10) || COALESCE(doc.address, '') || chr(10)
       || 'IČ: ' || COALESCE(doc.company_id, '') || chr(10) || 'DIČ: ' || COALESCE(doc.tax_id, '') || chr(10) || chr(10)
       || 'DODANÉ SLUŽBY' || chr(10) || doc.d_text || ' ---> ' || doc.a_text || ' ' || COALESCE(sup.currency, '')
       || chr(10) || chr(10)
       || '█ Celkem k úhradě: ' || doc.a_text || ' ' || COALESCE(sup.currency, '') || chr(10)
       || '█ Číslo účtu: ' || COALESCE(sup.account, '') || ' (' || COALESCE(sup.bank, '') || ')' || chr(10)
       || '█ Variabilní symbol: ' || CAST(doc.invoice_no AS VARCHAR) || chr(10)
       || '█ Datum splatnosti: ' || {_czech_date('doc.due_on')} || chr(10) || chr(10)
       || CASE WHEN doc.started_on IS NOT NULL AND doc.issued_on IS NOT NULL
                    AND year(doc.started_on) <= year(doc.issued_on) THEN doc.footer ELSE '' END AS text
FROM doc, sup
"""

REMINDER_LETTERS_SQL = f"""
WITH {UNPAID_CTE},
open AS (SELECT DISTINCT client_key, invoice_no, due_on, amount FROM unpaid WHERE invoice_no IS NOT NULL AND amount > 0),
known AS (
  SELECT * FROM billing_clients WHERE client_key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY client_key
    ORDER BY encode(client_name) NULLS LAST, encode(company_id) NULLS LAST, encode(tax_id) NULLS LAST, encode(address) NULLS LAST) = 1),
sup AS (SELECT COALESCE(MAX(account), '') AS account, COALESCE(MAX(bank), '') AS bank, COALESCE(MAX(currency), '') AS currency FROM issuer_profile),
owed AS (
  SELECT client_key, count(*) AS invoices, sum(amount)::DECIMAL(28,2) AS owed, min(due_on) AS oldest_due_on,
         string_agg(invoice_no || ', splatnost ' || {_czech_date('due_on')} || ': ' || {_amount_text('amount')} || ' ' || currency || chr(10), ''
                    ORDER BY due_on, invoice_no, amount) AS lines
  FROM open, sup GROUP BY client_key)
SELECT client_key, invoices, owed, oldest_due_on,
       {_name_text('client_name')} || chr(10) || COALESCE(address, '') || chr(10) || chr(10) || 'UPOMÍNKA K 31. 03. 2026' || chr(10) || chr(10) || lines
       || chr(10) || '█ Celkem k úhradě: ' || {_amount_text('owed')} || ' ' || currency || chr(10) || '█ Číslo účtu: ' || account || ' (' || bank || ')' AS text
FROM owed JOIN known USING (client_key), sup
"""
