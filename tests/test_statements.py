"""Statement checks against exact brute-force answers."""

import datetime as dt

from compare import duck_connection
from ledgerline.plans import statement_jobs


def test_approx_references_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r.file_name: (r.lines, r.distinct_runs_approx)
           for r in statement_jobs.run_approx_statement_references(spark, data_dir).collect()}
    exact = duck_connection(data_dir).execute("""
        WITH r AS (SELECT file_name, UNNEST(regexp_extract_all(line, '[0-9]+')) AS run FROM bank_lines)
        SELECT f.file_name, f.n, COALESCE(d.k, 0) FROM (SELECT file_name, COUNT(*) n FROM bank_lines GROUP BY 1) f
        LEFT JOIN (SELECT file_name, COUNT(DISTINCT run) k FROM r WHERE length(run) >= 10 GROUP BY 1) d
        ON d.file_name = f.file_name""").fetchall()
    assert len(got) == len(exact)
    within = 0
    for name, lines, k in exact:
        assert got[name][0] == lines
        if k == 0:
            assert got[name][1] == 0
        within += abs(got[name][1] - k) <= 0.05 * k
    assert within >= 0.95 * len(exact)
