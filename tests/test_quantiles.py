"""Approximate percentiles stay within the promised rank error of the exact ones."""

import math

from compare import duck_connection
from ledgerline.plans import revenue_jobs


def test_percentiles_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/odd"
    eps = 0.01
    got = revenue_jobs.run_invoice_amount_quantiles(spark, data_dir, eps).collect()
    con = duck_connection(data_dir)
    amounts = {}
    for key, amount in con.execute("SELECT client_key, amount FROM invoices WHERE amount IS NOT NULL").fetchall():
        amounts.setdefault(key, []).append(amount)
    assert len(got) == len(amounts)
    for r in got:
        values = sorted(amounts[r.client_key])
        n = len(values)
        assert r.rows == n and r.min_amount == values[0] and r.max_amount == values[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert hi >= lo, "value must be one of the client's amounts"
            assert lo - eps * n <= target <= hi + eps * n, (r.client_key, q, v, target, lo, hi)
