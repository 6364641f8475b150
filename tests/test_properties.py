"""Jobs without a single exact answer, checked against the properties they promise."""

from __future__ import annotations

import math
from collections import defaultdict

from riskloom.plans import explore
from riskloom.plans.features import SILVER_CTE


def test_amount_quantiles_are_input_values_near_the_exact_rank(spark, root, con):
    got = explore.amount_quantiles_approx(spark, root).collect()
    rows = con.execute(f"""WITH {SILVER_CTE}
        SELECT product_category, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day, transaction_amount
        FROM silver""").fetchall()
    groups = defaultdict(list)
    for cat, day, amt in rows:
        groups[(cat, day)].append(amt)
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r["product_category"], r["day"])])
        n = len(vals)
        assert r["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks, (col, r[col])
            assert min(abs(k - exact) for k in ranks) <= 0.01 * n, (r, col)
