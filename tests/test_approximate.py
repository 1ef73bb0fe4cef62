"""Approximate reports stay within their stated error of the exact figures."""

from __future__ import annotations

import bisect
import math

from salesloom import jobs
from tests.oracle import duckdb_rows

CURRENT = """WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)"""


def test_quantiles_within_rank_error(spark, sf001):
    got = jobs.approx_order_value_quantiles(spark, sf001).collect()
    _, values = duckdb_rows(
        sf001,
        CURRENT
        + """
        SELECT t.country_code, CAST(year(c.order_date) AS INTEGER), list(c.total_due ORDER BY c.total_due)
        FROM cur c JOIN sales_territory t ON c.territory_id = t.territory_id GROUP BY 1, 2""",
    )
    groups = {(c, y): v for c, y, v in values}
    assert len(got) == len(groups)
    for row in got:
        ordered = groups[(row.country_code, row.order_year)]
        n = len(ordered)
        assert row.orders == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = bisect.bisect_left(ordered, value) + 1
            hi = bisect.bisect_right(ordered, value)
            assert lo <= hi, f"{value} does not occur in the group"
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, sf001):
    got = {r.customer_id: r for r in jobs.approx_heavy_hitter_customers(spark, sf001).collect()}
    _, counts = duckdb_rows(sf001, CURRENT + " SELECT customer_id, count(*) FROM cur GROUP BY 1")
    n = sum(c for _, c in counts)
    exact = dict(counts)
    for customer, c in exact.items():
        if c >= 0.01 * n:
            assert customer in got
        if c < 0.009 * n:
            assert customer not in got
    for customer, row in got.items():
        assert abs(row.estimated_orders - exact[customer]) <= 0.001 * n
        assert abs(row.share - row.estimated_orders / n) < 1e-12
