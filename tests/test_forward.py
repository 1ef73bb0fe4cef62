"""Segments, forecasts and long-run region shares checked against brute-force versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from salesloom import jobs
from salesloom.plans import reference_sql
from salesloom.plans.forecasting import long_run_shares, monthly_revenue_forecast
from salesloom.plans.monthly_reports import monthly_region_sales
from salesloom.sources import schemas as S
from salesloom.sources.tables import SalesTables
from tests.oracle import duckdb_rows


def test_kmeans_assigns_nearest_centre(spark, sf001):
    rows = jobs.customer_kmeans_segments(spark, sf001).collect()
    _, expected = duckdb_rows(sf001, reference_sql("customer_order_rollup"))
    assert {r.customer_id for r in rows} == {c for c, *_ in expected}
    centres = {
        r.segment: np.array([r.centre_recency, r.centre_frequency, r.centre_monetary]) for r in rows
    }
    assert len(centres) == 4
    for r in rows:
        point = np.array([r.recency_score, r.frequency_score, r.monetary_score])
        distances = {s: float(np.sum((point - c) ** 2)) for s, c in centres.items()}
        assert distances[r.segment] <= min(distances.values()) + 1e-9


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.month - 1 + n
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def test_forecast_of_held_out_months_beats_the_last_month(spark, sf01):
    tables = SalesTables(spark, sf01)
    end = F.lit("2024-10-10").cast("timestamp_ntz")  # October is unfinished, so it is forecast too.
    known = tables.with_frame(S.ORDERS, tables.orders.filter(F.col("order_date") < end))
    forecast = {(r.country_code, r.region, r.forecast_month): r.forecast for r in monthly_revenue_forecast(known).collect()}
    assert {month for *_, month in forecast} == {dt.date(2024, m, 1) for m in (10, 11, 12)}
    actual = {(r.country_code, r.region, r.order_month): float(r.total_w_tax) for r in monthly_region_sales(tables).collect()}
    error = sum(abs(value - actual.get(key, 0.0)) for key, value in forecast.items())
    last = sum(abs(actual.get((c, r, dt.date(2024, 9, 1)), 0.0) - actual.get((c, r, m), 0.0)) for c, r, m in forecast)
    assert error < last, (error, last)


def test_long_run_shares_are_the_chain_stationary_distribution(spark, sf001):
    main_regions = """WITH cur AS (
            SELECT * FROM sales_order_header
            QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
        ), cm AS (
            SELECT c.customer_id, date_trunc('month', c.order_date) AS m, c.territory_id, count(*) AS n
            FROM cur c JOIN sales_territory t ON c.territory_id = t.territory_id GROUP BY 1, 2, 3
        ), main AS (
            SELECT customer_id, m, arg_max(territory_id, n * 1000 - territory_id) AS tid, sum(n) AS orders
            FROM cm GROUP BY 1, 2
        ), seq AS (
            SELECT tid, lead(tid) OVER (PARTITION BY customer_id ORDER BY m) AS nxt FROM main
        )
        """
    _, moves = duckdb_rows(
        sf001, main_regions + "SELECT tid, nxt, count(*) FROM seq WHERE nxt IS NOT NULL GROUP BY 1, 2"
    )
    _, held = duckdb_rows(sf001, main_regions + "SELECT tid, sum(orders) / count(*) FROM main GROUP BY 1")
    orders_a_month = {territory: float(orders) for territory, orders in held}
    states = sorted({a for a, _, _ in moves} | {b for _, b, _ in moves})
    idx = {s: i for i, s in enumerate(states)}
    p = np.zeros((len(states), len(states)))
    for a, b, n in moves:
        p[idx[a], idx[b]] += n
    p = p / p.sum(axis=1, keepdims=True)
    got = {r.territory_id: r.long_run_share for r in jobs.region_sales_share_convergence(spark, sf001).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    share = np.array([got[s] / orders_a_month[s] for s in states])
    share /= share.sum()
    assert np.abs(share @ p - share).max() < 1e-8


def test_long_run_shares_of_alternating_and_closed_chains():
    def shares(moves, held):
        rows = [(a, b, 1, 0, 0) for a, b in moves] + [(t, t, 0, months, orders) for t, months, orders in held]
        return long_run_shares(pd.DataFrame(rows, columns=["from_id", "to_id", "moves", "months", "orders"]))

    alternating = [(1, 2), (2, 1), (2, 3), (3, 2)]
    even = shares(alternating, [(1, 3, 3), (2, 1, 1), (3, 1, 1)])
    assert np.allclose(even.long_run_share, [0.25, 0.5, 0.25])
    busy = shares(alternating, [(1, 3, 9), (2, 1, 1), (3, 1, 1)])
    assert np.allclose(busy.long_run_share, [0.5, 1 / 3, 1 / 6])
    never_left = shares([(1, 2)], [(1, 2, 2), (2, 1, 1), (3, 1, 1)])
    assert np.allclose(never_left.long_run_share, [0, 0.75, 0.25])
