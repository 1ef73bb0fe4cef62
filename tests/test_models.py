"""Model reports: rows and labels match their definitions, holdout quality meets the bar."""

from __future__ import annotations

from salesloom import jobs
from tests.oracle import duckdb_rows

INDIVIDUAL_ORDERS = """WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
), o AS (SELECT * FROM cur WHERE customer_id IN (SELECT customer_id FROM individual_customer))
"""


def auc(pairs: list[tuple[float, int]]) -> float:
    """Area under the ROC curve: share of (positive, negative) pairs ranked right, ties half."""
    ranked = sorted(pairs)
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        mid = (i + j + 1) / 2
        rank_sum += mid * sum(label for _, label in ranked[i:j])
        i = j
    pos = sum(label for _, label in ranked)
    neg = len(ranked) - pos
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_churn_rows_labels_and_holdout_auc(spark, sf001):
    got = {r.customer_id: r for r in jobs.churn_risk_scores(spark, sf001).collect()}
    _, expected = duckdb_rows(
        sf001,
        INDIVIDUAL_ORDERS
        + """, cut AS (SELECT max(order_date) - INTERVAL 365 DAY AS c FROM o)
        SELECT customer_id, CASE WHEN max(order_date) > (SELECT c FROM cut) THEN 0 ELSE 1 END
        FROM o GROUP BY customer_id HAVING min(order_date) <= (SELECT c FROM cut)""",
    )
    assert {c: y for c, y in expected} == {c: r.churned for c, r in got.items()}
    assert all(0.0 <= r.churn_probability <= 1.0 for r in got.values())
    holdout = [(r.churn_probability, r.churned) for c, r in got.items() if c % 5 == 0]
    assert auc(holdout) >= 0.65


def test_next_order_value_beats_earlier_mean(spark, sf001):
    got = {r.order_id: r for r in jobs.next_order_value_model(spark, sf001).collect()}
    _, expected = duckdb_rows(
        sf001,
        INDIVIDUAL_ORDERS
        + """SELECT order_id, total_due, avg(CAST(total_due AS DOUBLE)) OVER (
                 PARTITION BY customer_id ORDER BY order_date, order_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_mean
        FROM o QUALIFY earlier_mean IS NOT NULL""",
    )
    assert set(got) == {order for order, _, _ in expected}
    model_error = baseline_error = 0.0
    held = 0
    for order, actual, earlier_mean in expected:
        assert got[order].actual == actual
        if order % 10 == 0:
            held += 1
            model_error += abs(float(actual) - got[order].predicted)
            baseline_error += abs(float(actual) - earlier_mean)
    assert held > 0 and model_error <= 0.9 * baseline_error


def test_lifetime_value_beats_the_mean_and_ranks_the_best(spark, sf001):
    rows = jobs.customer_lifetime_value(spark, sf001).collect()
    values = sorted((r.expected_revenue for r in rows), reverse=True)
    assert all(values[r.value_rank - 1] == r.expected_revenue for r in rows)
    assert all(r.value_rank == 1 or values[r.value_rank - 2] > r.expected_revenue for r in rows)

    _, earlier = duckdb_rows(
        sf001,
        INDIVIDUAL_ORDERS
        + """, cut AS (SELECT max(order_date) - INTERVAL 365 DAY AS c FROM o)
        SELECT customer_id,
            coalesce(sum(total_due) FILTER (order_date > c - INTERVAL 365 DAY AND order_date <= c), 0),
            coalesce(sum(total_due) FILTER (order_date > c), 0)
        FROM o, cut GROUP BY customer_id HAVING min(order_date) <= any_value(c)""",
    )
    tested = {r.customer_id: r for r in rows if r.backtest_expected is not None}
    assert {c: actual for c, _, actual in earlier} == {c: r.backtest_actual for c, r in tested.items()}
    mean = float(sum(before for _, before, _ in earlier)) / len(earlier)
    pairs = sorted(((r.backtest_expected, float(r.backtest_actual)) for r in tested.values()), reverse=True)
    error = sum(abs(e - a) for e, a in pairs)
    assert error <= 0.85 * sum(abs(mean - a) for _, a in pairs)
    total = sum(a for _, a in pairs)
    assert sum(a for _, a in pairs[: len(pairs) // 10]) >= 0.3 * total
    assert 0.5 <= sum(e for e, _ in pairs) / total <= 2
