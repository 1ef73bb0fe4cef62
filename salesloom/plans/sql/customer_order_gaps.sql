WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
),
seq AS (
    SELECT customer_id, order_date,
           CAST(order_date AS DATE) - CAST(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS DATE) AS gap
    FROM cur
)
SELECT customer_id, count(*) - 1 AS gaps, avg(gap) AS mean_gap_days, CAST(max(gap) AS BIGINT) AS max_gap_days,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM seq GROUP BY customer_id HAVING count(*) >= 2
