WITH cur AS (
    SELECT customer_id, CAST(order_date AS DATE) AS day FROM (
        SELECT * FROM sales_order_header
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
    ) WHERE customer_id IN (SELECT customer_id FROM individual_customer)
), months AS (
    SELECT CAST(m AS DATE) AS month, least(last_day(CAST(m AS DATE)), (SELECT max(day) FROM cur)) AS closing
    FROM generate_series(date_trunc('month', (SELECT min(day) FROM cur)), (SELECT max(day) FROM cur), INTERVAL 1 MONTH) g(m)
), state AS (
    SELECT m.month, c.customer_id, min(c.day) AS first_day,
           max(c.day) > m.closing - 365 AS at_end,
           coalesce(max(c.day) FILTER (WHERE c.day < m.month) > m.month - 1 - 365, FALSE) AS at_start
    FROM months m JOIN cur c ON c.day <= m.closing GROUP BY m.month, m.closing, c.customer_id
)
SELECT m.month, count(*) FILTER (WHERE at_start) AS active_start,
       count(*) FILTER (WHERE first_day >= m.month) AS new_customers,
       count(*) FILTER (WHERE first_day < m.month AND at_end AND NOT at_start) AS reactivated_customers,
       count(*) FILTER (WHERE at_start AND NOT at_end) AS lapsed_customers,
       count(*) FILTER (WHERE at_end) AS active_end
FROM months m LEFT JOIN state s ON s.month = m.month GROUP BY m.month
