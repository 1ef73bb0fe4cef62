WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
),
active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM cur
),
cohort AS (SELECT customer_id, min(order_month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.order_month) AS INTEGER) AS month_offset,
       s.cohort_size, count(*) AS active_customers, count(*) / s.cohort_size AS retention
FROM active a JOIN cohort c ON c.customer_id = a.customer_id
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3
