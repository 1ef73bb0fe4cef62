WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
),
roll AS (
    SELECT customer_id, count(order_id) AS number_of_orders,
           CAST(sum(total_due) AS DECIMAL(38,4)) AS total_unrounded,
           max(order_date) AS date_last_order
    FROM cur
    WHERE customer_id IN (SELECT customer_id FROM individual_customer)
    GROUP BY customer_id
)
, dated AS (
    SELECT customer_id, date_last_order, (SELECT max(date_last_order) FROM roll) AS as_of_date FROM roll
), diffed AS (
    SELECT *, CAST(CAST(as_of_date AS DATE) - CAST(date_last_order AS DATE) AS BIGINT) AS days_diff FROM dated
)
SELECT customer_id, date_last_order, as_of_date, days_diff, CASE WHEN days_diff >= 365 THEN 'INACTIVE' ELSE 'ACTIVE' END AS activity_status
FROM diffed
