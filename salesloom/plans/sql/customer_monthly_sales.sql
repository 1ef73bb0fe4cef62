WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(order_id) AS number_of_orders,
       count(*) FILTER (WHERE online_order_flag) AS online_orders,
       CAST(sum(total_due) AS DECIMAL(38,4)) AS total_due_sum
FROM cur GROUP BY 1, 2
