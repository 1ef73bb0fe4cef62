WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, status, online_order_flag, count(order_id) AS number_of_orders,
       count(*) FILTER (WHERE total_due < 0) AS credit_notes,
       CAST(sum(total_due) AS DECIMAL(38,4)) AS total_due_sum,
       count(*) FILTER (WHERE ship_date > due_date) AS shipped_late
FROM cur GROUP BY 1, 2, 3
