WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, status, online_order_flag, count(order_id) AS orders FROM cur GROUP BY 1, 2, 3
