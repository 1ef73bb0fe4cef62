WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
SELECT order_id, customer_id, CAST(sum(total_due) OVER (PARTITION BY customer_id) AS DECIMAL(38,4)) AS customer_total FROM cur
