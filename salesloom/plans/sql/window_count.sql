WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
SELECT c.order_id, c.customer_id, count(c.order_id) OVER (PARTITION BY c.customer_id) AS customer_orders FROM cur c
