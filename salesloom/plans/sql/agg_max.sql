WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
SELECT territory_id, max(order_id) AS last_order_id, max(order_date) AS last_order_date FROM cur GROUP BY 1
