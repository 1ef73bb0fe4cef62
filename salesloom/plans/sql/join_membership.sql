WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
SELECT order_id, customer_id FROM cur WHERE customer_id IN (SELECT customer_id FROM individual_customer)
