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
SELECT customer_id, number_of_orders, total_unrounded AS total_amount, date_last_order FROM roll
