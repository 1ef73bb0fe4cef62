WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
),
per AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, sales_person_id, count(order_id) AS number_of_orders,
           count(DISTINCT customer_id) AS number_customers,
           CAST(round(sum(total_due), 2) AS DECIMAL(38,2)) AS total_w_tax
    FROM cur WHERE sales_person_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, rank() OVER (PARTITION BY order_month ORDER BY total_w_tax DESC) AS month_rank FROM per
