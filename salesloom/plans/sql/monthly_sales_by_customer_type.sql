WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CASE WHEN upper(trim(a.customer_type)) IN ('I', 'S') THEN upper(trim(a.customer_type))
            ELSE 'UNKNOWN' END AS customer_type,
       count(c.order_id) AS number_of_orders, count(DISTINCT c.customer_id) AS number_customers,
       CAST(round(sum(c.total_due), 2) AS DECIMAL(38,2)) AS total_w_tax
FROM cur c LEFT JOIN customer_account a ON a.customer_id = c.customer_id
GROUP BY 1, 2
