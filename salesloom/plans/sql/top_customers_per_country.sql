WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
),
per AS (
    SELECT t.country_code, c.customer_id, count(c.order_id) AS number_of_orders,
           CAST(sum(c.total_due) AS DECIMAL(38,4)) AS total_due_sum
    FROM cur c JOIN sales_territory t ON c.territory_id = t.territory_id
    GROUP BY 1, 2
)
SELECT country_code, CAST(row_number() OVER (PARTITION BY country_code ORDER BY total_due_sum DESC, customer_id) AS INTEGER) AS position,
       customer_id, number_of_orders, total_due_sum
FROM per
QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY total_due_sum DESC, customer_id) <= 10
