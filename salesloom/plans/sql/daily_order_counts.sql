WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
SELECT CAST(c.order_date AS DATE) AS order_day, t.country_code, t.name AS region,
       count(c.order_id) AS number_of_orders, CAST(sum(c.total_due) AS DECIMAL(38,4)) AS total_due_sum
FROM cur c JOIN sales_territory t ON c.territory_id = t.territory_id
GROUP BY 1, 2, 3
