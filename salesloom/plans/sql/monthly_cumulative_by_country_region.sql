WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
),
monthly AS (
    SELECT CAST(date_trunc('month', c.order_date) AS DATE) AS order_month,
           t.country_code, t.name AS region,
           count(c.order_id) AS number_of_orders,
           count(DISTINCT c.customer_id) AS number_customers,
           count(DISTINCT c.sales_person_id) AS number_sales_people,
           CAST(round(sum(c.total_due), 2) AS DECIMAL(38,2)) AS total_w_tax
    FROM cur c JOIN sales_territory t ON c.territory_id = t.territory_id
    GROUP BY 1, 2, 3
)
SELECT m.*, CAST(sum(m.total_w_tax) OVER (PARTITION BY m.country_code, m.region ORDER BY m.order_month) AS DECIMAL(38,2)) AS cumulative_sum
FROM monthly m
