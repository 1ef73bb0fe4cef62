WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
),
firsts AS (
    SELECT customer_id, min(CAST(date_trunc('month', order_date) AS DATE)) AS first_month
    FROM cur GROUP BY customer_id
),
active AS (
    SELECT DISTINCT CAST(date_trunc('month', c.order_date) AS DATE) AS order_month, t.country_code,
           t.name AS region, c.customer_id
    FROM cur c JOIN sales_territory t ON c.territory_id = t.territory_id
)
SELECT a.order_month, a.country_code, a.region, count(*) AS number_customers,
       count(*) FILTER (WHERE f.first_month = a.order_month) AS new_customers,
       count(*) - count(*) FILTER (WHERE f.first_month = a.order_month) AS returning_customers
FROM active a JOIN firsts f ON f.customer_id = a.customer_id
GROUP BY 1, 2, 3
