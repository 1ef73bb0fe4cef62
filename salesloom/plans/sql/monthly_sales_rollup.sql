WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
, rows AS (
    SELECT CAST(date_trunc('month', c.order_date) AS DATE) AS order_month, t.territory_group, t.country_code,
           t.name AS region, c.order_id, c.customer_id, c.total_due
    FROM cur c JOIN sales_territory t ON c.territory_id = t.territory_id
)
SELECT order_month, 3 AS level, territory_group, country_code, region, count(order_id) AS number_of_orders,
       count(DISTINCT customer_id) AS number_customers, CAST(round(sum(total_due), 2) AS DECIMAL(38,2)) AS total_w_tax
FROM rows GROUP BY order_month, territory_group, country_code, region
UNION ALL
SELECT order_month, 2, territory_group, country_code, NULL, count(order_id), count(DISTINCT customer_id),
       CAST(round(sum(total_due), 2) AS DECIMAL(38,2))
FROM rows GROUP BY order_month, territory_group, country_code
UNION ALL
SELECT order_month, 1, territory_group, NULL, NULL, count(order_id), count(DISTINCT customer_id),
       CAST(round(sum(total_due), 2) AS DECIMAL(38,2))
FROM rows GROUP BY order_month, territory_group
UNION ALL
SELECT order_month, 0, NULL, NULL, NULL, count(order_id), count(DISTINCT customer_id),
       CAST(round(sum(total_due), 2) AS DECIMAL(38,2))
FROM rows GROUP BY order_month
