WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
),
o AS (
    SELECT t.country_code, CAST(c.order_date AS DATE) AS d, c.customer_id, c.order_id
    FROM cur c JOIN sales_territory t ON c.territory_id = t.territory_id
),
days AS (SELECT DISTINCT country_code, d AS order_day FROM o)
SELECT days.order_day, days.country_code, count(DISTINCT o.customer_id) AS active_customers,
       count(o.order_id) AS orders_7d
FROM days JOIN o ON o.country_code = days.country_code
     AND o.d BETWEEN days.order_day - INTERVAL 6 DAY AND days.order_day
GROUP BY 1, 2
