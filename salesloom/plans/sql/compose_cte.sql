WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
, per_territory AS (SELECT territory_id, count(order_id) AS number_of_orders FROM cur GROUP BY 1)
SELECT p.territory_id, p.number_of_orders, t.name AS region, t.country_code
FROM per_territory p JOIN sales_territory t ON t.territory_id = p.territory_id
