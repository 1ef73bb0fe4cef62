WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
SELECT c.territory_id, c.order_id, t.country_code FROM cur c JOIN sales_territory t ON t.territory_id = c.territory_id
