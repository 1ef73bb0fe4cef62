WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
SELECT territory_id, count(sales_person_id) AS with_sales_person, count(order_id) AS orders FROM cur GROUP BY 1
