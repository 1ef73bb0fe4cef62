WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
SELECT territory_id, count(DISTINCT customer_id) AS customers, count(DISTINCT sales_person_id) AS sales_people FROM cur GROUP BY 1
