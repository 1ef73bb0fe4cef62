WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
), latest AS (
    SELECT customer_id, max(address_id) AS address_id FROM customer_address GROUP BY customer_id
)
SELECT CASE WHEN c.territory_id IS NULL THEN 'no territory'
            WHEN c.territory_id NOT IN (SELECT territory_id FROM sales_territory) THEN 'unknown territory'
            ELSE 'counted' END AS monthly_status,
       CASE WHEN c.customer_id NOT IN (SELECT customer_id FROM individual_customer) THEN 'not an individual'
            WHEN l.customer_id IS NULL THEN 'no address'
            WHEN a.address_id IS NULL THEN 'unknown address'
            WHEN p.province_id IS NULL THEN 'unknown province'
            WHEN t.territory_id IS NULL THEN 'unknown territory'
            ELSE 'counted' END AS customer_status,
       count(*) AS number_of_orders, count(DISTINCT c.customer_id) AS number_customers,
       CAST(sum(c.total_due) AS DECIMAL(38, 4)) AS total_due_sum
FROM cur c
LEFT JOIN latest l ON l.customer_id = c.customer_id
LEFT JOIN postal_address a ON a.address_id = l.address_id
LEFT JOIN state_province p ON p.province_id = a.province_id
LEFT JOIN sales_territory t ON t.territory_id = p.territory_id
GROUP BY 1, 2
