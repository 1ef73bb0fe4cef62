WITH links AS (
    SELECT customer_id, max(address_id) AS address_id FROM customer_address GROUP BY customer_id
)
SELECT i.customer_id, l.address_id
FROM individual_customer i LEFT JOIN links l ON i.customer_id = l.customer_id
