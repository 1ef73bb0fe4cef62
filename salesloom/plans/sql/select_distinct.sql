SELECT DISTINCT customer_id, address_id FROM customer_address
