SELECT h.customer_id, h.address_id, ad.city
FROM (SELECT customer_id, max(address_id) AS address_id FROM customer_address GROUP BY 1) h
JOIN postal_address ad ON ad.address_id = h.address_id
