WITH links AS (SELECT DISTINCT customer_id, address_id FROM customer_address),
latest AS (SELECT customer_id, max(address_id) AS latest FROM links GROUP BY customer_id)
SELECT l.customer_id, l.address_id, ad.city, st.territory_id, st.country_code,
       l.address_id = latest.latest AS is_latest
FROM links l
JOIN latest ON latest.customer_id = l.customer_id
LEFT JOIN postal_address ad ON ad.address_id = l.address_id
LEFT JOIN state_province sp ON sp.province_id = ad.province_id
LEFT JOIN sales_territory st ON st.territory_id = sp.territory_id
