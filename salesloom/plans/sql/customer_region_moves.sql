WITH links AS (
    SELECT DISTINCT ca.customer_id, ca.address_id, sp.territory_id
    FROM customer_address ca
    JOIN postal_address ad ON ad.address_id = ca.address_id
    JOIN state_province sp ON ad.province_id = sp.province_id
    JOIN sales_territory st ON sp.territory_id = st.territory_id
)
SELECT customer_id, count(DISTINCT territory_id) AS regions,
       arg_min(territory_id, address_id) AS first_territory_id,
       arg_max(territory_id, address_id) AS latest_territory_id
FROM links GROUP BY customer_id
HAVING count(DISTINCT territory_id) >= 2
