SELECT ca.customer_id, ca.address_id, ad.province_id, sp.territory_id, st.country_code
FROM customer_address ca
JOIN postal_address ad ON ad.address_id = ca.address_id
JOIN state_province sp ON sp.province_id = ad.province_id
JOIN sales_territory st ON st.territory_id = sp.territory_id
