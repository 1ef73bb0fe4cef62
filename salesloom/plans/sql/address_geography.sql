SELECT ad.address_id, ad.address_line1, ad.address_line2, ad.city, ad.province_id,
       sp.name AS state, st.territory_id, st.name AS territory_name, st.country_code, st.territory_group
FROM postal_address ad
JOIN state_province sp ON ad.province_id = sp.province_id
JOIN sales_territory st ON sp.territory_id = st.territory_id
