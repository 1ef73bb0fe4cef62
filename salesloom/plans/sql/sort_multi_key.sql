SELECT address_id, city, postal_code, province_id FROM postal_address ORDER BY province_id NULLS FIRST, city NULLS FIRST, address_id NULLS FIRST
