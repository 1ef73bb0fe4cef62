SELECT address_id, address_line2 IS NULL AS line2_missing FROM postal_address
