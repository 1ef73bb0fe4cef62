SELECT address_id, CAST(strpos(address_line1, ' ') AS INTEGER) AS space_at FROM postal_address
