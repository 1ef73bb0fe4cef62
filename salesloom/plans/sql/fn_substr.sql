SELECT address_id, CASE WHEN strpos(address_line1, ' ') > 0 THEN substr(address_line1, strpos(address_line1, ' ') + 1) ELSE address_line1 END AS after_space FROM postal_address
