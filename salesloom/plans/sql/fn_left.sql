SELECT address_id, CASE WHEN strpos(address_line1, ' ') > 0 THEN substr(address_line1, 1, strpos(address_line1, ' ') - 1) END AS before_space FROM postal_address
