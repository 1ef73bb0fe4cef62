SELECT address_id, CAST(strpos(address_line1, ' ') AS INTEGER) - 1 AS before, CAST(strpos(address_line1, ' ') AS INTEGER) + 1 AS after FROM postal_address
