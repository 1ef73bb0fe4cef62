SELECT *, CAST(length(address_line1) AS INTEGER) AS line1_length FROM postal_address
