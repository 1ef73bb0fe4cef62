SELECT address_id, address_line1,
       CASE WHEN strpos(address_line1, ' ') > 0
            THEN substr(address_line1, 1, strpos(address_line1, ' ') - 1) END AS address_no,
       CASE WHEN strpos(address_line1, ' ') > 0
            THEN substr(address_line1, strpos(address_line1, ' ') + 1) ELSE address_line1 END AS address_str
FROM postal_address
