SELECT province_id, name, country_code FROM state_province WHERE country_code = 'FR'
