SELECT p.country_code, p.province_id, c.provinces
FROM state_province p JOIN (SELECT country_code, count(*) AS provinces FROM state_province GROUP BY 1) c
  ON c.country_code = p.country_code
