SELECT p.country_code, count(top.tax_rate) / count(p.province_id) AS coverage
FROM state_province p LEFT JOIN (SELECT province_id, max(tax_rate) AS tax_rate FROM sales_tax_rate GROUP BY province_id) top ON top.province_id = p.province_id GROUP BY 1
