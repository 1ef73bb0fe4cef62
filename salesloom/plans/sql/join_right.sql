SELECT p.province_id, p.country_code, top.tax_rate FROM (SELECT province_id, max(tax_rate) AS tax_rate FROM sales_tax_rate GROUP BY province_id) top RIGHT JOIN state_province p ON top.province_id = p.province_id
