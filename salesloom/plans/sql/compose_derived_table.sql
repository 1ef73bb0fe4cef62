SELECT p.province_id, p.name, top.tax_rate
FROM state_province p JOIN (SELECT province_id, max(tax_rate) AS tax_rate FROM sales_tax_rate GROUP BY province_id) top ON top.province_id = p.province_id
