SELECT province_id, max(tax_rate) AS tax_rate, count(*) AS rate_count
FROM sales_tax_rate GROUP BY province_id
