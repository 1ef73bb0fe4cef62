SELECT territory_id, name FROM sales_territory WHERE name LIKE 'North%'
