SELECT territory_id AS id, name AS region, country_code AS country FROM sales_territory
