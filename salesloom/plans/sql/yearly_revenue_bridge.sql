WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
), yearly AS (
    SELECT year(c.order_date) AS y, t.country_code, t.name AS region, c.customer_id, sum(c.total_due) AS total
    FROM cur c JOIN sales_territory t ON t.territory_id = c.territory_id GROUP BY 1, 2, 3, 4
), paired AS (
    SELECT coalesce(n.y, b.y + 1) AS order_year, coalesce(n.country_code, b.country_code) AS country_code,
           coalesce(n.region, b.region) AS region, n.total AS now, b.total AS before
    FROM yearly n FULL JOIN yearly b
      ON b.y + 1 = n.y AND b.country_code = n.country_code AND b.region = n.region AND b.customer_id = n.customer_id
)
SELECT CAST(order_year AS INTEGER) AS order_year, country_code, region,
       CAST(coalesce(sum(before), 0) AS DECIMAL(38, 4)) AS prior_total,
       CAST(coalesce(sum(now) FILTER (WHERE before IS NULL), 0) AS DECIMAL(38, 4)) AS won,
       CAST(-coalesce(sum(before) FILTER (WHERE now IS NULL), 0) AS DECIMAL(38, 4)) AS lost,
       CAST(coalesce(sum(now - before) FILTER (WHERE now > before), 0) AS DECIMAL(38, 4)) AS more,
       CAST(coalesce(sum(now - before) FILTER (WHERE now < before), 0) AS DECIMAL(38, 4)) AS less,
       CAST(coalesce(sum(now), 0) AS DECIMAL(38, 4)) AS current_total
FROM paired
WHERE order_year > (SELECT min(y) FROM yearly) AND order_year <= (SELECT max(y) FROM yearly)
GROUP BY 1, 2, 3
