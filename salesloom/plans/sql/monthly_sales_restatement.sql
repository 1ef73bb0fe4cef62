WITH before_cut AS (
    SELECT CAST(date_trunc('month', c.order_date) AS DATE) AS order_month, t.country_code, t.name AS region,
           count(c.order_id) AS n, CAST(round(sum(c.total_due), 2) AS DECIMAL(38,2)) AS total
    FROM (SELECT * FROM sales_order_header WHERE modified_date < TIMESTAMP '2024-07-01 00:00:00'
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1) c
    JOIN sales_territory t ON c.territory_id = t.territory_id
    GROUP BY 1, 2, 3
),
after_all AS (
    SELECT CAST(date_trunc('month', c.order_date) AS DATE) AS order_month, t.country_code, t.name AS region,
           count(c.order_id) AS n, CAST(round(sum(c.total_due), 2) AS DECIMAL(38,2)) AS total
    FROM (SELECT * FROM sales_order_header 
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1) c
    JOIN sales_territory t ON c.territory_id = t.territory_id
    GROUP BY 1, 2, 3
)
SELECT coalesce(a.order_month, b.order_month) AS order_month, coalesce(a.country_code, b.country_code) AS country_code,
       coalesce(a.region, b.region) AS region, b.n AS orders_before, b.total AS total_before,
       a.n AS orders_after, a.total AS total_after
FROM before_cut b FULL OUTER JOIN after_all a
  ON a.order_month = b.order_month AND a.country_code = b.country_code AND a.region = b.region
WHERE b.n IS DISTINCT FROM a.n OR b.total IS DISTINCT FROM a.total
