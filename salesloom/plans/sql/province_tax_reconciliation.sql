WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
), latest AS (
    SELECT customer_id, max(address_id) AS address_id FROM customer_address GROUP BY customer_id
), rates AS (
    SELECT province_id, max(tax_rate) AS tax_rate FROM sales_tax_rate GROUP BY province_id
), totals AS (
    SELECT p.province_id, p.name AS state, p.country_code, count(*) AS number_of_orders,
           sum(c.sub_total) AS net_total, sum(c.tax_amt) AS tax_charged
    FROM cur c
    JOIN latest l ON l.customer_id = c.customer_id
    JOIN postal_address a ON a.address_id = l.address_id
    JOIN state_province p ON p.province_id = a.province_id
    GROUP BY 1, 2, 3
), compared AS (
    SELECT t.*, CAST(r.tax_rate AS DECIMAL(10, 4)) AS tax_rate,
           CAST(CAST(t.net_total AS DECIMAL(20, 4)) * CAST(r.tax_rate AS DECIMAL(10, 4)) AS DECIMAL(34, 8))
               * CAST(0.01 AS DECIMAL(2, 2)) AS expected
    FROM totals t LEFT JOIN rates r ON r.province_id = t.province_id
)
SELECT province_id, state, country_code, number_of_orders,
       CAST(net_total AS DECIMAL(38, 4)) AS net_total, CAST(tax_charged AS DECIMAL(38, 4)) AS tax_charged, tax_rate,
       CAST(round(expected, 2) AS DECIMAL(38, 2)) AS tax_expected,
       CAST(round(CAST(tax_charged AS DECIMAL(34, 10)) - CAST(expected AS DECIMAL(34, 10)), 2) AS DECIMAL(38, 2)) AS tax_difference
FROM compared
