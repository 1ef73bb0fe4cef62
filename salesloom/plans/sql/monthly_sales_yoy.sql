WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
),
monthly AS (
    SELECT CAST(date_trunc('month', c.order_date) AS DATE) AS order_month,
           t.country_code, t.name AS region,
           count(DISTINCT c.customer_id) AS number_customers,
           CAST(round(sum(c.total_due), 2) AS DECIMAL(38,2)) AS total_w_tax
    FROM cur c JOIN sales_territory t ON c.territory_id = t.territory_id
    GROUP BY 1, 2, 3
)
SELECT m.order_month, m.country_code, m.region, m.total_w_tax, p.total_w_tax AS prior_year_total,
       CASE WHEN p.total_w_tax IS NULL OR p.total_w_tax = 0 THEN NULL
            ELSE CAST(m.total_w_tax - p.total_w_tax AS DOUBLE) / CAST(p.total_w_tax AS DOUBLE) END AS yoy_change
FROM monthly m
LEFT JOIN monthly p ON p.country_code = m.country_code AND p.region = m.region
     AND p.order_month = m.order_month - INTERVAL 12 MONTH
